SELECT id, fetched_at, DATE '2026-03-31' AS ingestion_date FROM jobs
