SELECT id, posted_date, DATE '2026-03-31' AS ingestion_date, salary_min, salary_max,
       plain_description AS description
FROM jobs
