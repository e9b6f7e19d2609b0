SELECT DISTINCT fetched_at, query, fetched_at || '_' || replace(query, ' ', '_') || '.json' AS label
FROM raw_postings
