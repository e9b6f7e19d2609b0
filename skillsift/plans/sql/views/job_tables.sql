-- The jobs table as built from each source.
SELECT * EXCLUDE (file_path, fetched_at, query, pos, description_html, posted_date_raw, cleaned)
         REPLACE (cleaned.low AS salary_min, cleaned.high AS salary_max),
       cleaned.day AS posted_date, DATE '2026-03-31' AS ingestion_date, cleaned.text AS description
FROM flat_postings
QUALIFY row_number() OVER (PARTITION BY origin, id ORDER BY file_path, fetched_at, query, pos) = 1
