WITH builds AS (
    SELECT fetched_at, query, pos, moment
    FROM raw_postings JOIN (VALUES ('before'), ('after')) moments(moment)
      ON moment = 'after' OR arrived_at < DATE '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY moment, id ORDER BY fetched_at, query, pos) = 1
)
SELECT skill, count(*) FILTER (moment = 'before') AS n_jobs_before,
       count(*) FILTER (moment = 'after') AS n_jobs_after
FROM builds JOIN sighting_skills USING (fetched_at, query, pos) GROUP BY skill
