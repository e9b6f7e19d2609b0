WITH returned AS (
    SELECT id, query, count(*) OVER (PARTITION BY query) AS n
    FROM raw_postings WHERE id IS NOT NULL GROUP BY id, query
)
SELECT r.query,
       row_number() OVER (PARTITION BY r.query ORDER BY count(*) DESC, skill)::INTEGER AS skill_rank,
       skill, count(*) AS n_jobs, count(*) / n AS share
FROM returned r JOIN job_skills USING (id) GROUP BY r.query, n, skill
QUALIFY skill_rank <= 20
