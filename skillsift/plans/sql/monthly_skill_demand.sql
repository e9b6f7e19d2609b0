WITH dated AS (
    SELECT *, date_trunc('month', posted_date)::DATE AS posted_month,
           count(*) OVER (PARTITION BY posted_month) AS n_month_jobs
    FROM jobs WHERE posted_date IS NOT NULL
), counts AS (
    SELECT posted_month, skill, count(*) AS n_jobs, count(*) / max(n_month_jobs) AS share
    FROM dated JOIN sighting_skills USING (fetched_at, query, pos) GROUP BY posted_month, skill
)
SELECT c.*, coalesce(p.n_jobs, 0) AS n_jobs_previous
FROM counts c
LEFT JOIN counts p ON p.skill = c.skill AND p.posted_month + INTERVAL 1 MONTH = c.posted_month
