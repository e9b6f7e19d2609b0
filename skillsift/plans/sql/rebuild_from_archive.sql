-- The archive must give what the raw files give.
SELECT row_number() OVER (ORDER BY count(*) DESC, skill)::INTEGER AS skill_rank,
       skill, count(*) AS n_jobs, (SELECT count(*) FROM file_jobs) AS total_jobs
FROM file_job_skills GROUP BY skill
QUALIFY skill_rank <= 20
