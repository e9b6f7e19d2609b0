SELECT row_number() OVER (ORDER BY count(*) DESC, skill)::INTEGER AS skill_rank,
       skill, count(*) AS n_jobs, (SELECT count(*) FROM jobs) AS total_jobs
FROM job_skills GROUP BY skill
QUALIFY skill_rank <= 20
