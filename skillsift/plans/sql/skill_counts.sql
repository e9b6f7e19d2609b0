SELECT skill, count(*) AS n_jobs FROM job_skills GROUP BY skill
