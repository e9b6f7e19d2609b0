SELECT row_number() OVER (ORDER BY count(*) DESC, skill)::INTEGER AS skill_rank,
       skill, skill_category, count(*) AS n_jobs
FROM job_skills GROUP BY skill, skill_category
QUALIFY skill_rank <= 20
