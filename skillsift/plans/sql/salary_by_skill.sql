SELECT skill, currency, count(*) AS n_jobs, min(salary_max) AS min_salary,
       avg(salary_max) AS mean_salary, median(salary_max) AS median_salary,
       max(salary_max) AS max_salary
FROM job_skills WHERE salary_max > 0 AND currency IS NOT NULL GROUP BY ALL
