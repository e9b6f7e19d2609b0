SELECT core_job_title, seniority_level, currency, count(*) AS n_jobs,
       quantile_cont(salary_max, 0.25) AS p25, quantile_cont(salary_max, 0.5) AS p50,
       quantile_cont(salary_max, 0.75) AS p75
FROM jobs WHERE salary_max > 0 AND currency IS NOT NULL GROUP BY ALL
