SELECT id, currency, salary_min, salary_max,
       median(salary_max) OVER (PARTITION BY currency) AS median_salary,
       CASE WHEN salary_min > salary_max THEN 'swapped'
            WHEN salary_max * 3 < median_salary THEN 'low'
            WHEN salary_max > 3 * median_salary THEN 'high' END AS reason
FROM jobs WHERE salary_max > 0 AND currency IS NOT NULL
QUALIFY reason IS NOT NULL
