WITH weekly AS (
    SELECT t.skill, week, count(j.skill) AS n
    FROM skill_terms t JOIN range(17) weeks(week) ON true
    LEFT JOIN job_skills j
           ON j.skill = t.skill AND floor((posted_date - DATE '2025-12-01') / 7) = week
    GROUP BY t.skill, week
), lines AS (
    SELECT skill, regr_intercept(n, week) AS start, regr_slope(n, week) AS slope,
           sum(n)::BIGINT AS n_history_jobs
    FROM weekly GROUP BY skill
)
SELECT skill, DATE '2025-12-01' + 7 * week::INTEGER AS week_start,
       greatest(start + slope * week, 0) AS forecast_jobs, n_history_jobs
FROM lines JOIN range(17, 21) weeks(week) ON true
