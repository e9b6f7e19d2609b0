WITH lives AS (
    SELECT id, (max(fetch_day) - min(fetch_day))::INTEGER AS age,
           DATE '2026-03-31' - max(fetch_day) > 14 AS is_closed
    FROM sightings GROUP BY id
), tagged AS (
    SELECT skill, age, is_closed FROM job_skills JOIN lives USING (id)
), ages AS (
    SELECT skill, days, count(*) AS n_listed, count(*) FILTER (is_closed AND age = days) AS n_closed
    FROM (SELECT DISTINCT skill, age AS days FROM tagged) JOIN tagged USING (skill)
    WHERE age >= days GROUP BY skill, days
)
SELECT *, product(1 - n_closed / n_listed) OVER (PARTITION BY skill ORDER BY days) AS share_open
FROM ages
