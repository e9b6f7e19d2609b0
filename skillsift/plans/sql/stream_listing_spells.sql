WITH marked AS (
    SELECT id, fetch_day, count(*) AS n,
           fetch_day - lag(fetch_day) OVER (PARTITION BY id ORDER BY fetch_day) > 14 AS after_gap
    FROM distinct_sightings WHERE id IS NOT NULL GROUP BY id, fetch_day
)
SELECT id, min(fetch_day) AS first_day, max(fetch_day) AS last_day, sum(n)::BIGINT AS n_sightings
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY fetch_day) AS spell_no
    FROM marked
)
GROUP BY id, spell_no
