WITH periods AS (
    SELECT min(fetch_day) AS first_day, max(fetch_day) AS last_day
    FROM sightings WHERE id IS NOT NULL GROUP BY id
), calendar AS (
    SELECT unnest(generate_series(min(first_day), max(last_day), INTERVAL 1 DAY))::DATE AS fetch_day
    FROM periods
)
SELECT fetch_day, count(*) FILTER (first_day = fetch_day) AS n_new,
       count(*) FILTER (last_day = fetch_day) AS n_last_seen, count(first_day) AS n_listed
FROM calendar LEFT JOIN periods ON fetch_day BETWEEN first_day AND last_day GROUP BY fetch_day
