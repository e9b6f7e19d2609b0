WITH located AS (
    SELECT *, count(*) OVER (PARTITION BY city) AS n_city_jobs
    FROM (
        SELECT DISTINCT fetched_at, query, pos, trim(lower(unnest(workplace_cities)), ' ') AS city
        FROM jobs WHERE in_nl
    )
    WHERE city <> ''
)
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, skill)::INTEGER AS skill_rank,
       skill, count(*) AS n_jobs, n_city_jobs
FROM located JOIN sighting_skills USING (fetched_at, query, pos) GROUP BY city, skill, n_city_jobs
QUALIFY skill_rank <= 5
