-- Every version of every posting.
WITH marked AS (
    SELECT *, [title, workplace_type, yearly_min_compensation, yearly_max_compensation] AS tracked,
           tracked IS DISTINCT FROM lag(tracked) OVER (
               PARTITION BY id ORDER BY fetched_at, query, pos
           ) AS is_start
    FROM distinct_sightings WHERE id IS NOT NULL
), numbered AS (
    SELECT *, sum(is_start::INTEGER) OVER (
        PARTITION BY id ORDER BY fetched_at, query, pos
    )::INTEGER AS version_no
    FROM marked
)
SELECT id, version_no, title, workplace_type, yearly_min_compensation, yearly_max_compensation,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
       count(*) AS n_sightings
FROM numbered GROUP BY 1, 2, 3, 4, 5, 6
