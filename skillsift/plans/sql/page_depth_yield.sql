SELECT *, sum(n_new) OVER (PARTITION BY query ORDER BY page)
          / nullif(sum(n_new) OVER (PARTITION BY query), 0) AS share_found
FROM (
    SELECT query, page, count(*) AS n_postings,
           count(DISTINCT id) FILTER (page = lowest_page) AS n_new
    FROM (
        SELECT query, id, pos // 40 AS page, min(pos // 40) OVER (PARTITION BY query, id) AS lowest_page
        FROM distinct_sightings WHERE id IS NOT NULL
    )
    GROUP BY 1, 2
)
