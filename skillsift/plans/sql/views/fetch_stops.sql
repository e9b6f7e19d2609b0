-- The page at which each fetch stops, and the results on the pages before it.
WITH logged AS (
    SELECT DISTINCT fetched_at, query, page, error_text, coalesce(len(results), 0) AS n_results
    FROM result_pages
), expected AS (
    SELECT fetched_at, query, unnest(range(n_pages + 1)) AS page
    FROM (SELECT fetched_at, query, count(*) AS n_pages FROM logged GROUP BY ALL)
), walked AS (
    SELECT *, coalesce(sum(n_results) OVER earlier, 0)::BIGINT AS n_before
    FROM expected LEFT JOIN logged USING (fetched_at, query, page)
    WINDOW earlier AS (
        PARTITION BY fetched_at, query ORDER BY page
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT *, CASE WHEN n_results IS NULL THEN 'missing_page'
               WHEN error_text IS NOT NULL THEN 'error'
               ELSE 'complete' END AS outcome
FROM walked
WHERE n_results IS NULL OR error_text IS NOT NULL OR n_results < 40
QUALIFY row_number() OVER (PARTITION BY fetched_at, query ORDER BY page) = 1
