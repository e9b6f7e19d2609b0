WITH stored AS (
    SELECT id, fetched_at, query, pos FROM raw_postings WHERE arrived_at < DATE '2026-02-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, query, pos) = 1
)
SELECT j.id,
       CASE WHEN s.pos IS NULL THEN 'inserted'
            WHEN (s.fetched_at, s.query, s.pos) = (j.fetched_at, j.query, j.pos) THEN 'kept'
            ELSE 'replaced' END AS merge_action,
       j.fetched_at, j.query, j.pos, title, posted_date, salary_min, salary_max
FROM jobs j LEFT JOIN stored s ON j.id IS NOT DISTINCT FROM s.id
