SELECT j.id, fetched_at, query, pos, title, company_name, n_rows, n_queries, last_fetched_at
FROM jobs j JOIN (
    SELECT id, count(*) AS n_rows, count(DISTINCT query) AS n_queries,
           max(fetched_at) AS last_fetched_at
    FROM raw_postings GROUP BY id
) seen ON j.id IS NOT DISTINCT FROM seen.id
