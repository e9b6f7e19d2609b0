SELECT fetched_at, count(*) FILTER (outcome = 'complete') AS n_complete,
       count(*) FILTER (outcome = 'error') AS n_failed,
       count(*) FILTER (outcome = 'missing_page') AS n_waiting,
       coalesce(sum(n_before + n_results) FILTER (outcome = 'complete'), 0)::BIGINT AS n_postings,
       n_postings < 500 AS below_target
FROM fetch_stops GROUP BY fetched_at
