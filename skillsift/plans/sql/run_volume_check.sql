SELECT fetched_at, count(*) AS n_batches, count(*) FILTER (n = 0) AS n_empty_batches,
       sum(n)::BIGINT AS n_postings, sum(n) < 500 AS below_target
FROM (SELECT DISTINCT fetched_at, query, coalesce(len(jobs), 0) AS n FROM raw_batches)
GROUP BY fetched_at
