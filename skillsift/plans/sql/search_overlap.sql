WITH returned AS (
    SELECT id, query, count(*) OVER (PARTITION BY query) AS n
    FROM raw_postings WHERE id IS NOT NULL GROUP BY id, query
)
SELECT a.query AS query_a, b.query AS query_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM returned a JOIN returned b ON a.id = b.id AND a.query < b.query GROUP BY 1, 2, 3, 4
