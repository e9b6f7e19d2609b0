SELECT fetched_at, query, (start // 100)::INTEGER AS piece_no, len(piece) AS total_results,
       piece[1].id AS first_id, piece[-1].id AS last_id
FROM (
    SELECT *, coalesce(jobs[start + 1:start + 100], []) AS piece
    FROM (
        SELECT *, unnest(range(0, greatest(len(jobs), 1), 100)) AS start
        FROM (SELECT DISTINCT ON (fetched_at, query) * FROM raw_batches)
    )
)
