SELECT left(fetched_at, 8) AS day_stamp, count(DISTINCT file_path) AS n_files,
       count(*) AS n_postings, count(DISTINCT id) AS n_ids,
       sum(coalesce(length(description), 0))::BIGINT AS description_chars
FROM postings WHERE origin = 'raw_files' GROUP BY ALL
