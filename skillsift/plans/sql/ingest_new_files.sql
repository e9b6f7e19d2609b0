WITH added AS (
    SELECT file_path FROM postings WHERE origin = 'raw_files'
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY modified_at >= DATE '2026-02-01', file_path, pos
    ) = 1
)
SELECT file_path, CASE WHEN modified_at < DATE '2026-02-01' THEN 1 ELSE 2 END AS load_no, readable,
       len(elements) AS n_postings,
       (SELECT count(*) FROM added WHERE added.file_path = f.file_path) AS n_new_jobs
FROM raw_file_batches f
