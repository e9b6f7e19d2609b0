WITH latest AS (
    SELECT * FROM postings WHERE origin IN ('raw_postings', 'raw_batches') AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY origin, id ORDER BY fetched_at DESC, query DESC, pos DESC
    ) = 1
)
SELECT id,
       CASE WHEN origin = 'raw_postings' THEN 'kept'
            WHEN count(*) OVER (PARTITION BY id) = 1 THEN 'inserted'
            ELSE 'updated' END AS merge_action,
       fetched_at, title, workplace_type, salary_min, salary_max
FROM latest
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, origin = 'raw_batches') = 1
