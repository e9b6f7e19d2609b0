-- The raw files that count, parsed where they are one whole JSON object.
SELECT file_path, modified_at, readable,
       batch ->> 'query' AS query,
       batch ->> 'fetched_at' AS fetched_at,
       TRY_CAST(batch ->> 'total_results' AS BIGINT) AS total_results,
       coalesce(json_extract(batch, '$.jobs[*]'), []) AS elements
FROM (
    SELECT *, CASE WHEN readable THEN body END::JSON AS batch
    FROM (SELECT *, json_valid(body) AND regexp_matches(body, '^\s*\{') AS readable FROM raw_files)
    WHERE ends_with(file_path, '.json') AND NOT contains(file_path, '/')
)
