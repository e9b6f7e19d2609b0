-- The distinct folded tools of every job. Unlike an id, job_key is never null.
SELECT DISTINCT * FROM (
    SELECT [id] AS job_key, id, company_name, trim(lower(unnest(technical_tools)), ' ') AS tool
    FROM jobs
)
WHERE tool <> ''
