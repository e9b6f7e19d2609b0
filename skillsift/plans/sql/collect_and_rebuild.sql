WITH firsts AS (
    SELECT * FROM collected_postings
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, query, page, pos) = 1
)
SELECT skill, skill_category, count(DISTINCT [id]) AS n_jobs
FROM (SELECT id, unnest(technical_tools) AS written FROM firsts) JOIN tool_skills USING (written)
GROUP BY ALL
