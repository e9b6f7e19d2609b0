WITH distances AS (
    SELECT tool, skill, regexp_replace(skill, '[^a-z0-9]', '', 'g') AS bare_skill,
           levenshtein(regexp_replace(tool, '[^a-z0-9]', '', 'g'), bare_skill)::INTEGER AS distance
    FROM (SELECT DISTINCT tool FROM job_tools) JOIN skill_terms ON true
), variants AS (
    SELECT * FROM distances ANTI JOIN job_tool_skills USING (tool, skill)
    WHERE distance = 0 OR (distance = 1 AND length(bare_skill) >= 5)
)
SELECT tool, skill, distance, count(*) AS n_jobs, count(*) - count(has_skill) AS n_lost
FROM variants JOIN job_tools USING (tool)
LEFT JOIN (SELECT DISTINCT job_key, skill, true AS has_skill FROM job_tool_skills)
     USING (job_key, skill)
GROUP BY tool, skill, distance
