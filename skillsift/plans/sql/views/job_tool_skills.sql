-- The skills that each tool of a job gives.
SELECT job_tools.*, skill
FROM job_tools
JOIN (SELECT DISTINCT trim(lower(written), ' ') AS tool, skill FROM tool_skills) USING (tool)
