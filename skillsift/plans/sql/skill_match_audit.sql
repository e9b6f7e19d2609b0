SELECT skill, tool, tool = skill AS is_exact, count(*) AS n_jobs,
       count(*) FILTER (n_giving = 1) AS n_sole
FROM (SELECT *, count(*) OVER (PARTITION BY id, skill) AS n_giving FROM job_tool_skills)
GROUP BY skill, tool
