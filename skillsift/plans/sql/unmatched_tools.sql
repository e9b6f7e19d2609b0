SELECT tool, count(*) AS n_jobs, count(DISTINCT company_name) AS n_companies
FROM job_tools ANTI JOIN job_tool_skills USING (tool) GROUP BY tool
