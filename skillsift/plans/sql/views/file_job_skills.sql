-- Every job of the raw files beside each of its skills.
SELECT DISTINCT id, title, posted_date, workplace_type, salary_min, salary_max,
       skill, skill_category
FROM (SELECT *, unnest(technical_tools) AS written FROM file_jobs) JOIN tool_skills USING (written)
