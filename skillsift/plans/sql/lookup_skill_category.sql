SELECT id, title, posted_date, workplace_type, salary_min, salary_max, skill, skill_category
FROM job_skills
