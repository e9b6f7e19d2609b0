SELECT id, title, posted_date, workplace_type, salary_min, salary_max, skill FROM job_skills
