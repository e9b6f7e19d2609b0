SELECT id, skill, skill_category, title, posted_date FROM job_skills
