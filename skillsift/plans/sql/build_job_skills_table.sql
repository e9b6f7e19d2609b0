SELECT * FROM file_job_skills
