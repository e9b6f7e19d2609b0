SELECT id, file_path, title, company_name, posted_date, salary_min, salary_max FROM file_jobs
