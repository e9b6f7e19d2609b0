SELECT id, title, posted_date, workplace_type, salary_min, salary_max FROM jobs
ORDER BY id NULLS LAST LIMIT 5
