SELECT id, title, posted_date, workplace_type, salary_min, salary_max FROM jobs
WHERE list_has_any(commitment, ['Full Time', 'Part Time', 'Contract', 'Internship'])
