SELECT id, title, posted_date, workplace_type, salary_min, salary_max FROM jobs
WHERE DATE '2026-03-31' - posted_date BETWEEN 0 AND 121
