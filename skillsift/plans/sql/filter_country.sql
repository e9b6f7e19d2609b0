SELECT id, title, posted_date, workplace_type, salary_min, salary_max FROM jobs WHERE in_nl
