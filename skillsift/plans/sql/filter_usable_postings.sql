SELECT id, title, len(technical_tools)::INTEGER AS n_tools, salary_max
FROM jobs WHERE has_tools AND has_salary AND in_nl
