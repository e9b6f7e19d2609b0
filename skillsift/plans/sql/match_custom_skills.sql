SELECT skill, count(text) AS n_jobs, count(DISTINCT company_name) AS n_companies
FROM custom_patterns
LEFT JOIN (SELECT company_name, lower(plain_description) AS text FROM jobs)
       ON CASE WHEN contains(text, skill) THEN regexp_matches(text, pattern) END
GROUP BY skill
