SELECT grouping(job_category, seniority_level, workplace_type)::INTEGER AS rolled_up,
       job_category, seniority_level, workplace_type, count(*) AS n_jobs,
       count(DISTINCT company_name) AS n_companies, count(*) FILTER (visa_sponsorship) AS n_visa
FROM jobs GROUP BY CUBE (job_category, seniority_level, workplace_type) HAVING count(*) > 0
