WITH favourites AS (
    SELECT company_name, skill FROM job_skills GROUP BY company_name, skill
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY count(*) DESC, skill) = 1
)
SELECT company_name, count(*) AS n_jobs, count(DISTINCT core_job_title) AS n_titles,
       count(*) FILTER (visa_sponsorship) AS n_visa,
       min(posted_date) AS first_posted, max(posted_date) AS last_posted,
       arg_max(nb_employees, (fetched_at, query, pos)) AS company_size, max(skill) AS top_skill
FROM jobs LEFT JOIN favourites USING (company_name)
WHERE company_name IS NOT NULL GROUP BY company_name
