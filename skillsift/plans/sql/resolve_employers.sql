WITH linked AS (
    SELECT id, company_name, nullif(regexp_replace(
        trim(regexp_replace(lower(company_name), '[\t-\r \x{A0}]+', ' ', 'g'), ' '),
        ' [bn]\.v\.$', ''
    ), '') AS employer_key
    FROM jobs
), employers AS (
    SELECT employer_key, first(company_name ORDER BY n DESC, company_name) AS employer_name,
           count(*) AS n_spellings, sum(n)::BIGINT AS n_employer_jobs
    FROM (SELECT employer_key, company_name, count(*) AS n FROM linked GROUP BY ALL)
    GROUP BY employer_key
)
SELECT * FROM linked LEFT JOIN employers USING (employer_key)
