WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY industry) AS n_industry_jobs
    FROM (SELECT fetched_at, query, pos, unnest(list_distinct(industries)) AS industry FROM jobs)
), market AS (
    SELECT skill, count(*) / (SELECT count(*) FROM jobs) AS market_share
    FROM job_skills GROUP BY skill
)
SELECT industry, skill, count(*) AS n_jobs, count(*) / max(n_industry_jobs) AS share,
       share / max(market_share) AS lift
FROM members JOIN sighting_skills USING (fetched_at, query, pos) JOIN market USING (skill)
GROUP BY industry, skill
