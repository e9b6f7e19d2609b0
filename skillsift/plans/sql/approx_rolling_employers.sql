SELECT days.fetch_day, skill, count(DISTINCT company_name) AS approx_companies
FROM (SELECT DISTINCT fetch_day FROM sightings) days
JOIN (
    SELECT DISTINCT fetch_day, skill, company_name
    FROM sightings JOIN sighting_skills USING (fetched_at, query, pos)
    WHERE company_name IS NOT NULL
) asked ON days.fetch_day - asked.fetch_day BETWEEN 0 AND 121
GROUP BY days.fetch_day, skill
