-- The skills of every distinct sighting.
SELECT DISTINCT fetched_at, query, pos, skill, skill_category, term_no
FROM (SELECT fetched_at, query, pos, unnest(technical_tools) AS written FROM sightings)
JOIN tool_skills USING (written)
