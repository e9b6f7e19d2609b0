-- Every job beside each of its skills.
SELECT * FROM jobs JOIN sighting_skills USING (fetched_at, query, pos)
