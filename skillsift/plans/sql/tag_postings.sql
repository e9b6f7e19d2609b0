SELECT id, tools_text, coalesce(string_agg(skill, ',' ORDER BY term_no), '') AS matched_skills,
       count(skill)::INTEGER AS n_skills
FROM jobs LEFT JOIN sighting_skills USING (fetched_at, query, pos)
GROUP BY id, tools_text
