SELECT j.id, coalesce(string_agg(skill, ',' ORDER BY term_no), '') AS matched_skills
FROM jobs j LEFT JOIN description_skills s ON j.id IS NOT DISTINCT FROM s.id GROUP BY j.id
