-- The standard skills in every job's description.
SELECT id, skill, skill_category, term_no
FROM (SELECT id, lower(plain_description) AS text FROM jobs)
JOIN skill_patterns ON CASE WHEN contains(text, skill) THEN regexp_matches(text, pattern) END
