-- The standard skills that each tool name gives, as the name is written anywhere.
SELECT written, skill, skill_category, term_no
FROM (SELECT DISTINCT unnest(technical_tools) AS written FROM postings)
JOIN skill_patterns
  ON CASE WHEN contains(lower(written), skill) THEN regexp_matches(lower(written), pattern) END
