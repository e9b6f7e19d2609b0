-- The standard taxonomy, with a pattern that finds each skill as a whole word.
SELECT *, '(^|[^a-z0-9])' || regexp_escape(skill) || '([^a-z0-9]|$)' AS pattern FROM skill_terms
