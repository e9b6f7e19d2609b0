-- The typed-in taxonomy, with a pattern that finds each skill as a whole word.
SELECT skill,
       first(category ORDER BY list_id, place) AS skill_category,
       row_number() OVER (ORDER BY min((list_id, place))) - 1 AS term_no,
       count(DISTINCT category) AS n_categories,
       '(^|[^a-z0-9])' || regexp_escape(skill) || '([^a-z0-9]|$)' AS pattern
FROM (
    SELECT list_id, category, generate_subscripts(terms, 1) AS place,
           trim(lower(unnest(terms)), ' ') AS skill
    FROM skill_lists
)
WHERE skill <> ''
GROUP BY skill
