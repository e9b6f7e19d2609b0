WITH listed AS (
    SELECT id, lower(unnest(technical_tools)) AS tool FROM jobs
), custom_skills AS (
    SELECT tool, skill, skill_category
    FROM (SELECT DISTINCT tool FROM listed)
    JOIN custom_patterns ON CASE WHEN contains(tool, skill) THEN regexp_matches(tool, pattern) END
), compared AS (
    SELECT id, skill, max(old_category) AS old_category, max(new_category) AS new_category
    FROM (
        SELECT id, skill, skill_category AS old_category FROM job_skills
        UNION ALL BY NAME
        SELECT id, skill, skill_category AS new_category FROM listed JOIN custom_skills USING (tool)
    )
    GROUP BY id, skill
)
SELECT id, skill,
       CASE WHEN old_category IS NULL THEN 'added' WHEN new_category IS NULL THEN 'removed'
            ELSE 'moved' END AS change,
       old_category, new_category
FROM compared WHERE old_category IS DISTINCT FROM new_category
