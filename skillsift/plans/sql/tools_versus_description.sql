WITH places AS (
    SELECT id, skill, list(place ORDER BY place) AS named_in
    FROM (
        SELECT id, skill, 'tools' AS place FROM job_skills
        UNION ALL
        SELECT id, skill, 'description' FROM description_skills
    )
    GROUP BY id, skill
)
SELECT skill, count(*) FILTER (len(named_in) = 2) AS n_both,
       count(*) FILTER (named_in = ['tools']) AS n_tools_only,
       count(*) FILTER (named_in = ['description']) AS n_description_only
FROM skill_terms LEFT JOIN places USING (skill) GROUP BY skill
