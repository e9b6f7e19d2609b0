WITH RECURSIVE total AS (
    SELECT count(*) AS n FROM jobs
), members(id, skills) AS (
    SELECT id, [skill] FROM job_skills
    UNION ALL
    SELECT m.id, list_append(skills, skill)
    FROM members m JOIN job_skills s ON m.id IS NOT DISTINCT FROM s.id AND skill > skills[-1]
    QUALIFY count(*) OVER (PARTITION BY skills, skill) * 100 >= greatest((SELECT n FROM total), 500)
)
SELECT array_to_string(members.skills, ',') AS skills, len(members.skills)::INTEGER AS set_size,
       count(*) AS n_jobs, count(*) / (SELECT n FROM total) AS share
FROM members WHERE len(members.skills) >= 2 GROUP BY members.skills
