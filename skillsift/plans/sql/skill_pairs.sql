WITH counted AS (SELECT id, skill, count(*) OVER (PARTITION BY skill) AS n FROM job_skills)
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(*) FROM jobs) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.id IS NOT DISTINCT FROM b.id AND a.skill < b.skill
GROUP BY a.skill, b.skill, a.n, b.n
