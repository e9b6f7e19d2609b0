SELECT CASE grouping(skill_category, skill) WHEN 0 THEN 'skill' WHEN 1 THEN 'category'
            ELSE 'all' END AS grain,
       skill_category, skill, count(DISTINCT [id]) AS n_jobs,
       count(DISTINCT [id]) FILTER (workplace_type = 'Remote') AS n_remote,
       count(DISTINCT [id]) FILTER (workplace_type = 'Hybrid') AS n_hybrid,
       count(DISTINCT [id]) FILTER (workplace_type = 'Onsite') AS n_onsite,
       n_jobs - n_remote - n_hybrid - n_onsite AS n_other
FROM job_skills GROUP BY ROLLUP (skill_category, skill)
