SELECT id, title, count(*) FILTER (is_known)::INTEGER AS n_matched,
       max(skill) FILTER (NOT is_known) AS missing_skill
FROM (SELECT *, skill IN ('python', 'sql', 'excel', 'power bi') AS is_known FROM job_skills)
GROUP BY id, title HAVING n_matched >= 1 AND count(*) - n_matched <= 1
