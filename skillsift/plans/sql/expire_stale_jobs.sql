SELECT j.id, if(DATE '2026-03-31' - last_seen > 121, 'archive', 'live') AS kept_in, title, last_seen,
       coalesce(n_skills, 0) AS n_skills
FROM jobs j
JOIN (SELECT id, max(fetch_day) AS last_seen FROM sightings GROUP BY id) s
    ON j.id IS NOT DISTINCT FROM s.id
LEFT JOIN (SELECT id, count(*) AS n_skills FROM job_skills GROUP BY id) k
    ON j.id IS NOT DISTINCT FROM k.id
