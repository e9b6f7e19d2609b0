SELECT skill, count(*) AS n_jobs, avg(days) AS mean_days, median(days) AS median_days,
       max(days)::INTEGER AS max_days
FROM job_skills
JOIN (SELECT id, max(fetch_day) - min(fetch_day) AS days FROM sightings GROUP BY id) USING (id)
GROUP BY skill
