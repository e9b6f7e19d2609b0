SELECT date_trunc('week', fetch_day)::DATE - 7 * back::INTEGER AS window_start, skill,
       count(DISTINCT id) AS n_jobs
FROM sightings JOIN sighting_skills USING (fetched_at, query, pos) JOIN range(4) weeks(back) ON true
WHERE id IS NOT NULL GROUP BY ALL
