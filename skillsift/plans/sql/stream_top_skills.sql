SELECT row_number() OVER (ORDER BY count(DISTINCT [id]) DESC, skill)::INTEGER AS skill_rank,
       skill, count(DISTINCT [id]) AS n_jobs
FROM sightings JOIN sighting_skills USING (fetched_at, query, pos) GROUP BY skill
QUALIFY skill_rank <= 20
