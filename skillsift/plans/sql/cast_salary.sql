SELECT fetched_at, query, pos, id, salary_min, salary_max FROM sightings
