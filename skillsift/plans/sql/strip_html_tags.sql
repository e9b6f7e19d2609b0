SELECT id, without_tags AS description FROM jobs
