SELECT fetched_at, query, pos, problem, id, bad_value
FROM distinct_sightings, LATERAL (VALUES
    ('missing_id', NULL, id IS NULL),
    ('bad_date', estimated_publish_date, posted_date IS NULL),
    ('bad_salary_min', yearly_min_compensation, salary_min IS NULL),
    ('bad_salary_max', yearly_max_compensation, salary_max IS NULL)
) checks(problem, bad_value, is_missing)
WHERE is_missing AND (problem = 'missing_id' OR bad_value IS NOT NULL)
