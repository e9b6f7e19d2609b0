-- Every posting in any of the four sources as a nested record, with where it was found.
SELECT 'raw_postings' AS origin, * FROM raw_postings
UNION ALL BY NAME
SELECT 'raw_batches' AS origin, fetched_at, query, total_results,
       generate_subscripts(jobs, 1) - 1 AS pos, unnest(jobs, max_depth := 2)
FROM raw_batches
UNION ALL BY NAME
SELECT 'result_pages' AS origin, fetched_at, query, page,
       generate_subscripts(results, 1) - 1 AS pos, unnest(results, max_depth := 2)
FROM result_pages
UNION ALL BY NAME
SELECT 'raw_files' AS origin, * EXCLUDE (element), unnest(json_transform(element, '{
    "id": "VARCHAR", "requisition_id": "VARCHAR", "apply_url": "VARCHAR", "source": "VARCHAR",
    "job_information": {"title": "VARCHAR", "job_title_raw": "VARCHAR", "description": "VARCHAR"},
    "v5_processed_job_data": {
        "core_job_title": "VARCHAR", "technical_tools": ["VARCHAR"], "seniority_level": "VARCHAR",
        "role_type": "VARCHAR", "job_category": "VARCHAR", "commitment": ["VARCHAR"],
        "workplace_type": "VARCHAR", "workplace_countries": ["VARCHAR"],
        "workplace_cities": ["VARCHAR"], "formatted_workplace_location": "VARCHAR",
        "yearly_min_compensation": "VARCHAR", "yearly_max_compensation": "VARCHAR",
        "listed_compensation_currency": "VARCHAR", "estimated_publish_date": "VARCHAR",
        "visa_sponsorship": "BOOLEAN"},
    "enriched_company_data": {
        "name": "VARCHAR", "hq_country": "VARCHAR", "industries": ["VARCHAR"],
        "nb_employees": "BIGINT"}}'))
FROM (
    SELECT file_path, modified_at, fetched_at, query,
           generate_subscripts(elements, 1) - 1 AS pos, unnest(elements) AS element
    FROM raw_file_batches
)
