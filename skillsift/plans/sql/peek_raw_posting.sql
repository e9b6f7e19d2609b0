SELECT fetched_at, query, pos, to_json(struct_pack(
    id, requisition_id, apply_url, source,
    job_information, v5_processed_job_data, enriched_company_data
))::VARCHAR AS posting
FROM raw_postings ORDER BY fetched_at, query, pos LIMIT 1
