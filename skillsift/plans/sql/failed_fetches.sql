SELECT fetched_at, query, outcome AS reason, page::INTEGER AS resume_page, error_text,
       n_before AS n_discarded
FROM fetch_stops WHERE outcome <> 'complete'
