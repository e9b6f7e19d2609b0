SELECT id, fetched_at, query, p.page, title, company_name,
       coalesce(s.error_text, 'missing_page') AS failure
FROM postings p
SEMI JOIN (FROM result_pages WHERE error_text IS NULL) USING (fetched_at, query, page)
JOIN fetch_stops s USING (fetched_at, query)
WHERE origin = 'result_pages' AND outcome <> 'complete' AND id IS NOT NULL
  AND id NOT IN (SELECT id FROM collected_postings WHERE id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, query, p.page, pos) = 1
