-- The postings on the needed pages of complete fetches.
SELECT DISTINCT ON (fetched_at, query, p.page, pos) p.*
FROM postings p JOIN fetch_stops s USING (fetched_at, query)
WHERE origin = 'result_pages' AND outcome = 'complete' AND p.page <= s.page
