SELECT search_id, (pos // 40)::INTEGER AS page, pos, id, posted_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY search_id ORDER BY posted_date DESC NULLS LAST, id NULLS LAST
    ) - 1 AS pos
    FROM search_checks WHERE is_hit
)
WHERE max_pages IS NULL OR pos // 40 < max_pages
