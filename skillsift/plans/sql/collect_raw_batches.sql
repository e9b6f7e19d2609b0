SELECT *, sum(total_results) OVER (PARTITION BY fetched_at)::BIGINT AS run_total,
       run_total < 500 AS below_target
FROM (
    SELECT fetched_at, query, fetched_at || '_' || replace(query, ' ', '_') || '.json' AS label,
           count(pos) AS total_results,
           first(id ORDER BY p.page, pos) AS first_id, last(id ORDER BY p.page, pos) AS last_id
    FROM fetch_stops LEFT JOIN collected_postings p USING (fetched_at, query)
    WHERE outcome = 'complete'
    GROUP BY fetched_at, query
)
