SELECT origin, fetched_at, query, page, pos, total_results, arrived_at::DATE AS arrival_day,
       id, title
FROM postings WHERE origin <> 'raw_files'
