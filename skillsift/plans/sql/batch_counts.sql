SELECT DISTINCT fetched_at, query, fetched_at || '_' || replace(query, ' ', '_') || '.json' AS label,
       total_results, coalesce(len(jobs), 0) AS n_postings,
       coalesce(len(list_distinct([posting.id FOR posting IN jobs])), 0) AS n_ids,
       n_postings = total_results AS count_matches
FROM raw_batches
