SELECT DISTINCT fetched_at, query, pos, id, title FROM postings WHERE origin = 'raw_batches'
