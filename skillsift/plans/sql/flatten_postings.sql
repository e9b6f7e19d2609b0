SELECT * EXCLUDE (origin, file_path, cleaned) FROM flat_postings WHERE origin = 'raw_postings'
