SELECT * EXCLUDE (origin) FROM job_tables WHERE origin = 'raw_files'
