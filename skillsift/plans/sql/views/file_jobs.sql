-- The first posting of every id in the raw files.
SELECT * FROM postings WHERE origin = 'raw_files'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_path, pos) = 1
