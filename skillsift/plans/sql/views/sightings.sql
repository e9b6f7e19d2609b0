-- The rows of the posting feed.
SELECT * FROM postings WHERE origin = 'raw_postings'
