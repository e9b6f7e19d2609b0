-- The rows of the posting feed, without those delivered twice.
SELECT DISTINCT ON (fetched_at, query, pos) * FROM sightings
