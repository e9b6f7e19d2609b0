SELECT fetched_at, query, pos, id, estimated_publish_date AS posted_date_raw, posted_date
FROM sightings
