-- An alert may name any run that matched; over a single micro-batch that is the earliest.
SELECT search_id, id, phrase, min(fetched_at) AS fetched_at
FROM searches JOIN sightings ON contains(lower(title), lower(phrase))
WHERE id IS NOT NULL
  AND (country IS NULL OR list_contains(workplace_countries, country))
  AND (past_days IS NULL OR fetch_day - posted_date BETWEEN 0 AND past_days)
  AND (workplace_types IS NULL OR list_contains(workplace_types, workplace_type))
  AND (commitment_types IS NULL OR list_has_any(commitment, commitment_types))
GROUP BY ALL
