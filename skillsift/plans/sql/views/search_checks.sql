-- Every saved search against every job, with the outcome of each of its conditions.
SELECT search_id, phrase, max_pages, id, title, posted_date,
       contains(lower(title), lower(phrase)) AS by_keyword,
       country IS NULL OR list_contains(workplace_countries, country) AS by_country,
       past_days IS NULL OR DATE '2026-03-31' - posted_date BETWEEN 0 AND past_days AS by_date,
       workplace_types IS NULL OR list_contains(workplace_types, workplace_type) AS by_workplace,
       commitment_types IS NULL OR list_has_any(commitment, commitment_types) AS by_commitment,
       by_keyword AND by_country AND by_date AND by_workplace AND by_commitment AS is_hit
FROM searches JOIN jobs ON true
