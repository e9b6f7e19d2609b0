SELECT s.search_id, count(c.search_id) AS n_jobs,
       count(*) FILTER (by_keyword) AS n_keyword, count(*) FILTER (by_country) AS n_country,
       count(*) FILTER (by_date) AS n_recent, count(*) FILTER (by_workplace) AS n_workplace,
       count(*) FILTER (by_commitment) AS n_commitment, count(*) FILTER (is_hit) AS n_hits
FROM searches s LEFT JOIN search_checks c ON s.search_id = c.search_id GROUP BY s.search_id
