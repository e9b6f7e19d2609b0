SELECT count(*) FILTER (in_nl) AS n_matching, count(*) AS n_total,
       n_matching / nullif(n_total, 0) AS share
FROM sightings
