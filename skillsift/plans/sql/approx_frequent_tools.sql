SELECT tool, count(*) AS approx_rows, (SELECT count(*) FROM raw_postings) AS n_total
FROM (
    SELECT unnest(list_distinct([trim(lower(t), ' ') FOR t IN technical_tools])) AS tool
    FROM sightings
)
WHERE tool <> '' GROUP BY tool HAVING count(*) * 200 >= (SELECT count(*) FROM raw_postings)
