SELECT grouping(source) = 1 AS is_total, source, count(*) AS n_postings,
       count(*) FILTER (has_tools) AS n_with_tools,
       count(*) FILTER (has_salary) AS n_with_salary,
       count(*) FILTER (in_nl) AS n_in_nl,
       n_with_tools / nullif(n_postings, 0) AS tools_share,
       n_with_salary / nullif(n_postings, 0) AS salary_share,
       n_in_nl / nullif(n_postings, 0) AS nl_share
FROM sightings GROUP BY ROLLUP (source)
