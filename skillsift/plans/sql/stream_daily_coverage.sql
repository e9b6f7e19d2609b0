SELECT fetch_day, count(*) AS n_postings, count(*) FILTER (has_tools) AS n_with_tools,
       count(*) FILTER (has_salary) AS n_with_salary, count(*) FILTER (in_nl) AS n_in_nl
FROM distinct_sightings GROUP BY fetch_day
