SELECT (arrived_at::DATE - fetch_day)::INTEGER AS days_late, count(*) AS n_rows,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS share_arrived
FROM sightings GROUP BY days_late
