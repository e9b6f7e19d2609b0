SELECT file_path, readable, f.query, f.fetched_at, f.total_results,
       CASE WHEN readable THEN count(pos) END AS n_postings,
       CASE WHEN readable THEN count(yearly_max_compensation) END AS n_salary_values
FROM raw_file_batches f LEFT JOIN postings USING (file_path)
GROUP BY file_path, readable, f.query, f.fetched_at, f.total_results
