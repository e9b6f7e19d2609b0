WITH passing AS (
    SELECT id, title, posted_date FROM jobs
    WHERE in_nl AND DATE '2026-03-31' - posted_date BETWEEN 0 AND 121
      AND workplace_type IN ('Remote', 'Hybrid', 'Onsite')
      AND list_has_any(commitment, ['Full Time', 'Part Time', 'Contract', 'Internship'])
)
SELECT phrase AS query, '20260331_080000_' || replace(phrase, ' ', '_') || '.json' AS label,
       count(title) OVER (PARTITION BY phrase) AS total_results,
       CASE WHEN title IS NOT NULL THEN row_number() OVER newest_first - 1 END::INTEGER AS pos, id
FROM (SELECT DISTINCT phrase FROM searches)
LEFT JOIN passing ON contains(lower(title), lower(phrase))
WINDOW newest_first AS (PARTITION BY phrase ORDER BY posted_date DESC, id NULLS LAST)
