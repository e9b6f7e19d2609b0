WITH runs AS (
    SELECT run_stamp, strptime(run_stamp, '%Y%m%d_%H%M%S') AS started,
           unnest(['data analyst', 'business analyst', 'python developer']) AS phrase
    FROM (SELECT unnest(['20260131_080000', '20260228_080000', '20260331_080000']) AS run_stamp)
), known AS (
    SELECT * FROM runs JOIN sightings ON arrived_at < started AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_stamp, phrase, id ORDER BY fetched_at DESC, query DESC, pos DESC
    ) = 1
), hits AS (
    SELECT run_stamp, phrase, id, run_stamp = min(run_stamp) OVER (PARTITION BY id) AS is_new
    FROM known
    WHERE contains(lower(title), phrase) AND in_nl AND started::DATE - posted_date BETWEEN 0 AND 121
      AND workplace_type IN ('Remote', 'Hybrid', 'Onsite')
      AND list_has_any(commitment, ['Full Time', 'Part Time', 'Contract', 'Internship'])
)
SELECT run_stamp, phrase, run_stamp || '_' || replace(phrase, ' ', '_') || '.json' AS file_name,
       count(id) AS total_results, count(*) FILTER (is_new) AS n_new,
       sum(count(id)) OVER (PARTITION BY run_stamp) < 500 AS below_target
FROM runs LEFT JOIN hits USING (run_stamp, phrase)
GROUP BY run_stamp, phrase
