WITH current_rows AS (
    SELECT id, fetched_at, query, pos, moment
    FROM raw_postings JOIN (VALUES ('before'), ('after')) moments(moment)
      ON moment = 'after' OR arrived_at < DATE '2026-02-01'
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY moment, id ORDER BY fetched_at DESC, query DESC, pos DESC
    ) = 1
)
SELECT id, skill, skill_category,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN max(moment) = 'after' THEN 'inserted'
            ELSE 'deleted' END AS merge_action
FROM current_rows JOIN sighting_skills USING (fetched_at, query, pos)
GROUP BY id, skill, skill_category
