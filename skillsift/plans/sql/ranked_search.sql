WITH texts AS (
    SELECT id, regexp_extract_all(lower(concat(title, ' ', without_tags)), '[a-z0-9]+') AS words
    FROM jobs
), frequencies AS (
    SELECT id, size, word, count(*) AS tf, count(*) OVER (PARTITION BY word) AS df
    FROM (SELECT id, len(words) AS size, unnest(words) AS word FROM texts) GROUP BY id, size, word
), scores AS (
    SELECT search_id, id, sum(
        ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean))
    ) AS score
    FROM (
        SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(phrase), '[a-z0-9]+')) AS word
        FROM searches
    )
    JOIN frequencies USING (word)
    JOIN (SELECT count(*) AS n, avg(len(words)) AS mean FROM texts) ON true
    GROUP BY search_id, id
)
SELECT search_id, row_number() OVER (
    PARTITION BY search_id ORDER BY round(score, 6) DESC, id NULLS LAST
)::INTEGER AS hit_rank, id, score
FROM scores QUALIFY hit_rank <= 40
