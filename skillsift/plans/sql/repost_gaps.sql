SELECT id, posted_date, lag(id) OVER vacancy AS previous_id,
       (posted_date - lag(posted_date) OVER vacancy)::INTEGER AS gap_days,
       (row_number() OVER vacancy - 1)::INTEGER AS repost_no
FROM (
    SELECT id, posted_date, trim(lower(company_name), ' ') AS company,
           trim(lower(title), ' ') AS role, trim(lower(formatted_workplace_location), ' ') AS place
    FROM jobs
)
WHERE id IS NOT NULL AND posted_date IS NOT NULL AND company <> '' AND role <> '' AND place <> ''
WINDOW vacancy AS (PARTITION BY company, role, place ORDER BY posted_date, id)
QUALIFY repost_no > 0
