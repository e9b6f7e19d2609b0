-- The records with their fields flat, and the values that cleaning derives from them.
SELECT * REPLACE (pos::INTEGER AS pos),
       name AS company_name,
       listed_compensation_currency AS currency,
       try_strptime(fetched_at, '%Y%m%d_%H%M%S')::DATE AS fetch_day,
       CASE WHEN regexp_full_match(yearly_min_compensation, decimal_number)
            THEN TRY_CAST(yearly_min_compensation AS DOUBLE) END AS salary_min,
       CASE WHEN regexp_full_match(yearly_max_compensation, decimal_number)
            THEN TRY_CAST(yearly_max_compensation AS DOUBLE) END AS salary_max,
       CASE WHEN regexp_matches(estimated_publish_date, '^\d{4}-\d\d-\d\d')
             AND NOT starts_with(estimated_publish_date, '0000')
            THEN TRY_CAST(left(estimated_publish_date, 10) AS DATE) END AS posted_date,
       regexp_replace(description, '<[^>]+>', ' ', 'g') AS without_tags,
       trim(regexp_replace(without_tags, '[\t-\r ]{2,}', ' ', 'g'), ' ') AS plain_description,
       coalesce(array_to_string(technical_tools, ' | '), '') AS tools_text,
       coalesce(len(technical_tools) > 0, false) AS has_tools,
       coalesce(salary_max <> 0, false) AS has_salary,
       coalesce(list_contains(workplace_countries, 'NL'), false) AS in_nl
FROM (
    SELECT *, unnest(job_information), unnest(v5_processed_job_data), unnest(enriched_company_data),
           ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *' AS decimal_number
    FROM records
)
