-- The postings under the column names of the flat form, with lists as text.
SELECT origin, file_path, fetched_at, query, pos, id, title,
       job_title_raw AS title_raw,
       description AS description_html,
       core_job_title,
       tools_text AS technical_tools,
       seniority_level, role_type, job_category,
       coalesce(array_to_string(commitment, ' | '), '') AS commitment,
       workplace_type,
       coalesce(array_to_string(workplace_countries, ' | '), '') AS workplace_countries,
       coalesce(array_to_string(workplace_cities, ' | '), '') AS workplace_cities,
       formatted_workplace_location AS location,
       yearly_min_compensation AS salary_min,
       yearly_max_compensation AS salary_max,
       currency AS salary_currency,
       estimated_publish_date AS posted_date_raw,
       visa_sponsorship, company_name,
       hq_country AS company_hq_country,
       coalesce(array_to_string(industries, ' | '), '') AS company_industries,
       nb_employees AS company_size,
       apply_url, source,
       {low: p.salary_min, high: p.salary_max, day: posted_date, text: plain_description} AS cleaned
FROM postings p
