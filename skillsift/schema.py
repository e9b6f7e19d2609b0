"""Schemas of the raw records and the two published tables.

Schemas are declared, never inferred: inference requires an extra pass over the input, and it
changes a column's type whenever a batch contains only nulls or empty arrays in that column.
"""

POSTING_SCHEMA = """
    id STRING,
    requisition_id STRING,
    apply_url STRING,
    source STRING,
    job_information STRUCT<title STRING, job_title_raw STRING, description STRING>,
    v5_processed_job_data STRUCT<
        core_job_title STRING,
        technical_tools ARRAY<STRING>,
        seniority_level STRING,
        role_type STRING,
        job_category STRING,
        commitment ARRAY<STRING>,
        workplace_type STRING,
        workplace_countries ARRAY<STRING>,
        workplace_cities ARRAY<STRING>,
        formatted_workplace_location STRING,
        yearly_min_compensation STRING,
        yearly_max_compensation STRING,
        listed_compensation_currency STRING,
        estimated_publish_date STRING,
        visa_sponsorship BOOLEAN
    >,
    enriched_company_data STRUCT<
        name STRING, hq_country STRING, industries ARRAY<STRING>, nb_employees BIGINT
    >
"""
POSTING_ARRAY_TYPE = f"ARRAY<STRUCT<{POSTING_SCHEMA}>>"
POSTING_COLUMNS = (
    "id",
    "requisition_id",
    "apply_url",
    "source",
    "job_information",
    "v5_processed_job_data",
    "enriched_company_data",
)

# A batch contains all results for one search phrase in one collection run.
BATCH_HEADER_SCHEMA = "query STRING, fetched_at STRING, total_results BIGINT"
BATCH_SCHEMA = f"{BATCH_HEADER_SCHEMA}, jobs {POSTING_ARRAY_TYPE}"

# Maps each flattened posting column to its field path in the nested record.
FIELD_PATHS = {
    "id": "id",
    "title": "job_information.title",
    "title_raw": "job_information.job_title_raw",
    "description_html": "job_information.description",
    "core_job_title": "v5_processed_job_data.core_job_title",
    "technical_tools": "v5_processed_job_data.technical_tools",
    "seniority_level": "v5_processed_job_data.seniority_level",
    "role_type": "v5_processed_job_data.role_type",
    "job_category": "v5_processed_job_data.job_category",
    "commitment": "v5_processed_job_data.commitment",
    "workplace_type": "v5_processed_job_data.workplace_type",
    "workplace_countries": "v5_processed_job_data.workplace_countries",
    "workplace_cities": "v5_processed_job_data.workplace_cities",
    "location": "v5_processed_job_data.formatted_workplace_location",
    "salary_min": "v5_processed_job_data.yearly_min_compensation",
    "salary_max": "v5_processed_job_data.yearly_max_compensation",
    "salary_currency": "v5_processed_job_data.listed_compensation_currency",
    "posted_date_raw": "v5_processed_job_data.estimated_publish_date",
    "visa_sponsorship": "v5_processed_job_data.visa_sponsorship",
    "company_name": "enriched_company_data.name",
    "company_hq_country": "enriched_company_data.hq_country",
    "company_industries": "enriched_company_data.industries",
    "company_size": "enriched_company_data.nb_employees",
    "apply_url": "apply_url",
    "source": "source",
}

# Job columns that are denormalised into the job_skills table and shown in previews.
JOB_SUMMARY_COLUMNS = (
    "id",
    "title",
    "posted_date",
    "workplace_type",
    "salary_min",
    "salary_max",
)

# The same posting is fetched many times. These columns identify and order those records.
FEED_SORT_COLUMNS = ("fetched_at", "query", "pos")
FILE_SORT_COLUMNS = ("file_path", "pos")

# Composite key (run, search phrase) of a fetch and its resulting batch.
BATCH_KEY = ("fetched_at", "query")
