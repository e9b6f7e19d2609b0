"""Default settings for the target market: data jobs in the Netherlands."""

# The default taxonomy: skill terms by category. Matches are reported in this order.
SKILLS_BY_CATEGORY = {
    "languages": ["python", "sql", "r", "scala", "java", "julia", "go", "bash"],
    "bi_tools": ["power bi", "tableau", "looker", "qlik", "metabase", "superset"],
    "cloud": ["aws", "azure", "gcp", "google cloud", "databricks", "snowflake"],
    "processing": ["spark", "pyspark", "kafka", "airflow", "dbt", "luigi", "flink"],
    "databases": [
        "postgres",
        "postgresql",
        "mysql",
        "mongodb",
        "redis",
        "elasticsearch",
        "bigquery",
        "redshift",
    ],
    "ml": [
        "machine learning",
        "deep learning",
        "scikit-learn",
        "tensorflow",
        "pytorch",
        "keras",
        "xgboost",
    ],
    "practices": [
        "etl",
        "elt",
        "a/b testing",
        "statistics",
        "data modeling",
        "data warehousing",
        "ci/cd",
        "docker",
        "kubernetes",
        "git",
    ],
    "excel": ["excel", "vba"],
}

# The default search phrases and their shared filters.
PHRASES = ("data analyst", "business analyst", "python developer")
COUNTRY = "NL"
LOOK_BACK_DAYS = 121
WORKPLACE_TYPES = ("Remote", "Hybrid", "Onsite")
COMMITMENT_TYPES = ("Full Time", "Part Time", "Contract", "Internship")

# Postings per full result page, and the target number of postings per collection run.
PAGE_SIZE = 40
RUN_TARGET = 500

# A posting that has not been seen for longer than this counts as taken down.
MAX_GAP_DAYS = 14

# The currency in which salaries are modelled.
SALARY_CURRENCY = "EUR"
