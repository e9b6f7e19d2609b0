"""Job-posting analytics on Apache Spark: from raw search results to skill demand reports."""

__version__ = "0.1.0"
