"""Declared schemas of the input tables and their Parquet readers.

Readers never infer: each table is read with its declared schema, so types cannot
change downstream. Added columns are not read, and missing ones read as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

API_PAGES_SCHEMA = (
    "page_id BIGINT, run_id BIGINT, search_term STRING, term_idx INT, page_no INT, "
    "fetched_at TIMESTAMP, http_status INT, body STRING"
)

POSTINGS_SCHEMA = (
    "role STRING, title STRING, city STRING, state STRING, description STRING, "
    "posted_date DATE, close_date DATE, job_grade STRING, salary_min STRING, "
    "salary_max STRING, employment_type STRING, is_remote BOOLEAN"
)

LISTINGS_SCHEMA = (
    "posting_id BIGINT, job_link STRING, job_title STRING, company STRING, job_location STRING, "
    "first_seen STRING, last_processed_time STRING, search_country STRING, job_level STRING, "
    "job_type STRING"
)

SKILLS_SCHEMA = "posting_id BIGINT, job_skills STRING"

SCHEMAS = {
    "api_pages": API_PAGES_SCHEMA,
    "posting_history": POSTINGS_SCHEMA,
    "job_postings": LISTINGS_SCHEMA,
    "job_skills": SKILLS_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """Read one input table stored as ``<base_dir>/<name>.parquet`` with its declared schema.

    ``partitions`` deals the rows out evenly to so many tasks, for tables whose files hold
    few row groups but rows that are costly to parse; by default the scan stays as it is.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    return df.repartition(partitions) if partitions else df


def stored_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table with the columns and types its files hold, for profiles that must show drift."""
    return spark.read.parquet(table_path(base_dir, name))


def api_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_pages")


def posting_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "posting_history")


def job_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "job_postings")


def job_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "job_skills")
