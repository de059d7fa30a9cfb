"""Streaming jobs run over the input tables as file streams until all present input is processed.

Each returns the table the stream keeps current, as it stands after the last
micro-batch. Checkpoints and sinks go to a new folder under the session's
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.session import work_dir
from jobpulse.sources import tables
from jobpulse.streaming import jobs as streams


def stream_skill_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running skill mention counts over skills rows arriving as a stream."""
    return streams.run_skill_counts(spark, base_dir, work_dir(spark, "stream-skill-counts"))


def stream_role_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role-group shares kept current while listings stream in."""
    return streams.run_role_share(spark, base_dir, work_dir(spark, "stream-role-share"))


def stream_listing_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streamed listings with exact repeats dropped, written once each to a clean table."""
    return streams.run_listing_dedup(spark, base_dir, work_dir(spark, "stream-listing-dedup"))


def stream_term_item_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Items and distinct postings per search term, kept current as landed responses stream in."""
    return streams.run_term_item_counts(spark, base_dir, work_dir(spark, "stream-term-items"))


def api_postings_stream_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The search-extract job as a stream: landed responses kept merged into the stored postings table."""
    return streams.run_postings_merge(spark, base_dir, tables.posting_history(spark, base_dir),
                                      work_dir(spark, "stream-postings"))


def stream_keyword_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyword weights of the stored postings, kept current while search responses stream in."""
    return streams.run_keyword_weights(spark, base_dir, tables.posting_history(spark, base_dir),
                                       work_dir(spark, "stream-keywords"))
