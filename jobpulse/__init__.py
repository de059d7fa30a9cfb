"""jobpulse: job-market analytics on Spark.

Ingests paged job-search responses and scraped listing exports, cleans and
deduplicates them, merges new batches into a stored postings table, groups job
titles into role families, extracts skills and TF-IDF keywords, and produces the
reporting tables a dashboard reads (role share, skill demand, geography,
salaries and trends).

Every operator is a plain function over Spark DataFrames or Columns, so jobs are
declared once and Catalyst plans them for any cluster size.
"""

__all__ = ["defaults", "session"]
