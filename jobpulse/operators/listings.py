"""Operators over scraped job listings: title groups, dates, numbering, per-link dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.functions.dates import instant, leading_date_strict, month_start
from jobpulse.functions.text import classify_title, rule_number
from jobpulse.operators.common import top_k, value_counts, with_share
from jobpulse.session import checkpoint_root


def group_titles(listings: DataFrame, title: str = "job_title", rules=None, out: str = "job_group") -> DataFrame:
    """Add the role group of each title (first matching substring rule, else Other)."""
    rules = rules or defaults.TITLE_RULES
    return listings.withColumn(out, classify_title(F.col(title), rules, defaults.OTHER_GROUP))


def processing_date(listings: DataFrame, col: str = "last_processed_time") -> DataFrame:
    """Replace the processing timestamp text by its DATE, moved to the last column.

    'NA', '' and null give null; any other text that holds no date stops the job.
    """
    date = leading_date_strict(F.col(col))
    return listings.withColumn("_date", date).drop(col).withColumnRenamed("_date", col)


def title_grouping(listings: DataFrame, rules=None) -> DataFrame:
    """The listing job: role group per title, processing time as a date at the end."""
    return processing_date(group_titles(listings, rules=rules))


def role_share(grouped: DataFrame, group: str = "job_group") -> DataFrame:
    """Rows and share of rows per group; every row counts, so shares sum to 1."""
    counts = grouped.groupBy(group).agg(F.count(F.lit(1)).alias("postings"))
    return with_share(counts, "postings").select(group, "postings", "share")


def title_counts(listings: DataFrame, title: str = "job_title") -> DataFrame:
    return value_counts(listings, title, "n")


def top_titles(listings: DataFrame, k: int = 20, title: str = "job_title") -> DataFrame:
    return top_k(title_counts(listings, title), title, "n", k).select("rank", title, "n")


def title_rule_hits(listings: DataFrame, title: str = "job_title", rules=None) -> DataFrame:
    """Rows decided by each title rule (0 = none matched), every rule listed even at zero."""
    rules = rules or defaults.TITLE_RULES
    spark = listings.sparkSession
    hits = (listings.select(rule_number(F.col(title), rules).alias("rule_no"))
            .groupBy("rule_no").agg(F.count(F.lit(1)).alias("rows")))
    catalog = spark.createDataFrame(
        [(0, None, defaults.OTHER_GROUP)] + [(i, s, g) for i, (s, g) in enumerate(rules, start=1)],
        "rule_no INT, substring STRING, job_group STRING")
    return (catalog.join(F.broadcast(hits), "rule_no", "left")
            .select(F.col("rule_no").cast("int"), "substring", "job_group",
                    F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")))


def trend_by_group(grouped_dated: DataFrame, date: str = "last_processed_time", group: str = "job_group") -> DataFrame:
    """Rows per month of ``date`` and group; rows without a date are left out."""
    return (grouped_dated.where(F.col(date).isNotNull())
            .groupBy(month_start(F.col(date)).alias("month"), F.col(group))
            .agg(F.count(F.lit(1)).alias("postings")))


def latest_per_link(listings: DataFrame, link: str = "job_link", ts: str = "last_processed_time",
                    tie: str = "posting_id") -> DataFrame:
    """One row per link: the latest processing instant wins, missing instants rank lowest,
    ties to the larger id. An aggregate, so a heavily re-scraped link stays cheap."""
    cols = [link] + [c for c in listings.columns if c != link]
    order = F.struct(instant(F.col(ts)), F.col(tie))
    best = F.max_by(F.struct(*[F.col(c) for c in cols if c != link]), order).alias("_best")
    return (listings.groupBy(link).agg(best)
            .select(link, *[F.col(f"_best.{c}").alias(c) for c in cols if c != link]))


def row_sequence(df: DataFrame, order: Sequence[str], name: str = "row_id", start: int = 1,
                 partitions: int | None = None) -> DataFrame:
    """Gap-free row numbers in ``order`` without moving all rows into one partition.

    The frame is range-partitioned on the order and checkpointed, so the counting
    pass and the numbering pass see identical partitions. Each row's number is its
    partition's offset (a running sum over one small row per partition) plus its
    position inside the partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright(F.col("_mid"), 33))
              .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the frame: bounded by the partition count.
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return (numbered.withColumn(name, (F.col("_offset") + F.col("_idx") + F.lit(start)).cast("bigint"))
            .drop("_mid", "_part", "_idx", "_offset"))


def company_top_hiring(grouped: DataFrame, k: int = 20, company: str = "company", link: str = "job_link",
                       title: str = "job_title", group: str = "job_group") -> DataFrame:
    """Employers with most distinct links, ties to the smaller name, and the group most of
    their distinct (link, title) pairs fall in (ties to the smaller group)."""
    named = grouped.where(F.col(company).isNotNull())
    per_company = named.groupBy(company).agg(F.count_distinct(link).alias("listings"))
    leaders = top_k(per_company, company, "listings", k)
    pairs = (named.select(company, link, title, group).distinct()
             # the leader table holds at most k rows
             .join(F.broadcast(leaders.select(company)), company, "left_semi"))
    mix = pairs.groupBy(company, group).agg(F.count(F.lit(1)).alias("_n"))
    top_group = mix.groupBy(company).agg(
        F.min_by(F.col(group), F.struct((-F.col("_n")).alias("neg"), F.col(group))).alias("top_group"))
    return (leaders.join(top_group, company, "left")
            .select("rank", company, F.col("listings").cast("bigint"), "top_group"))


def approx_distinct_links(grouped: DataFrame, group: str = "job_group", link: str = "job_link",
                          rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct links per group."""
    return grouped.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(link, rsd).cast("bigint").alias("approx_links"))
