"""Jobs over the scraped listings export (``job_postings``) and its skills (``job_skills``).

Each job takes a session and the folder holding the input tables and returns a
DataFrame; jobs with deliverables also write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.functions.dates import leading_date, month_start
from jobpulse.operators import listings as L
from jobpulse.operators import skills as S
from jobpulse.operators.common import top_k, top_k_per_group
from jobpulse.session import work_dir
from jobpulse.sources import csv_io, tables


def _grouped(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.group_titles(tables.job_postings(spark, base_dir))


def _grouped_dated(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.title_grouping(tables.job_postings(spark, base_dir))


def job_title_grouping(spark: SparkSession, base_dir: str) -> DataFrame:
    """The listing job: role group per listing row and the processing date.

    Writes the jobs extract as flat CSV files without an index column (dates as
    yyyy-mm-dd); a processing timestamp that holds no date stops the job here.
    Returns the grouped rows with the date as DATE.
    """
    grouped = _grouped_dated(spark, base_dir)
    csv_io.write_csv(grouped, work_dir(spark, "jobs-extract"))
    return grouped


def role_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of listing rows per role group, Other included in the denominator."""
    return L.role_share(_grouped(spark, base_dir))


def title_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per exact job title."""
    return L.title_counts(tables.job_postings(spark, base_dir))


def top_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty most frequent exact titles."""
    return L.top_titles(tables.job_postings(spark, base_dir), 20)


def title_rule_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows decided by each title rule, to spot rules that never fire or are shadowed."""
    return L.title_rule_hits(tables.job_postings(spark, base_dir))


def listing_trend_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows per processing month and role group."""
    return L.trend_by_group(_grouped_dated(spark, base_dir))


def listing_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """First five listing rows by posting_id."""
    return tables.job_postings(spark, base_dir).orderBy("posting_id").limit(5)


def row_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gap-free row numbers in posting_id order."""
    numbered = L.row_sequence(tables.job_postings(spark, base_dir).select("posting_id", "job_link"),
                              ["posting_id"])
    return numbered.select("row_id", "posting_id", "job_link")


def listing_rescrape_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per listing link, the last processed one."""
    return L.latest_per_link(tables.job_postings(spark, base_dir))


def company_top_hiring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty employers with most distinct listing links, with their leading role group."""
    return L.company_top_hiring(_grouped(spark, base_dir), 20)


def approx_distinct_listings_by_group(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and estimated distinct listing links per role group."""
    return L.approx_distinct_links(_grouped(spark, base_dir))


def company_skill_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """For the twenty employers with most distinct listing links, their ten most-named skills.

    Employers rank as in company_top_hiring. A company's listings are the distinct
    posting_ids of its rows; a listing names the set of skills of its skills rows.
    share = listings naming the skill / the company's listings. The leader table
    holds at most twenty rows, so it is broadcast to cut the listings first.
    """
    listings = tables.job_postings(spark, base_dir)
    named = listings.where(F.col("company").isNotNull())
    leaders = top_k(named.groupBy("company").agg(F.count_distinct("job_link").alias("links")), "company", "links", 20)
    ids = (named.select("company", "posting_id").distinct()
           .join(F.broadcast(leaders.select("company", F.col("rank").alias("company_rank"))), "company"))
    sizes = ids.groupBy("company").agg(F.count(F.lit(1)).alias("company_postings"))
    counts = (S.listing_skill_sets(tables.job_skills(spark, base_dir)).join(ids, "posting_id")
              .groupBy("company_rank", "company", "skill").agg(F.count(F.lit(1)).alias("postings")))
    ranked = top_k_per_group(counts, ["company"], "skill", "postings", 10)
    return (ranked.join(sizes, "company")
            .select(F.col("company_rank").cast("int"), "company", "rank", "skill", "postings", "company_postings",
                    (F.col("postings") / F.col("company_postings")).alias("share")))


# ---- skills --------------------------------------------------------------------------

def skill_mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions per cleaned skill name over all skills rows."""
    return S.mention_counts(S.clean_lists(tables.job_skills(spark, base_dir)))


def top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most-mentioned skills."""
    return S.top_skills(S.clean_lists(tables.job_skills(spark, base_dir)), 10)


def job_skills_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """The skills job: cleaned skill list per row and 0/1 flags for the ten most-mentioned skills.

    Writes the skills extract with one INT column per top skill, named after it,
    in rank order (lists as JSON text); a skill named like an existing column is
    refused. Returns the rows with the flags as one array.
    """
    skills = tables.job_skills(spark, base_dir)
    names = S.collect_top_names(S.top_skills(S.clean_lists(skills), 10))
    encoded = S.encode(skills, 10, names=names)
    wide = S.one_hot_wide(encoded, names).withColumn("job_skills_list", F.to_json("job_skills_list"))
    csv_io.write_csv(wide, work_dir(spark, "skills-extract"))
    return encoded


def skill_one_hot_wide(spark: SparkSession, base_dir: str) -> DataFrame:
    """The skills table with one 0/1 column per top-ten skill, named after the skill."""
    skills = tables.job_skills(spark, base_dir)
    names = S.collect_top_names(S.top_skills(S.clean_lists(skills), 10))
    return S.one_hot_wide(S.encode(skills, 10, names=names), names)


def skill_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw spellings merged into each cleaned skill name."""
    return S.name_variants(tables.job_skills(spark, base_dir))


def skill_prevalence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of distinct skills rows naming sql, python, either, and both."""
    return S.prevalence(tables.job_skills(spark, base_dir))


def skill_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten skills per role group with the share of the group's listings naming each."""
    return S.skill_by_group(_grouped(spark, base_dir), tables.job_skills(spark, base_dir), 10)


def skills_listing_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """How listings and skills rows match on posting_id."""
    return S.coverage(tables.job_postings(spark, base_dir), tables.job_skills(spark, base_dir))


def approx_top_skills(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated ten most-mentioned skills from mergeable frequency summaries."""
    return S.heavy_hitters(S.clean_lists(tables.job_skills(spark, base_dir)), 10)


def frequent_skill_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs and triples of skills that at least 2% of listings ask for together."""
    return S.frequent_sets(tables.job_skills(spark, base_dir))


def skill_trend_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly share of newly seen listings naming each of the ten top skills."""
    listings = tables.job_postings(spark, base_dir)
    skills = tables.job_skills(spark, base_dir)
    months = (listings.groupBy("posting_id").agg(F.min(leading_date(F.col("first_seen"))).alias("d"))
              .where(F.col("d").isNotNull())
              .select("posting_id", month_start(F.col("d")).alias("month")))
    top = S.top_skills(S.clean_lists(skills), 10)
    named = (S.with_top_names(S.listing_skill_sets(skills), top)
             .where(F.array_contains(F.col("_top"), F.col("skill")))
             .join(months, "posting_id"))
    hits = named.groupBy("month", "skill").agg(F.count(F.lit(1)).alias("listings"))
    month_sizes = months.groupBy("month").agg(F.count(F.lit(1)).alias("month_listings"))
    grid = S.with_top_names(month_sizes, top).select("month", "month_listings", F.explode("_top").alias("skill"))
    return (grid.join(hits, ["month", "skill"], "left")
            .select("month", "skill", F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
                    "month_listings", (F.coalesce(F.col("listings"), F.lit(0)) / F.col("month_listings"))
                    .alias("share")))


def postings_skills_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listing rows with role group, processing date, cleaned skills and top-skill flags."""
    listings = _grouped_dated(spark, base_dir)
    skills = tables.job_skills(spark, base_dir)
    top = S.top_skills(S.clean_lists(skills), 10)
    # Rows equal in posting_id are copies, so one skills row per id carries the list.
    per_id = S.clean_lists(skills.dropDuplicates(["posting_id"])).select("posting_id", "job_skills_list")
    joined = S.with_top_names(listings.join(per_id, "posting_id", "left"), top)
    lst = F.coalesce(F.col("job_skills_list"), F.array().cast("array<string>"))
    return joined.select("posting_id", "job_title", "job_group", "last_processed_time",
                         lst.alias("job_skills_list"), S.flags_for(lst, F.col("_top")).alias("skill_flags"))
