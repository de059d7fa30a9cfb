"""Reporting operators over the stored clean postings table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.functions.dates import month_start
from jobpulse.functions.text import match_dictionary, names_phrase, plain_decimal, seniority
from jobpulse.operators.common import with_share


def salary_midpoint() -> Column:
    """Midpoint of the salary bounds; null unless both are plain decimal numbers."""
    return (plain_decimal(F.col("salary_min")) + plain_decimal(F.col("salary_max"))) / F.lit(2.0)


def salary_midpoints(postings: DataFrame) -> DataFrame:
    """Rows whose salary bounds are both plain decimal numbers, with their midpoint.

    Pay periods are not read, so hourly and yearly figures mix.
    """
    return postings.withColumn("mid", salary_midpoint()).where(F.col("mid").isNotNull())


def salary_summary(postings: DataFrame, by: str) -> DataFrame:
    """Count, extremes and exact interpolated quartiles of the salary midpoint per ``by``.

    The exact percentile keeps one counter per distinct midpoint per group and
    merges them map-side, so its memory follows distinct salaries, not rows.
    """
    q = F.percentile(F.col("mid"), [0.25, 0.5, 0.75])
    out = salary_midpoints(postings).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.min("mid").alias("min_mid"), q.alias("_q"), F.max("mid").alias("max_mid"))
    return out.select(by, "n", "min_mid", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"), "max_mid")


def salary_summary_approx(postings: DataFrame, by: str, accuracy: int = 10000) -> DataFrame:
    """As :func:`salary_summary` with quartiles from a bounded-size quantile sketch.

    Each quartile is an actual midpoint whose rank is within n / accuracy of the exact one.
    """
    q = F.percentile_approx(F.col("mid"), [0.25, 0.5, 0.75], accuracy)
    out = salary_midpoints(postings).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), F.min("mid").alias("min_mid"), q.alias("_q"), F.max("mid").alias("max_mid"))
    return out.select(by, "n", "min_mid", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                      F.col("_q")[2].alias("p75"), "max_mid")


def geo_counts(postings: DataFrame) -> DataFrame:
    """Postings per (state, city), per state, and in total, as one rollup."""
    rolled = postings.rollup("state", "city").agg(F.count(F.lit(1)).alias("postings"),
                                                  F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "state", "city", "postings")


def mix(postings: DataFrame, by: Sequence[str], value: str, within: Sequence[str] = ()) -> DataFrame:
    """Rows per ``by`` + ``value`` (null its own group) with the share within ``within``."""
    counts = postings.groupBy(*by, value).agg(F.count(F.lit(1)).alias("postings"))
    return with_share(counts, "postings", within)


def remote_share(postings: DataFrame, by: str = "role") -> DataFrame:
    out = postings.groupBy(by).agg(F.count(F.lit(1)).alias("postings"),
                                   F.count_if(F.col("is_remote")).cast("bigint").alias("remote"))
    return out.withColumn("share", F.col("remote") / F.col("postings"))


def monthly(postings: DataFrame, date: str = "posted_date", by: str = "role") -> DataFrame:
    return (postings.where(F.col(date).isNotNull())
            .groupBy(month_start(F.col(date)).alias("month"), F.col(by))
            .agg(F.count(F.lit(1)).alias("postings")))


def with_lowered(postings: DataFrame, text: str = "description") -> DataFrame:
    """Add the lower-cased text (null as '') once, so the matchers below share it."""
    return postings.withColumn("_lowered", F.lower(F.coalesce(F.col(text), F.lit(""))))


def with_skills_found(postings: DataFrame, skills=None, text: str = "description") -> DataFrame:
    """Add the dictionary skills the description names as whole words, in dictionary order."""
    lowered = with_lowered(postings, text)
    return lowered.withColumn("skills_found", match_dictionary(F.col("_lowered"), skills or defaults.SKILL_DICTIONARY)
                              ).drop("_lowered")


def keyword_flags(postings: DataFrame, keywords=None, text: str = "description") -> DataFrame:
    keywords = keywords or defaults.HEADLINE_SKILLS
    return with_lowered(postings, text).select(*defaults.POSTING_KEY, *[
        names_phrase(F.col("_lowered"), phrase).cast("int").alias(name) for name, phrase in keywords])


def dictionary_counts(postings: DataFrame, skills=None) -> DataFrame:
    """Postings naming each dictionary skill, every skill listed even at zero, with share of all postings."""
    skills = skills or defaults.SKILL_DICTIONARY
    spark = postings.sparkSession
    found = with_skills_found(postings, skills)
    hits = found.select(F.explode("skills_found").alias("skill")).groupBy("skill").agg(
        F.count(F.lit(1)).alias("hits"))
    total = postings.agg(F.count(F.lit(1))).scalar()
    catalog = spark.createDataFrame([(i, s) for i, s in enumerate(skills, start=1)], "dict_order INT, skill STRING")
    joined = catalog.join(F.broadcast(hits), "skill", "left")
    postings_n = F.coalesce(F.col("hits"), F.lit(0)).cast("bigint")
    return joined.select("dict_order", "skill", postings_n.alias("postings"),
                         F.when(total > 0, postings_n / total).alias("share"))


def dictionary_by_role(postings: DataFrame, skills=None, by: str = "role") -> DataFrame:
    skills = skills or defaults.SKILL_DICTIONARY
    found = with_skills_found(postings, skills)
    counts = (found.select(by, F.explode("skills_found").alias("skill"))
              .groupBy(by, "skill").agg(F.count(F.lit(1)).alias("postings")))
    sizes = postings.groupBy(by).agg(F.count(F.lit(1)).alias("role_postings"))
    order = F.array_position(F.array(*[F.lit(s) for s in skills]), F.col("skill"))
    w = Window.partitionBy(by).orderBy(F.col("postings").desc(), order)
    return (counts.join(sizes, by)
            .select(by, "skill", F.row_number().over(w).cast("int").alias("rank"), "postings", "role_postings",
                    (F.col("postings") / F.col("role_postings")).alias("share")))


def skill_clusters(found: Column, clusters=None) -> Column:
    """Clusters with at least one skill in ``found``, in cluster order (empty when none)."""
    clusters = clusters or defaults.SKILL_CLUSTERS
    hits = [F.when(F.arrays_overlap(found, F.array(*[F.lit(s) for s in skills])), F.lit(name))
            for name, skills in clusters]
    return F.array_compact(F.array(*hits))


def slice_cube(postings: DataFrame) -> DataFrame:
    """Postings by seniority, state and skill cluster with every subtotal, in one pass.

    Each posting becomes one row per cluster it touches, or one 'none' row. The
    cluster list is exploded with an outer explode and referenced once, so the
    matching expressions are not copied into the generator.
    Groupings that keep the cluster count those rows; groupings that roll the
    cluster up count only each posting's first cluster row, so a posting in two
    clusters counts once there. Both counts come from the same cube aggregate,
    with no count-distinct and no second scan.
    """
    base = with_skills_found(postings).select(
        seniority(F.col("title"), defaults.SENIORITY_RULES, defaults.SENIORITY_DEFAULT).alias("seniority"),
        "state", skill_clusters(F.col("skills_found")).alias("clusters"))
    exploded = base.select("seniority", "state", F.posexplode_outer("clusters").alias("_pos", "_cluster"))
    rows = exploded.select("seniority", "state", F.coalesce(F.col("_pos"), F.lit(0)).alias("_pos"),
                           F.coalesce(F.col("_cluster"), F.lit(defaults.NO_CLUSTER)).alias("skill_cluster"))
    cube = rows.cube("seniority", "state", "skill_cluster").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("_pos") == 0).alias("_postings"),
        F.grouping_id().alias("grouping_id"))
    postings_n = F.when(F.col("grouping_id").bitwiseAND(1) == 1, F.col("_postings")).otherwise(F.col("_rows"))
    return cube.select(F.col("grouping_id").cast("int"), "seniority", "state", "skill_cluster",
                       postings_n.cast("bigint").alias("postings"))


def close_window(postings: DataFrame, by: str = "role", within_days: int = 14) -> DataFrame:
    """How long postings stay open, over all rows with both dates: the exact median of days open and
    how many close within ``within_days``. Rows that close before their publication have no such
    time; they are counted on their own in ``closed_before_posted``."""
    days = F.datediff(F.col("close_date"), F.col("posted_date"))
    dated = postings.where(F.col("posted_date").isNotNull() & F.col("close_date").isNotNull()).select(
        by, F.when(days >= 0, days).alias("days"))
    out = dated.groupBy(by).agg(
        F.count("days").alias("postings"), F.percentile(F.col("days"), 0.5).alias("median_days"),
        F.count_if(F.col("days") <= within_days).alias("within_window"),
        F.count_if(F.col("days").isNull()).alias("closed_before_posted"))
    return out.select(by, "postings", "median_days", F.col("within_window").cast("bigint").alias("within_14_days"),
                      F.try_divide("within_window", "postings").alias("share_within_14_days"), "closed_before_posted")


def open_daily(postings: DataFrame, by: str = "role") -> DataFrame:
    """Postings open for application on each day: from ``posted_date`` to ``close_date``, both included.

    Rows without both dates, or that close before they open, are never open. Days end with the
    table's latest ``posted_date``; a day with nothing open has no row. Openings and closings
    are counted per day first, so the running totals go over days, not postings.
    """
    spans = postings.where(F.col("close_date") >= F.col("posted_date"))
    moves = (spans.select(by, F.explode(F.array(
        F.struct(F.col("posted_date").alias("day"), F.lit(1).alias("opens"), F.lit(0).alias("closes")),
        F.struct(F.col("close_date").alias("day"), F.lit(0).alias("opens"), F.lit(1).alias("closes")))).alias("m"))
        .groupBy(by, "m.day").agg(F.sum("m.opens").alias("opening"), F.sum("m.closes").alias("closing")))
    along = Window.partitionBy(by).orderBy("day")
    left = F.sum(F.col("opening") - F.col("closing")).over(along)
    known = moves.select(by, "day", "opening", "closing", left.alias("left"), F.lead("day").over(along).alias("next")
                         ).withColumn("last", postings.agg(F.max("posted_date")).scalar()).where(F.col("day") <= F.col("last"))
    until = F.greatest("day", F.coalesce(F.least(F.date_sub("next", 1), "last"), "day"))
    days = known.select("*", F.posexplode(F.sequence("day", until)).alias("after", "on"))
    moved = F.col("after") == 0
    return days.select(
        F.col("on").alias("day"), by, F.when(moved, F.col("left") + F.col("closing")).otherwise(F.col("left")).alias("open_postings"),
        F.when(moved, F.col("opening")).otherwise(0).alias("opening"), F.when(moved, F.col("closing")).otherwise(0).alias("closing")
    ).where("open_postings > 0")


def skill_premium(postings: DataFrame, skills=None, by: str = "role") -> DataFrame:
    """Median salary midpoint of a ``by`` group's postings that name each dictionary skill against those that don't.

    Skills that all or none of a group's postings name have no row.
    """
    skills = skills or defaults.SKILL_DICTIONARY
    paid = with_skills_found(salary_midpoints(postings), skills)
    asked = paid.select(by, "mid", "skills_found", F.explode(F.array(*[F.lit(s) for s in skills])).alias("skill"))
    named = F.array_contains("skills_found", F.col("skill"))
    out = asked.groupBy(by, "skill").agg(
        F.count_if(named).alias("with_skill"), F.count_if(~named).alias("without_skill"),
        F.percentile(F.when(named, F.col("mid")), 0.5).alias("median_with"),
        F.percentile(F.when(~named, F.col("mid")), 0.5).alias("median_without"))
    return (out.where("with_skill > 0 and without_skill > 0")
            .withColumn("premium", F.col("median_with") - F.col("median_without")))


def salary_trend(postings: DataFrame, date: str = "posted_date", by: str = "role") -> DataFrame:
    """Per month of ``date`` and ``by``: rows with a salary midpoint, its exact median and mean."""
    mids = salary_midpoints(postings).where(F.col(date).isNotNull())
    return mids.groupBy(month_start(F.col(date)).alias("month"), F.col(by)).agg(
        F.count(F.lit(1)).alias("n"), F.percentile(F.col("mid"), 0.5).alias("median_mid"),
        F.avg("mid").alias("mean_mid"))
