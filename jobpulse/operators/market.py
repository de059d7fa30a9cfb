"""Market figures from small stored summaries, one for each fetch run and role.

A summary holds a theta sketch of the posting ids that the run returned and a KLL sketch of
their yearly pay. Sketches of different runs merge, so months and longer spans are answered
without reading a response again, and two months are compared by the difference of their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.functions.dates import month_start
from jobpulse.operators import ingest as I
from jobpulse.operators.history import salary_midpoint

SUMMARY_SCHEMA = "run_id BIGINT, month DATE, role STRING, postings BINARY, pay BINARY, pay_values BIGINT"
ID_BITS = 13  # 8,192 kept ids: a standard error of 1.1%
PAY_ITEMS = 800  # ranks within about 0.4%


def summarise_runs(pages: DataFrame) -> DataFrame:
    """One summary per fetch run and role in ``pages``; a run that returned nothing has one without a role.

    The month is that of the run's earliest response. Postings without an id aren't counted;
    yearly pay counts for each time the run returned it.
    """
    items = I.flatten(I.search_items(pages), with_pay_period=True, with_id=True)
    yearly = F.when(F.col("pay_period") == "PA", salary_midpoint())
    found = items.select("run_id", "role", "matched_object_id", yearly.alias("mid")).groupBy("run_id", "role").agg(
        F.theta_sketch_agg("matched_object_id", ID_BITS).alias("postings"),
        F.kll_sketch_agg_double("mid", PAY_ITEMS).alias("pay"), F.count("mid").alias("pay_values"))
    months = I.run_starts(pages).select("run_id", month_start(F.col("run_start")).alias("month"))
    return months.join(found, "run_id", "left").select(
        "run_id", "month", "role", "postings", "pay", F.coalesce("pay_values", F.lit(0)).alias("pay_values"))


def market_figures(summaries: DataFrame) -> DataFrame:
    """Per role and month, and per role over all months (month null): postings, how many appeared
    since the latest earlier month with a run, how many of that month are gone, and quartiles of yearly pay.

    Postings are estimates; the number of pay values is exact. Without an earlier month, and over all
    months, nothing can have appeared or gone, and both are null.
    """
    merged = summaries.where(F.col("role").isNotNull()).groupingSets([["role", "month"], ["role"]], "role", "month").agg(
        F.theta_union_agg("postings", ID_BITS).alias("ids"), F.kll_merge_agg_double("pay").alias("pay"),
        F.sum("pay_values").alias("pay_values"))
    # one row per month
    months = summaries.select("month").distinct().withColumn("previous", F.lag("month").over(Window.orderBy("month")))
    before = merged.select("role", F.col("month").alias("previous"), F.col("ids").alias("ids_before"))
    compared = merged.join(months, "month", "left").join(before, ["role", "previous"], "left")

    postings = F.theta_sketch_estimate("ids")
    appeared = F.coalesce(F.theta_sketch_estimate(F.theta_difference("ids", "ids_before")), postings)
    gone = F.coalesce(F.theta_sketch_estimate(F.theta_difference("ids_before", "ids")), F.lit(0))
    has_previous = F.col("previous").isNotNull()
    paid = F.when(F.col("pay_values") > 0, F.col("pay"))
    return compared.where(postings > 0).select(
        "role", "month", postings.alias("postings"), F.when(has_previous, appeared).alias("appeared"),
        F.when(has_previous, gone).alias("gone"), "pay_values",
        *[F.kll_sketch_get_quantile_double(paid, F.lit(q)).alias(name) for name, q in (("p25", 0.25), ("median", 0.5), ("p75", 0.75))])
