"""Market figures from stored summaries against exact counts over the landed responses."""

import collections
import os

import brute_force_api as ref
import pytest
from pyspark.sql import functions as F

from jobpulse.operators.market import SUMMARY_SCHEMA, market_figures
from jobpulse.plans import api as jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _exact(pages):
    """Posting ids and yearly midpoints per role and month, and the months with a run."""
    _, starts = ref.run_order(pages)
    month = {run: start.date().replace(day=1) for run, start in starts.items()}
    ids, pay = collections.defaultdict(set), collections.defaultdict(list)
    for r in ref.flatten(ref.explode(pages)):
        low, high = ref.plain_number(r["salary_min"]), ref.plain_number(r["salary_max"])
        for span in (month[r["run_id"]], None):
            if r["matched_object_id"] is not None:
                ids[r["role"], span].add(r["matched_object_id"])
            if r["pay_period"] == "PA" and low is not None and high is not None:
                pay[r["role"], span].append((low + high) / 2)
    return ids, pay, sorted(set(month.values()))


def _check(rows, pages):
    ids, pay, months = _exact(pages)
    got = {(r.role, r.month): r for r in rows}
    assert len(got) == len(rows) and set(got) == set(ids)
    for (role, month), r in got.items():
        now = ids[role, month]
        assert abs(r.postings - len(now)) <= 0.05 * len(now)
        if month is None or month == months[0]:
            assert r.appeared is None and r.gone is None
        else:
            before = ids.get((role, months[months.index(month) - 1]), set())
            assert abs(r.appeared - len(now - before)) <= 0.05 * len(now | before)
            assert abs(r.gone - len(before - now)) <= 0.05 * len(now | before)
        values = sorted(pay[role, month])
        assert r.pay_values == len(values)
        for q, found in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            if not values:
                assert found is None
                continue
            ranks = [k for k, v in enumerate(values, start=1) if v == found]
            assert ranks and min(abs(k - q * len(values)) for k in ranks) <= 1 + 0.02 * len(values)


def test_figures_of_all_runs(spark, base):
    _check(jobs.market_summary_rollup(spark, base).collect(), ref.load(base, "api_pages"))


def test_large_counts_and_empty_months(spark):
    """Sketches that no longer hold every id, and a month whose only run returned nothing."""
    ids = spark.range(60_000).selectExpr("id", "cast(id as double) as mid", "explode(array(1, 2, 4)) as m").where(
        "(m = 1 and id < 40000) or (m = 2 and id >= 20000) or m = 4")
    made = ids.groupBy("m").agg(F.theta_sketch_agg("id", 13).alias("postings"), F.kll_sketch_agg_double("mid", 800).alias("pay"),
                                F.count("mid").alias("pay_values"))
    summaries = made.selectExpr("cast(m as bigint) run_id", "make_date(2024, m, 1) month", "'analyst' role", "postings", "pay", "pay_values")
    nothing = spark.createDataFrame([(3, None, None, None, 0)], "run_id bigint, role string, postings binary, pay binary, pay_values bigint")
    figures = market_figures(summaries.unionByName(nothing.withColumn("month", F.expr("date'2024-03-01'"))))
    got = {r.month and r.month.month: r for r in figures.collect()}
    want = {1: (40_000, None, None), 2: (40_000, 20_000, 20_000), 4: (60_000, 60_000, 0), None: (60_000, None, None)}
    assert set(got) == set(want)
    for month, exact in want.items():
        for found, value in zip((got[month].postings, got[month].appeared, got[month].gone), exact):
            assert found == value or abs(found - value) <= 3_000, (month, found, value)
    assert got[None].pay_values == 140_000 and abs(got[4].median - 30_000) <= 1_200
