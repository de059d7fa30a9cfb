"""Approximate reports against exact counts, within their stated bounds."""

import math
import os

import pytest
from pyspark.sql import functions as F

from jobpulse.operators import history as H
from jobpulse.plans import history, listings
from jobpulse.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_distinct_links(spark, base):
    grouped = listings.L.group_titles(tables.job_postings(spark, base))
    exact = {r.job_group: (r.rows, r.links) for r in grouped.groupBy("job_group").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("job_link").alias("links")).collect()}
    got = listings.approx_distinct_listings_by_group(spark, base).collect()
    assert {r.job_group for r in got} == set(exact)
    for r in got:
        rows, links = exact[r.job_group]
        assert r.rows == rows
        bound = 0.05 * links if links >= 1000 else 50
        assert abs(r.approx_links - links) <= bound


def test_approx_top_skills(spark, base):
    exact = {r.skill: r.mentions for r in listings.skill_mention_counts(spark, base).collect()}
    total = sum(exact.values())
    got = listings.approx_top_skills(spark, base).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert len(got) == min(10, len(exact))
    for r in got:
        assert abs(r.est_mentions - exact[r.skill]) <= 0.001 * total
    tenth = sorted(exact.values(), reverse=True)[min(10, len(exact)) - 1]
    names = {r.skill for r in got}
    for skill, n in exact.items():
        if n > tenth + 0.002 * total:
            assert skill in names


def test_heavy_hitters_with_few_counters(spark, base):
    """With a tiny sketch the stated error bound still holds."""
    lists = listings.S.clean_lists(tables.job_skills(spark, base))
    exact = {r.skill: r.mentions for r in listings.S.mention_counts(lists).collect()}
    total = sum(exact.values())
    for r in listings.S.heavy_hitters(lists, 10, tracked=50).collect():
        assert abs(exact[r.skill] - r.est_mentions) <= 3.5 * total / 50


def test_salary_quartiles_approx(spark, base):
    mids = H.salary_midpoints(tables.posting_history(spark, base)).select("role", "mid").collect()
    by_role = {}
    for r in mids:
        by_role.setdefault(r.role, []).append(r.mid)
    got = history.salary_quartiles_approx(spark, base).collect()
    assert {r.role for r in got} == set(by_role)
    for r in got:
        values = sorted(by_role[r.role])
        n = len(values)
        assert r.n == n and r.min_mid == values[0] and r.max_mid == values[-1]
        for q, v in ((0.25, r.p25), (0.5, r.median), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)
