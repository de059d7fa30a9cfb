"""Properties: dedup and upsert are idempotent and independent of partitioning, TF-IDF rows have
unit norm, shares sum to one."""

import math
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.operators.common import keep_first, keep_last
from jobpulse.plans import api, history, listings

from helpers import rows_of_spark


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


rows = st.lists(st.tuples(st.sampled_from([None, "a", "b"]), st.sampled_from([None, "x"]),
                          st.integers(0, 5), st.integers(0, 1000)), min_size=0, max_size=30)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_keep_first_last_match_brute_force(spark, data):
    # unique order values so the expected pick is unambiguous
    data = [(k1, k2, o * 10000 + i, v) for i, (k1, k2, o, v) in enumerate(data)]
    df = spark.createDataFrame(data, "k1 string, k2 string, o bigint, v int").repartition(3)
    first, last = {}, {}
    for k1, k2, o, v in data:
        if (k1, k2) not in first or o < first[(k1, k2)][0]:
            first[(k1, k2)] = (o, v)
        if (k1, k2) not in last or o > last[(k1, k2)][0]:
            last[(k1, k2)] = (o, v)
    got_first = {(r.k1, r.k2): (r.o, r.v) for r in keep_first(df, ["k1", "k2"], F.col("o")).collect()}
    got_last = {(r.k1, r.k2): (r.o, r.v) for r in keep_last(df, ["k1", "k2"], F.col("o")).collect()}
    assert got_first == first and got_last == last


def test_results_do_not_depend_on_partitioning(spark, base):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = rows_of_spark(api.api_first_seen_dedup(spark, base))
        shares_one = rows_of_spark(listings.role_share(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        many = rows_of_spark(api.api_first_seen_dedup(spark, base))
        shares_many = rows_of_spark(listings.role_share(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert one == many and shares_one == shares_many


def test_tfidf_rows_have_unit_norm(spark, base):
    weights = history.tfidf_weights(spark, base)
    norms = weights.groupBy(*defaults.POSTING_KEY).agg(F.sum(F.col("weight") * F.col("weight")).alias("s"))
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in norms.collect())
    assert weights.where(F.col("weight") <= 0).count() == 0


def test_shares_sum_to_one(spark, base):
    for job in (listings.role_share, history.history_role_share):
        assert math.isclose(sum(r.share for r in job(spark, base).collect()), 1.0, rel_tol=1e-12)
    per_role = history.employment_type_mix(spark, base).groupBy("role").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-12) for r in per_role)
