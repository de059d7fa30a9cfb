"""Streaming jobs: results equal the batch jobs whatever the micro-batch boundaries,
arrival order, re-landed copies and restarts."""

import os
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobpulse.plans import api, listings
from jobpulse.plans import history as reports
from jobpulse.session import work_dir
from jobpulse.sources import tables
from jobpulse.streaming import jobs as streams

from helpers import rows_of_spark


def _split(src: str, dest: str, parts: int, seed: int, extra_copies: int = 0) -> list[str]:
    """Write the rows of ``src`` shuffled into ``parts`` files (plus copies of some rows in the last file)."""
    table = pq.read_table(src)
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(dest, exist_ok=True)
    names = []
    chunk = max(1, (len(order) + parts - 1) // parts)
    for i in range(parts):
        idx = order[i * chunk:(i + 1) * chunk]
        if i == parts - 1 and extra_copies:
            idx = idx + order[:extra_copies]
        if not idx:
            continue
        name = f"{dest}/part-{i:03d}.parquet"
        pq.write_table(table.take(pa.array(idx)), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_skill_counts_stream_equals_batch(spark, base, tmp_path):
    _split(f"{base}/job_skills.parquet", str(tmp_path / "in"), 4, seed=1, extra_copies=50)
    got = streams.run_skill_counts(spark, str(tmp_path / "in"), work_dir(spark, "t-skills"), "part-*.parquet", 1)
    # the copies appended to the last file are real extra rows, so the batch job runs over the same files
    want = listings.S.mention_counts(listings.S.clean_lists(
        spark.read.schema(tables.SKILLS_SCHEMA).parquet(str(tmp_path / "in"))))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_skill_counts_restart_neither_loses_nor_repeats(spark, base, tmp_path):
    src = tmp_path / "in"
    files = _split(f"{base}/job_skills.parquet", str(tmp_path / "all"), 4, seed=2)
    os.makedirs(src)
    work = work_dir(spark, "t-restart")
    for f in files[:2]:
        shutil.copy(f, src / os.path.basename(f))
    streams.run_skill_counts(spark, str(src), work, "part-*.parquet", 1)
    for f in files[2:]:
        shutil.copy(f, src / os.path.basename(f))
    got = streams.run_skill_counts(spark, str(src), work, "part-*.parquet", 1)
    assert rows_of_spark(got) == rows_of_spark(listings.skill_mention_counts(spark, base))


def test_role_share_stream_equals_batch(spark, base, tmp_path):
    _split(f"{base}/job_postings.parquet", str(tmp_path / "in"), 3, seed=3)
    got = streams.run_role_share(spark, str(tmp_path / "in"), work_dir(spark, "t-roles"), "part-*.parquet", 1)
    assert rows_of_spark(got) == rows_of_spark(listings.role_share(spark, base))


def test_listing_dedup_drops_late_repeats(spark, base, tmp_path):
    _split(f"{base}/job_postings.parquet", str(tmp_path / "in"), 3, seed=4, extra_copies=200)
    got = streams.run_listing_dedup(spark, str(tmp_path / "in"), work_dir(spark, "t-dedup"), "part-*.parquet", 1)
    want = tables.job_postings(spark, base).dropDuplicates(["posting_id"])
    assert got.count() == got.select("posting_id").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("seed", [5, 6])
def test_postings_stream_equals_batch_load(spark, base, tmp_path, seed):
    _split(f"{base}/api_pages.parquet", str(tmp_path / "in"), 4, seed=seed, extra_copies=10)
    got = streams.run_postings_merge(spark, str(tmp_path / "in"), tables.posting_history(spark, base),
                                     work_dir(spark, "t-merge"), "part-*.parquet", 1)
    assert rows_of_spark(got) == rows_of_spark(api.api_postings_load(spark, base))


def test_keyword_weights_equal_batch_weights_after_a_restart(spark, base, tmp_path):
    src, history, work = tmp_path / "in", tables.posting_history(spark, base), work_dir(spark, "t-weights")
    files = _split(f"{base}/api_pages.parquet", str(tmp_path / "all"), 4, seed=8, extra_copies=10)
    os.makedirs(src)
    for part in (files[:2], files[2:]):
        for f in part:
            shutil.copy(f, src / os.path.basename(f))
        got = streams.run_keyword_weights(spark, str(src), history, work, "part-*.parquet", 1)
    merged = str(tmp_path / "merged")
    api.api_postings_load(spark, base).write.parquet(f"{merged}/posting_history.parquet")
    assert rows_of_spark(got) == rows_of_spark(reports.tfidf_weights(spark, merged))


def test_keyword_weights_without_usable_responses(spark, base, tmp_path):
    failed = spark.read.parquet(f"{base}/api_pages.parquet").where("http_status <> 200")
    failed.coalesce(1).write.parquet(str(tmp_path / "in"))
    got = streams.run_keyword_weights(spark, str(tmp_path / "in"), tables.posting_history(spark, base), work_dir(spark, "t-none"), "part-*.parquet")
    assert rows_of_spark(got) == rows_of_spark(reports.tfidf_weights(spark, base))


def test_term_item_counts_stream(spark, base, tmp_path):
    _split(f"{base}/api_pages.parquet", str(tmp_path / "in"), 3, seed=7, extra_copies=5)
    got = streams.run_term_item_counts(spark, str(tmp_path / "in"), work_dir(spark, "t-items"), "part-*.parquet", 1)
    items = api.api_items_explode(spark, base)
    want = items.groupBy("search_term").agg(F.count(F.lit(1)).alias("items"),
                                            F.count_distinct("matched_object_id").alias("postings"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_running_query_keeps_counts_current(spark, base, tmp_path):
    src = tmp_path / "in"
    files = _split(f"{base}/job_skills.parquet", str(tmp_path / "all"), 2, seed=9)
    os.makedirs(src)
    work = work_dir(spark, "t-running")
    shutil.copy(files[0], src / os.path.basename(files[0]))
    query = streams.start_skill_counts(spark, str(src), work, "part-*.parquet", 1, {"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        shutil.copy(files[1], src / os.path.basename(files[1]))
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.current_skill_counts(spark, work)
    assert rows_of_spark(got) == rows_of_spark(listings.skill_mention_counts(spark, base))
