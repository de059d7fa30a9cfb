"""Loads, extracts, publishing and profiles."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobpulse.plans import exports, listings, listings_sql
from jobpulse.session import work_dir
from jobpulse.sources import catalog, tables

from helpers import assert_same, duck_for, rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_table_shape(spark, base):
    want = sorted((t, pq.read_metadata(f"{base}/{t}.parquet").num_rows, len(pq.read_schema(f"{base}/{t}.parquet")))
                  for t in exports.INPUTS)
    assert sorted(tuple(r) for r in exports.table_shape(spark, base).collect()) == want


def test_column_profile(spark, base):
    got = {(r.table_name, r.column_name): r for r in exports.column_profile(spark, base).collect()}
    for t in exports.INPUTS:
        table = pq.read_table(f"{base}/{t}.parquet")
        for i, name in enumerate(table.column_names, start=1):
            r = got[(t, name)]
            assert r.position == i
            assert r.non_null == table.num_rows - table.column(name).null_count
    types = {(r.table_name, r.column_name): r.data_type for r in got.values()}
    assert types[("api_pages", "fetched_at")] == "timestamp"
    assert types[("api_pages", "term_idx")] == "int"
    assert types[("posting_history", "posted_date")] == "date"
    assert types[("posting_history", "is_remote")] == "boolean"


def test_listing_csv_load(spark, base):
    assert_same(exports.listing_csv_load(spark, base), duck_for(base), listings_sql.LISTING_CSV_LOAD)


def test_bi_extract(spark, base):
    assert_same(exports.bi_extract(spark, base), duck_for(base), listings_sql.BI_EXTRACT)


def test_warehouse_publish_replaces(spark, base):
    listings = pq.read_metadata(f"{base}/job_postings.parquet").num_rows
    skills = pq.read_metadata(f"{base}/job_skills.parquet").num_rows
    for _ in range(2):
        got = dict(tuple(r) for r in exports.warehouse_publish(spark, base).collect())
        assert got == {"JOB_POSTINGS": listings, "JOB_SKILLS": skills}
    assert spark.table("JOB_SKILLS").columns == ["posting_id", "job_skills", "job_skills_list", "skill_flags"]


def test_a_published_table_can_change_its_columns(spark, tmp_path):
    spark.sql("CREATE TABLE RATES USING parquet AS SELECT 1 AS old")
    for df in (spark.range(3), spark.range(2).withColumn("pay", F.lit("x")), spark.range(5)):
        catalog.publish_table(df, "RATES", str(tmp_path))
        assert spark.table("RATES").columns == df.columns and spark.table("RATES").count() == df.count()
    with pytest.raises(Exception):  # a failed write leaves the published rows alone
        catalog.publish_table(spark.range(4).withColumn("pay", F.raise_error(F.lit("stopped"))), "RATES", str(tmp_path))
    assert spark.table("RATES").count() == 5


def test_empty_texts_and_missing_values_stay_apart(spark, tmp_path):
    listings = tables.LISTINGS_SCHEMA
    rows = [(1, "a", "", None, "", None, None, None, None, None), (2, "b", "Data Analyst", "x\ny", None, "", "", None, None, None)]
    spark.createDataFrame(rows, listings).write.parquet(f"{tmp_path}/job_postings.parquet")
    spark.createDataFrame([(1, "SQL")], tables.SKILLS_SCHEMA).write.parquet(f"{tmp_path}/job_skills.parquet")
    got = {r.posting_id: r for r in exports.bi_extract(spark, str(tmp_path)).collect()}
    assert (got[1].job_title, got[1].company, got[1].job_location) == ("", None, "")
    assert (got[2].company, got[2].job_location, got[2].first_seen, got[2].last_processed_time) == ("x\ny", None, "", None)


def test_profiles_show_the_files_own_columns(spark, base):
    """An added column and a changed type are reported."""
    folder = work_dir(spark, "test-drift")
    for t in exports.INPUTS:
        df = tables.read_table(spark, base, t)
        if t == "job_skills":
            df = df.select(F.col("posting_id").cast("string"), "job_skills", F.lit(1).alias("added"))
        df.write.parquet(tables.table_path(folder, t))
    assert {r.table_name: r.n_columns for r in exports.table_shape(spark, folder).collect()}["job_skills"] == 3
    types = {r.column_name: r.data_type for r in exports.column_profile(spark, folder).collect()
             if r.table_name == "job_skills"}
    assert types == {"posting_id": "string", "job_skills": "string", "added": "int"}


def test_bi_extract_files(spark, base):
    """Both extracts keep every row, carry a header and replace those of the run before."""
    folder = work_dir(spark, "test-extract")
    for _ in range(2):
        exports.bi_extract(spark, base, folder)
    options = {"header": True, "multiLine": True, "escape": '"'}
    jobs, skills = (spark.read.csv(f"{folder}/{name}", **options) for name in ("jobs", "skills"))
    assert jobs.count() == pq.read_metadata(f"{base}/job_postings.parquet").num_rows
    assert "job_group" in jobs.columns
    assert skills.count() == pq.read_metadata(f"{base}/job_skills.parquet").num_rows
    assert skills.columns[:3] == ["posting_id", "job_skills", "job_skills_list"] and len(skills.columns) == 13


def test_missing_stored_table_reads_empty(spark, base):
    missing = work_dir(spark, "never-written")
    df = exports.stored_history_read(spark, base, missing)
    assert df.count() == 0
    assert df.schema == spark.createDataFrame([], tables.POSTINGS_SCHEMA).schema
    assert rows_of_spark(exports.stored_history_read(spark, base)) == rows_of_spark(
        tables.posting_history(spark, base))


def test_skills_csv_job_matches_the_encoding(spark, sf_dir):
    from jobpulse import defaults

    folder = work_dir(spark, "test-skills")
    for _ in range(2):  # the second run replaces the first extract
        got = exports.skills_csv_job(spark, sf_dir, folder)
    names = [r.skill for r in listings.top_skills(spark, sf_dir).orderBy("rank").collect()]
    assert spark.read.option("header", "true").csv(folder).columns == ["posting_id", "job_skills", "job_skills_list", *names]

    def loaded(text):
        return None if text in defaults.NULL_MARKERS else text

    want = [(r.posting_id, loaded(r.job_skills), r.job_skills_list, r.skill_flags) for r in listings.job_skills_encoding(spark, sf_dir).collect()]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))


KEYS = [("company_key", "company"), ("location_key", "job_location")]


def test_listing_star_joins_back(spark, base):
    got = exports.listing_star_publish(spark, base, work_dir(spark, "test-star"))
    assert_same(got.drop("company_key", "location_key"), duck_for(base), listings_sql.LISTING_STAR)
    for key, value in KEYS:
        pairs = {(r[0], r[1]) for r in got.select(key, value).collect()}
        assert len(pairs) == len({k for k, _ in pairs}) == len({v for _, v in pairs})
        assert all((k is None) == (v is None) for k, v in pairs)


def test_listing_star_keys_last(spark, sf_dir, tmp_path):
    """With fewer listings and then with all again, every value keeps its key."""
    folder = work_dir(spark, "test-star")
    some = str(tmp_path)
    tables.job_postings(spark, sf_dir).where("posting_id % 3 = 0").write.parquet(f"{some}/job_postings.parquet")
    tables.job_skills(spark, sf_dir).where("posting_id % 3 = 0").write.parquet(f"{some}/job_skills.parquet")
    held = {}
    for source in (some, sf_dir, some):
        exports.listing_star_publish(spark, source, folder)
        for name in ("COMPANIES", "LOCATIONS", "SKILLS"):
            rows = [tuple(r) for r in spark.table(name).collect()]
            assert len({k for k, _ in rows}) == len({v for _, v in rows}) == len(rows)
            assert held.get(name, set()) <= set(rows)
            held[name] = set(rows)


def test_a_key_without_its_value_stops_publishing(spark):
    values = spark.createDataFrame([(1, "a")], "skill_key BIGINT, skill STRING")
    exports._all_keys_known(spark.createDataFrame([(1,), (None,)], "skill_key BIGINT"), values, "skill_key")
    with pytest.raises(ValueError):
        exports._all_keys_known(spark.createDataFrame([(2,)], "skill_key BIGINT"), values, "skill_key")
