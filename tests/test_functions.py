"""Column functions on small hand-built rows, odd values included."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.functions import json as J
from jobpulse.functions.dates import instant, leading_date, leading_date_strict
from jobpulse.functions.text import (classify_title, decode_with_fallback, match_dictionary, names_phrase,
                                     plain_decimal, split_clean_list, strip_whitespace)
from jobpulse.operators.common import keep_first, keep_last
from jobpulse.operators.ingest import split_location


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_strip_matches_python(spark):
    values = ["  a b　", "\t x \n", "  ", "", None, "\x1cq\x1f", "a​b​", "  mid dle  "]
    got = _one(spark, values, strip_whitespace)
    assert got == [v.strip() if v is not None else None for v in values]


def test_split_clean_list(spark):
    values = ["SQL, sql ,\tPython,,", " , ,", None, "", "Node.js,  C++ , R", "sql server,SQL"]
    got = _one(spark, values, split_clean_list)
    assert got == [["sql", "sql", "python"], [], [], [], ["node.js", "c++", "r"], ["sql server", "sql"]]


def test_title_groups(spark):
    titles = ["Data Analyst / Data Engineer", "Senior Data  Analyst", "MLOps Engineer", None,
              "Manager, Data Loss Prevention (DLP) Engineer (Symantec)", "DATA SCIENTIST II", "Data Engineering Intern"]
    got = _one(spark, titles, lambda c: classify_title(c, defaults.TITLE_RULES))
    assert got == ["Data Engineer", "Other", "Other", "Other", "Data Security Engineer", "Data Scientist",
                   "Data Engineer"]


def test_whole_word_matching(spark):
    texts = ["nosql and javascript", "r&d in java", "python, sql.", "machine  learning", "c++ and power bi", None]
    got = _one(spark, texts, lambda c: match_dictionary(F.lower(F.coalesce(c, F.lit(""))), defaults.SKILL_DICTIONARY))
    assert got == [[], ["r", "java"], ["python", "sql"], [], ["power bi"], []]
    flags = _one(spark, ["Python,", "nosql", "machine learning"], lambda c: names_phrase(F.lower(c), "sql"))
    assert flags == [False, False, False]


def test_dates(spark):
    values = ["2025-03-04T10:00:00.0000", "2025-02-30T01:00:00", "not a date", None, "2025-03-04 junk", "03/04/2025"]
    assert _one(spark, values, leading_date) == [dt.date(2025, 3, 4), None, None, None, dt.date(2025, 3, 4), None]


def test_strict_date_stops_on_bad_text(spark):
    assert _one(spark, ["NA", "", None, "2025-01-03 02:14:03+00"], leading_date_strict) == [
        None, None, None, dt.date(2025, 1, 3)]
    with pytest.raises(Exception):
        _one(spark, ["yesterday"], leading_date_strict)


def test_instant_applies_offsets(spark):
    got = _one(spark, ["2025-01-03 23:08:48-05:00", "2025-01-04 04:08:48+00", "2025-01-04 04:08:48", "NA"], instant)
    assert got[0] == got[1] == got[2]
    assert got[3] is None


def test_plain_decimal(spark):
    got = _one(spark, [" 65000.0 ", "65,000", "$65000", "1e5", "-12.5", ".5", None], plain_decimal)
    assert got == [65000.0, None, None, None, -12.5, 0.5, None]


def test_schedule_decoding(spark):
    got = _one(spark, ["1", "6", "9", None, "Full-Time"], lambda c: decode_with_fallback(c, defaults.EMPLOYMENT_TYPES))
    assert got == ["Full-Time", "On-Call", "9", None, "Full-Time"]


def test_location_split(spark):
    df = spark.createDataFrame([(v,) for v in ["Austin, Texas", "Multiple Locations", " Dallas ,\tTexas ",
                                               "A, B, C", None]], "v string")
    city, state = split_location(F.col("v"))
    assert [tuple(r) for r in df.select(city, state).collect()] == [
        ("Austin", "Texas"), ("Multiple Locations", None), ("Dallas", "Texas"), ("A", "B, C"), (None, None)]


# made-up descriptor fragments covering the irregular shapes the search API returns
SHAPES = [
    {"JobGrade": [{"Code": "GS"}], "PositionSchedule": [{"Name": "Full-time", "Code": "1"}], "RemoteIndicator": True},
    {"JobGrade": [], "PositionSchedule": [], "RemoteIndicator": "TRUE"},
    {"JobGrade": "ZP", "PositionSchedule": {"Code": "6"}, "RemoteIndicator": "yes"},
    {"JobGrade": [{"Name": "Pay band"}], "PositionSchedule": [{}], "RemoteIndicator": 1},
    {"JobGrade": None, "PositionSchedule": "3", "RemoteIndicator": None},
    {"PositionSchedule": [{"Code": 2}]},
]


def test_variant_shapes(spark):
    df = spark.createDataFrame([(json.dumps(s),) for s in SHAPES], "v string").select(F.parse_json("v").alias("d"))
    rows = df.select(J.grade_code(J.get(F.col("d"), "$.JobGrade")).alias("g"),
                     J.schedule_code(J.get(F.col("d"), "$.PositionSchedule")).alias("s"),
                     J.remote_flag(J.get(F.col("d"), "$.RemoteIndicator")).alias("r")).collect()
    assert [tuple(r) for r in rows] == [("GS", "1", True), (None, None, True), ("ZP", "6", False),
                                        (None, None, False), (None, "3", False), (None, "2", False)]


def test_nested_default(spark):
    docs = [{"UserArea": {"Details": {"JobSummary": "x"}}}, {"UserArea": {"Details": {"JobSummary": None}}},
            {"UserArea": None}, {}, {"UserArea": {"IsRadialSearch": True}}]
    df = spark.createDataFrame([(json.dumps(d),) for d in docs], "v string").select(F.parse_json("v").alias("d"))
    got = [r[0] for r in df.select(J.nested_text_default(F.col("d"), "$.UserArea.Details.JobSummary")).collect()]
    assert got == ["x", None, "", "", ""]


def test_keep_first_and_last_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, "b"), ("k", 3, "c"), ("k", 1, "d")], "k string, o int, v string")
    first = {r.k: r.v for r in keep_first(df, ["k"], F.col("o")).collect()}
    last = {r.k: r.v for r in keep_last(df, ["k"], F.col("o")).collect()}
    assert first == {None: "a", "k": "d"}
    assert last == {None: "b", "k": "c"}


def test_null_shares_count_nan_and_not_empty_text(spark):
    from jobpulse.operators.common import null_shares

    df = spark.createDataFrame([("a", 1.0), ("", float("nan")), (None, None), ("b", 2.0)], "t string, x double")
    got = {r.column_name: (r.rows, r.null_share) for r in null_shares(df).collect()}
    assert got == {"t": (4, 0.25), "x": (4, 0.5)}
    empty = null_shares(spark.createDataFrame([], "t string")).collect()
    assert [(r.rows, r.null_share) for r in empty] == [(0, None)]


def test_command_line_lists_and_runs_jobs(spark, tmp_path, capsys):
    import os

    from jobpulse.__main__ import jobs, main

    assert {"role_share", "api_postings_load", "stream_skill_counts", "run_over_run_churn"} <= set(jobs())
    assert main(["--list"]) == 0
    assert "role_share" in capsys.readouterr().out
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "shares")
    assert main(["role_share", base, "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["job_group", "postings", "share"]


def test_instant_of_a_date_alone_is_midnight_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.createDataFrame([("2024-01-21",)], "t string").select(F.unix_timestamp(instant(F.col("t")))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row[0] == 1705795200


def test_numbers_with_an_exponent_become_plain_decimals(spark):
    texts = ["6.5E4", "1e10", "2.5e-3", "65000", "65000.50", '"1e3"']
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(J.as_text(F.parse_json("t"))).collect()
    assert [r[0] for r in rows] == ["65000", "10000000000", "0.0025", "65000", "65000.5", "1e3"]
