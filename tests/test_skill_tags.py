"""Dictionary tags against a plain search for every name in every description."""

import re

import pytest
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.operators import skill_index
from jobpulse.operators.skill_index import tag_texts
from jobpulse.plans import history, listings

from helpers import norm


def _found(text, names):
    text = (text or "").lower()
    return sorted(n for n in names if n in text and re.search(rf"(?<!\w){re.escape(n)}(?!\w)", text))


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_tags_equal_a_plain_search(spark, folder, request):
    base = request.getfixturevalue(folder)
    names = {r[0] for r in listings.job_skills_encoding(spark, base).select(F.explode("job_skills_list")).distinct().collect()}
    want = [(*(norm(r[c]) for c in defaults.POSTING_KEY), _found(r.description, names)) for r in history._postings(spark, base).collect()]
    got = [(*(norm(r[c]) for c in defaults.POSTING_KEY), r.skills_found) for r in history.posting_skill_tags(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr) and any(r[-1] for r in got)


def test_odd_names_and_texts(spark):
    names = ["c++", "c", ".net", "azure", "data factory", "azure data factory", "data  factory", "++", r"a\eb", r"\e", "r&d", "ünï", "", "data"]
    texts = ["We use C++ and .NET.", "Azure Data Factory", "data  factory, dotnet", r"a\Eb (R&D)", "ÜNÏ data_factory", "", None, "+++", "c"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(9, "c")], "id int, text string")
    got = {r.id: r.found for r in tag_texts(rows, "text", spark.createDataFrame([(n,) for n in names * 2], "n string"), "found").collect()}
    assert got == {k: _found(t, set(names) - {""}) for k, t in enumerate([*texts, "c"])}
    assert tag_texts(rows, "text", spark.createDataFrame([], "n string"), "found").where("size(found) > 0").count() == 0


@pytest.mark.parametrize("most", [200_000, 0])
def test_no_text_is_broadcast(spark, monkeypatch, most):
    """Only the dictionary may go to every task, and only a small one."""
    monkeypatch.setattr(skill_index, "BROADCAST_NAMES", most)
    rows = spark.createDataFrame([(1, "Python and SQL"), (2, "SQL"), (3, None)], "id int, text string")
    tagged = tag_texts(rows, "text", spark.createDataFrame([("sql",), ("python",)], "n string"), "found")
    plan = tagged._jdf.queryExecution().executedPlan().toString()
    sent = re.findall(r"BroadcastHashJoin \[(\w+)#[^\n]*(Build\w+)", plan)
    assert sent == ([("_key", "BuildRight")] if most else [])
    assert {r.id: r.found for r in tagged.collect()} == {1: ["python", "sql"], 2: ["sql"], 3: []}
