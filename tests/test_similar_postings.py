"""Similar postings against all pairs, and the learned role groups against the title rules."""

import collections

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.functions.text import classify_title
from jobpulse.plans import history

KEY = defaults.POSTING_KEY


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, sf_dir, odd_dir):
    return {"sf0.01": sf_dir, "odd": odd_dir}[request.param]


def test_similar_postings_are_nearly_the_best(spark, base):
    vectors, terms = collections.defaultdict(dict), {}
    for r in history.tfidf_weights(spark, base).collect():
        vectors[tuple(r[c] for c in KEY)][terms.setdefault(r.term, len(terms))] = r.weight
    keys = list(vectors)
    dense = np.zeros((len(keys), len(terms)))
    for k, key in enumerate(keys):
        dense[k, list(vectors[key])] = list(vectors[key].values())
    alike = dense @ dense.T
    number = {key: k for k, key in enumerate(keys)}
    found = collections.defaultdict(dict)
    for r in history.similar_postings(spark, base).collect():
        one, other = (number[tuple(r[p + c] for c in KEY)] for p in ("", "similar_"))
        assert one != other and other not in {o for o, _ in found[one].values()} and r.rank not in found[one]
        assert abs(r.similarity - min(alike[one, other], 1)) < 1e-6
        found[one][r.rank] = (other, r.similarity)
    np.fill_diagonal(alike, 0)
    best = -np.sort(-alike, 1)[:, :5]
    good = 0
    for k in range(len(keys)):
        got = [found[k][rank][1] for rank in sorted(found[k])]
        assert sorted(found[k]) == list(range(1, len(got) + 1)) and got == sorted(got, reverse=True)
        assert len(got) <= (best[k] > 0).sum()
        good += len(got) == (best[k] > 0).sum() and all(b - g <= 0.05 for b, g in zip(best[k], got))
    assert good >= 0.95 * len(keys)


def test_learned_groups(spark, base):
    rows = history.description_role_model(spark, base).cache()
    assert rows.count() == history._postings(spark, base).count()
    assert rows.where("predicted_group is null or predicted_group = 'Other' or not confidence between 0 and 1").count() == 0
    texts = rows.groupBy(F.coalesce("description", F.lit(""))).agg(F.count_distinct("predicted_group", "confidence").alias("n"))
    assert texts.where("n <> 1").count() == 0
    again = history.description_role_model(spark, base)
    assert rows.exceptAll(again).count() == 0
    assert_learned(rows, 0.3)  # from a few hundred titles


def test_groups_learned_from_many_titles(spark, sf_dir):
    assert_learned(history.description_role_model(spark, sf_dir.replace("sf0.01", "sf0.1")), 0.1)


def assert_learned(rows, behind):
    """The model is at most so far behind the title rules applied to descriptions, which name the job themselves."""
    by_rules = classify_title(F.col("description"), defaults.TITLE_RULES)
    right, plain = rows.where("split = 'test'").agg(F.avg((F.col("predicted_group") == F.col("job_group")).cast("int")),
                                                    F.avg((by_rules == F.col("job_group")).cast("int"))).first()
    assert right >= plain - behind, (right, plain)


def test_without_grouped_titles_nothing_is_suggested(spark, tmp_path, sf_dir):
    rows = history._postings(spark, sf_dir).withColumn("title", F.lit("Clerk"))
    rows.write.parquet(f"{tmp_path}/posting_history.parquet")
    got = history.description_role_model(spark, str(tmp_path)).select("split", "predicted_group", "confidence").distinct().collect()
    assert [tuple(r) for r in got] == [("suggest", None, None)]
    rows.limit(0).write.parquet(f"{tmp_path}/none/posting_history.parquet")
    assert history.similar_postings(spark, f"{tmp_path}/none").collect() == []
