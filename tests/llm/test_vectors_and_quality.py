"""Vector codes, whitening and document quality against plain numpy and held-out labels, on small rows made up here."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobpulse.llm import queries
from jobpulse.llm.metric_tree import build_tree, owners
from jobpulse.llm.quality import score_quality, train_quality_model
from jobpulse.llm.vector_codes import compress_vectors
from jobpulse.llm.whitening import bidiagonalise, whiten_vectors

RNG = np.random.default_rng(20)


def _nearest(points, entries):
    return ((points[:, None] - entries[None]) ** 2).sum(-1).argmin(1)


def _plain_codes(x, parts=4, entries=256, rounds=4):
    cut = np.array_split(x, parts, axis=1)
    books = [p[:entries].copy() for p in cut]
    for _ in range(rounds):
        for part, book in zip(cut, books):
            owner = _nearest(part, book)
            for k in np.unique(owner):
                book[k] = part[owner == k].sum(0) // (owner == k).sum()
    codes = np.stack([_nearest(p, b) for p, b in zip(cut, books)], 1)
    error = sum(((p - b[c]) ** 2).sum(1) for p, b, c in zip(cut, books, codes.T))
    return ["".join(f"{c:02x}" for c in row) for row in codes], error, ",".join(str(v) for b in books for v in b.ravel())


@pytest.mark.parametrize("spread", [1, 50, 10**8])
def test_balls_find_the_nearest_entry_of_every_point(spread):
    points = np.floor(RNG.normal(0, spread, (700, 5))).astype(np.int64)
    points[300:500] = points[0]
    entries = np.concatenate([points[:40], points[:10], points[650:]])  # with equal entries: the lower one wins
    found, sums = np.full(len(points), -1), np.zeros_like(entries)
    for entry, rows, total in owners(build_tree(points), entries):
        found[rows] = entry
        sums[entry] += total.astype(np.int64)
    want = _nearest(points, entries)
    assert (found == want).all()
    assert all((sums[k] == points[want == k].sum(0)).all() for k in range(len(entries)))


def test_codes_equal_plain_rounds(spark):
    x = np.floor(RNG.normal(0, 30, (600, 10))).astype(np.int64)
    x[100:300] = x[5]
    short = x[:7, :3] * 2
    rows = [(k, v.tolist(), "t", None) for k, v in enumerate(x)] + [(1000 + k, v.tolist(), None, 2) for k, v in enumerate(short)]
    rows += [(2000, None, "null", 1), (2001, [], "empty", 1)]
    frame = spark.createDataFrame(rows, "vec_id long, x array<long>, trees string, rows int")  # names that are used inside too
    got = {r.vec_id: r for r in compress_vectors(frame.repartition(5)).collect()}
    assert set(got) == {r[0] for r in rows[:-2]} and got[3].trees == "t" and got[1003].rows == 2
    for ids, own in ((range(600), x), (range(1000, 1007), short)):
        codes, error, text = _plain_codes(own)
        assert [got[k].code for k in ids] == codes and [got[k].error for k in ids] == error.tolist()
        assert {got[k].codebooks for k in ids} == {hashlib.sha256(text.encode()).hexdigest()}
    assert compress_vectors(frame.limit(0)).collect() == []


def test_repeated_rows_are_all_coded(spark):
    frame = spark.createDataFrame([(1, [1, 2, 3, 4])] * 3 + [(2, [9, 9, 9, 9])], "vec_id long, x array<long>")
    assert sorted((r.vec_id, r.error) for r in compress_vectors(frame).collect()) == [(1, 0)] * 3 + [(2, 0)]


def test_equal_singular_values_are_all_found():
    x = np.vstack([np.eye(6), -np.eye(6)]) * [3, 3, 3, 2, 1, 1]
    values, vectors = bidiagonalise(lambda q, past: ((x @ q) @ x, (x @ q) @ (x @ past), (x @ q) @ (x @ q)), 6, np.linalg.norm(x), 5)
    assert np.allclose(values**2, [18, 18, 18, 8, 2]) and np.allclose(vectors.T @ vectors, np.eye(5))


def test_whitened_values_equal_an_eigenvalue_decomposition(spark):
    x = np.floor(RNG.normal(0, 1, (300, 12)) * np.linspace(5, 40, 12)).astype(np.int64) + 1_000_000
    rows = [(k, v.tolist(), 1.0) for k, v in enumerate([*x, *x[:50]])] + [(900, None, 1.0), (901, [5, 6], 1.0)]
    frame = spark.createDataFrame(rows, "vec_id long, x array<long>, whitened double")
    got = whiten_vectors(frame, 4).orderBy("vec_id", "component").toPandas()
    centred = x - x.mean(0)
    variances, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    want = np.concatenate([centred, centred[:50]]) @ vectors[:, ::-1][:, :4] / np.sqrt(variances[::-1][:4])
    found = got.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-8)
    assert (got.n == 300).all() and got.identity_error.max() < 1e-10
    assert np.allclose(got.explained[:4], variances[::-1][:4] / variances.sum())
    assert got.deviation[::4].tolist() == [int(((300 * v - x.sum(0)) ** 2).sum()) for v in [*x, *x[:50]]]


def test_nothing_to_whiten(spark):
    frame = spark.createDataFrame([(1, [4, 5]), (2, [4, 5]), (3, None)], "vec_id long, x array<long>")
    assert whiten_vectors(frame).collect() == [] and whiten_vectors(frame.limit(0)).collect() == []
    line = spark.createDataFrame([(1, [0, 0]), (2, [2, 2])], "vec_id long, x array<long>")
    assert sorted((r.component, round(abs(r.whitened), 9)) for r in whiten_vectors(line).collect()) == [(1, 1.0), (1, 1.0)]


def test_unusable_embeddings_are_left_out(spark, tmp_path):
    vectors = [[0.5, -0.25, 0.1, 3.0], None, [1.0, None, 1.0, 1.0], [float("nan")] * 4, [float("-inf"), 1.0, 1.0, 1.0], [0.5, 0.0, 0.0, 1.0]]
    frame = spark.createDataFrame([(k, v, None) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    codes = queries.vector_codes(spark, str(tmp_path)).collect()
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in codes) == [(0, "00000000", 0, 0), (5, "00010101", 0, 0)]
    assert {r.vec_id for r in queries.whitened_vectors(spark, str(tmp_path)).collect()} == {0, 5}


def test_quality_is_learned_from_the_words_beside(spark):
    # texts made up for the test: poor ones are full of exclamation marks
    names = [f"w{k}" for k in range(50)]

    def text(good):
        words = RNG.choice(names, 40)
        return " ".join(words) if good else "!! ".join(w.upper() for w in words)

    rows = [(k, text(k % 4 > 0), k) for k in range(600)] + [(600, None, 1), (601, "", 1), (601, "", 1), (602, "long text " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(k, int(k % 4 > 0)) for k in range(400)] + [(600, 0), (None, 1), (5, None)], "doc_id long, quality int")
    scores = [(r.doc_id, r.score) for r in score_quality(docs, train_quality_model(docs, labels)).collect()]
    assert len(scores) == len(rows) and all(0 <= s <= 1 for _, s in scores)
    assert np.mean([(s >= 0.5) == (k % 4 > 0) for k, s in scores if 400 <= k < 600]) > 0.97
    assert {round(s, 2) for k, s in scores if k in (600, 601)} == {0.75}
    assert {r.score for r in score_quality(docs, train_quality_model(docs, labels.limit(0))).collect()} == {0.5}
    assert score_quality(docs.limit(0), train_quality_model(docs.limit(0), labels)).collect() == []


def test_held_out_quality(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    found = queries.document_quality(spark, sf_dir).where("held_out").join(labels, "doc_id").groupBy("quality").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert len(found) == 2 and all(right >= 0.85 for _, right in found)
