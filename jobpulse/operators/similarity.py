"""The most similar texts of each text, without comparing all pairs.

Texts are unit vectors of weighted terms. In each of several rounds every text draws an order of its
terms at random, heavy ones mostly first, and texts with the same first terms come to stand
together when all are sorted by it: the inverted lists of single terms, refined by further terms as far as needed.
Each text is compared with its neighbours in the sorted order only, so the work grows with the
number of texts and a list that holds a third of them is no burden. Texts with equal vectors
are compared once for all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobpulse.operators.text_features import DOC_ID

ROUNDS = 12
NEIGHBOURS = 512  # texts in reach on either side together, at least
ORDER_TERMS = 6

PLACED = "round int, place binary, vector string, terms array<struct<t:long,w:double>>"


def _uniform(terms: np.ndarray, round_no: int) -> np.ndarray:
    """The same number in (0, 1) for a term wherever it occurs in a round."""
    x = terms.view(np.uint64) + np.uint64((round_no + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)).astype(float) / 2**53 + 2.0**-54


def _flat(terms: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, term and weight of all entries of a column of vectors."""
    entries = terms.flatten()
    sizes = terms.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(terms)), sizes), entries.field("t").to_numpy(), entries.field("w").to_numpy()


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector once for each round, with the place that its terms give it there."""
    for batch in batches:
        rows, terms, weights = _flat(batch["terms"])
        column = np.arange(len(rows)) - np.searchsorted(rows, rows)
        for round_no in range(ROUNDS):
            drawn = np.full((batch.num_rows, max(column.max(initial=0) + 1, ORDER_TERMS)), np.inf)
            names = np.zeros(drawn.shape, np.int64)
            drawn[rows, column] = -np.log(_uniform(terms, round_no)) / weights**2
            names[rows, column] = terms
            first = np.take_along_axis(names, np.argsort(drawn, 1, kind="stable")[:, :ORDER_TERMS], 1)
            places = [row.tobytes() for row in first.astype(">i8")]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(places), round_no, np.int32)), pa.array(places, pa.binary()),
                                              batch["vector"], batch["terms"]], names=["round", "place", "vector", "terms"])


def _best_near(top: int):
    """The ``top`` most similar neighbours of each vector in sorted batches."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            rounds = whole["round"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(rounds)) + 1), len(rounds)]
            for begin, end in zip(edges, edges[1:]):
                for start in range(begin, end, NEIGHBOURS):
                    low, high = max(begin, start - NEIGHBOURS // 2), min(end, start + NEIGHBOURS * 3 // 2)
                    near = whole.slice(low, high - low)
                    rows, terms, weights = _flat(near["terms"])
                    names, columns = np.unique(terms, return_inverse=True)
                    dense = np.zeros((near.num_rows, len(names)))
                    dense[rows, columns] = weights
                    own = np.arange(start - low, min(start + NEIGHBOURS, end) - low)
                    alike = dense[own] @ dense.T
                    alike[np.arange(len(own)), own] = 0
                    best = np.argsort(-alike, 1, kind="stable")[:, :top]
                    found = np.take_along_axis(alike, best, 1)
                    one, other = np.repeat(own, best.shape[1])[found.ravel() > 0], best.ravel()[found.ravel() > 0]
                    yield pa.RecordBatch.from_arrays([near["vector"].take(pa.array(one)), near["vector"].take(pa.array(other)),
                                                      pa.array(found[found > 0])], names=["vector", "other", "similarity"])
    return compare


def similar_vectors(vectors: DataFrame, top: int) -> DataFrame:
    """``vector``, ``other``, ``similarity``: for each distinct vector up to ``top`` others, the most similar ones found."""
    placed = vectors.mapInArrow(_placed, PLACED)
    near = (placed.repartitionByRange("round", "place", "vector").sortWithinPartitions("round", "place", "vector")
            .mapInArrow(_best_near(top), "vector string, other string, similarity double"))
    pairs = near.groupBy("vector", "other").agg(F.least(F.max("similarity"), F.lit(1.0)).alias("similarity"))
    order = Window.partitionBy("vector").orderBy(F.desc("similarity"), "other")  # at most ROUNDS * top rows
    return pairs.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= top).drop("_rank")


def with_vector(weighted: DataFrame) -> DataFrame:
    """Documents with their terms as numbers and the name that equal vectors share."""
    terms = F.array_sort(F.transform("terms", lambda t: F.struct(F.xxhash64(t["term"]).alias("t"), t["weight"].alias("w"))))
    rounded = F.transform("terms", lambda t: F.struct(t["t"], F.round(t["w"], 9)))
    return weighted.select(*DOC_ID, terms.alias("terms")).withColumn("vector", F.md5(F.to_json(rounded)))


def most_similar(documents: DataFrame, top: int, folder: str) -> DataFrame:
    """``rank`` 1 to ``top``, the id of the similar document (``o1``, ``o2``) and ``similarity``, for each of the ``documents``.

    ``documents`` has one row for each document, as :func:`with_vector` gives them; it is
    written to ``folder`` once. Documents with equal vectors have similarity 1.
    """
    spark = documents.sparkSession
    documents.write.parquet(folder)
    documents = spark.read.schema(documents.schema).parquet(folder)
    # enough documents of each vector to fill any list, one more for a document that finds itself
    some = documents.withColumn("_n", F.row_number().over(Window.partitionBy("vector").orderBy(*DOC_ID))).where(F.col("_n") <= top + 1)
    members = some.groupBy("vector").agg(F.array_sort(F.collect_list(F.struct(*DOC_ID))).alias("members"))
    distinct = some.where(F.col("_n") == 1).select("vector", "terms")
    pairs = similar_vectors(distinct, top).unionByName(distinct.select("vector", F.col("vector").alias("other"), F.lit(2.0).alias("similarity")))
    found = pairs.join(members.withColumnRenamed("vector", "other"), "other").groupBy("vector").agg(
        F.sort_array(F.collect_list(F.struct("similarity", "other", "members")), asc=False).alias("found"))
    ranked = F.flatten(F.transform("found", lambda f: F.transform(f["members"], lambda m: F.struct(
        m[DOC_ID[0]].alias("o1"), m[DOC_ID[1]].alias("o2"), F.least(f["similarity"], F.lit(1.0)).alias("similarity")))))
    lists = found.select("vector", ranked.alias("others"))
    others = F.filter("others", lambda o: (o["o1"] != F.col(DOC_ID[0])) | (o["o2"] != F.col(DOC_ID[1])))
    return documents.join(lists, "vector").select(*DOC_ID, F.posexplode(F.slice(others, 1, top)).alias("_at", "_o")).select(
        *DOC_ID, (F.col("_at") + 1).alias("rank"), "_o.*")
