"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Blocks of vectors keep one metric tree for each part position. They are built once, staged,
and every round of codebook fitting goes down the same trees; only sums and counts of the
entries travel.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from jobpulse.llm.frames import staged
from jobpulse.llm.metric_tree import build_tree, owners

PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK_ROWS = 4096  # vectors whose trees are built and walked together


@dataclass
class Codebooks:
    """The entries of each part position, one row for each entry."""

    parts: list[np.ndarray]

    def text(self) -> str:
        """All components by part, entry and position, comma-joined."""
        return ",".join(str(v) for entries in self.parts for v in entries.ravel().tolist())


def _cut(x: np.ndarray, parts: int) -> list[np.ndarray]:
    return np.array_split(x, parts, axis=1)


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Rows dealt into blocks: the other columns as a list ``rows``, and the ``trees`` of every part position."""
    others = StructType([f for f in vectors.schema.fields if f.name != "x"])
    schema = StructType([StructField("rows", ArrayType(others)), StructField("trees", BinaryType())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                rows, vector = (column.slice(start, BLOCK_ROWS) for column in whole.columns)
                x = vector.flatten().to_numpy(zero_copy_only=False).reshape(len(vector), -1)
                held = pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)
                trees = pickle.dumps([build_tree(own) for own in _cut(x, parts)])
                yield pa.RecordBatch.from_arrays([held, pa.array([trees], pa.binary())], names=schema.names)

    named = F.struct(*[F.col(f"`{name}`") for name in others.names])
    return staged(vectors.select(named.alias("rows"), F.col("x").cast("array<long>")).mapInArrow(build, schema), "vector-trees")


def _refined(trees: DataFrame, books: Codebooks) -> Codebooks:
    """Each entry moved to the mean of the parts nearest to it, rounded down; unused entries stay."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(e), e.shape[1] + 1), np.int64) for e in books.parts]
        for batch in batches:
            for held in batch["trees"]:
                for total, entries, tree in zip(totals, books.parts, pickle.loads(held.as_py())):
                    for entry, rows, found in owners(tree, entries):
                        total[entry, :-1] += found
                        total[entry, -1] += len(rows)
        flat = np.concatenate([t.ravel() for t in totals])
        used = np.flatnonzero(flat)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], names=["place", "value"])

    shapes = [(len(e), e.shape[1] + 1) for e in books.parts]
    flat = np.zeros(sum(a * b for a, b in shapes), np.int64)
    # one number for each component of an entry
    for place, value in trees.select("trees").mapInArrow(add, "place long, value long").groupBy("place").agg(F.sum("value")).collect():
        flat[place] = value
    moved, at = [], 0
    for entries, (rows, width) in zip(books.parts, shapes):
        total = flat[at:at + rows * width].reshape(rows, width)
        at += rows * width
        moved.append(np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), entries))
    return Codebooks(moved)


def fit_codebooks(vectors: DataFrame, trees: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks that start as the parts of the vectors with the smallest ids and move to the means of their parts."""
    first = vectors.orderBy("vec_id", "x").limit(entries).select("x").collect()
    books = Codebooks(_cut(np.array([r.x for r in first], np.int64), parts))
    for _ in range(rounds):
        books = _refined(trees, books)
    return books


def _coded(trees: DataFrame, books: Codebooks, schema: StructType) -> DataFrame:
    """Every row with its ``code`` and ``error``."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                found = pickle.loads(batch["trees"][k].as_py())
                codes = np.zeros((len(found[0].rows), len(found)), np.uint8)
                error = np.zeros(len(codes), np.int64)
                for part, (tree, entries) in enumerate(zip(found, books.parts)):
                    x = _points(tree)
                    for entry, rows, _ in owners(tree, entries):
                        codes[rows, part] = entry
                    error += ((x - entries[codes[:, part]]) ** 2).sum(1)
                kept = batch["rows"][k].values.flatten()
                yield pa.RecordBatch.from_arrays([*kept, pa.array([row.tobytes().hex() for row in codes]), pa.array(error)], names=schema.names)

    return trees.mapInArrow(assign, schema)


def _points(tree) -> np.ndarray:
    """All points of a tree in the order of their rows."""
    leaves, waiting = [], [tree]
    while waiting:
        ball = waiting.pop()
        waiting += ball.inside
        if not ball.inside:
            leaves.append(ball)
    out = np.empty((len(tree.rows), len(tree.pivot)), np.int64)
    for leaf in leaves:
        out[leaf.rows] = leaf.points
    return out


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Every row of ``vectors`` with the ``code`` of its vector ``x`` (whole numbers) in place of it.

    ``code`` has two hex digits for each part, ``error`` is the squared distance to the
    coded vector, ``codebooks`` the digest of all entries. At most 256 ``entries`` are
    used, fewer if there are fewer vectors. Vectors of each length have codebooks of their own.
    Rows with a null vector are left out; repeated rows are all coded, and count as often in
    the means. Other columns are carried along, save any named like the new ones.
    """
    added = ("code", "error", "codebooks")
    rows = vectors.drop(*added).where("size(x) > 0")
    others = [StructField(f.name, f.dataType) for f in rows.schema.fields if f.name != "x"]
    schema = StructType([*others, StructField("code", StringType()), StructField("error", LongType())])
    results = []
    for (length,) in rows.select(F.size("x")).distinct().collect():  # a table holds vectors of one length, or of few
        same = rows.where(F.size("x") == length)
        trees = _blocks(same, parts)
        books = fit_codebooks(same, trees, parts, entries, rounds)
        results.append(_coded(trees, books, schema).withColumn("codebooks", F.sha2(F.lit(books.text()), 256)))
    return reduce(DataFrame.unionByName, results) if results else rows.sparkSession.createDataFrame(
        [], StructType([*schema.fields, StructField("codebooks", StringType())]))
