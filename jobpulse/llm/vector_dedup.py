"""Near-duplicate vectors through an inverted multi-index.

Two codebooks, one for each half of the vectors, form a grid of cells. A vector lies in
the cell of its nearest centroids and visits further cells in order of distance
(multi-sequence traversal) until a distance that reaches the target recall on a sample.
Everything met there is verified by its cosine in double precision. Vectors of different
length have no cosine, so each length has an index of its own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.components import connected_components
from jobpulse.llm.frames import staged

SAMPLE = 6000  # vectors that codebooks and traversal distance are fitted on
TARGET_RECALL = 0.99
CELL_ROWS = 64  # wanted mean number of vectors in a cell
MOST_CENTROIDS = 512  # of one half
BLOCK_ROWS = 512  # mean rows of one side of a comparison task


@dataclass
class MultiIndex:
    """Centroids of both halves and how much farther than its own cell a vector looks."""

    left: np.ndarray
    right: np.ndarray
    reach: float = 0.0

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return tuple(((x**2).sum(1)[:, None] - 2 * x @ c.T + (c**2).sum(1)) for x, c in (
            (unit[:, :half], self.left), (unit[:, half:], self.right)))

    def visited(self, left: np.ndarray, right: np.ndarray) -> list[int]:
        """Cells in order of distance from one vector, its own first, up to ``reach``."""
        a, b = np.argsort(left), np.argsort(right)
        x, y = left[a], right[b]
        limit, cells, queue, queued = x[0] + y[0] + self.reach, [], [(x[0] + y[0], 0, 0)], {(0, 0)}
        while queue:
            distance, i, j = heapq.heappop(queue)
            if distance > limit:
                break
            cells.append(int(a[i]) * len(b) + int(b[j]))
            for n in ((i + 1, j), (i, j + 1)):
                if n[0] < len(a) and n[1] < len(b) and n not in queued:
                    queued.add(n)
                    heapq.heappush(queue, (x[n[0]] + y[n[1]], *n))
        return cells


def _centroids(points: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    centres = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(8):
        nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        for k in range(len(centres)):
            if (own := nearest == k).any():
                centres[k] = points[own].mean(0)
    return centres


def fit_index(unit: np.ndarray, rows: int, threshold: float) -> MultiIndex:
    """Codebooks for ``rows`` vectors from a sample of them, scaled to length one.

    The reach comes from the sample's own similar pairs and from copies of its vectors
    turned away until their cosine is just ``threshold``, the farthest that links.
    """
    rng = np.random.default_rng(1)
    half = (unit.shape[1] + 1) // 2
    count = int(np.clip(np.sqrt(rows / CELL_ROWS), 1, MOST_CENTROIDS))
    index = MultiIndex(_centroids(unit[:, :half], count, rng), _centroids(unit[:, half:], count, rng))
    noise = rng.normal(size=unit.shape)
    noise -= (noise * unit).sum(1, keepdims=True) * unit
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-12)
    pairs = [(unit, threshold * unit + np.sqrt(1 - threshold**2) * noise)]
    i, j = np.nonzero(np.triu(unit @ unit.T >= threshold, 1))
    if len(i):
        pairs.append((unit[i], unit[j]))
    needed = 0.0
    for one, other in pairs:
        (a, b), (c, d) = index.distances(one), index.distances(other)
        rows_of = np.arange(len(one))
        farther = a[rows_of, c.argmin(1)] + b[rows_of, d.argmin(1)] - a.min(1) - b.min(1)
        needed = max(needed, float(np.quantile(farther, TARGET_RECALL)))
    index.reach = needed + 1e-9
    return index


def _unit(vectors: list) -> np.ndarray:
    values = np.array(vectors, np.float64)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _compare(indexes: dict[int, MultiIndex], threshold: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        index = indexes[key[0].as_py()]
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        unit, own = _unit(table["embedding"].to_pylist()), table["own"].to_numpy(zero_copy_only=False)
        second = table["side"].to_numpy(zero_copy_only=False)
        asks, holds = np.flatnonzero(~second), np.flatnonzero(second & own)
        linked = (unit[asks] @ unit[holds].T >= threshold) & (ids[asks][:, None] != ids[holds])
        found = linked @ copies[holds]
        # the other direction is counted here only if the held vector does not visit the asking one's cell
        left, right = index.distances(unit)
        i, j = left.argmin(1), right.argmin(1)
        looks = (left[holds][:, i[asks]] + right[holds][:, j[asks]]
                 <= (left.min(1) + right.min(1))[holds][:, None] + index.reach).T
        back = (linked & ~looks).T @ copies[asks]
        # links that span each connected group of this comparison
        name = ids[holds].copy()
        least = ids[asks].copy()
        while linked.any():
            least = np.minimum(least, np.where(linked, name, np.iinfo(np.int64).max).min(1))
            lower = np.minimum(name, np.where(linked, least[:, None], np.iinfo(np.int64).max).min(0))
            if (lower == name).all():
                break
            name = lower
        return pa.table({"vec_id": np.concatenate([ids[asks], ids[holds]]), "links": np.concatenate([found, back]).astype(np.int64),
                         "other": np.concatenate([least, name])}).filter(pa.array(np.concatenate([linked.any(1), linked.any(0)])))

    return compare


def _fit_indexes(classes: DataFrame, threshold: float) -> dict[int, MultiIndex]:
    """An index for each length of ``classes``; vectors too few for a second cell need no sample."""
    indexes = {}
    for length, total in classes.groupBy(F.size("embedding")).count().collect():
        half = (length + 1) // 2
        indexes[length] = MultiIndex(np.zeros((1, half)), np.zeros((1, length - half)))
        if total >= 4 * CELL_ROWS:
            taken = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / total
            sample = classes.where((F.size("embedding") == length) & taken).select("vec_id", "embedding").toArrow()
            if len(sample):
                indexes[length] = fit_index(_unit(sample.sort_by("vec_id")["embedding"].to_pylist()), total, threshold)
    return indexes


def _part(count: str) -> Column:
    """The block of a vector among ``count`` blocks of a cell."""
    return F.pmod(F.xxhash64("vec_id"), F.col(count)).cast("int")


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links of cosine >= ``threshold`` among ``vectors`` (``vec_id``, ``embedding``; other columns are ignored).

    Returns ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable, itself included) and ``kept`` for every row. A vector that is null,
    empty, zero or holds a null or non-finite component links with nothing; all others are
    compared with those of their own length. Equal vectors are compared once for all.
    The index of a length is fitted on about ``SAMPLE`` vectors and holds every one.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists("embedding", lambda x: x != 0), F.lit(False))
    valid = rows.where(sound)
    classes = staged(valid.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    alone = rows.where(~sound).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    indexes = _fit_indexes(classes, threshold)
    if not indexes:
        return alone

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, cells = batch["embedding"].to_pylist(), [None] * len(batch)
            lengths = np.array([len(v) for v in vectors])
            for length in np.unique(lengths):
                at, index = np.flatnonzero(lengths == length), indexes[int(length)]
                for k, a, b in zip(at, *index.distances(_unit([vectors[k] for k in at]))):
                    cells[k] = index.visited(a, b)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))],
                                             names=["vec_id", "copies", "embedding", "cells"])

    placed = staged(classes.select("vec_id", "copies", "embedding").mapInArrow(
        place, "vec_id long, copies long, embedding array<double>, cells array<long>"), "cells")
    visits = placed.select(F.size("embedding").alias("length"), "vec_id", "copies", "embedding", F.posexplode("cells").alias("n", "cell")).withColumn("own", F.col("n") == 0)
    sizes = visits.groupBy("length", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("asking"),
                                       F.ceil(F.count_if("own") / BLOCK_ROWS).cast("int").alias("held")).where("held > 0")
    dealt = visits.join(sizes, ["length", "cell"])
    columns = ["length", "cell", "first", "second", "vec_id", "copies", "embedding", "own", "side"]
    asking = dealt.withColumn("first", _part("asking")).withColumn("second", F.explode(F.sequence(F.lit(0), F.col("held") - 1)))
    held = dealt.where("own").withColumn("second", _part("held")).withColumn("first", F.explode(F.sequence(F.lit(0), F.col("asking") - 1)))
    both = asking.withColumn("side", F.lit(False)).select(columns).union(
        held.withColumn("side", F.lit(True)).select(columns))
    met = staged(both.groupBy("length", "cell", "first", "second").applyInArrow(
        _compare(indexes, threshold), "vec_id long, links long, other long"), "vector-links")
    groups = connected_components(met.select("vec_id", "other")).withColumnRenamed("id", "vec_id")
    per_class = (classes.join(met.groupBy("vec_id").agg(F.sum("links").alias("links")), "vec_id", "left").join(groups, "vec_id", "left")
                 .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "vec_id").alias("component_id")))
    joined = valid.join(per_class, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return joined.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))).union(
        alone)
