"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def balanced_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About ``per_label`` rows of each label (all of a rarer one), the same ones every time.

    A row is taken by a hash of its ``key``, so no sort or single task is needed.
    """
    share = rows.groupBy(label).agg((F.lit(float(per_label)) / F.count("*")).alias("_share"))
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000
    return rows.join(F.broadcast(share), label).where(place < F.col("_share")).drop("_share")


def fold(key: str, folds: int):
    """Remainder of the CRC-32 of the key's text; which rows a model may learn from depends on it."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def drawn_ids(labels: DataFrame, label: str, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` ids of each value 0 and 1 of ``label``: ``key``, the label, and ``place`` below ``most``.

    Only ids and labels are read, so texts can be fetched for the drawn ones alone. Rows with a
    lower place form a smaller sample of the same kind. An id with several labels has the largest.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    counts = known.groupBy(label).agg(F.count("*").alias("_n"))
    place = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) / 1_000_000 * F.col("_n")
    return known.join(F.broadcast(counts), label).select(key, label, place.alias("place")).where(F.col("place") < most)
