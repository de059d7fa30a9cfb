"""DataFrame helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.session import work_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# ASCII characters that are no part of a word. Digits, letters and every non-ASCII character are.
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage and keeps the rows safe from lost executors; later steps can
    read them several times without computing them again.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Only A-Z become lower case; every other character stays."""
    return F.translate(text, UPPER, UPPER.lower())


def words(text: Column) -> Column:
    """The lower-cased words of a text in order; a null text has none."""
    spaced = F.translate(text, UPPER + SEPARATORS, UPPER.lower() + " " * len(SEPARATORS))
    return F.array_remove(F.split(F.coalesce(spaced, F.lit("")), " "), "")


def windows(tokens: Column, size: int) -> Column:
    """The text of every run of ``size`` consecutive words; fewer words than that have none."""
    starts = F.when(F.size(tokens) >= size, F.sequence(F.lit(0), F.size(tokens) - size))
    return F.transform(starts, lambda start: F.concat_ws(" ", *[F.get(tokens, start + k) for k in range(size)]))


def all_finite(vector: Column) -> Column:
    """Whether a vector is there and has no null, infinite or undefined component."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def sha256_of_list(items: Column) -> Column:
    """Lower-case hex digest of the comma-joined strings."""
    return F.sha2(F.array_join(items, ","), 256)
