"""Generic DataFrame operators shared by the jobs: counts, shares, top-k, dedup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, name: str = "n") -> DataFrame:
    """Rows per exact non-null value of ``col``."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name))


def top_k(counts: DataFrame, value: str, n: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` largest counts, ties to the smaller value, numbered 1..k.

    Plans as a take-ordered: each task keeps its own k best before the final merge,
    so no shuffle of the full counts is needed.
    """
    best = counts.orderBy(F.col(n).desc(), F.col(value).asc()).limit(k)
    order = Window.orderBy(F.col(n).desc(), F.col(value).asc())
    return best.withColumn(rank, F.row_number().over(order).cast("int"))


def top_k_per_group(counts: DataFrame, group: Sequence[str], value: str, n: str, k: int,
                    rank: str = "rank") -> DataFrame:
    """The ``k`` largest counts in each group, ties to the smaller value.

    The rank filter lets Spark cut each group to k rows on the map side before the
    shuffle, so a hot group never ships more than k rows per task.
    """
    order = Window.partitionBy(*group).orderBy(F.col(n).desc(), F.col(value).asc())
    return (counts.withColumn(rank, F.row_number().over(order).cast("int"))
            .where(F.col(rank) <= k))


def with_share(counts: DataFrame, n: str, by: Sequence[str] = (), name: str = "share",
               total_name: str | None = None) -> DataFrame:
    """Add ``n`` divided by its total over the rows of each ``by`` group of an aggregated table."""
    total = F.sum(n).over(Window.partitionBy(*by)) if by else F.sum(n).over(Window.partitionBy())
    out = counts.withColumn("_total", total)
    if total_name:
        out = out.withColumn(total_name, F.col("_total"))
    return out.withColumn(name, F.col(n) / F.col("_total")).drop("_total")


def keep_last(df: DataFrame, keys: Sequence[str], order: Column, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key (nulls equal): the row with the largest ``order``.

    Written as an aggregate, not a window: the partial aggregate collapses each
    key on the map side, so a key holding a large share of rows never lands whole
    in one task.
    """
    cols = list(cols or df.columns)
    payload = [c for c in cols if c not in keys]
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), order).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*[F.col(c) for c in keys], *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*cols)


def keep_first(df: DataFrame, keys: Sequence[str], order: Column, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key (nulls equal): the row with the smallest ``order``."""
    cols = list(cols or df.columns)
    payload = [c for c in cols if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in payload]), order).alias("_best")
    agg = df.groupBy(*keys).agg(best)
    return agg.select(*[F.col(c) for c in keys], *[F.col(f"_best.{c}").alias(c) for c in payload]).select(*cols)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lower-case and strip every column name; two columns ending up with one name is an error."""
    names = [c.strip().lower() for c in df.columns]
    clash = sorted({n for n in names if names.count(n) > 1})
    if clash:
        raise ValueError(f"column names collide after normalising: {clash}")
    return df.toDF(*names)


def filter_allowlist(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``col`` equals, case-sensitively, one of ``values`` (a set lookup)."""
    return df.where(F.col(col).isin(list(values)))


def null_shares(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: the row count and the share of missing values, in one pass.

    Null is missing, and so is NaN in floating-point columns; '' is a value. With
    no rows the share is null.
    """
    cols = list(cols or df.columns)
    kinds = dict(df.dtypes)

    def missing(c: str) -> Column:
        m = F.col(c).isNull()
        return m | F.isnan(F.col(c)) if kinds[c] in ("double", "float") else m

    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.avg(missing(c).cast("double")).alias(c) for c in cols])
    stacked = agg.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_share")) for c in cols])).alias("s"))
    return stacked.select(F.col("s.column_name").alias("column_name"), F.col("_rows").cast("bigint").alias("rows"),
                          F.col("s.null_share").alias("null_share"))
