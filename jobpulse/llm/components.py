"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.frames import staged


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return (both.join(smallest, "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are linked to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link: ``id`` and ``component``, the smallest id reachable.

    ``links`` has two id columns; direction, repeats and self links do not matter, and
    links with a null end are ignored. Alternates two relinking steps that keep
    components intact until every node points at its smallest member, which takes
    about log(longest chain) passes. Only counts reach the driver; a hub's links are
    relinked by joins, never gathered in one place. No links give an empty table.
    """
    one, two = (F.col(c) for c in links.columns[:2])
    edges = links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"), (one != two).alias("differ"))
    edges = staged(edges.where("differ").select("a", "b").distinct(), "links")
    seen = _fingerprint(edges)
    while seen[0]:
        edges = staged(_small_star(_large_star(edges)), "links")
        now = _fingerprint(edges)
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
