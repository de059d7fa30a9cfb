"""Role groups learned from descriptions: a naive Bayes classifier made of Spark aggregates.

For every word and pair of neighbouring words, the training rows of each group that hold it are
counted; a description gets the group under which its words are likeliest. Weights are whole
millionths, so that sums come out the same in any order and equal texts get equal predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.text import WORD_CLASS

MOST_TERMS = 50_000  # of the most frequent words and pairs; a bound on what every task is sent
SMOOTHING = 1.0
UNIT = 1_000_000


def terms_of(text: Column) -> Column:
    """The distinct words of a text and pairs of neighbouring words, lower-cased."""
    words = F.regexp_extract_all(F.lower(text), F.lit(f"{WORD_CLASS}+"), 0)
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_distinct(F.concat(words, pairs))


def learn_groups(train: DataFrame, text: str, group: str) -> tuple[list[tuple[str, float]], DataFrame | None]:
    """Groups with their share of the training rows, and for each term its weight in every group (``g0``, ``g1``, ...)."""
    counts = train.groupBy(group).count().orderBy(group).collect()  # one row per group
    total = sum(r["count"] for r in counts)
    groups = [(r[group], r["count"] / total) for r in counts]
    if not groups:
        return groups, None
    held = [F.count_if(F.col(group) == name).alias(f"g{k}") for k, (name, _) in enumerate(groups)]
    terms = (train.select(group, F.explode(terms_of(F.col(text))).alias("term")).groupBy("term").agg(F.count("*").alias("n"), *held)
             .orderBy(F.desc("n"), "term").limit(MOST_TERMS))
    # how much more often than expected a group's rows hold the term; terms too rare to tell weigh little
    weights = [F.round(F.log((F.col(f"g{k}") + SMOOTHING) / (F.col("n") * share + SMOOTHING)) * UNIT).cast("long").alias(f"g{k}")
               for k, (_, share) in enumerate(groups)]
    return groups, terms.select("term", *weights)


def predict_groups(texts: DataFrame, text: str, key: list[str], groups: list[tuple[str, float]], weights: DataFrame | None) -> DataFrame:
    """``key``, ``predicted_group`` and ``confidence`` of each row; null if nothing was learned. Ties go to the first group."""
    if weights is None:
        return texts.select(*key, F.lit(None).cast("string").alias("predicted_group"), F.lit(None).cast("double").alias("confidence"))
    sums = [F.coalesce(F.sum(f"g{k}"), F.lit(0)).alias(f"g{k}") for k in range(len(groups))]
    found = texts.select(*key, F.explode_outer(terms_of(F.col(text))).alias("term")).join(F.broadcast(weights), "term", "left")
    scores = found.groupBy(*key).agg(*sums).select(*key, F.array(*[
        (F.col(f"g{k}") / UNIT + F.log(F.lit(share))) for k, (_, share) in enumerate(groups)]).alias("scores"))
    best = F.array_max("scores")
    odds = F.aggregate("scores", F.lit(0.0), lambda total, s: total + F.exp(s - best))
    names = F.array(*[F.lit(name) for name, _ in groups])
    return scores.select(*key, F.get(names, (F.array_position("scores", best) - 1).cast("int")).alias("predicted_group"),
                         (1 / odds).alias("confidence"))
