"""Description tokens, TF-IDF weights and ranked keywords.

Documents are identified by a 128-bit id hashed from their key columns (two
64-bit xxHash values with different seeds, null flags included), so the long key
text is not carried through the per-term shuffles; results are joined back to the
key columns once at the end.

Plan shape: tokens are counted per (document, term) with a map-side partial
aggregate; the vocabulary (at most ``max_features`` rows, a proven bound) is
broadcast back; one shuffle by document then serves the norm, the weights and the
keyword ranking, with at most ``max_features`` terms per document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.functions.text import WORD_CLASS
from jobpulse.operators.common import top_k

DOC_ID = ["_d1", "_d2"]


def doc_id(cols: Sequence[str]) -> list[Column]:
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return [F.xxhash64(F.lit("d1"), *parts).alias("_d1"), F.xxhash64(F.lit("d2"), *parts).alias("_d2")]


def with_doc_id(docs: DataFrame, key: Sequence[str]) -> DataFrame:
    return docs.select("*", *doc_id(key))


def term_counts(docs: DataFrame, text: str = "description", stop_words=None, by: Sequence[str] = DOC_ID) -> DataFrame:
    """(document, term, n): maximal runs of letters, digits and underscores of the lower-cased
    text, at least two characters long, stop words removed. ``by`` names the document's columns."""
    stop_words = stop_words if stop_words is not None else defaults.STOP_WORDS
    lowered = F.lower(F.coalesce(F.col(text), F.lit("")))
    tokens = docs.select(*by, F.explode(F.regexp_extract_all(lowered, F.lit(f"{WORD_CLASS}+"), 0)).alias("term"))
    kept = tokens.where((F.length("term") >= 2) & ~F.col("term").isin(list(stop_words)))
    return kept.groupBy(*by, "term").agg(F.count(F.lit(1)).alias("n"))


def term_totals(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per term (and ``by``): its total count and the number of documents that hold it."""
    return counts.groupBy(*by, "term").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("doc_freq"))


def vocabulary(counts: DataFrame, max_features: int = defaults.MAX_FEATURES) -> DataFrame:
    """The ``max_features`` terms with the largest total count, ties to the smaller term."""
    return top_terms(term_totals(counts), max_features)


def top_terms(totals: DataFrame, max_features: int = defaults.MAX_FEATURES) -> DataFrame:
    return top_k(totals, "term", "total", max_features).select("rank", "term", "total", "doc_freq")


def weighted_terms(counts: DataFrame, vocab: DataFrame, n_docs: Column) -> DataFrame:
    """Per document: the list of (term, weight) over vocabulary terms, L2-normalised.

    weight = n * (ln((1 + N) / (1 + doc_freq)) + 1) / norm.
    """
    idf = F.log((F.lit(1.0) + n_docs) / (F.lit(1.0) + F.col("doc_freq"))) + F.lit(1.0)
    # the vocabulary holds at most max_features rows
    raw = (counts.join(F.broadcast(vocab.select("term", "doc_freq")), "term")
           .select(*DOC_ID, "term", (F.col("n") * idf).alias("raw")))
    per_doc = raw.groupBy(*DOC_ID).agg(F.collect_list(F.struct("term", "raw")).alias("terms"))
    norm = F.sqrt(F.aggregate("terms", F.lit(0.0), lambda acc, t: acc + t["raw"] * t["raw"]))
    return per_doc.select(*DOC_ID, F.transform("terms", lambda t: F.struct(
        t["term"].alias("term"), (t["raw"] / norm).alias("weight"))).alias("terms"))


def weight_rows(docs: DataFrame, weighted: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per document and term, with the document's ``key`` columns."""
    exploded = weighted.select(*DOC_ID, F.explode("terms").alias("t"))
    return docs.join(exploded, DOC_ID).select(*key, F.col("t.term").alias("term"), F.col("t.weight").alias("weight"))


def ranked_keywords(terms: Column, boosted=None, factor: float = defaults.BOOST_FACTOR,
                    top_n: int = defaults.TOP_KEYWORDS) -> Column:
    """Terms by boosted score, highest first, positive scores only, at most ``top_n``;
    ranking uses the score rounded to 9 decimals, ties to the smaller term."""
    boosted = boosted if boosted is not None else defaults.BOOSTED_SKILLS
    boost_list = F.array(*[F.lit(s) for s in boosted])
    scored = F.transform(terms, lambda t: F.struct(
        (-F.round(F.when(F.array_contains(boost_list, t["term"]), t["weight"] * F.lit(factor))
                  .otherwise(t["weight"]), 9)).alias("neg"), t["term"].alias("term")))
    positive = F.filter(scored, lambda s: s["neg"] < 0)
    return F.transform(F.slice(F.array_sort(positive), 1, top_n), lambda s: s["term"])
