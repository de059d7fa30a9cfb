"""Benchmark decontamination: find test-item passages in training documents and remove them.

Texts are reduced to lower-cased words. Of every run of ten words, one run of five starts
at a word number divisible by six; so documents are scanned at every sixth word only, and
each run of five found there that also stands in a test item has its surrounding windows
compared with the items' windows word for word. Nothing is missed by the wider step.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.frames import staged, windows, words

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20  # a larger window set is joined by shuffle instead

# One word of the original text with the separators before it, and the separators at the end.
PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
TAIL = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*$"


def item_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``length``, ``window`` and ``items``, the ids of the test items that hold the window.

    An item of fewer than ``size`` words is one shorter window; one without words has none.
    """
    tokens = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where("size(w) > 0")
    found = F.when(F.size("w") < size, F.array(F.array_join("w", " "))).otherwise(windows(F.col("w"), size))
    return (tokens.select("item_id", F.least(F.size("w"), F.lit(size)).alias("length"), F.explode(found).alias("window"))
            .groupBy("length", "window").agg(F.collect_set("item_id").alias("items")))


def _scan(tokens: DataFrame, known: DataFrame, length: int, bounded: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``doc_id``, ``start`` and ``items`` of every run of ``length`` words that is a known window."""
    seed = (length + 1) // 2
    step = length - seed + 1
    before = step - 1

    def part(anchor: Column) -> Column:
        around = F.array(*[F.get("w", anchor + k) for k in range(-before, length)])
        return F.struct(anchor.alias("anchor"), around.alias("around"))

    anchors = F.when(F.size("w") >= length, F.sequence(F.lit(0), F.size("w") - seed, F.lit(step)))
    scanned = tokens.select("doc_id", F.explode(F.transform(anchors, part)).alias("p")).select(
        "doc_id", "p.*", F.concat_ws(" ", *[F.get("p.around", F.lit(before + k)) for k in range(seed)]).alias("seed"))
    own = known.where(F.col("length") == length)
    seeds = own.select(F.explode(windows(F.split("window", " "), seed)).alias("seed")).distinct()
    near = scanned.join(bounded(seeds), "seed").select("doc_id", F.explode(F.array(*[
        F.struct((F.col("anchor") - before + k).alias("start"), F.when(
            F.get("around", F.lit(k)).isNotNull() & F.get("around", F.lit(k + length - 1)).isNotNull(),
            F.concat_ws(" ", *[F.get("around", F.lit(k + i)) for i in range(length)])).alias("window"))
        for k in range(step)])).alias("p")).select("doc_id", "p.*")
    return near.join(bounded(own), "window").select("doc_id", "start", "items")


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
               broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Per ``doc_id`` of ``docs``: ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``spans`` lists the hit runs as word numbers (start from 0, end exclusive), one entry
    for each window found; ``n_hit`` counts the words inside any of them; ``items`` holds
    the ids, as sorted strings, of the items with windows there. Null, empty and wordless texts have no words; an item with a
    null id hits words but is not listed; exact repeats of a document count once; an
    empty ``benchmark`` hits nothing. Other columns are ignored.
    """
    known = staged(item_windows(benchmark, size), "item-windows")
    total, lengths = known.agg(F.sum(F.octet_length("window") + 40 + 24 * F.size("items")), F.collect_set("length")).first()
    bounded = F.broadcast if (total or 0) <= broadcast_bytes else (lambda table: table)
    tokens = docs.select("doc_id", words(F.col("text")).alias("w"))
    hits = None
    for length in sorted(lengths):  # at most ``size`` values, nearly always one
        found = _scan(tokens, known, length, bounded).select(
            "doc_id", F.struct("start", (F.col("start") + length).alias("end")).alias("span"), "items")
        hits = found if hits is None else hits.union(found)
    counted = tokens.groupBy("doc_id").agg(F.max(F.size("w")).cast("long").alias("n_words"))
    if hits is None:
        return counted.select("*", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items"),
                              F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    leaks = hits.groupBy("doc_id").agg(F.sort_array(F.collect_set("span")).alias("spans"),
                                       F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("until")), lambda seen, span: F.struct(
        (seen.hit + F.greatest(F.lit(0), span.end - F.greatest(span.start, seen.until))).alias("hit"),
        F.greatest(seen.until, span.end).alias("until")), lambda seen: seen.hit)
    return counted.join(leaks, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"))


def drop_leaking_documents(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold any test-item window."""
    leaking = find_leaks(docs, benchmark, size).where("n_hit > 0").select("doc_id")
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)


def cut_leaking_spans(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with the hit words, and the separators before them, cut out of ``text``."""
    leaking = find_leaks(docs, benchmark, size).where("n_hit > 0").select("doc_id", F.col("spans").alias("_spans"))
    pieces = F.regexp_extract_all("text", F.lit(PIECE), F.lit(0))
    rest = F.filter(pieces, lambda piece, n: ~F.exists("_spans", lambda span: (span.start <= n) & (n < span.end)))
    cut = F.concat(F.array_join(rest, ""), F.regexp_extract("text", TAIL, 0))
    joined = docs.join(leaking, "doc_id", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)).select(docs.columns)
