"""Texts tagged with every name of a dictionary of any size.

A name is found by its key, its first two words (or its only one, or for a name without words its
first character), among the keys of the text. So texts meet only the few names that can occur in
them; those are then looked up letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobpulse.functions.text import WORD_CLASS
from jobpulse.operators.text_features import DOC_ID, doc_id
from jobpulse.session import work_dir

BROADCAST_NAMES = 200_000  # a dictionary of up to so many names is sent to every task; a larger one is joined by shuffle


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{WORD_CLASS}+"), 0)


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))


def name_key(name: Column) -> Column:
    """What a text must have among its keys to hold the name."""
    words = _words(name)
    return F.when(F.size(words) == 0, F.substring(name, 1, 1)).otherwise(F.array_join(F.slice(words, 1, 2), " "))


def text_keys(text: Column) -> Column:
    """All words, pairs of neighbouring words and other characters of a text, each once."""
    words = _words(text)
    others = F.split(F.regexp_replace(text, WORD_CLASS, ""), "")
    return F.array_distinct(F.concat(words, F.filter(_pairs(words), lambda pair: pair.isNotNull()), others))


def names_whole(text: Column, name: Column) -> Column:
    """Does the text hold the name with no letter, digit or underscore directly before or after it."""
    quoted = F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    return text.contains(name) & F.regexp_like(text, F.concat(
        F.lit(rf"(?<!{WORD_CLASS})\Q"), quoted, F.lit(rf"\E(?!{WORD_CLASS})")))


def tag_texts(rows: DataFrame, text: str, names: DataFrame, out: str) -> DataFrame:
    """``rows`` with the list ``out`` of all ``names`` (one column, lower case) that their text holds, sorted.

    Equal texts are searched once. A null or empty text holds nothing. The dictionary is written to the
    work folder first and counted there. Texts and their keys are many times larger than their compressed
    files suggest, so the joins are told never to send them to every task.
    """
    (name,) = names.columns
    lowered = rows.withColumn("_text", F.lower(F.coalesce(F.col(text), F.lit(""))))
    marked = lowered.select("*", *doc_id(["_text"]))
    texts = marked.select(*DOC_ID, "_text").dropDuplicates(DOC_ID)
    path = work_dir(rows.sparkSession, "tag-names")
    names.where(F.col(name) != "").distinct().select(F.col(name).alias("_name"), name_key(F.col(name)).alias("_key")).write.parquet(path)
    known = rows.sparkSession.read.schema("_name STRING, _key STRING").parquet(path)
    known = known.hint("broadcast" if known.count() <= BROADCAST_NAMES else "merge")
    met = (texts.select(*DOC_ID, F.explode(text_keys(F.col("_text"))).alias("_key")).join(known, "_key")
           .groupBy(*DOC_ID).agg(F.collect_set("_name").alias("_names")))
    found = texts.join(met.hint("merge"), DOC_ID).select(*DOC_ID, F.array_sort(
        F.filter("_names", lambda one: names_whole(F.col("_text"), one))).alias(out))
    return marked.join(found.hint("merge"), DOC_ID, "left").select(
        *[F.col(c) for c in rows.columns], F.coalesce(F.col(out), F.array().cast("array<string>")).alias(out))
