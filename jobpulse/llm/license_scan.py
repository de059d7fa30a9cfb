"""License notices in documents, found by diagonal voting.

Every rolling pair of words of a document is joined to the places of the same pair in
the notice templates. Each match votes for a diagonal: document position minus template
position. A verbatim notice puts all its votes on one diagonal; words inserted, dropped
or changed move votes to neighbouring diagonals, which are merged before the span is
verified against the template.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse.llm.frames import windows, words

GRAM_WORDS = 2
SLACK = 3  # largest step between neighbouring diagonals that still merge
COVERAGE = 0.7  # share of a template's word pairs that a span must hold

# Phrases that count wherever their words stand consecutively.
PHRASES = [
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
]

# Notices that may be reworded a little; several may share a label. The words in brackets name
# the license and must all be there. Whole license texts are known by their titles and first sentences.
NOTICES = [
    ("apache-2.0", "licensed under the [apache license] version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("apache-2.0", "[apache license version 2.0] january 2004"),
    ("mit", "released under the [mit license]"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("gpl-2.0", "this work is licensed under the [gnu general public license version 2]"),
    ("gpl-2.0", "[gnu general public license version 2] june 1991"),
    ("gpl-3.0", "this work is licensed under the [gnu general public license version 3]"),
    ("gpl-3.0", "[gnu general public license version 3] 29 june 2007"),
    ("lgpl-3.0", "this work is licensed under the [gnu lesser general public license version 3]"),
    ("lgpl-3.0", "[gnu lesser general public license version 3] 29 june 2007"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the [gnu general public license] as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("mpl-2.0", "this source code form is subject to the terms of the [mozilla public license]"),
    ("mpl-2.0", "licensed under the [mozilla public license] version 2.0"),
    ("epl-2.0", "licensed under the [eclipse public license] version 2.0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("cc-by-nc", "licensed under [cc by nc] 4.0"),
    ("cc-by", "licensed under a [creative commons attribution] license"),
    ("cc-by-sa", "licensed under a [creative commons attribution sharealike] license"),
]


def _needs(text: str) -> list[int]:
    """Places of the word pairs inside the brackets of a template."""
    before, _, rest = text.partition("[")
    first, inside = (len([w for w in re.split(r"[^0-9a-z]+", part) if w]) for part in (before, rest.partition("]")[0] if rest else ""))
    return list(range(first, first + inside - 1))


def template_positions(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """``pair``, its ``place`` in the ``template``, the template's ``label``, kind, number of pairs and those it ``needs``."""
    listed = [(n, label, text, n < len(phrases), _needs(text)) for n, (label, text) in enumerate([*phrases, *notices])]
    templates = spark.createDataFrame(listed, "template int, label string, text string, phrase boolean, needs array<int>")
    tokens = templates.withColumn("w", words(F.col("text")))
    return tokens.select("template", "label", "phrase", "needs", (F.size("w") - GRAM_WORDS + 1).alias("pairs"),
                         F.posexplode(windows(F.col("w"), GRAM_WORDS)).alias("place", "pair"))


def _held(votes: Column) -> Column:
    """How many different places of a template the votes hold; none unless they hold those it needs."""
    places = F.array_distinct(F.flatten(F.transform(votes, lambda v: v.places)))
    return F.when(F.size(F.array_except("needs", places)) == 0, F.size(places)).otherwise(0)


def find_notices(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per notice found: ``doc_id``, ``label``, ``phrase``, ``start`` (word number), ``coverage``.

    A phrase of at least two words is found wherever its words stand consecutively; a
    notice where neighbouring diagonals hold at least ``COVERAGE`` of its word pairs within
    about its own length, those that name the license among them. Of spans that overlap, whatever their
    license, the one that holds most stays. Very long texts are scanned like others. The templates are parameters, so the table that is
    broadcast is as small as they are. Null and wordless texts hold nothing.
    """
    known = template_positions(docs.sparkSession, phrases, notices)
    vocabulary = [[text for text, in known.select(F.split("pair", " ")[k]).distinct().collect()] for k in range(GRAM_WORDS)]
    # pairs with a word that no template has in that place cannot match and are not joined
    starts = F.filter(F.sequence(F.lit(0), F.size("w") - GRAM_WORDS), lambda at: (
        F.get("w", at).isin(vocabulary[0]) & F.get("w", at + 1).isin(vocabulary[1])))
    tokens = docs.select("doc_id", words(F.col("text")).alias("w")).where(F.size("w") >= GRAM_WORDS)
    pairs = tokens.select("doc_id", F.explode(F.transform(starts, lambda at: F.struct(
        at.alias("at"), F.concat_ws(" ", F.get("w", at), F.get("w", at + 1)).alias("pair")))).alias("p")).select("doc_id", "p.*")
    votes = (pairs.join(F.broadcast(known), "pair")
             .groupBy("doc_id", "template", "label", "phrase", "pairs", "needs", (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.collect_set("place").alias("places")))
    exact = votes.where("phrase and size(places) = pairs").select(
        "doc_id", "label", "phrase", F.col("diagonal").alias("start"), F.lit(1.0).alias("coverage"))
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > SLACK).cast("int"), F.lit(0))
    runs = votes.where("not phrase").withColumn("apart", apart).withColumn("run", F.sum("apart").over(along))
    merged = (runs.groupBy("doc_id", "template", "label", "phrase", "pairs", "needs", "run")
              .agg(F.array_sort(F.collect_list(F.struct("diagonal", "places"))).alias("votes"))
              .where(_held(F.col("votes")) >= COVERAGE * F.col("pairs")))
    # A run can be wider than a notice, so spans of bounded width are tried from each of its diagonals.
    spans = merged.withColumn("spans", F.transform("votes", lambda v, n: F.struct(
        _held(F.filter(F.slice("votes", n + 1, F.col("pairs") + 1), lambda x: x.diagonal - v.diagonal <= F.col("pairs"))).alias("held"),
        (-v.diagonal).alias("back"))))
    best = F.filter("spans", lambda s, n: (s.held >= COVERAGE * F.col("pairs")) & ~F.exists(
        F.slice("spans", F.greatest(n - F.col("pairs"), F.lit(0)) + 1, 2 * F.col("pairs") + 1),
        lambda other: (F.abs(other.back - s.back) <= F.col("pairs")) & (other > s)))
    verified = spans.select("doc_id", "template", "label", "phrase", "pairs", F.explode(best).alias("span")).select(
        "doc_id", "label", "phrase", (-F.col("span.back")).alias("start"), (F.col("span.held") / F.col("pairs")).alias("coverage"),
        "pairs", F.struct("span.held", (F.col("span.held") / F.col("pairs")).alias("share"), -F.col("template")).alias("weight"))
    # overlapping notices of different templates: only the heaviest tells the license
    reach = max(len(text.split()) for _, text in notices) * 2
    beside = F.collect_list(F.struct("start", "pairs", "weight")).over(
        Window.partitionBy("doc_id").orderBy("start").rangeBetween(-reach, reach))
    alone = verified.withColumn("beside", beside).where(~F.exists("beside", lambda other: (
        (other.weight > F.col("weight")) & (other.start <= F.col("start") + F.col("pairs")) & (F.col("start") <= other.start + other.pairs))))
    return exact.union(alone.select(exact.columns))


def scan_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per ``doc_id``: ``n_words``, phrase places and labels, all labels and the best coverage.

    Documents without a notice keep their row with zero counts, empty label lists and
    score 0. Exact repeats of a document count once.
    """
    counted = docs.groupBy("doc_id").agg(F.max(F.size(words(F.col("text")))).cast("long").alias("n_words"))
    found = find_notices(docs, phrases, notices).distinct()
    start = F.when(F.col("phrase"), F.col("start"))
    per_doc = found.groupBy("doc_id").agg(
        F.count_if("phrase").alias("n_phrases"), F.min(start).cast("long").alias("first_word"),
        F.max(start).cast("long").alias("last_word"),
        F.array_sort(F.collect_set(F.when(F.col("phrase"), F.col("label")))).alias("phrase_labels"),
        F.array_sort(F.collect_set("label")).alias("labels"), F.max("coverage").alias("score"))
    none = F.array().cast("array<string>")
    return counted.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_phrases", F.lit(0)).alias("n_phrases"), "first_word", "last_word",
        F.coalesce("phrase_labels", none).alias("phrase_labels"), F.coalesce("labels", none).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
