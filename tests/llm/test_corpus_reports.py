"""Every column of the corpus reports against a plain restatement of its rules, on small tables made up here."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from jobpulse.llm import queries

# addresses and numbers made up for the test
PERSONAL = [
    "mail a.b@example.org or c@example.net, host 10.0.0.7, call +1 (202) 555-0147",
    "4111 1111 1111 1111 then +44 20 7946 0958 then x@y.example and 192.168.1.300",
    "1.2.3.4 5.6.7.8 9.9.9.9", "no data", "", None, "4111-1111-1111-1112 is no card", "é😀 z@w.example 5500 0000 0000 0004",
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit() and c.isascii()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def test_personal_data_counts_and_digest(spark, tmp_path):
    spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_personal_data(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(len(PERSONAL)))
    for doc_id, text in enumerate(PERSONAL):
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern) in enumerate(PATTERNS.items())
                 for m in re.finditer(pattern, text or "") if _valid(kind, m[0])]
        listed = [name for _, _, name in sorted(spans)]
        for kind in PATTERNS:
            assert got[doc_id][f"n_{kind}"] == sum(name.startswith(kind) for name in listed), (doc_id, kind)
        assert got[doc_id].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(got[doc_id].spans.split(",")) | {""}


def test_toxic_texts_are_found_without_false_alarms(spark, sf_dir):
    folder = sf_dir.replace("sf0.01", "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").join(langs, "doc_id")
    flagged = {(r.lang, r.toxic): r.share for r in found.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert all(share <= 0.03 for (_, toxic), share in flagged.items() if toxic == 0), flagged
    assert flagged["en", 1] >= 0.45 and all(share >= 0.3 for (_, toxic), share in flagged.items() if toxic == 1), flagged
