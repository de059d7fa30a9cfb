"""Reports over the corpus tables, one thin function of (session, input folder) for each operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobpulse.llm.chat_format import format_chats
from jobpulse.llm.decontamination import find_leaks
from jobpulse.llm.frames import all_finite, read, sha256_of_list, staged
from jobpulse.llm.html_text import extract_main_text
from jobpulse.llm.language_id import identify_languages, train_language_model
from jobpulse.llm.license_scan import scan_licenses
from jobpulse.llm.minhash_dedup import near_duplicates
from jobpulse.llm.personal_data import KINDS, find_personal_data, train_tagger
from jobpulse.llm.piece_tokens import encode_whole_documents
from jobpulse.llm.quality import score_quality, train_quality_model
from jobpulse.llm.sampling import fold
from jobpulse.llm.toxicity import score_toxicity, train_toxicity_model
from jobpulse.llm.vector_codes import compress_vectors
from jobpulse.llm.vector_dedup import near_duplicate_vectors
from jobpulse.llm.whitening import whiten_vectors

BROADCAST_LABELS = 100_000  # up to so many labels are sent to every task; more are joined by shuffle


def vector_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of each embedding and how many others it is linked with."""
    return near_duplicate_vectors(read(spark, base_dir, "embeddings"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the documents is held out from training."""
    docs = read(spark, base_dir, "documents")
    model = train_toxicity_model(docs, read(spark, base_dir, "labels").where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which items."""
    found = find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        sha256_of_list(F.col("items")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _listed(spans: str) -> Column:
    """Spans as comma-joined ``kind:start:end``."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def _number_of(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document: counts and digest of the exact patterns, and all spans."""
    docs = read(spark, base_dir, "documents")
    found = find_personal_data(docs, train_tagger(docs))
    counts = [_number_of(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page."""
    return extract_main_text(read(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repaired_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each conversation in legal turn order, rendered as text, with the repairs made."""
    return format_chats(read(spark, base_dir, "conversations"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of each document with their number and digest, and whether they decode to its text."""
    return encode_whole_documents(read(spark, base_dir, "documents")).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"), "n_parts", "digest", F.col("exact").alias("round_trip"), "tokens")


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in each document."""
    found = scan_licenses(read(spark, base_dir, "documents"))
    return found.select("doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
                        F.array_join("phrase_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of each document; a third of the documents is held out from training."""
    docs = read(spark, base_dir, "documents")
    model = train_language_model(docs.where(fold("doc_id", 3) != 1))
    return identify_languages(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of each document and whether it is the one to keep."""
    return near_duplicates(read(spark, base_dir, "documents"))


def _whole_numbers(spark: SparkSession, base_dir: str, scale: int, shift: int = 0) -> DataFrame:
    """Usable embeddings with their components scaled and rounded down, as ``x``."""
    rows = read(spark, base_dir, "embeddings").where(all_finite(F.col("embedding")))
    return rows.select("vec_id", "label", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale) + shift).alias("x"))


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four-byte code of each embedding, its error, and the error of all embeddings of its label."""
    coded = staged(compress_vectors(_whole_numbers(spark, base_dir, 1024)), "vector-codes")
    totals = staged(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors").withColumnRenamed("label", "of")
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.col("codebooks").alias("codebooks_sha256"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sixteen leading whitened components of each embedding."""
    return whiten_vectors(_whole_numbers(spark, base_dir, 64, 1_000_000))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of each document; a third of the documents is held out from training."""
    docs = read(spark, base_dir, "documents")
    model = train_quality_model(docs, read(spark, base_dir, "labels").where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
