"""From raw documents to training tokens: the stages of the corpus pipeline, in order.

Every stage takes what the one before it kept. All but the last return documents with
the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobpulse.llm.decontamination import drop_leaking_documents
from jobpulse.llm.frames import read, staged
from jobpulse.llm.language_id import UNKNOWN, identify_languages, train_language_model
from jobpulse.llm.minhash_dedup import near_duplicates
from jobpulse.llm.personal_data import mask_personal_data, train_tagger
from jobpulse.llm.piece_tokens import encode_documents


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language the model knows; null and letterless texts have none."""
    unknown = identify_languages(docs, train_language_model(docs)).where(f"lang_pred = '{UNKNOWN}'").select("doc_id")
    return docs.join(unknown, "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    repeated = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return drop_leaking_documents(docs, read(spark, sf_dir, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data in their text replaced by its kind."""
    return mask_personal_data(docs, train_tagger(docs))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("personal_data", without_personal_data),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder, each written to the shared work folder."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
