"""Structured Streaming forms of the jobs.

Each job comes as ``start_*`` (returns the running query; default trigger every
minute), ``current_*`` (reads the table the stream keeps) and ``run_*`` (processes
all input present now, then returns the current table).

Sources are Parquet folders read as file streams with a declared schema; progress
lives in a checkpoint folder, so a restarted query neither loses nor repeats
input. Sinks are written per micro-batch under a folder named after the batch id
and overwritten on replay, which makes every write idempotent:

* running counts use Spark's stateful aggregation in update mode; each batch
  writes the keys it changed, and the current table is the latest row per key;
* listing dedup keeps the seen ids in the state store and appends new rows to a
  Parquet sink that commits exactly once;
* the search-extract merge lands raw responses partitioned by run, rebuilds the
  clean batch of each run the micro-batch touched, merges again only the keys
  those runs held before or hold now, and rewrites only the buckets of the stored
  table that hold such keys. Late or re-landed responses only cause their run to be rebuilt, so the
  result never depends on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobpulse.operators import ingest as I
from jobpulse.operators import listings as L
from jobpulse.operators import merge as M
from jobpulse.operators import skills as S
from jobpulse.operators import text_features as T
from jobpulse.operators.common import keep_last, with_share
from jobpulse.sources import buckets, store, tables


def read_stream(spark: SparkSession, source_dir: str, table: str, glob: str | None = None,
                max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` in ``source_dir`` (``<table>.parquet`` by default)."""
    reader = spark.readStream.schema(tables.SCHEMAS[table]).option("pathGlobFilter", glob or f"{table}.parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def _epoch_writer(path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch_id:012d}")
    return write


def _latest_rows(spark: SparkSession, path: str, key: list[str], schema: str) -> DataFrame:
    try:
        df = spark.read.schema(f"{schema}, epoch BIGINT").parquet(path)
        cols = [c for c in df.columns if c != "epoch"]
        return keep_last(df, key, F.col("epoch"), cols + ["epoch"]).select(*cols)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


CONTINUOUS = {"processingTime": "1 minute"}
TO_COMPLETION = {"availableNow": True}


def _start(df: DataFrame, checkpoint: str, trigger: dict, output_mode: str = "update", each=None,
           path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if each is not None:
        writer = writer.foreachBatch(each)
    else:
        writer = writer.format("parquet").option("path", path)
    return writer.start()


# ---- skills ---------------------------------------------------------------------------

def skill_mentions_stream(skills: DataFrame) -> DataFrame:
    return S.mention_counts(S.clean_lists(skills))


def start_skill_counts(spark: SparkSession, source_dir: str, work: str, glob: str | None = None,
                       max_files: int | None = None, trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Keep mention counts per skill current over a stream of skills rows."""
    counts = skill_mentions_stream(read_stream(spark, source_dir, "job_skills", glob, max_files))
    return _start(counts, f"{work}/checkpoint", trigger, each=_epoch_writer(f"{work}/counts"))


def current_skill_counts(spark: SparkSession, work: str) -> DataFrame:
    return _latest_rows(spark, f"{work}/counts", ["skill"], "skill STRING, mentions BIGINT")


def run_skill_counts(spark: SparkSession, source_dir: str, work: str, glob: str | None = None,
                     max_files: int | None = None) -> DataFrame:
    """Process all present skills rows, then return the current counts."""
    start_skill_counts(spark, source_dir, work, glob, max_files, TO_COMPLETION).awaitTermination()
    return current_skill_counts(spark, work)


# ---- listings -------------------------------------------------------------------------

def start_role_share(spark: SparkSession, source_dir: str, work: str, glob: str | None = None,
                     max_files: int | None = None, trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Keep rows per role group current over a stream of listings."""
    listings = read_stream(spark, source_dir, "job_postings", glob, max_files)
    counts = L.group_titles(listings).groupBy("job_group").agg(F.count(F.lit(1)).alias("postings"))
    return _start(counts, f"{work}/checkpoint", trigger, each=_epoch_writer(f"{work}/counts"))


def current_role_share(spark: SparkSession, work: str) -> DataFrame:
    current = _latest_rows(spark, f"{work}/counts", ["job_group"], "job_group STRING, postings BIGINT")
    return with_share(current, "postings").select("job_group", "postings", "share")


def run_role_share(spark: SparkSession, source_dir: str, work: str, glob: str | None = None,
                   max_files: int | None = None) -> DataFrame:
    """Process all present listings, then return the current shares."""
    start_role_share(spark, source_dir, work, glob, max_files, TO_COMPLETION).awaitTermination()
    return current_role_share(spark, work)


def start_listing_dedup(spark: SparkSession, source_dir: str, work: str, glob: str | None = None,
                        max_files: int | None = None, trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Append each new posting_id once to a clean table; repeats, late ones included, are dropped."""
    listings = read_stream(spark, source_dir, "job_postings", glob, max_files)
    return _start(listings.dropDuplicates(["posting_id"]), f"{work}/checkpoint", trigger, "append",
                  path=f"{work}/clean")


def current_listing_dedup(spark: SparkSession, work: str) -> DataFrame:
    return spark.read.schema(tables.LISTINGS_SCHEMA).parquet(f"{work}/clean")


def run_listing_dedup(spark: SparkSession, source_dir: str, work: str, glob: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Process all present listings, then return the clean table."""
    start_listing_dedup(spark, source_dir, work, glob, max_files, TO_COMPLETION).awaitTermination()
    return current_listing_dedup(spark, work)


# ---- search responses -----------------------------------------------------------------

def land_pages(batch: DataFrame, epoch_id: int, landed_dir: str) -> list[int]:
    """Write one micro-batch of landed responses, partitioned by run; returns the runs touched.

    The batch id is part of the path, so a replayed batch overwrites exactly its own files.
    """
    rows = batch.dropDuplicates(["page_id"]).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("run_id", "epoch").parquet(landed_dir))
    # one value per fetch run in this micro-batch
    return [r["run_id"] for r in rows.select("run_id").distinct().collect()]


def landed_pages(spark: SparkSession, landed_dir: str, runs: list[int] | None = None) -> DataFrame:
    df = spark.read.schema(f"{tables.API_PAGES_SCHEMA}, epoch BIGINT").parquet(landed_dir).drop("epoch")
    if runs is not None:
        df = df.where(F.col("run_id").isin(runs))
    return df


def _rebuild_runs(pages: DataFrame, runs: list[int], out_dir: str, build) -> None:
    """Replace the derived rows of the touched runs, one bucket each, in a single write."""
    only = [str(run) for run in runs] if buckets.exists(pages.sparkSession, out_dir) else None
    buckets.replace(build(pages), F.col("run_id").cast("string"), out_dir, only)


BATCH_SCHEMA = ("term_idx INT, page_no INT, pos INT, role STRING, title STRING, city STRING, state STRING, "
                "description STRING, posted_date DATE, close_date DATE, job_grade STRING, salary_min STRING, "
                "salary_max STRING, employment_type STRING, is_remote BOOLEAN, run_id BIGINT")


def start_postings_merge(spark: SparkSession, source_dir: str, history: DataFrame, work: str,
                         glob: str | None = None, max_files: int | None = None,
                         trigger: dict = CONTINUOUS, changed: Callable[[list[str] | None], None] | None = None) -> StreamingQuery:
    """Keep the stored postings table merged with a stream of landed search responses.

    ``history`` is the stored table before the first response arrives. After each change ``changed``
    gets the names of the buckets rewritten, or None for the whole table; a replayed batch calls it again.
    """
    landed, built, stored = f"{work}/landed", f"{work}/batches", f"{work}/stored"

    def keys_of_runs(runs: list[int]) -> DataFrame:
        if not buckets.exists(spark, built):
            return spark.createDataFrame([], BATCH_SCHEMA).select(*M.KEY)
        return buckets.read(spark, built, BATCH_SCHEMA, [str(run) for run in runs]).select(*M.KEY)

    def each(batch: DataFrame, epoch_id: int) -> None:
        runs = land_pages(batch, epoch_id, landed)
        if not runs:
            return
        # Keys the touched runs held before this batch, saved before they are rebuilt; a
        # replayed batch finds them saved by its first attempt.
        before = f"{work}/touched/epoch={epoch_id:012d}"
        if not store.is_committed(spark, before):
            keys_of_runs(runs).write.mode("overwrite").parquet(before)
        _rebuild_runs(landed_pages(spark, landed, runs), runs, built, I.clean_batches)
        touched = spark.read.parquet(before).unionByName(keys_of_runs(runs)).distinct()
        starts = I.run_starts(landed_pages(spark, landed))
        all_batches = M.ordered_batches(buckets.read(spark, built, BATCH_SCHEMA), starts)
        if not buckets.exists(spark, stored):
            buckets.replace(M.upsert_touched(history, history, all_batches, touched), M.bucket(), stored)
            if changed:
                changed(None)
            return
        found = buckets.touched(touched, M.bucket())
        previous = buckets.read(spark, stored, tables.POSTINGS_SCHEMA, found)
        inside = M.bucket().isin(found)
        buckets.replace(M.upsert_touched(previous, history.where(inside), all_batches.where(inside), touched), M.bucket(), stored, found)
        if changed:
            changed(found)

    pages = read_stream(spark, source_dir, "api_pages", glob, max_files)
    return _start(pages, f"{work}/checkpoint", trigger, "append", each=each)


def current_postings(spark: SparkSession, work: str, history: DataFrame) -> DataFrame:
    try:
        return buckets.read(spark, f"{work}/stored", tables.POSTINGS_SCHEMA)
    except store.TableNotFound:
        return history


def run_postings_merge(spark: SparkSession, source_dir: str, history: DataFrame, work: str,
                       glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process all present landed responses, then return the stored table."""
    start_postings_merge(spark, source_dir, history, work, glob, max_files, TO_COMPLETION).awaitTermination()
    return current_postings(spark, work, history)


TERMS_SCHEMA = "bucket STRING, _d1 BIGINT, _d2 BIGINT, term STRING, n BIGINT"
TOTALS_SCHEMA = "bucket STRING, term STRING, total BIGINT, doc_freq BIGINT"


def start_keyword_weights(spark: SparkSession, source_dir: str, history: DataFrame, work: str,
                          glob: str | None = None, max_files: int | None = None,
                          trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Keep the stored postings, the term counts of their descriptions and the totals of every term
    current over a stream of landed search responses.

    Counts and totals are kept in the same buckets as the postings. A bucket that the merge
    rewrites is counted anew as a whole, so replaced postings leave nothing behind.
    """
    terms, totals = f"{work}/terms", f"{work}/totals"

    def count_terms(changed: list[str] | None) -> None:
        # totals are written last: without them an earlier attempt stopped before all buckets were counted
        only = changed if buckets.exists(spark, totals) else None
        postings = buckets.read(spark, f"{work}/stored", tables.POSTINGS_SCHEMA, only)
        docs = T.with_doc_id(postings, M.KEY).withColumn("bucket", M.bucket())
        buckets.replace(T.term_counts(docs, by=["bucket", *T.DOC_ID]), F.col("bucket"), terms, only)
        counts = buckets.read(spark, terms, TERMS_SCHEMA, only)
        buckets.replace(T.term_totals(counts, ["bucket"]), F.col("bucket"), totals, only)

    return start_postings_merge(spark, source_dir, history, work, glob, max_files, trigger, count_terms)


def current_keyword_weights(spark: SparkSession, work: str, history: DataFrame) -> DataFrame:
    """TF-IDF weight of each vocabulary term in each stored posting, from the counts kept; no text is split again.

    Vocabulary and document frequencies are those of the whole current table, so older postings get new weights too.
    """
    docs = T.with_doc_id(current_postings(spark, work, history), M.KEY)
    if buckets.exists(spark, f"{work}/totals"):
        counts = buckets.read(spark, f"{work}/terms", TERMS_SCHEMA)
        totals = (buckets.read(spark, f"{work}/totals", TOTALS_SCHEMA).groupBy("term")
                  .agg(F.sum("total").alias("total"), F.sum("doc_freq").alias("doc_freq")))
    else:
        counts = T.term_counts(docs)
        totals = T.term_totals(counts)
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    return T.weight_rows(docs, T.weighted_terms(counts, T.top_terms(totals), n_docs), M.KEY)


def run_keyword_weights(spark: SparkSession, source_dir: str, history: DataFrame, work: str,
                        glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Process all present landed responses, then return the current weights."""
    start_keyword_weights(spark, source_dir, history, work, glob, max_files, TO_COMPLETION).awaitTermination()
    return current_keyword_weights(spark, work, history)


def start_term_item_counts(spark: SparkSession, source_dir: str, work: str, glob: str | None = None,
                           max_files: int | None = None, trigger: dict = CONTINUOUS) -> StreamingQuery:
    """Keep items and distinct postings per search term current over a stream of landed responses."""
    landed, built, current = f"{work}/landed", f"{work}/items", f"{work}/counts"
    item_schema = "search_term STRING, matched_object_id STRING, run_id BIGINT"

    def counts_of(items: DataFrame) -> DataFrame:
        return items.groupBy("search_term").agg(F.count(F.lit(1)).alias("items"),
                                                F.count_distinct("matched_object_id").alias("postings"))

    def each(batch: DataFrame, epoch_id: int) -> None:
        runs = land_pages(batch, epoch_id, landed)
        if not runs:
            return
        _rebuild_runs(landed_pages(spark, landed, runs), runs, built,
                      lambda p: I.search_items(p).select("search_term", "matched_object_id", "run_id"))
        store.publish(counts_of(buckets.read(spark, built, item_schema)), current)

    pages = read_stream(spark, source_dir, "api_pages", glob, max_files)
    return _start(pages, f"{work}/checkpoint", trigger, "append", each=each)


def current_term_item_counts(spark: SparkSession, work: str) -> DataFrame:
    return store.read_or_empty(spark, f"{work}/counts", "search_term STRING, items BIGINT, postings BIGINT")


def run_term_item_counts(spark: SparkSession, source_dir: str, work: str, glob: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Process all present landed responses, then return the current counts."""
    start_term_item_counts(spark, source_dir, work, glob, max_files, TO_COMPLETION).awaitTermination()
    return current_term_item_counts(spark, work)
