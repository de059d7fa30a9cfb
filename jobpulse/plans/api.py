"""Jobs over landed search responses (``api_pages``) and the stored postings table.

The search extract lands every HTTP response as a row; these jobs replay the
paging rule over them, flatten and clean the items, and merge each fetch run's
batch into the stored postings table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.operators import history as H
from jobpulse.operators import ingest as I
from jobpulse.operators import market as K
from jobpulse.operators import merge as M
from jobpulse.operators import pay as P
from jobpulse.operators.common import keep_first, normalize_column_names, null_shares
from jobpulse.session import work_dir
from jobpulse.sources import buckets, csv_io, store, tables

RAW = ["run_id", "term_idx", "page_no", "pos"] + defaults.RAW_POSTING_COLUMNS

BATCH_SCHEMA = ("run_id BIGINT, term_idx INT, page_no INT, pos INT, role STRING, title STRING, city STRING, "
                "state STRING, description STRING, posted_date DATE, close_date DATE, job_grade STRING, "
                "salary_min STRING, salary_max STRING, employment_type STRING, is_remote BOOLEAN")


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.api_pages(spark, base_dir)


def paged_scan_replay(spark: SparkSession, base_dir: str, max_pages: int | None = None) -> DataFrame:
    """Pages the paging rule takes per run and term, until the first missing or empty page."""
    taken = I.taken_pages(I.parse_pages(_pages(spark, base_dir)), max_pages=max_pages)
    return taken.select("run_id", "term_idx", "search_term", "page_no", "page_id", F.col("n_items").cast("int"))


def paged_scan_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and term: last page taken, whether paging finished, the next page to fetch."""
    return I.resume_points(I.parse_pages(_pages(spark, base_dir)))


def api_items_explode(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per search item with a descriptor, from the pages taken."""
    return I.search_items(_pages(spark, base_dir)).select(
        "run_id", "term_idx", "search_term", "page_no", "pos", "matched_object_id")


def api_items_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw posting table: eleven descriptor fields per item, shapes reduced to text."""
    return I.flatten(I.search_items(_pages(spark, base_dir))).select(*RAW)


def api_first_seen_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw postings, one per (run, title, location, description, posted text), earliest term kept."""
    return I.first_seen(api_items_flatten(spark, base_dir)).select(*RAW)


def batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean batch rows of every run, with the helper columns that place each row in its run."""
    return I.clean(api_first_seen_dedup(spark, base_dir))


def write_batch_extract(batch: DataFrame, path: str) -> None:
    """Each run's clean batch as CSV with a header, one folder per run, no helper columns."""
    csv_io.write_csv(batch.select("run_id", *defaults.POSTING_COLUMNS), path, partition_by=["run_id"])


def staged_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean batches written once to a new staging folder and read back.

    Everything downstream (CSV extract, merge, result) reads the staged copy, so
    the responses are parsed once and a lost executor recomputes from the stage.
    """
    staged = work_dir(spark, "batch-stage")
    batches(spark, base_dir).write.mode("errorifexists").parquet(staged)
    return spark.read.schema(BATCH_SCHEMA).parquet(staged)


def api_batch_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean batch rows of every run; the batch extract is written as CSV on the way."""
    batch = staged_batches(spark, base_dir)
    write_batch_extract(batch, work_dir(spark, "batch-extract"))
    return batch


def batch_csv_export(spark: SparkSession, base_dir: str, extract_dir: str | None = None) -> DataFrame:
    """Write every run's clean batch as CSV and read the extract back as text.

    The extract in ``extract_dir`` is replaced; without it a new folder is used.
    """
    path = extract_dir or work_dir(spark, "batch-csv")
    csv_io.write_csv(batches(spark, base_dir).select(*defaults.POSTING_COLUMNS), path)
    schema = ", ".join(f"{c} STRING" for c in defaults.POSTING_COLUMNS)
    back = csv_io.read_csv(spark, path, schema)
    return back.select(*[F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c)).alias(c)
                         for c in defaults.POSTING_COLUMNS])


def dedup_shape_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per run before dedup, after first-seen dedup and after the state filter."""
    postings = (api_items_flatten(spark, base_dir).groupBy("run_id", "title", "location", "description", "posted_text")
                .agg(F.count(F.lit(1)).alias("copies")))
    return postings.groupBy("run_id").agg(
        F.sum("copies").alias("items"), F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(I.derived_state(F.col("location")).isin(defaults.US_STATES)).alias("after_filter"))


def null_fractions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of nulls per raw posting column after first-seen dedup ('' is not null)."""
    return null_shares(api_first_seen_dedup(spark, base_dir), defaults.RAW_POSTING_COLUMNS)


def salary_by_pay_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary midpoint count, extremes and exact quartiles per pay period of the search items.

    A posting that several terms or runs returned counts once, as the earliest run has it. The stored postings table
    drops the pay period, so its salary reports mix hourly and yearly figures;
    this report shows how far apart they are.
    """
    raw = I.flatten(I.search_items(_pages(spark, base_dir)), with_pay_period=True)
    posting = ["title", "location", "description", "posted_text"]
    once = keep_first(raw, posting, F.struct("run_id", *defaults.ITEM_ORDER), raw.columns)
    return H.salary_summary(once, "pay_period")


def _paid_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each posting with yearly pay once, as the latest run that returned it shows it."""
    pages = _pages(spark, base_dir)
    raw = I.flatten(I.search_items(pages), with_pay_period=True, with_id=True)
    return I.latest_states(raw, I.run_starts(pages)).where(F.col("pay_period") == "PA")


def skill_pay_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median yearly pay of postings naming each dictionary skill against those of the same role that don't.

    Each posting counts once, as the latest run that returned it shows it.
    """
    return H.skill_premium(_paid_by_year(spark, base_dir))


def pay_effects(spark: SparkSession, base_dir: str) -> DataFrame:
    """What role, state, pay plan and each dictionary skill add to yearly pay, all else being equal.

    Unlike medians of postings with and without a skill, the effects of things that often occur together are told apart.
    """
    return P.effects(P.with_pay_features(_paid_by_year(spark, base_dir)))


def posting_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Version history of every posting over the fetch runs, with the values that later loads replaced."""
    pages = _pages(spark, base_dir)
    return I.posting_versions(I.flatten(I.search_items(pages), with_id=True), I.run_starts(pages))


def dropped_state_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated items per derived state value that the US-state filter removes."""
    dedup = api_first_seen_dedup(spark, base_dir)
    state = I.derived_state(F.col("location")).alias("state")
    return (dedup.select(state).where(~F.col("state").isin(defaults.US_STATES))
            .groupBy("state").agg(F.count(F.lit(1)).alias("dropped")))


def page_fault_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest health per run and term: landings, re-landings, failures, unusable bodies, items lacking a descriptor."""
    pages = _pages(spark, base_dir)
    parsed = I.parse_pages(pages)
    keys = ["run_id", "term_idx"]
    per_page = parsed.groupBy(*keys, "page_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min("search_term").alias("search_term"),
        F.max((F.col("http_status") != 200).cast("int")).alias("failed"),
        F.max(((F.col("http_status") == 200) & F.col("n_items").isNull()).cast("int")).alias("unusable"))
    health = per_page.groupBy(*keys).agg(
        F.min("search_term").alias("search_term"), F.sum("copies").alias("landed"),
        (F.sum("copies") - F.count(F.lit(1))).alias("relanded"),
        F.sum("failed").alias("failed"), F.sum("unusable").alias("unusable"))
    per_taken = I.taken_pages(parsed).groupBy(*keys).agg(F.count(F.lit(1)).alias("pages_taken"))
    missing = (I.taken_items(pages).where(F.col("descriptor").isNull())
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("items_without_descriptor")))
    out = health.join(per_taken, keys, "left").join(missing, keys, "left")
    return out.select(*keys, "search_term", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in [
        "landed", "relanded", "failed", "unusable", "pages_taken", "items_without_descriptor"]])


def term_overlap_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two search terms return the same posting in one run.

    Postings are first reduced to the set of terms that found them; pairs are then
    expanded only for each distinct term set (a few thousand at most), weighted by
    how many postings share it, so no per-posting pairs are ever produced.
    """
    items = api_items_explode(spark, base_dir).where(F.col("matched_object_id").isNotNull())
    sets = (items.groupBy("run_id", "matched_object_id")
            .agg(F.sort_array(F.collect_set("term_idx")).alias("terms"))
            .where(F.size("terms") > 1)
            .groupBy("terms").agg(F.count(F.lit(1)).alias("n")))
    pairs = sets.select("n", F.explode(F.flatten(F.transform(
        "terms", lambda a, i: F.transform(F.slice("terms", i + 2, F.greatest(F.size("terms") - i - 1, F.lit(0))),
                                          lambda b: F.struct(a.alias("term_a"), b.alias("term_b")))))).alias("p"))
    counts = pairs.groupBy(F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b")).agg(
        F.sum("n").alias("shared"))
    names = items.groupBy("term_idx").agg(F.min("search_term").alias("search_term"))
    a = names.select(F.col("term_idx").alias("term_a"), F.col("search_term").alias("search_term_a"))
    b = names.select(F.col("term_idx").alias("term_b"), F.col("search_term").alias("search_term_b"))
    return counts.join(a, "term_a").join(b, "term_b").select(
        F.col("term_a").cast("int"), F.col("term_b").cast("int"), "search_term_a", "search_term_b",
        F.col("shared").cast("bigint"))


def run_over_run_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per fetch run and search term: postings returned, how many are new since the previous run,
    and how many of the previous run's postings are gone.

    Runs are ordered by their earliest response (ties: smaller run_id); the first
    run has no previous one, so all its postings are new. Postings are distinct
    non-null MatchedObjectIds of the items taken. Each run is paired with the
    next through one full outer join on (run, term, posting), so no term or run is
    gathered into a single task.
    """
    pages = _pages(spark, base_dir)
    items = (I.search_items(pages).where(F.col("matched_object_id").isNotNull())
             .select("run_id", "term_idx", "search_term", "matched_object_id").distinct())
    # one row per fetch run
    ranked = I.run_starts(pages).withColumn("rank", F.row_number().over(Window.orderBy("run_start", "run_id")))
    last_rank = ranked.agg(F.max("rank")).scalar()
    cur = items.join(ranked.select("run_id", "rank"), "run_id").select(
        "rank", "term_idx", "search_term", "matched_object_id", F.lit(1).alias("_now"))
    prev = cur.select((F.col("rank") + 1).alias("rank"), "term_idx", F.col("search_term").alias("_prev_term"),
                      "matched_object_id", F.lit(1).alias("_before"))
    both = cur.join(prev, ["rank", "term_idx", "matched_object_id"], "full_outer").where(F.col("rank") <= last_rank)
    per = both.groupBy("rank", "term_idx").agg(
        F.min(F.coalesce("search_term", "_prev_term")).alias("search_term"),
        F.count_if(F.col("_now") == 1).alias("postings"),
        F.count_if((F.col("_now") == 1) & F.col("_before").isNull()).alias("new_postings"),
        F.count_if(F.col("_now").isNull() & (F.col("_before") == 1)).alias("gone_postings"))
    return per.join(ranked, "rank").select(
        "run_id", "run_start", F.col("term_idx").cast("int"), "search_term",
        *[F.col(c).cast("bigint").alias(c) for c in ["postings", "new_postings", "gone_postings"]])


def market_summary_rollup(spark: SparkSession, base_dir: str, stored_dir: str | None = None,
                          run_id: int | None = None) -> DataFrame:
    """Monthly and overall market figures per role, from one small stored summary per fetch run and role.

    The summaries of ``run_id``, or of every landed run without it, are made and replace earlier ones
    of the same runs in ``stored_dir``; the figures come from the stored summaries alone.
    """
    table_dir = stored_dir or work_dir(spark, "market-summaries")
    pages = _pages(spark, base_dir)
    if run_id is not None:
        pages = pages.where(F.col("run_id") == run_id)
    of_run = F.concat(F.lit("run"), F.col("run_id"))
    replaced = buckets.touched(pages, of_run) if buckets.exists(spark, table_dir) else None
    buckets.replace(K.summarise_runs(pages), of_run, table_dir, replaced)
    return K.market_figures(buckets.read(spark, table_dir, K.SUMMARY_SCHEMA))


# ---- merging into the stored table ---------------------------------------------------

def _ordered_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    return M.ordered_batches(batches(spark, base_dir), I.run_starts(pages))


def history_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored postings followed by every run's clean batch, aligned by name, duplicates kept."""
    return M.append(tables.posting_history(spark, base_dir), batches(spark, base_dir))


def stored_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored postings table kept in ``table_dir``; :class:`store.TableNotFound` if there is none."""
    return buckets.read(spark, table_dir, tables.POSTINGS_SCHEMA)


def merge_batch(spark: SparkSession, base_dir: str, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge clean batch rows, with their run's start, into the table kept in ``table_dir``.

    Only the buckets that the batch touches are read and written. A new table starts as the
    given history.
    """
    try:
        found = buckets.touched(batch, M.bucket())
        held = buckets.read(spark, table_dir, tables.POSTINGS_SCHEMA, found)
    except store.TableNotFound:
        found, held = None, tables.posting_history(spark, base_dir)
    buckets.replace(M.upsert(normalize_column_names(held), batch), M.bucket(), table_dir, found)
    return stored_postings(spark, table_dir)


def _merge_run(spark: SparkSession, base_dir: str, batch: DataFrame, table_dir: str) -> DataFrame:
    # rows of one run need no run order among themselves
    return merge_batch(spark, base_dir, batch.withColumn("run_start", F.lit(None).cast("timestamp")), table_dir)


def _staged_run(spark: SparkSession, base_dir: str, run_id: int) -> DataFrame:
    """One run's clean batch, written once; only its responses are parsed."""
    return _staged(spark, _pages(spark, base_dir).where(F.col("run_id") == run_id))


def _staged(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """The clean batches of the runs in ``pages``, written once; the items of a response are counted once."""
    staged, counts = work_dir(spark, "batch-stage"), work_dir(spark, "item-counts")
    parsed = I.parsed_in_place(pages)
    parsed.write.parquet(counts)
    I.clean_batches(pages, spark.read.schema(parsed.schema).parquet(counts)).write.parquet(staged)
    return spark.read.schema(BATCH_SCHEMA).parquet(staged)


def latest_run_upsert(spark: SparkSession, base_dir: str, stored_dir: str | None = None) -> DataFrame:
    """Stored postings merged with the clean batch of the latest fetch run only.

    The table in ``stored_dir`` (the given history when that folder is new) gets the merged
    rows. Only the latest run's responses are parsed.
    """
    pages = _pages(spark, base_dir)
    latest = I.run_starts(pages).agg(F.max_by("run_id", F.struct("run_start", "run_id"))).scalar()
    if latest is None:
        return tables.posting_history(spark, base_dir)
    return _merge_run(spark, base_dir, _staged_run(spark, base_dir, latest), stored_dir or work_dir(spark, "stored-postings"))


def load_run(spark: SparkSession, base_dir: str, run_id: int, stored_dir: str, extract_dir: str) -> DataFrame:
    """One scheduled load: merge a fetch run into the stored table and replace the CSV extract by its rows.

    Returns the stored table after the merge. If the load fails, the table before it stays readable.
    """
    batch = _staged_run(spark, base_dir, run_id)
    csv_io.write_csv(batch.select(*defaults.POSTING_COLUMNS), extract_dir)
    return _merge_run(spark, base_dir, batch, stored_dir)


def scheduled_postings_load(spark: SparkSession, base_dir: str, stored_dir: str | None = None,
                            extract_dir: str | None = None) -> DataFrame:
    """Load every fetch run in order, then the last one again, and report the table and extract sizes of each call.

    The table in ``stored_dir`` starts as the given history when that folder is new.
    """
    table_dir = stored_dir or work_dir(spark, "stored-postings")
    extract = extract_dir or work_dir(spark, "batch-extract")
    runs = [r.run_id for r in I.run_starts(_pages(spark, base_dir)).orderBy("run_start", "run_id").collect()]
    try:
        before = stored_postings(spark, table_dir).count()
    except store.TableNotFound:
        before = tables.posting_history(spark, base_dir).count()
    calls = []
    for call_no, run_id in enumerate([*runs, *runs[-1:]], start=1):
        after = load_run(spark, base_dir, run_id, table_dir, extract).count()
        written = csv_io.read_csv(spark, extract, ", ".join(f"{c} STRING" for c in defaults.POSTING_COLUMNS)).count()
        calls.append((call_no, run_id, before, after, written))
        before = after
    return spark.createDataFrame(calls, "call_no INT, run_id BIGINT, rows_before BIGINT, rows_after BIGINT, extract_rows BIGINT")


def api_postings_load(spark: SparkSession, base_dir: str, stored_dir: str | None = None) -> DataFrame:
    """The whole search-extract job, run by run, into the stored postings table.

    Reads the landed pages with their declared schema, writes each run's clean
    batch as a CSV extract, upserts every run in order into the stored table read
    from ``stored_dir`` (the given history when that folder is new), stages the
    buckets that change and then makes them current. A stored-table read
    that fails for any reason other than a missing table stops the job.
    """
    table_dir = stored_dir or work_dir(spark, "stored-postings")
    batch = staged_batches(spark, base_dir)
    write_batch_extract(batch, f"{table_dir}-extract")
    ordered = M.ordered_batches(normalize_column_names(batch), I.run_starts(_pages(spark, base_dir)))
    return merge_batch(spark, base_dir, ordered, table_dir)


def _run_bucket(run_id: Column) -> Column:
    return F.concat(F.lit("run"), run_id)


def load_changes(spark: SparkSession, base_dir: str, batch: DataFrame, table_dir: str, feed_dir: str) -> None:
    """Merge fetch runs into the stored table, and add what each of them changes there to the feed.

    ``batch`` has the clean rows of the runs with their ``run_start`` and ``run_no``. However many runs
    there are, they are compared and merged in one step. The feed is written before the table: if the
    job stops in between, :func:`finish_changes` completes the table. Runs that are already merged
    change nothing.
    """
    if buckets.exists(spark, table_dir):
        held = buckets.read(spark, table_dir, tables.POSTINGS_SCHEMA, buckets.touched(batch, M.bucket()))
    else:
        held = tables.posting_history(spark, base_dir)
    numbers = batch.select("run_id", "run_no").distinct()  # one row per fetch run
    changed = M.changes(held, batch).join(F.broadcast(numbers), "run_id").select("run_no", "run_id", "change", *M.COLUMNS)
    found = None
    if buckets.exists(spark, feed_dir):
        found = sorted(buckets.folders(spark, feed_dir).keys() & set(buckets.touched(numbers, _run_bucket(F.col("run_id")))))
        if found:
            changed = M.joined_changes(buckets.read(spark, feed_dir, M.FEED_SCHEMA, found), changed)
    buckets.replace(changed, _run_bucket(F.col("run_id")), feed_dir, found)
    merge_batch(spark, base_dir, batch, table_dir)


def finish_changes(spark: SparkSession, base_dir: str, run_id: int, table_dir: str, feed_dir: str) -> None:
    """Put the changes of the feed's newest run, ``run_id``, and of those written with it into the stored table.

    A load that stopped after writing the feed left them out; if they are in the table, it stays as it is.
    A run that was written alone is left to its next load, which finds the same changes again.
    """
    together = buckets.written_with(spark, feed_dir, f"run{run_id}")
    if len(together) > 1:
        merge_batch(spark, base_dir, M.as_batches(buckets.read(spark, feed_dir, M.FEED_SCHEMA, together)), table_dir)


def warehouse_change_feed(spark: SparkSession, base_dir: str, stored_dir: str | None = None,
                          feed_dir: str | None = None) -> DataFrame:
    """Every posting that a fetch run adds to the stored table or changes there, for a copy that is kept elsewhere.

    Applying the feed to the given history in ``run_no`` order gives the stored table in
    ``stored_dir``. Both folders belong together and are kept from call to call: a later call loads
    new runs only, and the feed's newest one again, in case more of its responses have landed.
    """
    table_dir, feed = stored_dir or work_dir(spark, "stored-postings"), feed_dir or work_dir(spark, "change-feed")
    first = 1
    if buckets.exists(spark, feed):
        newest = buckets.read(spark, feed, M.FEED_SCHEMA).agg(F.max(F.struct("run_no", "run_id"))).first()[0]
        if newest is not None:
            finish_changes(spark, base_dir, newest.run_id, table_dir, feed)
            first = newest.run_no
    pages = _pages(spark, base_dir)
    runs = I.numbered_runs(pages).where(F.col("run_no") >= first)
    due = [r.run_id for r in runs.select("run_id").collect()]  # one row per fetch run
    if not due:
        return spark.createDataFrame([], M.FEED_SCHEMA)
    batch = M.ordered_batches(_staged(spark, pages.where(F.col("run_id").isin(due))), runs)
    # the feed may hold changes of the first run, which is therefore loaded by itself; the others are new to it
    load_changes(spark, base_dir, batch.where(F.col("run_no") == first), table_dir, feed)
    if len(due) > 1:
        load_changes(spark, base_dir, batch.where(F.col("run_no") > first), table_dir, feed)
    return buckets.read(spark, feed, M.FEED_SCHEMA)


def history_pay_period(spark: SparkSession, base_dir: str, stored_dir: str | None = None) -> DataFrame:
    """The stored postings with the pay period of each salary, read from the landed responses.

    The table in ``stored_dir`` (the given history when that folder is new) is replaced by the widened
    one in one step; if the job fails, the old one stays readable. Later loads know no pay period and drop
    it from the postings of the months they rewrite; running this job again fills it in.
    """
    table_dir = stored_dir or work_dir(spark, "stored-postings")
    held = stored_postings(spark, table_dir) if buckets.exists(spark, table_dir) else tables.posting_history(spark, base_dir)
    pages = _pages(spark, base_dir)
    found = I.clean(I.first_seen(I.flatten(I.search_items(pages), with_pay_period=True)))
    widened = M.with_pay_period(normalize_column_names(held), M.ordered_batches(found, I.run_starts(pages)))
    buckets.replace(widened, M.bucket(), table_dir)
    return buckets.read(spark, table_dir, f"{tables.POSTINGS_SCHEMA}, pay_period STRING")


def extract_table_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch rows written to the extract that a later row with the same key replaced."""
    return M.superseded(_ordered_batches(spark, base_dir))


def upsert_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run, keys the upsert inserted, replaced or rewrote unchanged, and the table size after."""
    pages = _pages(spark, base_dir)
    runs = I.run_starts(pages)
    return M.change_audit(tables.posting_history(spark, base_dir),
                          M.ordered_batches(batches(spark, base_dir), runs), runs)
