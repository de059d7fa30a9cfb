"""Search-extract ingest: paging over landed responses, item explode, flatten, dedup, clean.

Landed responses are rows of (page_id, run_id, search_term, term_idx, page_no,
fetched_at, http_status, body). Bodies are parsed into VARIANT, once to count their
items and, for the pages that are taken, once more to read them; every irregular JSON
shape is reduced to text with Spark's variant expressions, so the whole chain stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobpulse import defaults
from jobpulse.functions import json as J
from jobpulse.functions.dates import leading_date
from jobpulse.functions.text import decode_with_fallback, replace_value, strip_whitespace
from jobpulse.operators.common import filter_allowlist, keep_first, keep_last

RUN_TERM = ["run_id", "term_idx"]
ROW = "_row"  # file and row number of a response
ITEMS_PATH = "$.SearchResult.SearchResultItems"


def item_list(body: Column) -> Column:
    """The item list of a response body; null when the body is not JSON or has no such list."""
    return F.try_variant_get(F.try_parse_json(body), ITEMS_PATH, "array<variant>")


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each body by its number of items, ``n_items``: null unless the status is 200 and the
    body is JSON with a SearchResult.SearchResultItems list."""
    n_items = F.when(F.col("http_status") == 200, F.array_size(item_list(F.col("body")))).cast("int")
    return pages.select(*[c for c in pages.columns if c != "body"], n_items.alias("n_items"))


def chosen_pages(parsed: DataFrame) -> DataFrame:
    """Per (run, term, page number) the usable response that arrived last (ties: larger page_id).

    Re-landed copies share a page_id and are identical, so they never change the choice. Where
    ``parsed`` tells where responses stand in their files (``_row``), the choice does too.
    """
    payload = ["search_term", "page_id", "n_items"] + [c for c in parsed.columns if c == ROW]
    return keep_last(parsed.where(F.col("n_items").isNotNull()), ["run_id", "term_idx", "page_no"], F.struct("fetched_at", "page_id"),
                     ["run_id", "term_idx", "page_no"] + payload)


def walk_stops(chosen: DataFrame) -> DataFrame:
    """Per (run, term): the first missing page number, the first empty page number, and the stop.

    The walk from page 1 stops at whichever comes first. Both are found with
    aggregates and an anti-join over page numbers, so a term with millions of
    pages is never gathered into one task.
    """
    present = chosen.select(*RUN_TERM, F.col("page_no").alias("p"))
    candidates = (present.select(*RUN_TERM, (F.col("p") + 1).alias("p"))
                  .unionByName(present.select(*RUN_TERM, F.lit(1).alias("p"))))
    gaps = candidates.join(present, RUN_TERM + ["p"], "left_anti")
    first_gap = gaps.groupBy(*RUN_TERM).agg(F.min("p").alias("first_gap"))
    first_empty = (chosen.where(F.col("n_items") == 0).groupBy(*RUN_TERM)
                   .agg(F.min("page_no").alias("first_empty")))
    stops = first_gap.join(first_empty, RUN_TERM, "left")
    return stops.withColumn("stop", F.least(F.col("first_gap"), F.coalesce(F.col("first_empty"), F.col("first_gap"))))


def taken_pages(parsed: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Pages the paging rule takes: page 1, 2, ... before the first missing or empty page.

    ``max_pages`` caps the pages taken per term.
    """
    chosen = chosen_pages(parsed)
    if max_pages is not None:
        chosen = chosen.where(F.col("page_no") <= max_pages)
    stops = walk_stops(chosen)
    return chosen.join(stops.select(*RUN_TERM, "stop"), RUN_TERM).where(F.col("page_no") < F.col("stop")).drop("stop")


def resume_points(parsed: DataFrame, max_pages: int | None = None) -> DataFrame:
    """Per (run, term) landed: the last page taken, whether paging finished, and the next page to fetch."""
    chosen = chosen_pages(parsed)
    if max_pages is not None:
        chosen = chosen.where(F.col("page_no") <= max_pages)
    stops = walk_stops(chosen)
    terms = parsed.groupBy(*RUN_TERM).agg(F.min("search_term").alias("search_term"))
    joined = terms.join(stops, RUN_TERM, "left")
    last_page = F.coalesce(F.col("stop") - 1, F.lit(0)).cast("int")
    finished = F.coalesce(F.col("first_empty") < F.col("first_gap"), F.lit(False))
    return joined.select(*RUN_TERM, "search_term", last_page.alias("last_page"), finished.alias("finished"),
                         F.when(~finished, last_page + 1).cast("int").alias("next_page"))


def parsed_in_place(pages: DataFrame) -> DataFrame:
    """:func:`parse_pages` with the place of each response in its files. ``pages`` must be read from files."""
    return parse_pages(_placed(pages))


def _placed(pages: DataFrame) -> DataFrame:
    return pages.select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias(ROW))


def taken_items(pages: DataFrame, max_pages: int | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """One row per item of each page that the paging rule takes, with its 0-based position and descriptor (VARIANT).

    Pages are chosen on narrow columns; only then are the chosen bodies fetched, by their place
    in the files, so no item list passes through an aggregate or meets those of its term.
    Bodies are dealt out by their place, never sent to every task: chosen pages may all stand in
    one task, which would then read all items alone. ``pages`` must be read from files. The choice reads
    the number of items several times; a job that has stored :func:`parsed_in_place` gives it as ``parsed``.
    """
    parsed = parsed_in_place(pages) if parsed is None else parsed
    taken = _placed(pages).select(ROW, "body").join(taken_pages(parsed, max_pages).hint("shuffle_hash"), ROW)
    items = taken.select(*RUN_TERM, "search_term", "page_no", "page_id",
                         F.posexplode(item_list(F.col("body"))).alias("pos", "item"))
    desc = J.get(F.col("item"), "$.MatchedObjectDescriptor")
    return items.select(*RUN_TERM, "search_term", "page_no", "page_id", F.col("pos").cast("int").alias("pos"),
                        J.as_text(J.get(F.col("item"), "$.MatchedObjectId")).alias("matched_object_id"),
                        F.when(J.is_object(desc), desc).alias("descriptor"))


def search_items(pages: DataFrame, max_pages: int | None = None, parsed: DataFrame | None = None) -> DataFrame:
    """Items that carry a descriptor object, from the pages the paging rule takes."""
    return taken_items(pages, max_pages, parsed).where(F.col("descriptor").isNotNull())


def flatten(items: DataFrame, with_pay_period: bool = False, with_id: bool = False) -> DataFrame:
    """The raw posting table: eleven fields per descriptor, shapes reduced to text.

    ``with_pay_period`` adds ``pay_period``, the RateIntervalCode of the first
    remuneration entry (e.g. PA per year, PH per hour); ``with_id`` keeps ``matched_object_id``.
    """
    d = F.col("descriptor")
    extra = ([J.first_element_field(J.get(d, "$.PositionRemuneration"), "RateIntervalCode").alias("pay_period")]
             if with_pay_period else []) + ([F.col("matched_object_id")] if with_id else [])
    return items.select(
        *RUN_TERM, "page_no", "pos",
        F.col("search_term").alias("role"),
        J.as_text(J.get(d, "$.PositionTitle")).alias("title"),
        J.as_text(J.get(d, "$.PositionLocationDisplay")).alias("location"),
        J.nested_text_default(d, "$.UserArea.Details.JobSummary", "").alias("description"),
        J.as_text(J.get(d, "$.PublicationStartDate")).alias("posted_text"),
        J.as_text(J.get(d, "$.ApplicationCloseDate")).alias("close_text"),
        J.grade_code(J.get(d, "$.JobGrade")).alias("job_grade"),
        J.first_element_field(J.get(d, "$.PositionRemuneration"), "MinimumRange").alias("salary_min"),
        J.first_element_field(J.get(d, "$.PositionRemuneration"), "MaximumRange").alias("salary_max"),
        J.schedule_code(J.get(d, "$.PositionSchedule")).alias("schedule_code"),
        J.remote_flag(J.get(d, "$.RemoteIndicator")).alias("is_remote"),
        *extra,
    )


def first_seen(raw: DataFrame) -> DataFrame:
    """Per run, one row per (title, location, description, posted_text), nulls equal:
    the first in fetch order, so a posting found by several terms keeps the earliest term."""
    keys = ["run_id", "title", "location", "description", "posted_text"]
    return keep_first(raw, keys, F.struct(*defaults.ITEM_ORDER), raw.columns)


def split_location(location: Column) -> tuple[Column, Column]:
    """City and state from the first comma; both stripped; no comma gives a null state."""
    parts = F.split(location, ",", 2)
    city = strip_whitespace(F.get(parts, 0))
    state = strip_whitespace(F.get(parts, 1))
    return city, state


def derived_state(location: Column) -> Column:
    return F.coalesce(split_location(location)[1], F.lit(defaults.MULTIPLE_LOCATIONS))


def clean(dedup: DataFrame, states=None) -> DataFrame:
    """Decoded fields, dates, split location and the US-state filter; 12 columns in fixed order,
    after the helper columns that place each row in its run, and ``pay_period`` where the rows carry it."""
    states = states or defaults.US_STATES
    city, _ = split_location(F.col("location"))
    out = dedup.select(
        *RUN_TERM, "page_no", "pos", "role", "title",
        replace_value(city, defaults.MULTIPLE_LOCATIONS, defaults.VARIOUS_CITIES).alias("city"),
        derived_state(F.col("location")).alias("state"),
        "description",
        leading_date(F.col("posted_text")).alias("posted_date"),
        leading_date(F.col("close_text")).alias("close_date"),
        "job_grade", "salary_min", "salary_max",
        decode_with_fallback(F.col("schedule_code"), defaults.EMPLOYMENT_TYPES).alias("employment_type"),
        "is_remote", *[c for c in dedup.columns if c == "pay_period"],
    )
    return filter_allowlist(out, "state", states)


def clean_batches(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Clean batch rows of every run, with run_id, term_idx, page_no, pos helper columns."""
    return clean(first_seen(flatten(search_items(pages, parsed=parsed))))


def run_starts(pages: DataFrame) -> DataFrame:
    """Each fetch run with its earliest fetched_at; runs apply in (run_start, run_id) order."""
    return pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_start"))


def numbered_runs(pages: DataFrame) -> DataFrame:
    """:func:`run_starts` with each run's position ``run_no`` in that order, from 1."""
    # one row per fetch run
    return run_starts(pages).withColumn("run_no", F.row_number().over(Window.orderBy("run_start", "run_id")))


def latest_states(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per posting id: its first row in the latest run that returned it. ``raw`` carries the ids."""
    known = raw.where(F.col("matched_object_id").isNotNull()).join(F.broadcast(runs), "run_id")  # one row per fetch run
    place = F.struct("run_start", "run_id", *[(-F.col(c)).alias(c) for c in defaults.ITEM_ORDER])
    return keep_last(known, ["matched_object_id"], place, raw.columns)


def posting_versions(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Every state a posting went through over the fetch runs, numbered in run order.

    A posting's state in a run is its first row there. A version lasts until the next run
    that shows another state; runs without the posting change nothing. The windows see
    one row per posting and run.
    """
    state = defaults.RAW_POSTING_COLUMNS[1:]
    shown = keep_first(raw.where(F.col("matched_object_id").isNotNull()), ["matched_object_id", "run_id"],
                       F.struct(*defaults.ITEM_ORDER), ["matched_object_id", "run_id", *state])
    along = Window.partitionBy("matched_object_id").orderBy("run_start", "run_id")
    placed = shown.join(F.broadcast(runs), "run_id").withColumn("state", F.struct(*state))  # one row per fetch run
    changed = placed.withColumn("changed", (~F.col("state").eqNullSafe(F.lag("state").over(along))).cast("int"))
    spans = (changed.withColumn("version", F.sum("changed").over(along).cast("int"))
             .groupBy("matched_object_id", "version")
             .agg(F.min(F.struct("run_start", "run_id")).alias("since"), F.count(F.lit(1)).alias("runs"),
                  F.first("state").alias("state")))
    following = F.lead("since.run_start").over(Window.partitionBy("matched_object_id").orderBy("version"))
    return spans.select("matched_object_id", "version", F.col("since.run_id").alias("first_run"),
                        F.col("since.run_start").alias("valid_from"), following.alias("valid_to"), "runs", "state.*")
