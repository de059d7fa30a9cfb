"""Landing a paged search extract so that it can stop anywhere and go on.

Every response is appended to the raw pages table with the number of its attempt and of
its items. These narrow columns are the log: the last attempt of a term tells which request it
needs next, so nothing else has to be kept, and a job that was stopped simply starts
again on the same table. Each pass asks the next pages of every unfinished term and commits
the answers together; a stop loses at most the requests under way, and they are asked again.
Where a service doesn't mind requests past a term's end, a pass may ask many pages of a term at
once, so that long terms take few passes; only responses that asking page by page gets are kept.

Who answers is the caller's choice: a function from a table of requests (run_id, term_idx,
search_term, page_no, attempt) to a table of responses. A request without an answer has no row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from jobpulse.operators.ingest import RUN_TERM, item_list
from jobpulse.session import work_dir
from jobpulse.sources import store, tables

LANDED_SCHEMA = f"{tables.API_PAGES_SCHEMA}, attempt INT, n_items INT"
Answers = Callable[[DataFrame], DataFrame]


def landed_log(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The raw pages table with its attempts; empty before the first response."""
    if not store.exists(spark, landed_dir):
        return spark.createDataFrame([], LANDED_SCHEMA)
    return spark.read.schema(LANDED_SCHEMA).parquet(landed_dir)


def next_requests(terms: DataFrame, landed: DataFrame, max_pages: int | None = None) -> DataFrame:
    """The request that each unfinished term needs next.

    A usable response leads to the next page, any other to one more attempt at the same
    page; an empty item list ends the term, and so does page ``max_pages``. ``terms`` has one row
    (run_id, term_idx, search_term) for each term of a run.
    """
    last = landed.groupBy(*RUN_TERM).agg(F.max(F.struct("page_no", "attempt", "n_items")).alias("last"))
    usable = F.col("last.n_items").isNotNull()
    page = F.when(usable, F.col("last.page_no") + 1).otherwise(F.coalesce("last.page_no", F.lit(1)))
    attempt = F.when(usable, 1).otherwise(F.coalesce(F.col("last.attempt") + 1, F.lit(1)))
    due = (terms.join(last, RUN_TERM, "left").where(F.coalesce("last.n_items", F.lit(1)) > 0)
           .select(*RUN_TERM, "search_term", page.cast("int").alias("page_no"), attempt.cast("int").alias("attempt")))
    return due if max_pages is None else due.where(F.col("page_no") <= max_pages)


def _counted(responses: DataFrame) -> DataFrame:
    """Responses in the columns of the raw pages table, with the number of their items."""
    n_items = F.when(F.col("http_status") == 200, F.array_size(item_list(F.col("body")))).cast("int")
    return responses.withColumn("n_items", n_items).select(*_names(LANDED_SCHEMA))


def _with_following(due: DataFrame, ahead: int, max_pages: int | None) -> DataFrame:
    """The requests with those for the following pages: in all as many as the term has pages by now, from 8 to ``ahead``.

    A page that failed before is asked alone.
    """
    pages = F.when(F.col("attempt") == 1, F.least(F.lit(ahead), F.greatest(F.lit(8), F.col("page_no") - 1))).otherwise(1)
    last = F.col("page_no") + pages - 1
    if max_pages is not None:
        last = F.least(last, F.lit(max_pages))
    return due.withColumn("page_no", F.explode(F.sequence("page_no", last)))


def _until_usable(requests: DataFrame, terms: DataFrame, answers: Answers, max_attempts: int | None) -> DataFrame:
    """The responses to ``requests``, and to more attempts at pages without a usable one, as long as any come."""
    spark, path, tries = terms.sparkSession, work_dir(terms.sparkSession, "answers"), 0
    while True:
        counted, tried = Observation(), f"{path}/try={tries}"
        found = _counted(answers(requests))
        found.observe(counted, F.count_if(F.col("n_items").isNull()).alias("unusable")).write.parquet(tried)
        tries += 1
        if not counted.get["unusable"]:
            return spark.read.schema(LANDED_SCHEMA).parquet(*[f"{path}/try={k}" for k in range(tries)])
        again = (spark.read.schema(LANDED_SCHEMA).parquet(tried).where(F.col("n_items").isNull())
                 .select(*RUN_TERM, "page_no", (F.col("attempt") + 1).alias("attempt")))
        requests = terms.join(again, RUN_TERM).select(*RUN_TERM, "search_term", "page_no", "attempt")
        if max_attempts is not None:
            requests = requests.where(F.col("attempt") <= max_attempts)


def _in_turn(found: DataFrame, due: DataFrame) -> DataFrame:
    """The responses that asking page by page from the ``due`` ones gets: up to each term's first page without items."""
    full = found.where(F.col("n_items") > 0).groupBy(*RUN_TERM).agg(F.sort_array(F.collect_set("page_no")).alias("full"))
    stop = F.aggregate(F.coalesce("full", F.array().cast("array<int>")), F.col("page_no"),
                       lambda page, next_full: F.when(page == next_full, page + 1).otherwise(page))
    stops = due.join(full, RUN_TERM, "left").select(*RUN_TERM, stop.alias("stop"))  # one row per term
    return found.join(F.broadcast(stops), RUN_TERM).where(F.col("page_no") <= F.col("stop")).select(*_names(LANDED_SCHEMA))


def land_responses(terms: DataFrame, answers: Answers, landed_dir: str, max_attempts: int | None = None,
                   max_pages: int | None = None, files: int = 1, ahead: int = 1) -> DataFrame:
    """Fetch every page of every term into the raw pages table in ``landed_dir``; returns the terms that failed.

    A term fails when a request stays unanswered or ``max_attempts`` at one page gave nothing
    usable; the others go on, and a later call tries it again. Failed terms come with the page and attempt
    they got stuck at. With ``ahead`` above 1, a pass asks up to so many pages of a term at once, also
    past its end; what the table holds in the end is the same. Each pass writes ``files`` files, or with
    ``ahead`` as many as its responses fill.
    """
    spark = terms.sparkSession
    while True:
        due = next_requests(terms, landed_log(spark, landed_dir), max_pages)
        if max_attempts is not None:
            due = due.where(F.col("attempt") <= max_attempts)
        counted = Observation()
        if ahead > 1:
            found = _in_turn(_until_usable(_with_following(due, ahead, max_pages), terms, answers, max_attempts), due).hint("rebalance")
        else:
            found = _counted(answers(due)).repartition(files)
        found.observe(counted, F.count("*").alias("n")).write.mode("append").parquet(landed_dir)
        if not counted.get["n"]:
            return next_requests(terms, landed_log(spark, landed_dir), max_pages)


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]
