"""Paged job-search API as a Spark data source, landing every response as a row.

One input partition per search term, so terms are fetched in parallel across
executors. Each partition walks pages 1, 2, ... of its term and yields one row
per HTTP response in the landed-responses schema (page_id, run_id, search_term,
term_idx, page_no, fetched_at, http_status, body): a failed or unusable response
is landed too and retried with exponential backoff; after the retries the task
fails rather than silently ending the term. The walk stops at the first page
whose item list is empty, or after ``max_pages``.

Land the rows (e.g. append to a Parquet table) before processing them, so every
later action replays the landed responses instead of calling the API again.

Usage::

    spark.dataSource.register(SearchApiSource)
    pages = (spark.read.format("jobsearch")
             .option("url", "https://example.test/api/search")
             .option("headers", json.dumps({"User-Agent": "...", "Authorization-Key": "..."}))
             .load())

Options: ``url``; ``terms`` (JSON list, default the 12 search terms); ``headers``
(JSON object); ``page_size`` (100); ``max_pages``; ``retries`` (3); ``backoff``
seconds (1.0); ``run_id`` (default: the start time in milliseconds). A subclass
with another ``fetch`` reads from a different transport.

A long extract that must survive a stop is landed with ``jobpulse.operators.landing``,
which asks through :func:`http_answers` and keeps each response as it comes.

Executors import this module, so the package must be on their Python path
(``SparkContext.addPyFile`` of a zipped ``jobpulse``, or an installed package).
"""

from __future__ import annotations

import datetime as dt
import json
import random
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from jobpulse import defaults
from jobpulse.sources.tables import API_PAGES_SCHEMA

# (url, parameters, headers, attempts made before) -> status and body text
Fetch = Callable[[str, dict, dict, int], tuple[int, str | None]]

ANSWERED = pa.schema([("page_id", pa.int64()), ("run_id", pa.int64()), ("search_term", pa.string()), ("term_idx", pa.int32()),
                      ("page_no", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()),
                      ("body", pa.string()), ("attempt", pa.int32())])


def http_fetch(url: str, params: dict, headers: dict, attempt: int, timeout: float = 60.0):
    """GET ``url`` with ``params``; returns (status, body text or None)."""
    request = urllib.request.Request(f"{url}?{urllib.parse.urlencode(params)}", headers=headers)
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", errors="replace") if exc.fp else None
    except (urllib.error.URLError, TimeoutError, ConnectionError) as exc:
        return 599, json.dumps({"error": str(exc)})


def http_answers(url: str, headers: dict | None = None, page_size: int = defaults.PAGE_SIZE, backoff: float = 1.0,
                 fetch: Fetch = http_fetch) -> Callable[[DataFrame], DataFrame]:
    """Ask the search API for a table of requests; terms are asked in parallel, repeated attempts wait longer each time."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                if request["attempt"] > 1:
                    time.sleep(backoff * 2 ** min(request["attempt"] - 2, 8))
                params = _params(request["search_term"], request["page_no"], page_size)
                status, body = fetch(url, params, headers or {}, request["attempt"] - 1)
                row = request | {"page_id": random.getrandbits(63), "fetched_at": dt.datetime.now(dt.timezone.utc),
                                 "http_status": status, "body": body}
                yield pa.RecordBatch.from_pylist([{name: row[name] for name in ANSWERED.names}], ANSWERED)

    return lambda requests: requests.repartition("run_id", "term_idx").mapInArrow(ask, f"{API_PAGES_SCHEMA}, attempt INT")


def item_count(status: int, body: str | None) -> int | None:
    """Number of search items in a usable response, None if the response is not usable."""
    if status != 200 or body is None:
        return None
    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    result = parsed.get("SearchResult") if isinstance(parsed, dict) else None
    items = result.get("SearchResultItems") if isinstance(result, dict) else None
    return len(items) if isinstance(items, list) else None


def _params(term: str, page: int, page_size: int) -> dict:
    return {"PositionTitle": term, "ResultsPerPage": page_size, "Page": page, "Fields": "full"}


class TermPartition(InputPartition):
    def __init__(self, term_idx: int, term: str):
        super().__init__((term_idx, term))
        self.term_idx = term_idx
        self.term = term


class SearchApiReader(DataSourceReader):
    def __init__(self, options: dict, fetch: Fetch = http_fetch):
        self.fetch = fetch
        self.url = options.get("url", "")
        self.terms = json.loads(options["terms"]) if "terms" in options else list(defaults.SEARCH_TERMS)
        self.headers = json.loads(options.get("headers", "{}"))
        self.page_size = int(options.get("page_size", defaults.PAGE_SIZE))
        self.max_pages = int(options["max_pages"]) if "max_pages" in options else None
        self.retries = int(options.get("retries", 3))
        self.backoff = float(options.get("backoff", 1.0))
        self.run_id = int(options.get("run_id", int(time.time() * 1000)))

    def partitions(self):
        return [TermPartition(i, t) for i, t in enumerate(self.terms)]

    def read(self, partition: TermPartition):
        rng = random.Random()
        page = 1
        while self.max_pages is None or page <= self.max_pages:
            params = _params(partition.term, page, self.page_size)
            n_items = None
            for attempt in range(self.retries + 1):
                status, body = self.fetch(self.url, params, self.headers, attempt)
                yield (rng.getrandbits(63), self.run_id, partition.term, partition.term_idx, page,
                       dt.datetime.now(dt.timezone.utc), status, body)
                n_items = item_count(status, body)
                if n_items is not None:
                    break
                time.sleep(self.backoff * (2 ** attempt))
            if n_items is None:
                raise RuntimeError(f"page {page} of '{partition.term}' failed after {self.retries + 1} attempts")
            if n_items == 0:
                return
            page += 1


class SearchApiSource(DataSource):
    """Spark data source ``jobsearch``: landed responses of a paged job-search API."""

    fetch = staticmethod(http_fetch)

    @classmethod
    def name(cls) -> str:
        return "jobsearch"

    def schema(self) -> str:
        return API_PAGES_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return SearchApiReader(self.options, self.fetch)
