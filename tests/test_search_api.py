"""The paged search-API source, driven by recorded responses (no server involved)."""

import json
import os

import pytest

from jobpulse.operators import ingest as I
from jobpulse.sources.search_api import SearchApiSource, item_count


def _page(n_items: int, start: int) -> str:
    # made-up search responses for the test
    items = [{"MatchedObjectId": str(start + i),
              "MatchedObjectDescriptor": {"PositionTitle": f"Data Analyst {start + i}",
                                          "PositionLocationDisplay": "Austin, Texas"}}
             for i in range(n_items)]
    return json.dumps({"SearchResult": {"SearchResultItems": items}})


@pytest.fixture()
def replay_dir(tmp_path):
    # term 0: two full pages then an empty one; page 2 fails twice before it answers
    # term 1: one page then an empty one
    layout = {0: [3, 2, 0], 1: [1, 0]}
    for term, sizes in layout.items():
        folder = tmp_path / str(term)
        folder.mkdir()
        for page, n in enumerate(sizes, start=1):
            (folder / f"{page}.json").write_text(_page(n, term * 100 + page * 10))
    (tmp_path / "0" / "2.fail").write_text("2")
    return str(tmp_path)


def recorded(folder):
    """A transport answering from ``<term>/<page>.json``, with 502 as often as ``<page>.fail`` says before."""
    terms = {"data analyst": "0", "data scientist": "1"}

    def fetch(url, params, headers, attempt):
        page = os.path.join(folder, terms[params["PositionTitle"]], str(params["Page"]))
        if os.path.exists(f"{page}.fail") and attempt < int(open(f"{page}.fail").read()):
            return 502, json.dumps({"code": 502, "message": "Bad Gateway"})
        return (200, open(f"{page}.json").read()) if os.path.exists(f"{page}.json") else (404, None)

    return fetch


def _read(spark, replay_dir, **extra):
    class Recorded(SearchApiSource):
        fetch = staticmethod(recorded(replay_dir))

        @classmethod
        def name(cls):
            return "recordedsearch"

    spark.dataSource.register(Recorded)
    reader = (spark.read.format("recordedsearch")
              .option("terms", json.dumps(["data analyst", "data scientist"])).option("run_id", "7")
              .option("backoff", "0"))
    for k, v in extra.items():
        reader = reader.option(k, str(v))
    return reader.load()


def test_pages_retries_and_stop(spark, replay_dir):
    rows = sorted((r.term_idx, r.page_no, r.http_status) for r in _read(spark, replay_dir).collect())
    assert rows == [(0, 1, 200), (0, 2, 200), (0, 2, 502), (0, 2, 502), (0, 3, 200),
                    (1, 1, 200), (1, 2, 200)]


def test_landed_rows_replay_to_the_same_items(spark, replay_dir, tmp_path):
    _read(spark, replay_dir).write.parquet(f"{tmp_path}/landed")
    landed = spark.read.parquet(f"{tmp_path}/landed")
    taken = I.taken_pages(I.parse_pages(landed)).select("term_idx", "page_no", "n_items").collect()
    assert sorted(tuple(r) for r in taken) == [(0, 1, 3), (0, 2, 2), (1, 1, 1)]
    items = I.search_items(landed).select("matched_object_id").collect()
    assert len(items) == 6


def test_page_cap(spark, replay_dir):
    rows = _read(spark, replay_dir, max_pages=1).select("term_idx", "page_no").distinct().collect()
    assert sorted(tuple(r) for r in rows) == [(0, 1), (1, 1)]


def test_gives_up_after_retries(spark, replay_dir):
    with pytest.raises(Exception):
        _read(spark, replay_dir, retries=1).collect()


def test_item_count():
    assert item_count(200, _page(2, 0)) == 2
    assert item_count(200, '{"SearchResult": {}}') is None
    assert item_count(200, "<html>") is None
    assert item_count(503, _page(2, 0)) is None
