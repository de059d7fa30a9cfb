"""Landing a paged extract: retries, failed terms, and stops at any point. The responses are made up for the tests."""

import json
from collections import Counter

import pytest

from jobpulse.operators.landing import land_responses, landed_log, next_requests
from jobpulse.sources.search_api import http_answers

TERMS = [(1, 0, "data analyst"), (1, 1, "data engineer"), (2, 0, "data analyst"), (2, 5, "statistician")]
GOOD, EMPTY, CUT = (json.dumps({"SearchResult": {"SearchResultItems": items}}) for items in ([1, 2], [], [3]))

# responses to the attempts at each page of a term; the last one is repeated
SERVICE = {
    "data analyst": [[(200, GOOD)], [(502, None), (200, CUT[:-4]), (200, GOOD)], [(200, EMPTY)]],
    "data engineer": [[(200, EMPTY)]],
    "statistician": [[(200, GOOD)], [(503, "<html>")]],
}


def recorded(responses):
    def fetch(url, params, headers, attempt):
        page = responses[params["PositionTitle"]][params["Page"] - 1]
        return page[min(attempt, len(page) - 1)]

    return fetch


def _terms(spark):
    return spark.createDataFrame(TERMS, "run_id long, term_idx int, search_term string")


def _landed(spark, folder):
    rows = landed_log(spark, folder).collect()
    assert len({r.page_id for r in rows}) == len(rows)
    return Counter((r.run_id, r.term_idx, r.page_no, r.attempt, r.http_status, r.body, r.n_items) for r in rows)


def test_all_responses_land_once_and_failed_terms_are_told(spark, tmp_path):
    folder = str(tmp_path / "pages")
    failed = land_responses(_terms(spark), http_answers("", backoff=0, fetch=recorded(SERVICE)), folder, max_attempts=3)
    assert [(r.run_id, r.search_term, r.page_no, r.attempt) for r in failed.collect()] == [(2, "statistician", 2, 4)]
    analyst = [(1, 1, 200, GOOD, 2), (2, 1, 502, None, None), (2, 2, 200, CUT[:-4], None), (2, 3, 200, GOOD, 2), (3, 1, 200, EMPTY, 0)]
    want = [(run, 0, *row) for run in (1, 2) for row in analyst] + [(1, 1, 1, 1, 200, EMPTY, 0), (2, 5, 1, 1, 200, GOOD, 2)]
    assert _landed(spark, folder) == Counter(want + [(2, 5, 2, k, 503, "<html>", None) for k in (1, 2, 3)])


@pytest.mark.parametrize("stop_after", [1, 3])
def test_a_stopped_job_goes_on_where_it_ended(spark, tmp_path, stop_after):
    answer, whole, stopped = http_answers("", backoff=0, fetch=recorded(SERVICE)), str(tmp_path / "whole"), str(tmp_path / "stopped")
    calls = []

    def until_stopped(requests):
        calls.append(1)
        if len(calls) > stop_after:
            raise KeyboardInterrupt
        return answer(requests)

    land_responses(_terms(spark), answer, whole, max_attempts=3)
    with pytest.raises(KeyboardInterrupt):
        land_responses(_terms(spark), until_stopped, stopped, max_attempts=3)
    land_responses(_terms(spark), answer, stopped, max_attempts=3)
    assert _landed(spark, stopped) == _landed(spark, whole)


def test_a_page_cap_ends_terms_and_finished_ones_ask_nothing(spark, tmp_path):
    folder = str(tmp_path / "pages")
    assert land_responses(_terms(spark), http_answers("", fetch=recorded(SERVICE)), folder, max_pages=1).count() == 0
    assert {r.page_no for r in landed_log(spark, folder).collect()} == {1}
    assert {(r.search_term, r.page_no) for r in next_requests(_terms(spark), landed_log(spark, folder)).collect()} == {
        ("data analyst", 2), ("statistician", 2)}


@pytest.mark.parametrize("max_attempts", [None, 2, 3])
def test_asking_ahead_lands_the_same_in_fewer_passes(spark, tmp_path, max_attempts):
    """Long terms, one with retries, one with a page that never answers, one with pages past its end; made up for the test."""
    pages = {0: [[GOOD]] * 40 + [[EMPTY]], 1: [[GOOD]] * 9 + [[None, CUT[:-4], GOOD]] + [[GOOD]] * 9 + [[None, EMPTY]] + [[GOOD]] * 3,
             2: [[GOOD]] * 5 + [[None]] + [[GOOD]] * 9, 3: [[]] + [[GOOD]] * 3}
    rows = [(1000 * t + 10 * p + a, 1, "term", t, p, a, 502 if body is None else 200, body)
            for t, own in pages.items() for p, bodies in enumerate(own, 1) for a, body in enumerate(bodies, 1)]
    service = spark.createDataFrame(rows, "page_id long, run_id long, search_term string, term_idx int, page_no int, attempt int, http_status int, body string"
                                    ).selectExpr("*", "timestamp'2025-01-01' AS fetched_at").cache()
    terms = spark.createDataFrame([(1, t, "term") for t in pages], "run_id long, term_idx int, search_term string")
    landed, failed, calls = {}, {}, Counter()
    for ahead in (1, 16):
        def answer(due, ahead=ahead):
            calls[ahead] += 1
            return service.join(due.drop("search_term"), ["run_id", "term_idx", "page_no", "attempt"])

        folder = str(tmp_path / f"pages{ahead}")
        failed[ahead] = sorted(land_responses(terms, answer, folder, max_attempts, ahead=ahead).collect())
        landed[ahead] = _landed(spark, folder)
    assert landed[1] == landed[16] and failed[1] == failed[16] and len(failed[1]) >= 2
    assert calls[16] < calls[1] / 2
