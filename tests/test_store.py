"""Published table versions and reports on reversed dates."""

import datetime

import pytest

from jobpulse.operators.history import close_window
from jobpulse.plans import api


def test_close_window_accounts_for_every_dated_row(spark):
    day = datetime.date(2024, 5, 10)
    rows = [("a", day, day + datetime.timedelta(n)) for n in (0, 20, -3)] + [("b", day, day - datetime.timedelta(1)), ("b", None, day)]
    got = {r.role: r for r in close_window(spark.createDataFrame(rows, "role string, posted_date date, close_date date")).collect()}
    assert (got["a"].postings, got["a"].within_14_days, got["a"].closed_before_posted) == (2, 1, 1)
    assert (got["b"].postings, got["b"].share_within_14_days, got["b"].closed_before_posted) == (0, None, 1)
