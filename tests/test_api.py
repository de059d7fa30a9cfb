"""Search-extract jobs against a brute-force Python restatement of their rules."""

import collections
import datetime as dt
import json
import re
import statistics

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import brute_force_api as ref
from jobpulse import defaults
from jobpulse.plans import api as jobs
from jobpulse.session import work_dir

from helpers import norm


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def _want(dicts, cols):
    return sorted((tuple(norm(d[c]) for c in cols) for d in dicts), key=repr)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def pages(base):
    return ref.load(base, "api_pages")


def test_paged_scan_replay(spark, base, pages):
    want = sorted(((p["run_id"], p["term_idx"], p["search_term"], p["page_no"], p["page_id"], len(items))
                   for p, items in ref.taken_pages(pages)), key=repr)
    assert _rows(jobs.paged_scan_replay(spark, base)) == want


def test_paged_scan_replay_with_cap(spark, base, pages):
    want = sorted(((p["run_id"], p["term_idx"], p["search_term"], p["page_no"], p["page_id"], len(items))
                   for p, items in ref.taken_pages(pages, max_pages=1)), key=repr)
    assert _rows(jobs.paged_scan_replay(spark, base, max_pages=1)) == want


def test_paged_scan_resume(spark, base, pages):
    assert _rows(jobs.paged_scan_resume(spark, base)) == sorted(ref.resume(pages), key=repr)


def test_items_explode(spark, base, pages):
    cols = ["run_id", "term_idx", "search_term", "page_no", "pos", "matched_object_id"]
    assert _rows(jobs.api_items_explode(spark, base), cols) == _want(ref.explode(pages), cols)


def test_items_flatten(spark, base, pages):
    cols = jobs.RAW
    assert _rows(jobs.api_items_flatten(spark, base), cols) == _want(ref.flatten(ref.explode(pages)), cols)


def test_first_seen_dedup(spark, base, pages):
    cols = jobs.RAW
    want = ref.first_seen(ref.flatten(ref.explode(pages)))
    assert _rows(jobs.api_first_seen_dedup(spark, base), cols) == _want(want, cols)


def test_batch_clean(spark, base, pages):
    cols = ["run_id", "term_idx", "page_no", "pos"] + defaults.POSTING_COLUMNS
    assert _rows(jobs.api_batch_clean(spark, base), cols) == _want(ref.batches_in_order(pages), cols)


def test_postings_load(spark, base, pages):
    history = ref.load(base, "posting_history")
    want = ref.upsert(history, ref.batches_in_order(pages))
    cols = defaults.POSTING_COLUMNS
    assert _rows(jobs.api_postings_load(spark, base), cols) == _want(want, cols)


def test_latest_run_upsert(spark, base, pages):
    history = ref.load(base, "posting_history")
    order, _ = ref.run_order(pages)
    latest = order[-1]
    want = ref.upsert(history, [r for r in ref.batches_in_order(pages) if r["run_id"] == latest])
    cols = defaults.POSTING_COLUMNS
    assert _rows(jobs.latest_run_upsert(spark, base), cols) == _want(want, cols)


def test_history_append(spark, base, pages):
    history = ref.load(base, "posting_history")
    want = [dict(h, source_run=None) for h in history] + [dict(b, source_run=b["run_id"])
                                                           for b in ref.batches_in_order(pages)]
    cols = defaults.POSTING_COLUMNS + ["source_run"]
    assert _rows(jobs.history_append(spark, base), cols) == _want(want, cols)


def test_extract_table_diff(spark, base, pages):
    rows = ref.batches_in_order(pages)
    want = []
    for i, r in enumerate(rows):
        later = [s for s in rows[i + 1:] if ref.key_of(s) == ref.key_of(r)]
        if later:
            reason = "later_in_run" if any(s["run_id"] == r["run_id"] for s in later) else "later_run"
            want.append(dict(r, reason=reason))
    cols = ["run_id", "term_idx", "page_no", "pos"] + defaults.POSTING_KEY + ["reason"]
    assert _rows(jobs.extract_table_diff(spark, base), cols) == _want(want, cols)


def test_upsert_change_audit(spark, base, pages):
    history = ref.load(base, "posting_history")
    order, starts = ref.run_order(pages)
    rows = ref.batches_in_order(pages)
    table = {ref.key_of(h): {c: h[c] for c in defaults.POSTING_COLUMNS} for h in history}
    want = []
    for run in order:
        batch = [r for r in rows if r["run_id"] == run]
        last = {}
        for r in batch:
            last[ref.key_of(r)] = {c: r[c] for c in defaults.POSTING_COLUMNS}
        ins = sum(1 for k in last if k not in table)
        rep = sum(1 for k, v in last.items() if k in table and table[k] != v)
        table.update(last)
        want.append((run, starts[run], len(batch), len(last), ins, rep, len(last) - ins - rep, len(table)))
    got = [r[:1] + r[2:] for r in _rows(jobs.upsert_change_audit(spark, base))]
    assert got == sorted([w[:1] + w[2:] for w in want], key=repr)


def test_dedup_shape_and_nulls(spark, base, pages):
    raw = ref.flatten(ref.explode(pages))
    dedup = ref.first_seen(raw)
    clean = ref.clean(dedup)
    count = collections.Counter
    a, b, c = count(r["run_id"] for r in raw), count(r["run_id"] for r in dedup), count(r["run_id"] for r in clean)
    want = sorted(((run, a[run], b[run], c[run]) for run in a), key=repr)
    assert _rows(jobs.dedup_shape_audit(spark, base)) == want
    nulls = {r[0]: r[2] for r in _rows(jobs.null_fractions(spark, base))}
    for col in defaults.RAW_POSTING_COLUMNS:
        share = sum(1 for r in dedup if r[col] is None) / len(dedup) if dedup else None
        assert nulls[col] == norm(share)


def test_dropped_states(spark, base, pages):
    dedup = ref.first_seen(ref.flatten(ref.explode(pages)))
    states = collections.Counter()
    for r in dedup:
        loc = r["location"]
        parts = loc.split(",", 1) if loc is not None else [None]
        state = parts[1].strip() if len(parts) > 1 else "Multiple Locations"
        if state not in defaults.US_STATES:
            states[state] += 1
    assert _rows(jobs.dropped_state_values(spark, base)) == sorted(states.items(), key=repr)


def test_term_overlap_pairs(spark, base, pages):
    found = collections.defaultdict(set)
    names = {}
    for r in ref.explode(pages):
        if r["matched_object_id"] is not None:
            found[(r["run_id"], r["matched_object_id"])].add(r["term_idx"])
            names[r["term_idx"]] = r["search_term"]
    pairs = collections.Counter()
    for terms in found.values():
        t = sorted(terms)
        for i in range(len(t)):
            for j in range(i + 1, len(t)):
                pairs[(t[i], t[j])] += 1
    want = sorted(((a, b, names[a], names[b], n) for (a, b), n in pairs.items()), key=repr)
    assert _rows(jobs.term_overlap_pairs(spark, base)) == want


def test_normalize_column_names(spark):
    from jobpulse.operators.common import normalize_column_names

    df = spark.createDataFrame([(1, 2)], "` Role ` INT, Title INT")
    assert normalize_column_names(df).columns == ["role", "title"]
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "`A` INT, `a ` INT"))


def test_salary_by_pay_period(spark, base, pages):
    import statistics

    raw = ref.flatten(ref.explode(pages))
    periods = {}
    for r in ref.explode(pages):
        rem = r["desc"].get("PositionRemuneration")
        first = rem[0] if isinstance(rem, list) and rem and isinstance(rem[0], dict) else {}
        periods[(r["run_id"], r["term_idx"], r["page_no"], r["pos"])] = ref._text(first.get("RateIntervalCode"))
    mids, counted = {}, set()
    for r in sorted(ref.first_seen(raw), key=lambda r: r["run_id"]):
        posting = (r["title"], r["location"], r["description"], r["posted_text"])
        if posting in counted:
            continue
        counted.add(posting)
        lo, hi = ref.plain_number(r["salary_min"]), ref.plain_number(r["salary_max"])
        if lo is not None and hi is not None:
            key = periods[(r["run_id"], r["term_idx"], r["page_no"], r["pos"])]
            mids.setdefault(key, []).append((lo + hi) / 2)
    got = {r.pay_period: r for r in jobs.salary_by_pay_period(spark, base).collect()}
    assert set(got) == set(mids)
    for key, values in mids.items():
        values.sort()
        r = got[key]
        assert r.n == len(values) and r.min_mid == values[0] and r.max_mid == values[-1]
        assert abs(r.median - statistics.median(values)) < 1e-6


def test_run_over_run_churn(spark, base, pages):
    order, starts = ref.run_order(pages)
    found = collections.defaultdict(set)
    names = {}
    for r in ref.explode(pages):
        if r["matched_object_id"] is not None:
            found[(r["run_id"], r["term_idx"])].add(r["matched_object_id"])
            names[r["term_idx"]] = r["search_term"]
    want = []
    for i, run in enumerate(order):
        before = order[i - 1] if i else None
        for term in sorted(names):
            now = found.get((run, term), set())
            prev = found.get((before, term), set()) if before is not None else set()
            if now or prev:
                want.append((run, term, names[term], len(now), len(now - prev), len(prev - now)))
    got = [(r.run_id, r.term_idx, r.search_term, r.postings, r.new_postings, r.gone_postings)
           for r in jobs.run_over_run_churn(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_page_fault_report(spark, base, pages):
    taken = ref.taken_pages(pages)
    want = {}
    for p in pages:
        key = (p["run_id"], p["term_idx"])
        want.setdefault(key, {"term": p["search_term"], "landed": 0, "ids": set(), "failed": set(), "unusable": set()})
        w = want[key]
        w["landed"] += 1
        w["ids"].add(p["page_id"])
        if p["http_status"] != 200:
            w["failed"].add(p["page_id"])
        elif ref._items(p) is None:
            w["unusable"].add(p["page_id"])
    rows = []
    for (run, term), w in want.items():
        mine = [(p, items) for p, items in taken if (p["run_id"], p["term_idx"]) == (run, term)]
        missing = sum(1 for _, items in mine for it in items
                      if not isinstance(ref._get(it, "MatchedObjectDescriptor"), dict))
        rows.append((run, term, w["term"], w["landed"], w["landed"] - len(w["ids"]), len(w["failed"]),
                     len(w["unusable"]), len(mine), missing))
    got = [tuple(r) for r in jobs.page_fault_report(spark, base).collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_batch_csv_export(spark, base, pages):
    def text(v):
        if v is None or v == "":
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return v.isoformat() if hasattr(v, "isoformat") else str(v)

    cols = defaults.POSTING_COLUMNS
    want = sorted((tuple(text(r[c]) for c in cols) for r in ref.batches_in_order(pages)), key=repr)
    got = sorted((tuple(r[c] for c in cols) for r in jobs.batch_csv_export(spark, base).collect()), key=repr)
    assert got == want


def _states(pages):
    """Per posting id, its first flattened row in each run that has it, in run order."""
    order, starts = ref.run_order(pages)
    rows = sorted(ref.flatten(ref.explode(pages)), key=lambda r: (order.index(r["run_id"]), r["term_idx"], r["page_no"], r["pos"]))
    held = collections.defaultdict(dict)
    for r in rows:
        if r["matched_object_id"] is not None:
            held[r["matched_object_id"]].setdefault(r["run_id"], r)
    return held, {run_id: start.replace(tzinfo=None) for run_id, start in starts.items()}


def test_posting_versions(spark, base, pages):
    cols = defaults.RAW_POSTING_COLUMNS[1:]
    held, starts = _states(pages)
    want = []
    for posting, runs in held.items():
        versions = []
        for run_id, row in runs.items():
            state = tuple(row[c] for c in cols)
            if versions and versions[-1]["state"] == state:
                versions[-1]["runs"] += 1
            else:
                versions.append({"state": state, "run": run_id, "runs": 1})
        for n, v in enumerate(versions, start=1):
            until = starts[versions[n]["run"]] if n < len(versions) else None
            want.append(tuple(norm(x) for x in (posting, n, v["run"], starts[v["run"]], until, v["runs"], *v["state"])))
    assert _rows(jobs.posting_versions(spark, base)) == sorted(want, key=repr)


def test_skill_pay_premium(spark, base, pages):
    pay = collections.defaultdict(lambda: ([], []))
    for runs in _states(pages)[0].values():
        row = list(runs.values())[-1]
        low, high = ref.plain_number(row["salary_min"]), ref.plain_number(row["salary_max"])
        if row["pay_period"] != "PA" or low is None or high is None:
            continue
        text = (row["description"] or "").lower()
        for skill in defaults.SKILL_DICTIONARY:
            named = re.search(rf"(?<!\w){re.escape(skill)}(?!\w)", text) is not None
            pay[row["role"], skill][not named].append((low + high) / 2)
    want = [(*key, len(a), len(b), statistics.median(a), statistics.median(b), statistics.median(a) - statistics.median(b))
            for key, (a, b) in pay.items() if a and b]
    assert _rows(jobs.skill_pay_premium(spark, base)) == sorted((tuple(norm(x) for x in r) for r in want), key=repr)


def test_scheduled_loads_add_up_to_the_whole_load(spark, base, pages):
    folder, extract = work_dir(spark, "test-scheduled"), work_dir(spark, "test-scheduled-extract")
    calls = jobs.scheduled_postings_load(spark, base, folder, extract).orderBy("call_no").collect()
    order, _ = ref.run_order(pages)
    written = collections.Counter(r["run_id"] for r in ref.batches_in_order(pages))
    assert [(c.run_id, c.extract_rows) for c in calls] == [(r, written[r]) for r in [*order, order[-1]]]
    assert all(b.rows_before == a.rows_after for a, b in zip(calls, calls[1:])) and calls[-1].rows_before == calls[-1].rows_after
    want = ref.upsert(ref.load(base, "posting_history"), ref.batches_in_order(pages))
    cols = defaults.POSTING_COLUMNS
    assert _rows(jobs.stored_postings(spark, folder), cols) == _want(want, cols)


def test_history_gets_the_last_stated_pay_period(spark, base, pages):
    order, _ = ref.run_order(pages)
    stated = {}
    for r in sorted(ref.first_seen(ref.flatten(ref.explode(pages))), key=lambda r: (
            order.index(r["run_id"]), r["term_idx"], r["page_no"], r["pos"])):
        for cleaned in ref.clean([r]):  # none if the state filter drops the row
            if r["pay_period"] is not None:
                stated[ref.key_of(cleaned)] = r["pay_period"]
    want = [{**row, "pay_period": stated.get(ref.key_of(row))} for row in ref.load(base, "posting_history")]
    assert any(row["pay_period"] for row in want)
    cols, folder = [*defaults.POSTING_COLUMNS, "pay_period"], work_dir(spark, "test-pay-period")
    for _ in range(2):  # the second time on its own result
        assert _rows(jobs.history_pay_period(spark, base, folder), cols) == _want(want, cols)


def test_pay_effects(spark, base, pages):
    rows = []
    for runs in _states(pages)[0].values():
        row = list(runs.values())[-1]
        low, high = ref.plain_number(row["salary_min"]), ref.plain_number(row["salary_max"])
        if row["pay_period"] != "PA" or low is None or high is None:
            continue
        text = (row["description"] or "").lower()
        features = [("role", row["role"]), ("grade", row["job_grade"])] + [("state", r["state"]) for r in ref.clean([row])]
        features += [("skill", s) for s in defaults.SKILL_DICTIONARY if re.search(rf"(?<!\w){re.escape(s)}(?!\w)", text)]
        rows.append(((low + high) / 2, [f for f in features if f[1] is not None]))
    names = sorted({f for _, features in rows for f in features})
    # least squares over one row per posting, and one per effect that pulls it to zero
    system = np.zeros((len(rows) + len(names), len(names) + 1))
    system[:len(rows), -1] = 1
    system[len(rows):, :-1] = np.eye(len(names))
    for k, (_, features) in enumerate(rows):
        system[k, [names.index(f) for f in features]] = 1
    found = np.linalg.lstsq(system, np.array([mid for mid, _ in rows] + [0] * len(names)), rcond=None)[0]
    got = {(r.kind, r.name): (r.postings, r.effect) for r in jobs.pay_effects(spark, base).collect()}
    assert set(got) == {*names, ("base", "")} and got["base", ""][0] == len(rows)
    for name, effect in zip([*names, ("base", "")], found):
        assert got[name][1] == pytest.approx(effect, abs=0.01)
        assert name[0] == "base" or got[name][0] == sum(name in features for _, features in rows)
    assert sum(effect for (kind, _), (_, effect) in got.items() if kind == "role") == pytest.approx(0, abs=0.01)


def test_pay_effects_without_postings(spark):
    from jobpulse.operators import pay

    assert pay.effects(spark.createDataFrame([], "mid DOUBLE, features ARRAY<STRUCT<kind: STRING, name: STRING>>")).count() == 0


def test_change_feed_leads_to_the_stored_table(spark, base, pages):
    table, want = {ref.key_of(h): h for h in ref.load(base, "posting_history")}, []
    order, _ = ref.run_order(pages)
    rows = ref.batches_in_order(pages)
    for run_no, run_id in enumerate(order, start=1):
        last = {ref.key_of(r): {c: r[c] for c in defaults.POSTING_COLUMNS} for r in rows if r["run_id"] == run_id}
        want += [{**row, "run_no": run_no, "run_id": run_id, "change": "update" if key in table else "insert"}
                 for key, row in last.items() if table.get(key) != row]
        table.update(last)
    folder, feed = work_dir(spark, "test-changes"), work_dir(spark, "test-feed")
    cols = ["run_no", "run_id", "change", *defaults.POSTING_COLUMNS]
    for _ in range(2):  # the second call loads the last run again, which adds nothing
        assert _rows(jobs.warehouse_change_feed(spark, base, folder, feed), cols) == _want(want, cols)
    assert _rows(jobs.stored_postings(spark, folder), defaults.POSTING_COLUMNS) == _want(table.values(), defaults.POSTING_COLUMNS)


def test_change_feed_after_a_stop_between_feed_and_table(spark, sf_dir, monkeypatch):
    folder, feed = work_dir(spark, "test-changes"), work_dir(spark, "test-feed")
    merge, calls = jobs.merge_batch, []

    def stops_once(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge(*args)

    monkeypatch.setattr(jobs, "merge_batch", stops_once)
    with pytest.raises(RuntimeError):
        jobs.warehouse_change_feed(spark, sf_dir, folder, feed)
    assert _rows(jobs.warehouse_change_feed(spark, sf_dir, folder, feed)) == _rows(jobs.warehouse_change_feed(spark, sf_dir))


def _landed_runs(base, runs):
    """Made-up tables: each run returns one posting with a new salary, one unchanged and one of its own."""
    def item(title, salary):
        return {"MatchedObjectDescriptor": {
            "PositionTitle": title, "PositionLocationDisplay": "Austin, Texas", "PublicationStartDate": "2025-01-02",
            "PositionRemuneration": [{"MinimumRange": salary, "MaximumRange": salary}]}}

    pages = [{"page_id": n, "run_id": 100 - n, "search_term": "analyst", "term_idx": 0, "page_no": 1,
              "fetched_at": dt.datetime(2025, 1, n, tzinfo=dt.timezone.utc), "http_status": 200,
              "body": json.dumps({"SearchResult": {"SearchResultItems": [
                  item("raised", str(n)), item("same", "1"), item(f"only {n}", "1")]}})} for n in range(1, runs + 1)]
    schema = [("page_id", pa.int64()), ("run_id", pa.int64()), ("search_term", pa.string()), ("term_idx", pa.int32()),
              ("page_no", pa.int32()), ("fetched_at", pa.timestamp("us", "UTC")), ("http_status", pa.int32()), ("body", pa.string())]
    pq.write_table(pa.Table.from_pylist(pages, pa.schema(schema)), f"{base}/api_pages.parquet")


def test_change_feed_merges_many_runs_at_once(spark, sf_dir, tmp_path, monkeypatch):
    base, merge, calls = str(tmp_path), jobs.merge_batch, []
    pq.write_table(pq.read_table(f"{sf_dir}/posting_history.parquet").slice(0, 0), f"{base}/posting_history.parquet")
    folder, feed = work_dir(spark, "test-changes"), work_dir(spark, "test-feed")

    def stops_at_second(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return merge(*args)

    def want(runs):
        return sorted([(n, 100 - n, "insert" if n == 1 else "update", "raised", str(n)) for n in range(1, runs + 1)]
                      + [(n, 100 - n, "insert", f"only {n}", "1") for n in range(1, runs + 1)] + [(1, 99, "insert", "same", "1")], key=repr)

    cols = ["run_no", "run_id", "change", "title", "salary_min"]
    monkeypatch.setattr(jobs, "merge_batch", stops_at_second)
    _landed_runs(base, 6)
    with pytest.raises(RuntimeError):  # five runs are in the feed, but not in the table
        jobs.warehouse_change_feed(spark, base, folder, feed)
    for runs in (6, 9):
        _landed_runs(base, runs)
        calls[:] = [None, None]
        assert _rows(jobs.warehouse_change_feed(spark, base, folder, feed), cols) == want(runs)
        assert len(calls) - 2 <= 3  # not one for each run
        assert _rows(jobs.stored_postings(spark, folder), ["title", "salary_min"]) == sorted(
            [("raised", str(runs)), ("same", "1"), *[(f"only {n}", "1") for n in range(1, runs + 1)]], key=repr)
