"""Brute-force, single-process restatement of the search-extract rules, for checking the Spark jobs.

Plain Python loops over the landed pages: parse each body with the json module,
walk pages, flatten items, dedup, clean and upsert exactly as specified.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

from jobpulse import defaults

ABSENT = object()


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _items(page):
    if page["http_status"] != 200 or page["body"] is None:
        return None
    try:
        d = json.loads(page["body"], parse_float=Decimal)
    except ValueError:
        return None
    if not isinstance(d, dict) or not isinstance(d.get("SearchResult"), dict):
        return None
    items = d["SearchResult"].get("SearchResultItems")
    return items if isinstance(items, list) else None


def taken_pages(pages, max_pages=None):
    chosen = {}
    for p in pages:
        items = _items(p)
        if items is None:
            continue
        k = (p["run_id"], p["term_idx"], p["page_no"])
        if k not in chosen or (p["fetched_at"], p["page_id"]) > (chosen[k][0]["fetched_at"], chosen[k][0]["page_id"]):
            chosen[k] = (p, items)
    out = []
    for run, term in sorted({(r, t) for r, t, _ in chosen}):
        n = 1
        while (run, term, n) in chosen and len(chosen[(run, term, n)][1]) > 0:
            if max_pages is not None and n > max_pages:
                break
            out.append(chosen[(run, term, n)])
            n += 1
    return out


def resume(pages):
    chosen = {}
    for p in pages:
        items = _items(p)
        if items is None:
            continue
        k = (p["run_id"], p["term_idx"], p["page_no"])
        if k not in chosen or (p["fetched_at"], p["page_id"]) > (chosen[k][0]["fetched_at"], chosen[k][0]["page_id"]):
            chosen[k] = (p, items)
    out = []
    for run, term, name in sorted({(p["run_id"], p["term_idx"], p["search_term"]) for p in pages}):
        n = 1
        while (run, term, n) in chosen and len(chosen[(run, term, n)][1]) > 0:
            n += 1
        finished = (run, term, n) in chosen
        out.append((run, term, name, n - 1, finished, None if finished else n))
    return out


def _text(v):
    if v is None or v is ABSENT or isinstance(v, (dict, list)):
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v.normalize(), "f")
    return str(v)


def _get(d, k):
    return d.get(k, ABSENT) if isinstance(d, dict) else ABSENT


def explode(pages):
    rows = []
    for p, items in taken_pages(pages):
        for pos, it in enumerate(items):
            desc = _get(it, "MatchedObjectDescriptor")
            if isinstance(desc, dict):
                rows.append(dict(run_id=p["run_id"], term_idx=p["term_idx"], search_term=p["search_term"],
                                 page_no=p["page_no"], pos=pos, matched_object_id=_text(_get(it, "MatchedObjectId")),
                                 desc=desc))
    return rows


def flatten(items):
    out = []
    for r in items:
        d = r["desc"]
        ua = _get(d, "UserArea")
        det = _get(ua, "Details")
        js = _get(det, "JobSummary")
        description = "" if js is ABSENT else (None if js is None else _text(js))
        g = _get(d, "JobGrade")
        if isinstance(g, str):
            grade = g
        elif isinstance(g, list) and g:
            grade = _text(_get(g[0], "Code"))
        else:
            grade = None
        rem = _get(d, "PositionRemuneration")
        first = rem[0] if isinstance(rem, list) and rem else ABSENT
        s = _get(d, "PositionSchedule")
        if isinstance(s, list):
            s = s[0] if s else None
        if isinstance(s, dict):
            sched = _text(_get(s, "Code"))
        elif isinstance(s, (str, int, Decimal)) and not isinstance(s, bool):
            sched = _text(s)
        else:
            sched = None
        rv = _get(d, "RemoteIndicator")
        remote = rv is True or (isinstance(rv, str) and rv.lower() == "true")
        out.append(dict(run_id=r["run_id"], term_idx=r["term_idx"], page_no=r["page_no"], pos=r["pos"],
                        role=r["search_term"], title=_text(_get(d, "PositionTitle")),
                        location=_text(_get(d, "PositionLocationDisplay")), description=description,
                        posted_text=_text(_get(d, "PublicationStartDate")),
                        close_text=_text(_get(d, "ApplicationCloseDate")), job_grade=grade,
                        salary_min=_text(_get(first, "MinimumRange")), salary_max=_text(_get(first, "MaximumRange")),
                        schedule_code=sched, is_remote=remote, matched_object_id=r["matched_object_id"],
                        pay_period=_text(_get(first, "RateIntervalCode"))))
    return out


def first_seen(raw):
    best = {}
    for r in raw:
        k = (r["run_id"], r["title"], r["location"], r["description"], r["posted_text"])
        o = (r["term_idx"], r["page_no"], r["pos"])
        if k not in best or o < (best[k]["term_idx"], best[k]["page_no"], best[k]["pos"]):
            best[k] = r
    return list(best.values())


def _date(text):
    if text is None:
        return None
    m = re.match(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def clean(dedup):
    out = []
    for r in dedup:
        loc = r["location"]
        if loc is None:
            city, state = None, None
        else:
            parts = loc.split(",", 1)
            city = parts[0].strip()
            state = parts[1].strip() if len(parts) > 1 else None
        state = "Multiple Locations" if state is None else state
        city = "Various Cities" if city == "Multiple Locations" else city
        if state not in defaults.US_STATES:
            continue
        code = r["schedule_code"]
        out.append(dict(run_id=r["run_id"], term_idx=r["term_idx"], page_no=r["page_no"], pos=r["pos"],
                        role=r["role"], title=r["title"], city=city, state=state, description=r["description"],
                        posted_date=_date(r["posted_text"]), close_date=_date(r["close_text"]),
                        job_grade=r["job_grade"], salary_min=r["salary_min"], salary_max=r["salary_max"],
                        employment_type=defaults.EMPLOYMENT_TYPES.get(code, code), is_remote=r["is_remote"]))
    return out


def run_order(pages):
    starts = {}
    for p in pages:
        starts[p["run_id"]] = min(starts.get(p["run_id"], p["fetched_at"]), p["fetched_at"])
    return sorted(starts, key=lambda r: (starts[r], r)), starts


def batches_in_order(pages):
    order, _ = run_order(pages)
    rank = {r: i for i, r in enumerate(order)}
    rows = clean(first_seen(flatten(explode(pages))))
    return sorted(rows, key=lambda r: (rank[r["run_id"]], r["term_idx"], r["page_no"], r["pos"]))


def key_of(r):
    return tuple(r[c] for c in defaults.POSTING_KEY)


def upsert(history, batch_rows):
    table = {}
    for r in history:
        table[key_of(r)] = {c: r[c] for c in defaults.POSTING_COLUMNS}
    for r in batch_rows:
        table[key_of(r)] = {c: r[c] for c in defaults.POSTING_COLUMNS}
    return list(table.values())


def plain_number(text):
    """A salary text as float when it is a plain decimal number after stripping, else None."""
    if text is None:
        return None
    t = text.strip()
    return float(t) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t) else None
