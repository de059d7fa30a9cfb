"""Personal data in text: exact patterns, and a character tagger that adds what they miss.

The patterns label a sample of the texts, which trains the tagger. It reads overlapping
windows; every character takes its tag from the window that shows most of its
surroundings, and runs of one tag become spans of the whole text. Each kind of personal
data holds a digit or an at-sign, so windows without either have nothing to tag.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.char_tagger import CharTagger, char_classes

KINDS = ["email", "ip", "card", "phone"]
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
MARK = re.compile(r"[0-9@]")
WINDOW, STEP = 96, 48
SAMPLE = 12_000  # documents that the tagger learns from; only those with a digit or an at-sign teach it
SHORTEST = 7  # characters of a span that the tagger may add

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Spans of the exact patterns, leftmost and non-overlapping within a kind, in text order."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            spans.append((start, 0, found.end()))
        free = found.end() if found else at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _windows(text: str) -> list[int]:
    """Starts of the overlapping windows that hold a digit or an at-sign."""
    starts: list[int] = []
    for m in MARK.finditer(text):
        k = m.start() // STEP * STEP
        for start in (k - STEP, k):
            if start >= 0 and (not starts or start > starts[-1]):
                starts.append(start)
    return starts


def _classes(text: str, starts: list[int]) -> np.ndarray:
    whole = np.concatenate([char_classes(text), np.zeros(WINDOW, np.int64)])
    return np.stack([whole[s:s + WINDOW] for s in starts])


def whole_numbers(text: str, spans: list[Span]) -> list[Span]:
    """The spans in order, each widened to the whole of a number that it cuts; groups of digits may be
    set apart by single spaces or dashes. Of two that then overlap, the first stays."""
    digit = lambda k: 0 <= k < len(text) and text[k] in "0123456789"
    out: list[Span] = []
    for start, kind, end in spans:
        while digit(start) and (digit(start - 1) or digit(start - 2) and text[start - 1] in " -"):
            start -= 1 if digit(start - 1) else 2
        while digit(end - 1) and (digit(end) or digit(end + 1) and text[end] in " -"):
            end += 1 if digit(end) else 2
        if not out or start >= out[-1][2]:
            out.append((start, kind, end))
    return out


def tagged_spans(texts: list[str], tagger: CharTagger) -> list[list[Span]]:
    """Spans that the tagger sees in each whole text."""
    starts = [_windows(text) for text in texts]
    owners = [k for k, s in enumerate(starts) for _ in s]
    out: list[list[Span]] = [[] for _ in texts]
    if not owners:
        return out
    windows = np.concatenate([_classes(text, s) for text, s in zip(texts, starts) if s])
    tags = np.concatenate([tagger.decode(windows[k:k + 1024]) for k in range(0, len(windows), 1024)])
    row = 0
    for k, own in enumerate(starts):
        whole: dict[int, int] = {}
        for start in own:
            row += 1
            # the middle half is this window's; its edges count only where no neighbour has them in the middle
            for i in np.flatnonzero(tags[row - 1]):
                place, central = start + int(i), WINDOW // 4 <= i < WINDOW - WINDOW // 4
                if central or (start - STEP not in own and i < WINDOW // 4) or (start + STEP not in own and i >= WINDOW - WINDOW // 4):
                    whole[place] = int(tags[row - 1][i])
        begin = None
        for place in sorted(whole):
            if begin is None or place != last + 1 or whole[place] != whole[begin]:
                if begin is not None:
                    out[k].append((begin, whole[begin] - 1, last + 1))
                begin = place
            last = place
        if begin is not None:
            out[k].append((begin, whole[begin] - 1, last + 1))
        inside = [s for s in out[k] if s[2] - s[0] >= SHORTEST and s[2] <= len(texts[k]) and MARK.search(texts[k], s[0], s[2])]
        out[k] = whole_numbers(texts[k], inside)
    return out


def train_tagger(docs: DataFrame, sample: int = SAMPLE) -> CharTagger | None:
    """A tagger learned from the pattern spans of about ``sample`` documents; None if they hold no personal data.

    The documents are drawn by a hash of their id before their texts are read.
    """
    share = sample / max(docs.count(), 1)
    drawn = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(
        F.pmod(F.xxhash64(F.lit("tagger"), "doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    taken = drawn.where(F.col("text").rlike("[0-9]{4}|@|[0-9][.][0-9]"))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                spans, starts = pattern_spans(text), _windows(text)[:64]
                tags = np.zeros(len(text) + WINDOW, np.int64)
                for start, kind, end in spans:
                    tags[start:end] = kind + 1
                rows += [(doc_id, s, x.tolist(), tags[s:s + WINDOW].tolist()) for s, x in zip(starts, _classes(text, starts) if starts else [])]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())))], names=["doc_id", "start", "x", "y"])

    rows = taken.mapInArrow(examples, "doc_id long, start long, x array<long>, y array<long>").toArrow().sort_by([("doc_id", "ascending"), ("start", "ascending")])
    if not rows.num_rows:
        return None
    x, y = (np.array(rows[c].to_pylist()) for c in "xy")
    if not y.any():
        return None
    tagger = CharTagger(len(KINDS) + 1)
    tagger.train(x, y)
    return tagger


def find_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``doc_id``, ``base`` (pattern spans) and ``spans`` (those and the tagger's that overlap none of them).

    A span is (start, kind, end) in code points, end exclusive; ``kind`` numbers ``KINDS``.
    Null and empty texts have none.
    """
    span = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch[1].to_pylist()]
            base = [pattern_spans(text) for text in texts]
            more = tagged_spans(texts, tagger) if tagger else [[] for _ in texts]
            spans = [sorted(own + [s for s in new if all(s[2] <= b[0] or s[0] >= b[2] for b in own)]) for own, new in zip(base, more)]
            as_rows = lambda found: pa.array([[dict(zip(("start", "kind", "end"), s)) for s in own] for own in found], pa.list_(span))
            yield pa.RecordBatch.from_arrays([batch[0], as_rows(base), as_rows(spans)], names=["doc_id", "base", "spans"])

    kind = "array<struct<start:long,kind:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, f"doc_id long, base {kind}, spans {kind}")


def mask_personal_data(docs: DataFrame, tagger: CharTagger | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets; other columns and null texts stay."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            known = [text or "" for text in texts]
            extra = tagged_spans(known, tagger) if tagger else [[] for _ in texts]
            out = []
            for text, whole, new in zip(texts, known, extra):
                parts, done = [], 0
                for start, kind, end in sorted(pattern_spans(whole) + new):
                    if start >= done:
                        parts += [whole[done:start], f"<{KINDS[kind]}>"]
                    done = max(done, end)
                out.append(text if text is None else "".join(parts) + whole[done:])
            yield batch.set_column(at, batch.schema.field(at), pa.array(out, batch.schema.field(at).type))

    return docs.mapInArrow(mask, docs.schema)
