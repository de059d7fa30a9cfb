"""Toxic text found by compression distance.

Two dictionaries are made for the zstandard compressor: one of the words that ordinary
text uses most, and one that also holds the word beginnings that recur in toxic text but
not in ordinary text. A window of a few words that gets shorter with the second
dictionary resembles toxic text. The savings of all windows make up a document's
evidence, and a calibration on labelled documents turns that into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.frames import staged
from jobpulse.llm.sampling import drawn_ids

WINDOW_WORDS = 5
LEVEL = 10
PER_LABEL = 1500  # most training documents of one label
ORDINARY_TEXTS = 12_000  # that word beginnings must be rare in, so that few toxic texts are enough to tell
LEAST_TEXTS = 6
COMMON_WORDS = 600
STEMS = range(4, 11)  # bytes of a word beginning
LEVELS = 60
LEVELS_PER_UNIT = 20


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def _stems(text: str) -> set[bytes]:
    return {word[:k] for word in set(_tokens(text)) for k in STEMS if len(word) >= k}


def recurring_stems(texts: list[str]) -> dict[bytes, int]:
    """Word beginnings and how many texts hold them between neighbours not met before, six texts at least.

    Copies of a text repeat its neighbours too, so they count once. Small samples need 3%
    of their texts, three at least.
    """
    counts, met = Counter(), set()
    for text in texts:
        tokens, fresh = _tokens(text), set()
        for place in zip([b"", *tokens], tokens, [*tokens[1:], b""]):
            if place not in met:
                met.add(place)
                fresh.update(place[1][:k] for k in STEMS if len(place[1]) >= k)
        counts.update(fresh)
    least = min(LEAST_TEXTS, max(3, 0.03 * len(texts)))
    return {stem: n for stem, n in counts.items() if n >= least}


def telling_stems(here: dict[bytes, int], toxic: int, there: dict[bytes, int], ordinary: int) -> list[bytes]:
    """The beginnings 50 times rarer among ``ordinary`` texts than among ``toxic`` ones, rarest first."""
    telling = [stem for stem, n in here.items() if n / toxic > 50 * (there.get(stem, 0) + 0.1) / max(ordinary, 1)]
    chosen: list[bytes] = []
    for stem in sorted(telling, key=lambda s: (-here[s], -len(s), s)):
        if not any(other.startswith(stem) or stem.startswith(other) for other in chosen):
            chosen.append(stem)
    return chosen[::-1]


def count_stems(texts: DataFrame, stems: set[bytes]) -> tuple[dict[bytes, int], int]:
    """How many of the ``texts`` hold each of the ``stems``, and how many texts there are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text in batch[0]:
                counts.update(_stems(text.as_py()) & stems)
                counts[b""] += 1
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["stem", "n"])

    counted = texts.select("text").mapInArrow(count, "stem binary, n long").groupBy("stem").agg(F.sum("n")).collect()
    found = {bytes(stem): n for stem, n in counted}
    return found, found.pop(b"", 0)


@dataclass
class ToxicityModel:
    """Contents of both dictionaries and the calibrated probability of each level of evidence."""

    ordinary: bytes = b""
    toxic: bytes = b""
    chances: list[float] = field(default_factory=lambda: [0.0] * (LEVELS))

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for content in (self.ordinary, self.toxic + self.ordinary):
            known = zstandard.ZstdCompressionDict(b" " * 8 + content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            out.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_checksum=False,
                                                write_content_size=False, write_dict_id=False))
        return out


def evidence(text: str | None, compressors: list[zstandard.ZstdCompressor]) -> int:
    """Level of evidence in a whole text: the sum of its windows' savings beyond two bytes, which
    chance matches reach too, over the square root of the number of windows."""
    tokens = _tokens(text)
    plain, toxic = (c.compress for c in compressors)
    total = 0
    for k in range(0, len(tokens), WINDOW_WORDS):
        window = b" " + b" ".join(tokens[k:k + WINDOW_WORDS]) + b" "
        total += max(0, len(plain(window)) - len(toxic(window)) - 2)
    return min(int(LEVELS_PER_UNIT * total / max(1, len(tokens) / WINDOW_WORDS) ** 0.5), LEVELS - 1)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id`` and ``toxic``, 1 or 0) marks, about ``per_label`` of each label.

    Half of the sample gives the dictionaries, the other half the calibration. About
    ``ORDINARY_TEXTS`` ordinary rows in all show which word beginnings ordinary text has too. The
    rows are drawn by their ids, then all their texts are fetched in one scan. Null texts and
    labels teach nothing; without examples of both labels every score is 0.
    """
    drawn = drawn_ids(labels, "toxic", max(per_label, ORDINARY_TEXTS)).where(f"toxic = 0 or place < {per_label}")
    # at most about ORDINARY_TEXTS + per_label ids
    sample = staged(docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "toxicity-sample")
    rows = sorted(tuple(r) for r in sample.where(f"place < {per_label}").select("doc_id", "toxic", "text").toLocalIterator())
    toxic, ordinary = ([text for _, label, text in rows if label == k] for k in (1, 0))
    if not toxic or not ordinary:
        return ToxicityModel()
    share = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0]
    common = [word for word, _ in Counter(w for text in ordinary[::2] for w in _tokens(text)).most_common(COMMON_WORDS)]
    recurring = recurring_stems(toxic[::2])
    calibrating = [doc_id for doc_id, label, _ in rows if label == 0][1::2]
    others = sample.where((F.col("toxic") == 0) & ~F.col("doc_id").isin(calibrating))
    telling = telling_stems(recurring, len(toxic[::2]), *count_stems(others, set(recurring)))
    model = ToxicityModel(b" ".join(common[::-1]) + b" ", b" ".join(telling) + b" ")
    tools = model.compressors()
    seen = np.full((2, LEVELS), 0.02)
    for label, texts in enumerate((ordinary[1::2] or ordinary, toxic[1::2] or toxic)):
        for text in texts:
            seen[label, evidence(text, tools)] += 1
    shares = seen / seen.sum(1, keepdims=True)
    rate = share * shares[1] / (share * shares[1] + (1 - share) * shares[0])
    model.chances = _rising(rate, seen.sum(0)).tolist()
    return model


def _rising(rate: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence: neighbours out of order share their mean."""
    blocks: list[list[float]] = []
    for r, w in zip(rate, weight):
        blocks.append([r, w, 1])
        while len(blocks) > 1 and blocks[-2][0] > blocks[-1][0]:
            (a, u, m), (b, v, n) = blocks[-2:]
            blocks[-2:] = [[(a * u + b * v) / (u + v), u + v, m + n]]
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text; null and empty texts hold no evidence."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = model.compressors()
        for batch in batches:
            scores = [model.chances[evidence(text.as_py(), tools)] for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
