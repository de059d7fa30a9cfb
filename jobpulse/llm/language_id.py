"""Language identification by sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed one- to three-character sequences. The weights are
learned by follow-the-regularised-leader with an elastic-net penalty, which keeps most of
them at zero, and the probabilities are calibrated with one temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.sampling import balanced_sample

BUCKETS = 1 << 15
PER_LANGUAGE = 600  # most training documents of one language
UNKNOWN = "und"


def has_letter(text: str) -> bool:
    """Fractions, superscripts and numerals are no letters."""
    return any(map(str.isalpha, text))


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of a whole text and how often each occurs."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    grams = np.zeros(len(points), np.uint32)
    for n in range(1, 4):
        grams = (grams[:len(points) - n + 1] + points[n - 1:]) * np.uint32(2654435761) + np.uint32(n)
        counts += np.bincount(grams >> np.uint32(17), minlength=BUCKETS)
    found = np.flatnonzero(counts)
    return found, counts[found]


@dataclass
class LanguageModel:
    """Learned languages with their weights; plain arrays of a fixed size, cheap to send to tasks."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        values = (1 + np.log(counts)) * self.idf[found]
        return values / max(np.linalg.norm(values), 1e-12)

    def probabilities(self, found: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return _softmax(self.vector(found, counts) @ self.weights[found] / self.temperature)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; ``und`` with 0 for null or letterless text or an empty model."""
        if not text or not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = self.probabilities(*ngram_counts(text))
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max())
    return e / e.sum()


def fit(examples: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 4, alpha: float = 1.0,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.02) -> LanguageModel:
    """A model from (language, buckets, counts) rows. A fifth of them only sets the temperature."""
    languages = sorted({language for language, _, _ in examples})
    seen = np.zeros(BUCKETS)
    for _, found, _ in examples:
        seen[found] += 1
    model = LanguageModel(languages, np.log((1 + len(examples)) / (1 + seen)) + 1, np.zeros((BUCKETS, len(languages))))
    rng = np.random.default_rng(9)
    order = rng.permutation(len(examples))
    held, order = order[:len(order) // 5], order[len(order) // 5:]
    rows = [(languages.index(language), found, model.vector(found, counts)) for language, found, counts in examples]
    z, n, w = np.zeros_like(model.weights), np.zeros_like(model.weights), model.weights
    for _ in range(epochs):
        for k in rng.permutation(order):
            label, found, x = rows[k]
            zf, nf = z[found], n[found]
            now = np.where(np.abs(zf) <= l1, 0, -(zf - np.sign(zf) * l1) / ((beta + np.sqrt(nf)) / alpha + l2))
            p = _softmax(x @ now)
            p[label] -= 1
            g = x[:, None] * p
            z[found] = zf + g - (np.sqrt(nf + g * g) - np.sqrt(nf)) / alpha * now
            n[found] = nf + g * g
    w[:] = np.where(np.abs(z) <= l1, 0, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2))
    if len(held):
        scores = [(rows[k][2] @ w[rows[k][1]], rows[k][0]) for k in held]
        losses = {t: -sum(np.log(max(_softmax(s / t)[y], 1e-12)) for s, y in scores) for t in np.geomspace(0.05, 5, 40)}
        model.temperature = float(min(losses, key=losses.get))
    return model


def train_language_model(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit on at most about ``per_language`` documents of each ``lang`` of ``labelled``.

    Uses columns ``doc_id``, ``text`` and ``lang``; rows with a null or letterless text or a
    null language teach nothing. Without rows, every prediction is ``und``.
    """
    usable = labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sample = balanced_sample(usable, "lang", per_language).select("doc_id", "lang", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, lang, *ngram_counts(text)) for doc_id, lang, text in zip(*(c.to_pylist() for c in batch.columns))
                    if has_letter(text)]
            yield pa.RecordBatch.from_arrays([
                pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64())))], names=["doc_id", "lang", "found", "counts"])

    rows = sample.mapInArrow(vectors, "doc_id long, lang string, found array<long>, counts array<long>").toArrow().sort_by("doc_id")
    return fit([(lang, found.values.to_numpy(), counts.values.to_numpy())
                for lang, found, counts in zip(rows["lang"].to_pylist(), rows["found"], rows["counts"])])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every row of ``docs``, from its whole text."""
    model_here = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model_here.value.predict(text.as_py()) for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array([x for x, _ in found], pa.string()),
                                              pa.array([x for _, x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")
