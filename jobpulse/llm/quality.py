"""Document quality from random-indexing word vectors and a small neural network.

Every word has a sparse random index vector. A word's own vector is the sum of the index
vectors of the words beside it in the whole corpus, so words used alike get alike vectors
without any training. The mean and spread of a document's word vectors go through a
two-layer network, whose probability is calibrated with one temperature.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from jobpulse.llm.frames import staged
from jobpulse.llm.sampling import drawn_ids

WORDS = 1 << 14  # word vectors; words are hashed to them
SIZE = 48  # numbers of a vector
MARKS = 2  # places of an index vector that are not zero
PER_LABEL = 3000  # most training documents of one label
HIDDEN = 24
BLOCK_TOKENS = 1 << 18
TOKEN = re.compile(r"\w+|[^\w\s]+")


class _Numbers(dict):
    """Number of each word met so far; forgets when it grows large."""

    def __missing__(self, token: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        self[token] = number = xxh3_64_intdigest(token.encode("utf-8", "surrogatepass")) % WORDS
        return number


def word_numbers(text: str | None, known: _Numbers) -> np.ndarray:
    """The words and runs of punctuation of a whole text, as numbers."""
    return np.array([known[token] for token in TOKEN.findall(text or "")], np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(13)
    return rng.integers(0, SIZE, (WORDS, MARKS)), rng.choice([-1.0, 1.0], (WORDS, MARKS))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every word number, from the neighbours in all texts.

    Tasks add up their own texts; a table of fixed size reaches the driver, however large the corpus.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, signs = _index_vectors()
        total, known, waiting, size = np.zeros(WORDS * SIZE), _Numbers(), [], 0

        def count() -> None:
            words = np.concatenate(waiting)
            before, after = words[:-1], words[1:]
            real = (before >= 0) & (after >= 0)  # texts are held apart by a -1
            before, after = before[real], after[real]
            for own, beside in ((before, after), (after, before)):
                for k in range(MARKS):
                    total[:] += np.bincount(own * SIZE + places[beside, k], signs[beside, k], WORDS * SIZE)

        for batch in batches:
            for text in batch[0]:
                own = word_numbers(text.as_py(), known)
                waiting += [own, np.array([-1])]
                size += len(own)
                if size > BLOCK_TOKENS:
                    count()
                    waiting, size = [], 0
        if waiting:
            count()
        vectors = total.reshape(WORDS, SIZE).astype(np.int64)
        used = np.flatnonzero(vectors.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(vectors[used]), pa.list_(pa.int64()))], names=["word", "v"])

    sums = [F.sum(F.get("v", F.lit(k))).alias(f"v{k}") for k in range(SIZE)]
    rows = docs.select("text").mapInArrow(add, "word long, v array<long>").groupBy("word").agg(*sums).toArrow()
    out = np.zeros((WORDS, SIZE), np.float32)
    if rows.num_rows:
        out[rows["word"].to_numpy()] = np.column_stack([rows[f"v{k}"].to_numpy() for k in range(SIZE)])
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)


@dataclass
class QualityModel:
    """Word vectors and the network's weights; arrays of a fixed size, cheap to send to tasks."""

    vectors: np.ndarray
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    layers: tuple[np.ndarray, ...] = ()
    shift: float = 0.0  # log odds between the labels' shares in the table and in the sample
    temperature: float = 1.0
    share: float = 0.5

    def pooled(self, numbers: np.ndarray) -> np.ndarray:
        """Mean and standard deviation of a document's word vectors; zeros without words."""
        if not len(numbers):
            return np.zeros(2 * SIZE)
        used, times = np.unique(numbers, return_counts=True)
        vectors, weight = self.vectors[used].astype(float), times / len(numbers)
        mean = weight @ vectors
        return np.concatenate([mean, np.sqrt(np.maximum(weight @ vectors**2 - mean**2, 0))])

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        first, bias, second, last = self.layers
        return np.tanh((x - self.centre) / self.spread @ first + bias) @ second + last

    def score(self, numbers: np.ndarray) -> float:
        """Probability of label 1; texts without words get its share among all labelled documents."""
        if not len(numbers) or not self.layers:
            return self.share
        z = (self.log_odds(self.pooled(numbers)[None])[0] + self.shift) / self.temperature
        return float(1 / (1 + np.exp(-np.clip(z, -500, 500))))


def _loss(z: np.ndarray, y: np.ndarray, weight: np.ndarray) -> float:
    return float(weight @ np.logaddexp(0, np.where(y == 1, -z, z)))


def fit_network(model: QualityModel, x: np.ndarray, y: np.ndarray, epochs: int = 60, rate: float = 0.01, decay: float = 1e-3) -> None:
    """Train the two layers on four fifths of the rows (Adam), set the temperature on the rest."""
    rng = np.random.default_rng(31)
    order = rng.permutation(len(y))
    held, order = order[:len(y) // 5], order[len(y) // 5:]
    model.centre, model.spread = x[order].mean(0), x[order].std(0) + 1e-6
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    means, squares, step = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers], 0
    scaled = (x - model.centre) / model.spread
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(order), max(1, len(order) // 64)):
            own, step = scaled[rows], step + 1
            hidden = np.tanh(own @ layers[0] + layers[1])
            error = (1 / (1 + np.exp(-np.clip(hidden @ layers[2] + layers[3], -500, 500))) - y[rows]) / len(rows)
            back = np.outer(error, layers[2]) * (1 - hidden**2)
            for k, slope in enumerate((own.T @ back + decay * layers[0], back.sum(0), hidden.T @ error + decay * layers[2], error.sum(keepdims=True))):
                means[k] = 0.9 * means[k] + 0.1 * slope
                squares[k] = 0.999 * squares[k] + 0.001 * slope**2
                layers[k] = layers[k] - rate * means[k] / (1 - 0.9**step) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
    model.layers = tuple(layers)
    sampled = y.mean()
    model.shift = float(np.log(model.share / (1 - model.share)) - np.log(sampled / (1 - sampled)))
    if len(held):
        z = model.log_odds(x[held]) + model.shift
        weight = np.where(y[held] == 1, model.share / sampled, (1 - model.share) / (1 - sampled))  # as in the whole table
        model.temperature = float(min(np.geomspace(0.2, 20, 60), key=lambda t: _loss(z / t, y[held], weight)))


def train_quality_model(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """Word vectors of all ``docs``, and a network learned from the ``quality`` (1 or 0) that ``labels`` gives some.

    The network sees about ``per_label`` documents of each label, drawn by their ids before
    any text is read. Null texts and labels teach nothing; with one label only, every score is its share.
    """
    model = QualityModel(word_vectors(docs))
    drawn = staged(drawn_ids(labels, "quality", per_label), "quality-sample")
    shares = labels.where("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    model.share = 0.5 if shares is None else float(shares)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Numbers()
        for batch in batches:
            pooled = [model.pooled(word_numbers(text.as_py(), known)) for text in batch[2]]
            yield pa.RecordBatch.from_arrays([batch[0], batch[1], pa.array(pooled, pa.list_(pa.float64()))], names=["doc_id", "quality", "x"])

    # at most about twice per_label ids
    sample = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    rows = sample.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(
        pool, "doc_id long, quality int, x array<double>").toArrow()
    y = rows["quality"].to_numpy()
    if len(y) and 0 < y.mean() < 1:
        x = np.array(rows["x"].to_pylist())
        order = np.lexsort((*x.T[:4], rows["doc_id"].to_numpy()))
        fit_network(model, x[order], y[order].astype(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row, from its whole text.

    Repeated rows are all scored; null texts count as empty. Other columns play no part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Numbers()
        for batch in batches:
            scores = [shared.value.score(word_numbers(text.as_py(), known)) for text in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
