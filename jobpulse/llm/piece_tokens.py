"""SentencePiece token ids of whole documents, giant ones worked on in parallel chunks.

A document beyond the chunk size is cut at fixed places, whatever stands there. The
states of a cut are the pieces that could cover it. For each chunk a transfer matrix says
which pairs of states some valid encoding joins (score 0, else minus infinity). The
matrices of a document combine into one path, and every chunk is then encoded on its own
between the pieces chosen at its ends. The ids equal those of encoding the text in one go.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobpulse.llm.frames import staged
from jobpulse.llm.maxplus import boundary_states

CHUNK_CHARS = 16384
MARGIN = 64  # characters of the neighbouring chunks that a chunk carries along
TOKENS = "doc_id long, part int, start long, tokens array<int>, exact boolean"
CHUNK = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()), ("start", pa.int64()), ("end", pa.int64()),
                   ("last", pa.bool_()), ("offset", pa.int64()), ("text", pa.string())])


def default_model() -> str:
    """``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """The model with what fragments of a text need. A line feed is no part of any longer piece, so it separates."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(k) for k in range(self.model.get_piece_size())]
        self.names = set(names)
        self.longest = max(len(name) for name in names if not self.model.is_byte(self.model.piece_to_id(name)))
        self.lead = self.model.encode("\n")

    def encode(self, text: str, first: bool = True) -> list[int]:
        """Ids of a text, or of a fragment from its middle."""
        return self.model.encode(text) if first else self.model.encode("\n" + text)[len(self.lead):]

    def decode(self, tokens: list[int], first: bool = True) -> str:
        return self.model.decode(tokens) if first else self.model.decode([*self.lead, *tokens])[1:]

    def covering(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Start and end of every piece that could hold the character before ``cut``."""
        found = [(cut - 1, cut)]
        for i in range(max(0, cut - self.longest), cut):
            for j in range(cut, min(len(text), i + self.longest) + 1):
                if (i, j) != found[0] and text[i:j].replace(" ", "▁") in self.names:
                    found.append((i, j))
        return sorted(found)

    def joined(self, text: str, one: tuple[int, int], other: tuple[int, int]) -> bool:
        """Whether the encoding from the start of ``one`` to the end of ``other`` has both as its end pieces."""
        a, b = (self.encode(text[i:j], i == 0) for i, j in (one, other))
        whole = self.encode(text[one[0]:other[1]], one[0] == 0)
        return whole == a if one == other else (one[1] <= other[0] and whole[:len(a)] == a and whole[-len(b):] == b)


def _breaks(text: str, start: int, end: int) -> list[int]:
    """First and last place in a range where a space follows another character; no piece crosses those."""
    places = [k for k in range(start + 1, min(start + 400, end)) if text[k] == " " != text[k - 1]][:1]
    return places + [k for k in range(end - 1, max(end - 400, start), -1) if text[k] == " " != text[k - 1]][:1]


def transfer(pieces: Pieces, text: str, start: int, end: int, last: bool) -> tuple[list, list, np.ndarray]:
    """States at both cuts of a chunk and the matrix between them; a text's own ends have one state."""
    left = pieces.covering(text, start) if start else [None]
    right = [None] if last else pieces.covering(text, end)
    breaks = _breaks(text, start, end)
    scores = np.full((len(left), len(right)), -np.inf)

    def fits(i: int, state: tuple[int, int] | None, j: int, at_start: bool) -> bool:
        if state is None:
            return True
        own = pieces.encode(text[slice(*state)], state[0] == 0)
        whole = pieces.encode(text[i:j], i == 0)
        return (whole[:len(own)] if at_start else whole[-len(own):]) == own

    if len(breaks) == 2 and all(s is None or s[1] <= breaks[0] for s in left) and all(s is None or s[0] >= breaks[1] for s in right):
        a = [fits(s[0] if s else 0, s, breaks[0], True) for s in left]
        b = [fits(breaks[1], s, s[1] if s else end, False) for s in right]
        scores[np.outer(a, b)] = 0
    else:
        for i, one in enumerate(left):
            for j, other in enumerate(right):
                if one and other:
                    good = pieces.joined(text, one, other)
                else:
                    good = fits(one[0] if one else 0, one or other, other[1] if other else len(text), bool(one))
                scores[i, j] = 0 if good else -np.inf
    return left, right, scores


def _chunks(text: str, size: int) -> Iterator[tuple[int, int, int]]:
    for part, start in enumerate(range(0, len(text), size)):
        yield part, start, min(start + size, len(text))


def _encoded(docs: DataFrame, model_path: str | None, chunk_chars: int) -> tuple[DataFrame, DataFrame]:
    """Encoded documents of ordinary size, and the encoded chunks of giant ones with a number ``row`` for each document."""
    with open(model_path or default_model(), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def ordinary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            words = batch["text"].to_pylist()
            ids = pieces.model.encode(words, num_threads=1) if words else []
            same = [pieces.model.decode(k) == text for k, text in zip(ids, words)]
            zeros = np.zeros(len(words), np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(zeros, pa.int32()), pa.array(zeros), pa.array(ids, pa.list_(pa.int32())),
                                              pa.array(same, pa.bool_())], names=["doc_id", "part", "start", "tokens", "exact"])

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_id, text in zip(*(batch[name].to_pylist() for name in ("row", "doc_id", "text"))):
                rows = [(row, doc_id, part, start, end, end == len(text), max(0, start - MARGIN), text[max(0, start - MARGIN):end + MARGIN])
                        for part, start, end in _chunks(text, chunk_chars)]
                yield pa.RecordBatch.from_pylist([dict(zip(CHUNK.names, r)) for r in rows], schema=CHUNK)

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                left, right, scores = transfer(pieces, r["text"], r["start"] - r["offset"], r["end"] - r["offset"], r["last"])
                ends = [r["end"] if s is None else s[1] + r["offset"] for s in right]
                rows.append((r["row"], r["part"], len(left), ends, scores.ravel().tolist()))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.float64())))], names=["row", "part", "states", "ends", "scores"])

    def choose(table: pa.Table) -> pa.Table:
        rows = table.sort_by("part").to_pylist()
        states = boundary_states([np.array(r["scores"]).reshape(r["states"], -1) for r in rows])
        ends = [r["ends"][s] for r, s in zip(rows, states[1:])]
        return pa.table({"row": table["row"], "part": pa.array([r["part"] for r in rows], pa.int32()),
                         "from": pa.array([0, *ends[:-1]], pa.int64()), "to": pa.array(ends, pa.int64())})

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                text = r["text"][r["from"] - r["offset"]:r["to"] - r["offset"]]
                ids = pieces.encode(text, r["from"] == 0)
                rows.append((r["row"], r["doc_id"], r["part"], r["from"], ids, pieces.decode(ids, r["from"] == 0) == text))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(
                (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.bool_()))],
                names=["row", "doc_id", "part", "start", "tokens", "exact"])

    small = texts.where(F.length("text") <= chunk_chars).mapInArrow(ordinary, TOKENS)
    giant = texts.where(F.length("text") > chunk_chars).withColumn("row", F.monotonically_increasing_id()).mapInArrow(
        split, "row long, doc_id long, part int, start long, end long, last boolean, offset long, text string")
    chunks = staged(giant, "chunks").repartition("row", "part")
    summed = chunks.mapInArrow(matrices, "row long, part int, states int, ends array<long>, scores array<double>")
    path = summed.groupBy("row").applyInArrow(choose, "row long, part int, from long, to long")
    return small, chunks.join(path, ["row", "part"]).mapInArrow(finish, f"row long, {TOKENS}")


def encode_documents(docs: DataFrame, model_path: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Token ids of ``docs`` (``doc_id``, ``text``): one row for a document, or one for each chunk of a giant one.

    ``part`` numbers a document's rows, ``start`` is the first character a row covers, and
    ``exact`` says whether its ids decode to just that text. Null and empty texts have one
    row without ids. Every row of ``docs`` is encoded, also those whose ``doc_id`` is null or
    repeated. The model file is read where the job is started and sent to the tasks.
    """
    small, giant = _encoded(docs, model_path, chunk_chars)
    return small.union(giant.drop("row"))


def encode_whole_documents(docs: DataFrame, model_path: str | None = None, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """As :func:`encode_documents`, with one row for every row of ``docs``: all its ids in order in ``tokens``.

    ``n_parts`` says in how many parts it was encoded, ``digest`` sums up their ids, and ``exact`` says whether
    all decode to the text. Only chunks of giant documents are shuffled.
    """
    small, giant = _encoded(docs, model_path, chunk_chars)
    mark = F.xxhash64("part", "tokens").alias("digest")
    parts = F.array_sort(F.collect_list(F.struct("part", "tokens")))
    joined = giant.select("*", mark).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.flatten(F.transform(parts, lambda p: p.tokens)).alias("tokens"),
        F.count("*").alias("n_parts"), F.bit_xor("digest").alias("digest"), F.bool_and("exact").alias("exact"))
    return small.select("doc_id", "tokens", F.lit(1).cast("long").alias("n_parts"), mark, "exact").union(joined.drop("row"))


def decode_documents(tokens: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``part`` and ``text`` of encoded rows; a document's parts in order make up its text."""
    with open(model_path or default_model(), "rb") as file:
        model = tokens.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            texts = [pieces.decode(ids or [], part == 0) for part, ids in zip(batch["part"].to_pylist(), batch["tokens"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["part"], pa.array(texts, pa.string())], names=["doc_id", "part", "text"])

    return tokens.select("doc_id", "part", "tokens").mapInArrow(decode, "doc_id long, part int, text string")
