"""Near-duplicate documents: banded MinHash candidates, sequential Bayesian pruning, exact confirmation.

Documents are compared as sets of five-word shingles. Every document gets a MinHash
signature; documents that agree on one whole band of it are candidates. Candidate
signatures are compared batch by batch, and a pair is dropped as soon as the posterior
probability of reaching the threshold falls below ``miss``. What survives is confirmed
on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from jobpulse.llm.components import connected_components
from jobpulse.llm.frames import staged

SHINGLE_WORDS = 5
BANDS = 40  # a pair at similarity 0.75 shares no band with probability 2e-5
BAND_ROWS = 5
BATCH = 40  # signature positions compared before each posterior test
BLOCK_ROWS = 256  # mean rows of one side of a comparison task
BROADCAST_IDS = 2_000_000  # up to so many candidate ids are sent to every task; more are joined by shuffle
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                0x27D4EB2F165667C5], np.uint64)

SIGNED = "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX[0]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are split at ASCII white space after A-Z become lower case. A text of fewer
    than ``size`` words is one shingle; a text without words, or null, has none.
    """
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < size:
        return np.array([xxh3_64_intdigest(b" ".join(tokens), seed=len(tokens))], np.uint64)
    hashed = np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    n = len(tokens) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = _scramble(total + hashed[k:k + n] * MIX[k % len(MIX)])
    return np.unique(total)


def _hash_family(count: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(20)
    return rng.integers(0, 2**32, count, dtype=np.uint32) | np.uint32(1), rng.integers(0, 2**32, count, dtype=np.uint32)


def signature(shingles: np.ndarray, family: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """For every hash function, the smallest value over the set."""
    scale, shift = family
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(scale), 2**32 - 1, np.uint32)
    for k in range(0, len(short), 512):
        np.minimum(least, (short[k:k + 512, None] * scale + shift).min(0), out=least)
    return least


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    family = _hash_family(BANDS * BAND_ROWS)
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                        ("bands", pa.list_(pa.int64())), ("signature", pa.binary())])
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = shingle_set(text.as_py())
            if not len(found):
                rows.append((doc_id, 0, None, None, None))
                continue
            least = signature(found, family)
            # the band number leads the bucket key, so the smallest key is the lowest band
            bands = [(k << 56) | (xxh3_64_intdigest(part.tobytes()) >> 8)
                     for k, part in enumerate(least.reshape(BANDS, BAND_ROWS))]
            rows.append((doc_id, len(found), xxh3_128_digest(found.tobytes()), bands,
                         least.astype(np.uint16).tobytes()))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def least_matches(threshold: float, miss: float, total: int, batch: int) -> list[int]:
    """Fewest agreeing positions, after each batch, that keep a pair alive.

    With a uniform prior on the similarity, m agreements in n positions leave it above
    ``threshold`` with probability P(Binomial(n + 1, threshold) <= m).
    """
    out = []
    for n in range(batch, total + 1, batch):
        below, m = 0.0, -1
        while below < miss:
            m += 1
            below += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _confirm(percent: int, miss: float):
    """Comparison of one bucket's block pair; returns links that span what it connects.

    Members that already share a ``component`` are not compared. The smallest id of a ``split`` bucket
    is in all its blocks and is compared with every member, whatever other buckets they share.
    """
    needed = least_matches(percent / 100, miss, BANDS * BAND_ROWS, BATCH)

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        bucket, first, second, split = (k.as_py() for k in key)
        band = bucket >> 56
        ids = table["doc_id"].to_pylist()
        block = table["block"].to_numpy()
        signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(ids), -1)
        texts, sets = table["text"], {}
        component = table["component"].to_numpy()
        _, place, member_of = np.unique(component, return_index=True, return_inverse=True)
        parent = place[member_of].tolist()
        led = np.array(ids) == min(ids) if split else np.zeros(len(ids), bool)
        links = []

        def root(x: int) -> int:
            while parent[x] != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        def members(x: int) -> np.ndarray:
            if x not in sets:
                sets[x] = shingle_set(texts[x].as_py())
            return sets[x]

        right = np.flatnonzero(block == second)
        for i in np.flatnonzero(block == first):
            others = right[right > i] if first == second else right
            others = others[component[others] != component[i]]
            same = np.zeros(len(others), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * BATCH, (k + 1) * BATCH)
                same += (signs[others, part] == signs[i, part]).sum(1)
                others, same = others[same >= least], same[same >= least]
                if not len(others):
                    break
            if band and len(others):  # a pair is examined only in the lowest band it shares
                shared = (signs[others] == signs[i]).reshape(len(others), BANDS, BAND_ROWS).all(2)
                met = shared[:, :band].any(1)
                others = others[~met | led[others] | led[i]]
            for j in others:
                if root(i) == root(j):
                    continue
                a, b = members(i), members(j)
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    continue
                both = len(a) + len(b) - len(np.union1d(a, b))
                if 100 * both >= percent * (len(a) + len(b) - both):
                    parent[root(j)] = root(i)
                    links.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                         "b": pa.array([x for _, x in links], pa.int64())})

    return compare


def _groups_apart(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Block pairs of the buckets whose members are in several groups.

    A group larger than a block has blocks of its own, which never meet each other; the members
    of all smaller ones share blocks.
    """
    own = members.select("bucket", "doc_id").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    sizes = own.groupBy("bucket", "component").agg(F.count("*").alias("n")).withColumn("large", F.col("n") > BLOCK_ROWS)
    sizes = sizes.withColumn("part", F.when(F.col("large"), F.col("component")).otherwise(0))
    parts = sizes.groupBy("bucket", "large", "part").agg(F.count("*").alias("groups"), F.ceil(F.sum("n") / BLOCK_ROWS).cast("int").alias("blocks"))
    numbered = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct("large", "part", k.alias("k")))
    lists = parts.groupBy("bucket").agg(F.sum("groups").alias("groups"), F.array_sort(F.flatten(F.collect_list(numbered))).alias("all")).where("groups > 1")
    dealt = (own.join(sizes.where("large").select("bucket", "component", "large", "part"), ["bucket", "component"], "left")
             .select("bucket", "doc_id", "component", F.coalesce("large", F.lit(False)).alias("large"), F.coalesce("part", F.lit(0)).alias("part"))
             .join(parts.select("bucket", "large", "part", "blocks"), ["bucket", "large", "part"]).join(lists, "bucket"))
    k = F.pmod(F.xxhash64("doc_id"), "blocks").cast("int")
    placed = dealt.withColumn("block", F.array_position("all", F.struct("large", "part", k.alias("k"))).cast("int") - 1)
    return (placed.select("bucket", "doc_id", "component", "large", "part", "block", F.posexplode("all").alias("other", "met"))
            .where("not (large and met.large and part = met.part)")
            .select("bucket", F.lit(False).alias("split"), "doc_id", "component", "block",
                    F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second")))


def near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-5) -> DataFrame:
    """Near-duplicate groups of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    ``doc_id`` reachable over links, itself included) and ``kept``. Two documents are linked
    when 100 * |intersection| >= ``percent`` * |union| of their shingle sets. Null, empty and
    blank texts have no shingles and stand alone; a null id is never linked; rows repeating an
    id with one text form one group. An empty table gives an empty result.

    Documents with equal sets are merged before any comparison and buckets with the same
    members are examined once. A large bucket is split into blocks, each joined by the bucket's
    smallest id, which connects a large group of near copies without comparing all its blocks. Only
    buckets that still hold several groups are then compared in pairs of blocks, leaving out
    pairs within a group. So no task holds a whole group and no list of all pairs is ever made.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(texts.mapInArrow(_sign, SIGNED), "signatures")
    classes = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("leader"))
    leaders = (signed.join(classes.select(F.col("leader").alias("doc_id")).distinct(), "doc_id", "left_semi")
               .where("set_key is not null").dropDuplicates(["doc_id"]))

    banded = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    buckets = (banded.groupBy("bucket")
               .agg(F.count("*").alias("n"), F.min("doc_id").alias("low"),
                    F.sum(F.xxhash64("doc_id") % F.lit(2**40)).alias("mark"))
               .where("n > 1").groupBy("n", "low", "mark").agg(F.min("bucket").alias("bucket")))
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    members = banded.join(buckets.select("bucket", "low", blocks.alias("blocks")), "bucket").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    members = staged(members, "buckets")

    def links(placed: DataFrame) -> DataFrame:
        """Links between the members that ``placed`` brings together."""
        compared = placed.select("doc_id").distinct()
        if placed.count() <= BROADCAST_IDS:
            compared = F.broadcast(compared)
        rows = (leaders.select("doc_id", "signature").join(compared, "doc_id", "left_semi")
                .join(texts.join(compared, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "doc_id"))
        return (placed.join(rows, "doc_id")
                .select("bucket", "first", "second", "split", "block", "doc_id", "component", "signature", "text")
                .groupBy("bucket", "first", "second", "split").applyInArrow(_confirm(percent, miss), "a long, b long"))

    split = F.col("blocks") > 1
    everywhere = F.when(split & (F.col("doc_id") == F.col("low")), F.sequence(F.lit(0), F.col("blocks") - 1))
    alone = members.select("bucket", split.alias("split"), "doc_id", F.col("doc_id").alias("component"),
                           F.explode(F.coalesce(everywhere, F.array("block"))).alias("block"))
    groups = connected_components(links(alone.select("*", F.col("block").alias("first"), F.col("block").alias("second"))))
    apart = staged(_groups_apart(members.where(split), groups), "apart")
    if not apart.isEmpty():
        groups = connected_components(groups.union(links(apart)))
    groups = groups.withColumnRenamed("id", "leader")
    leading = classes.join(groups, "leader", "left").select(
        "set_key", F.coalesce("component", "leader").alias("component_id"))
    return (signed.join(leading, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
