"""SimHash near-dedup: documents whose fingerprints differ in a few bits, found through vantage-point trees.

A fingerprint has 64 bits, each the majority vote of the hashes of the text's
word shingles.  Fingerprints are dealt to the leaves of a vantage-point tree by
their Hamming distance to the vantage points.  Each fingerprint then visits all
leaves that the triangle inequality lets hold a partner, and a leaf searches
its visitors with a tree of its own.  No pair is lost.  A leaf returns a
spanning forest of its pairs, so a dense group never becomes all of its pairs.
The tree has a bounded number of leaves; one with very many fingerprints is
searched in parts that meet pairwise, so that no task holds a whole large leaf.

Nulls and odd rows: a null text has no words.  A text without words has the
fingerprint zero, and is linked like any other.  Rows with the same ``doc_id``
are each judged by their own text, and stay or go together.  A null ``doc_id``
counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.components import components, local_forest
from nearfield.llm.repeats import each
from nearfield.llm.texts import LOWEST_ID, mix, order_id, whole_text
from nearfield.session import materialize
from nearfield.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS_APART = 2
SEED = 42
SHINGLES_AT_ONCE = 1 << 17
LEAF_SIZE = 1 << 13
MAX_DEPTH = 14
SAMPLE_PER_LEAF = 64
PAIRS_AT_ONCE = 1 << 20
# Fingerprints at home in a leaf, and visitors of it, that one task searches at most, give or take chance.
MAX_HOMES, MAX_VISITORS = 1 << 20, 1 << 22


def shingle_hashes(text: str, size: int) -> list[int]:
    """XXH64 of every shingle, repeats included; a shorter text is one shingle."""
    words = text.encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    starts, at = [], 0
    for word in words:
        starts.append(at)
        at += len(word) + 1
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a:b - 1], SEED) for a, b in zip(starts, [*starts[size:], at])]


def _votes(hashes: list[int]) -> np.ndarray:
    """How many hashes have each bit, the highest first."""
    h = np.array(hashes, np.uint64).astype(">u8").view(np.uint8)
    return np.unpackbits(h.reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)


def fingerprint(text: str, size: int = SHINGLE_WORDS) -> int:
    hashes = shingle_hashes(text, size)
    votes = sum((_votes(hashes[i:i + SHINGLES_AT_ONCE]) for i in range(0, len(hashes), SHINGLES_AT_ONCE)),
                np.zeros(64, np.int64))
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


class VantageTree:
    """Full binary tree: a node sends fingerprints nearer than its radius left, and the others right."""

    def __init__(self, sample: np.ndarray, depth: int, reach: int):
        self.depth, self.reach = depth, reach
        self.vantage, self.radius = np.zeros(1 << depth, np.uint64), np.zeros(1 << depth, np.int64)
        parts = {1: sample}
        for node in range(1, 1 << depth):
            own = parts.pop(node)
            self.vantage[node], self.radius[node] = v, r = choose_vantage(own, reach)
            near = np.bitwise_count(own ^ v) < r
            parts[2 * node], parts[2 * node + 1] = own[near], own[~near]

    def home(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (np.bitwise_count(points ^ self.vantage[node]) >= self.radius[node])
        return node - (1 << self.depth)

    def visits(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the point and leaf, for each leaf that may hold a partner."""
        at, node = np.arange(len(points)), np.ones(len(points), np.int64)
        for _ in range(self.depth):
            d = np.bitwise_count(points[at] ^ self.vantage[node]).astype(np.int64)
            left, right = d - self.reach < self.radius[node], d + self.reach >= self.radius[node]
            at, node = np.concatenate([at[left], at[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return at, node - (1 << self.depth)


def choose_vantage(points: np.ndarray, reach: int) -> tuple[int, int]:
    """Of a few points, the one and its radius that leave the least to search on both sides."""
    best = (np.inf, 0, 32)
    for v in points[:: max(1, len(points) // 8)][:8]:
        counts = np.bincount(np.bitwise_count(points[:4096] ^ v), minlength=65)
        below = np.append(0, np.cumsum(counts))
        for r in range(1, 65):
            low, high, n = below[r], below[min(65, r + reach)], below[-1]
            cost = high * low + (n - below[max(0, r - reach)]) * (n - low)
            if cost < best[0]:
                best = (cost, int(v), r)
    return best[1], best[2]


def close_pairs(queries: np.ndarray, homes: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs at most ``reach`` bits apart, each with the larger fingerprint among the queries."""
    todo = [(queries, homes)]
    while todo:
        q, h = todo.pop()
        work = len(q) * len(h)
        if not work:
            continue
        if work > PAIRS_AT_ONCE:
            v, r = choose_vantage(h, reach)
            v, dq, dh = np.uint64(v), np.bitwise_count(q ^ np.uint64(v)).astype(int), np.bitwise_count(h ^ np.uint64(v))
            parts = [(q[dq - reach < r], h[dh < r]), (q[dq + reach >= r], h[dh >= r])]
            if sum(len(a) * len(b) for a, b in parts) < 0.9 * work:
                todo += parts
                continue
        step = max(1, PAIRS_AT_ONCE // len(h))
        for i in range(0, len(q), step):
            part = q[i:i + step]
            a, b = np.nonzero(np.bitwise_count(part[:, None] ^ h[None, :]) <= reach)
            a, b = part[a], h[b]
            yield a[a > b], b[a > b]


def fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def fingerprint_links(points: DataFrame, reach: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (``fingerprint`` long), enough to connect all within ``reach`` bits."""
    spark = points.sparkSession
    n = points.count()
    depth = min(MAX_DEPTH, max(0, (n // LEAF_SIZE).bit_length()))
    sample = points.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE_PER_LEAF << depth).toPandas()
    tree = spark.sparkContext.broadcast(
        VantageTree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), depth, reach))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        homes, visitors = np.zeros((2, 1 << depth), np.int64)
        for batch in batches:
            own = fingerprints(batch)
            homes += np.bincount(tree.value.home(own), minlength=1 << depth)
            visitors += np.bincount(tree.value.visits(own)[1], minlength=1 << depth)
        met = np.flatnonzero(visitors)
        yield pa.record_batch([pa.array(x) for x in (met, homes[met], visitors[met])], names=["leaf", "homes", "visitors"])

    home_parts, visitor_parts = np.ones((2, 1 << depth), np.int64)
    large = (points.mapInArrow(count, "leaf long, homes long, visitors long")
             .groupBy("leaf").agg(F.sum("homes").alias("homes"), F.sum("visitors").alias("visitors"))
             .filter((F.col("homes") > MAX_HOMES) | (F.col("visitors") > MAX_VISITORS)).toPandas())
    home_parts[large["leaf"]] += large["homes"] // MAX_HOMES
    visitor_parts[large["leaf"]] += large["visitors"] // MAX_VISITORS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each part of a leaf's visitors meets each part of its own fingerprints once."""
        for batch in batches:
            own = fingerprints(batch)
            at, leaf = tree.value.visits(own)
            for home, sent, leaf, parts, copies in ((False, own[at], leaf, visitor_parts, home_parts),
                                                    (True, own, tree.value.home(own), home_parts, visitor_parts)):
                part, n = (mix(sent) % parts[leaf].astype(np.uint64)).astype(np.int64), copies[leaf]
                pair = [np.repeat(part, n), each(np.zeros(len(n), np.int64), n)]
                yield pa.record_batch([pa.array(np.repeat(leaf, n)), *[pa.array(x) for x in (pair[::-1] if home else pair)],
                                       pa.array(np.repeat(sent, n).view(np.int64)), pa.array(np.full(n.sum(), home))],
                                      names=["leaf", "visitor_part", "home_part", "fingerprint", "home"])

    def search(leaf: pa.Table) -> pa.Table:
        own, home = leaf.column("fingerprint").to_numpy().view(np.uint64), leaf.column("home").to_numpy(zero_copy_only=False)
        a, b = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        held, size = [], 0
        for pair in close_pairs(own[~home], own[home], reach):
            held.append(pair)
            size += len(pair[0])
            if size > PAIRS_AT_ONCE:
                a, b = local_forest(*(np.concatenate(x) for x in zip((a, b), *held)))
                held, size = [], 0
        a, b = local_forest(*(np.concatenate(x) for x in zip((a, b), *held)))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return (points.mapInArrow(deal, "leaf long, visitor_part long, home_part long, fingerprint long, home boolean")
            .groupBy("leaf", "visitor_part", "home_part").applyInArrow(search, "a long, b long"))


def simhash_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS_APART) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest ``doc_id`` that links reach.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits.
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    marked = materialize(docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
                         .mapInArrow(mark, "doc_id long, fingerprint long"))
    points = materialize(marked.groupBy("fingerprint").agg(F.min(order_id()).alias("first")))
    roots = components(fingerprint_links(points.select("fingerprint"), max_bits))
    rooted = materialize(points.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
                         .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return (marked.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint")
            .select("doc_id", "fingerprint", F.nullif("component_id", F.lit(LOWEST_ID)).alias("component_id")))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS_APART) -> DataFrame:
    """``docs`` with only the document of the smallest ``doc_id`` of each group of near copies."""
    found = simhash_components(docs, shingle_words, max_bits)
    kept = found.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(order_id().alias("__doc")).distinct()
    return docs.withColumn("__doc", order_id()).join(kept.hint("shuffle_hash"), "__doc", "left_semi").drop("__doc")


def simhash_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint and its group of near copies."""
    found = simhash_components(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
