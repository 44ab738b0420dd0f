"""N-gram Jaccard join: documents that share most of their word shingles, by T-occurrence search.

Two documents link when their sets of shingles have a Jaccard similarity of at
least ``percent``.  A partner must then hold a known number of a document's
shingles, which rules out most work before any two documents meet:

1. A sketch names the shingles that may occur in two documents.  A document
   with too few of them has no partner, and goes no further.
2. Documents with equal sets become one class.
3. Shingles are ranked from rare to frequent.  Linked classes share one of the
   rarest few, so classes connected by those form the groups to search.
4. Within a group, the inverted lists of a class's rare shingles are merged,
   and those of its frequent ones are only probed for the candidates found
   (DivideSkip).  A group with very many shingles is searched in parts.

Each step keeps every link.  Members of a group that are linked to its most
typical class are connected already, and only the others search.

Nulls and odd rows: a text without words has no shingles and no links.  A text
shorter than a shingle is one shingle.  Rows with the same ``doc_id`` are each
judged by their own text.  A null ``doc_id`` counts as the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearfield.llm.components import components, local_forest
from nearfield.llm.sketches import KEYS_SCHEMA, TwoBlooms, gather_keys, repeated_keys, sketch_size
from nearfield.llm.skew import join_hot_keys
from nearfield.llm.texts import LOWEST_ID, Spans, find_words, order_id, text_runs, whole_text
from nearfield.session import materialize
from nearfield.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
BYTES_PER_SHINGLE = 7
BITS_PER_SHINGLE = 2
# Bytes of a shingle's hash that the sketch sees.
KEY_BYTES = 5
SKETCHED = np.uint64(2 ** 64 - 2 ** (64 - 8 * KEY_BYTES))
# Bits of a shingle's hash that are kept beside its frequency.
HASH_BITS = 56
# Shingles that one task searches: small groups share a task, larger ones are cut into parts.
TASK_SHINGLES = 1 << 21
# How much dearer it is to probe a long list than to merge it, per doubling of its length.
PROBE_COST = 0.01
LOWER = np.arange(256, dtype=np.uint8) + 32 * np.isin(np.arange(256), np.arange(65, 91)).astype(np.uint8)


def shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles."""
    for _, data, offsets in text_runs(batch):
        words = find_words(LOWER[data], offsets)
        spans, first = Spans(words.hash), words.offsets(len(offsets) - 1)
        rolling = spans.rolling(size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(rolling[a:b - size + 1])
            else:
                yield spans.hashes(np.array([a]), np.array([b])) if b > a else rolling[:0]


def least_shared(size: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles that a set of this size shares with any partner at least."""
    return -(-size * percent // 100)


def similar(shared: np.ndarray, a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray:
    return 100 * shared >= percent * (a + b - shared)


class InvertedLists:
    """Members of a group by shingle, each list in order."""

    def __init__(self, tokens: np.ndarray, member: np.ndarray):
        order = np.argsort(tokens, kind="stable")
        self.member = member[order]
        self.token, self.first = np.unique(tokens[order], return_index=True)
        self.end = np.append(self.first[1:], len(tokens))

    def partners(self, tokens: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Members that hold at least ``least`` of the tokens, and how many they hold."""
        at = np.searchsorted(self.token, tokens)
        size = self.end[at] - self.first[at]
        at = at[np.argsort(size, kind="stable")]
        longest = max(2, int(size.max(initial=0)))
        long = min(least - 1, int(least / (PROBE_COST * np.log2(longest) + 1)))
        short = at[:len(at) - long]
        merged = np.concatenate([self.member[:0], *[self.member[self.first[i]:self.end[i]] for i in short]])
        found, count = np.unique(merged, return_counts=True)
        found, count = found[count >= least - long], count[count >= least - long]
        for k, i in enumerate(at[len(at) - long:]):
            own = self.member[self.first[i]:self.end[i]]
            place = np.searchsorted(own, found)
            count = count + (own[np.minimum(place, len(own) - 1)] == found)
            if k % 16 == 15:  # leave out those that can't make it any more
                open_ = count + long - k - 1 >= least
                found, count = found[open_], count[open_]
        return found[count >= least], count[count >= least]


def group_links(sizes: np.ndarray, tokens: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among the members of a group, enough to connect all that are similar."""
    flat, member = np.concatenate(tokens), np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
    lists = InvertedLists(flat, member)
    # The most typical member is that whose shingles the most others have.
    spread = (lists.end - lists.first)[np.searchsorted(lists.token, flat)]
    hub = int(np.bincount(member, spread, len(tokens)).argmax())
    shared = np.bincount(member, np.isin(flat, tokens[hub]), len(tokens))
    near = similar(shared, sizes[hub], sizes, percent)
    near[hub] = True
    a, b = [np.full(int(near.sum()), hub)], [np.flatnonzero(near)]
    for i in np.flatnonzero(~near).tolist():
        found, count = lists.partners(tokens[i], least_shared(int(sizes[i]), percent))
        found = found[similar(count, sizes[i], sizes[found], percent)]
        a.append(np.full(len(found), i))
        b.append(found)
    return np.concatenate(a), np.concatenate(b)


def jaccard_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links reach."""
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))

    size = sketch_size(texts, BYTES_PER_SHINGLE, BITS_PER_SHINGLE)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gather_keys((own & SKETCHED for batch in batches for own in shingle_sets(batch, shingle_words)),
                               size, KEY_BYTES)

    repeated = repeated_keys(texts.select("text").mapInArrow(keys, KEYS_SCHEMA), TwoBlooms, size, KEY_BYTES)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, same, held = [], [], []
            for own in shingle_sets(batch, shingle_words):
                shared = own[repeated.value.test(own & SKETCHED)]
                hopeful = len(own) and len(shared) >= least_shared(len(own), percent)
                n.append(len(own))
                same.append(xxhash.xxh3_64_intdigest(own.tobytes()) - 2 ** 63 if hopeful else None)
                held.append(shared.view(np.int64) if hopeful else None)
            yield pa.record_batch([batch.column(0), pa.array(n, pa.int64()), pa.array(same, pa.int64()),
                                   pa.array(held, pa.list_(pa.int64()))], names=["doc_id", "n", "class", "tokens"])

    sets = materialize(texts.mapInArrow(read, "doc_id long, n long, class long, tokens array<long>"))
    hopeful = sets.filter(F.col("class").isNotNull())
    classes = hopeful.groupBy("class").agg(F.any_value("n").alias("n"), F.any_value("tokens").alias("tokens"))
    links = materialize(class_links(classes, percent))
    roots = components(links)
    first = hopeful.groupBy("class").agg(F.min(order_id()).alias("first"))
    rooted = materialize(first.join(roots.withColumnRenamed("node", "class"), "class", "left")
                         .select("class", "first", F.coalesce("root", "class").alias("root")))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    linked = join_hot_keys(hopeful.select("doc_id", "n", "class"), rooted.join(least, "root").select("class", "least"), "class")
    return (linked.select("doc_id", F.col("n").alias("n_shingles"), F.nullif("least", F.lit(LOWEST_ID)).alias("component_id"))
            .unionByName(sets.filter(F.col("class").isNull())
                         .select("doc_id", F.col("n").alias("n_shingles"), F.col("doc_id").alias("component_id"))))


def class_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between classes (``class, n, tokens``), enough to connect all that are similar."""
    spark = classes.sparkSession
    classes = materialize(classes)
    held = classes.select("class", F.explode("tokens").alias("token"))
    spread = held.groupBy("token").agg(F.count(F.lit(1)).alias("spread")).filter("spread > 1")
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    # Shingles from rare to frequent; those of no other class come first and are not listed.  The highest bits of a
    # ranked shingle say how frequent it is, to a power of two, and the others are those of its hash.
    frequency = F.shiftleft(F.length(F.bin("spread")).cast("long"), HASH_BITS)
    ranked = (held.join(spread.select("token", frequency.alias("frequency")), "token")
              .select("class", F.col("frequency").bitwiseOR(F.col("token").bitwiseAND((1 << HASH_BITS) - 1)).alias("token"))
              .groupBy("class").agg(F.sort_array(F.collect_list("token")).alias("tokens"))
              .join(classes.select("class", "n"), "class").filter(F.size("tokens") >= least))
    ranked = materialize(ranked.select("class", "n", "tokens"))
    rare = ranked.select("class", F.explode(F.slice("tokens", 1, F.size("tokens") - least + 1)).alias("token"))
    stars = (rare.join(rare.groupBy("token").agg(F.min("class").alias("low")), "token")
             .filter("class <> low").select(F.col("class").alias("a"), F.col("low").alias("b")).distinct())
    grouped = components(stars)
    own = ranked.join(grouped.select(F.col("node").alias("class"), F.col("root").alias("group")), "class", "left")
    own = own.withColumn("group", F.coalesce("group", "class"))
    loads = own.groupBy("group").agg(F.sum(F.size("tokens")).alias("load"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    total = loads.agg(F.sum("load")).first()[0] or 0
    tasks = int(total // TASK_SHINGLES) + 8 * spark.sparkContext.defaultParallelism
    parts = loads.select("group", F.ceil(F.col("load") / TASK_SHINGLES).cast("int").alias("parts"))
    # Every two parts of a group meet in one task.
    part = F.pmod(F.xxhash64("class"), "parts").cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda i: F.struct(F.least(i, part).alias("low"), F.greatest(i, part).alias("high")))
    dealt = (own.join(parts, "group").withColumn("meet", F.explode(meets))
             .withColumn("task", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("group"), F.lit(tasks)))
                         .otherwise(F.xxhash64("group", "meet"))))

    def search(task: pa.Table) -> pa.Table:
        group, cls, n = (task.column(c).to_numpy() for c in ("group", "class", "n"))
        tokens = task.column("tokens").combine_chunks()
        values, offsets = tokens.values.to_numpy(), tokens.offsets.to_numpy()
        order = np.argsort(group, kind="stable")
        a, b = [cls[:0]], [cls[:0]]
        for members in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            x, y = group_links(n[members], [values[offsets[i]:offsets[i + 1]] for i in members.tolist()], percent)
            x, y = local_forest(cls[members][x], cls[members][y])
            a.append(x)
            b.append(y)
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    return dealt.select("task", "group", "class", "n", "tokens").groupBy("task").applyInArrow(search, "a long, b long")


def jaccard_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of shingles and its group of similar documents."""
    return jaccard_components(read_table(spark, data_dir, "documents"))
