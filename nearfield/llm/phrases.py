"""Phrase collocation mining: word sequences that keep together more than their parts do.

Frequent phrases are found by partitioning (SON).  The documents lie in a fixed
number of shards.  Each shard is mined completely, at its share of the required
count: a phrase that reaches the count overall reaches that share in at least
one shard.  Phrases frequent in any shard are then counted over all documents.
Both steps are shuffles by phrase, so no task holds a whole shard.

A phrase's score compares its count with those of its two parts, at the cut
where they part most easily.

Texts are split into pieces at punctuation and line ends, and pieces into words
at spaces and tabs; A-Z is lower-cased.  A phrase never crosses a piece.

Nulls and odd rows: a null text is empty; a null language is called ``und``.
Repeated rows count each time.  A language without frequent phrases has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearfield.llm.sketches import KEYS_SCHEMA, SketchSize, TwoBlooms, gather_keys, packed, repeated_keys, unpacked
from nearfield.llm.texts import Spans, Words, find_words, mix, text_runs, whole_text
from nearfield.session import materialize
from nearfield.sources.tables import read_table

MIN_COUNT = 30
MAX_WORDS = 4
TOP = 2000
# A longer phrase with this share of a phrase's occurrences stands for it.
INSIDE_PERCENT = 80
SHARDS = 8
SCORE_SCALE = 2_000_000
NO_LANG = "und"
RUN_BYTES = 1 << 20
KEYS_AT_ONCE = 1 << 21
SLICE_BYTES = 1 << 23
BITS_PER_CANDIDATE = 16
# Parts in which the phrases of one language are ranked first.
RANK_PARTS = 64
BREAK = 10
# Bytes of a phrase's hash that are used; phrases that share them are only counted in vain.
KEY_BYTES = 6
HASHED = np.uint64(2 ** 64 - 2 ** (64 - 8 * KEY_BYTES))
# Bytes with A-Z lower-cased and all that ends a piece as a line end.
PLAIN = np.arange(256, dtype=np.uint8)
PLAIN[65:91] += 32
PLAIN[np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8)] = BREAK


@dataclass
class Phrases:
    """All phrases of one length in a run of texts: first word and hash, which depends on the language."""

    words: int
    first: np.ndarray
    hash: np.ndarray


def find_phrases(data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, longest: int) -> tuple[Words, list[Phrases]]:
    """Words and phrases of texts whose bytes went through ``PLAIN``."""
    words = find_words(data, offsets)
    piece = np.cumsum(data == BREAK)[words.start] + words.row
    spans, out = Spans(words.hash), []
    for n in range(1, min(longest, len(piece)) + 1):
        first = np.flatnonzero(piece[n - 1:] == piece[:len(piece) - n + 1])
        out.append(Phrases(n, first, mix(spans.rolling(n)[first] ^ langs[words.row[first]]) & HASHED))
    return words, out


def plain_runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, list[str], np.ndarray]]:
    """Runs of texts with the language of each and its hash."""
    langs = batch.column(batch.schema.get_field_index("lang")).to_pylist()
    known = {lang: xxhash.xxh3_64_intdigest(lang.encode()) for lang in set(langs)}
    for at, data, offsets in text_runs(batch, limit=RUN_BYTES):
        own = langs[at:at + len(offsets) - 1]
        yield PLAIN[data], offsets, own, np.array([known[lang] for lang in own], np.uint64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def shard_candidates(texts: DataFrame, min_count: int, longest: int, shards: int) -> DataFrame:
    """Hashes of phrases that are frequent in some shard, packed in ``keys``."""
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slice_bits = max(3, int(total // SLICE_BYTES).bit_length())
    local = -(-min_count // shards)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The task's phrases with their counts, one row for each slice of the hashes."""
        shard = TaskContext.get().partitionId() % shards
        held, size = [], 0
        for batch in batches:
            for data, offsets, _, langs in plain_runs(batch):
                for phrases in find_phrases(data, offsets, langs, longest)[1]:
                    held.append(phrases.hash)
                    size += len(phrases.hash)
                if size >= KEYS_AT_ONCE:
                    yield rows(shard, np.concatenate(held))
                    held, size = [], 0
        if size:
            yield rows(shard, np.concatenate(held))

    def rows(shard: int, keys: np.ndarray) -> pa.RecordBatch:
        keys, counts = np.unique(keys, return_counts=True)
        part = (keys >> np.uint64(64 - slice_bits)).astype(np.int64)
        edges = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        split = [(own[n == 1], own[n > 1], n[n > 1]) for own, n in zip(np.split(keys, edges[1:]), np.split(counts, edges[1:]))]
        return pa.record_batch([pa.array(part[edges]), pa.array([shard] * len(edges), pa.int64()),
                                pa.array([packed(once, KEY_BYTES) for once, _, _ in split], pa.binary()),
                                pa.array([packed(again, KEY_BYTES) for _, again, _ in split], pa.binary()),
                                pa.array([n.astype(np.uint32).tobytes() for _, _, n in split], pa.binary())],
                               names=["slice", "shard", "once", "again", "counts"])

    def mine(part: pa.Table) -> pa.Table:
        """Phrases of one slice that are frequent in any of the shards."""
        frequent = [np.zeros(0, np.uint64)]
        rows = list(zip(*[part.column(c).to_pylist() for c in ("shard", "once", "again", "counts")]))
        for shard in {r[0] for r in rows}:
            once, again, counts = (b"".join(r[i] for r in rows if r[0] == shard) for i in (1, 2, 3))
            counts = np.concatenate([np.ones(len(once) // KEY_BYTES, np.int64), np.frombuffer(counts, np.uint32).astype(np.int64)])
            keys, counts = summed(unpacked(once + again, KEY_BYTES), counts)
            frequent.append(keys[counts >= local])
        return pa.table({"keys": pa.array([np.unique(np.concatenate(frequent)).tobytes()], pa.binary())})

    return (texts.mapInArrow(deal, "slice long, shard long, once binary, again binary, counts binary")
            .groupBy("slice").applyInArrow(mine, "keys binary"))


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, shards: int = SHARDS) -> DataFrame:
    """``lang, phrase, count`` of every phrase with at least ``min_count`` occurrences in its language.

    The empty phrase stands for all words of a language, however few.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), whole_text().alias("text"))
    candidates = materialize(shard_candidates(texts, min_count, longest, shards))
    size = SketchSize.of((candidates.agg(F.sum(F.octet_length("keys"))).first()[0] or 0) // 8, BITS_PER_CANDIDATE)

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gather_keys((np.repeat(np.frombuffer(k, np.uint64), 2)
                                for batch in batches for k in batch.column(0).to_pylist()), size)

    likely = repeated_keys(candidates.mapInArrow(keys, KEYS_SCHEMA), TwoBlooms, size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, offsets, names, langs in plain_runs(batch):
                words, found = find_phrases(data, offsets, langs, longest)
                # Words with one space after each, so that every phrase is a slice.
                size = words.end - words.start + 1
                end = np.cumsum(size)
                gap = (data == 32) | (data == 9) | (data == BREAK)
                spaced = np.full(int(size.sum()), 32, np.uint8)
                letters = np.ones(len(spaced), bool)
                letters[end - 1] = False
                spaced[letters] = data[~gap]
                spaced = spaced.tobytes()
                lang, phrase, times = [], [], []
                for own in found:
                    hit = likely.value.test(own.hash)
                    _, at, n = np.unique(own.hash[hit], return_index=True, return_counts=True)
                    first = own.first[hit][at]
                    lang += [names[r] for r in words.row[first].tolist()]
                    phrase += [spaced[a:b] for a, b in zip((end - size)[first].tolist(), (end - 1)[first + own.words - 1].tolist())]
                    times.append(n)
                rows, n = np.unique(words.row, return_counts=True)
                lang += [names[r] for r in rows.tolist()]
                phrase += [b""] * len(rows)
                yield pa.record_batch([pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()),
                                       pa.array(np.concatenate([*times, n]).astype(np.int64))], names=["lang", "phrase", "count"])

    return (texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase")
            .agg(F.sum("count").alias("count")).filter((F.col("count") >= min_count) | (F.col("phrase") == "")))


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = MAX_WORDS, top: int = TOP,
                 shards: int = SHARDS) -> DataFrame:
    """Each language's ``top`` phrases of two to ``longest`` words by score.

    ``a`` counts the phrase, ``l`` and ``r`` its parts at the cut with the
    lowest score, and ``n`` all words of the language.  The score is
    ``2,000,000 * a / (l + r)``, rounded down.  Phrases that mostly occur inside
    one longer frequent phrase are left out.
    """
    frequent = materialize(frequent_phrases(docs, min_count, longest, shards))
    phrases = (frequent.withColumn("words", F.split("phrase", " ", -1)).filter("size(words) > 1")
               .select("lang", "phrase", F.col("count").alias("a"), "words"))
    cuts = phrases.select("lang", "phrase", "a", F.posexplode(F.expr(
        "transform(sequence(1, size(words) - 1), k -> struct(array_join(slice(words, 1, k), ' ') AS left,"
        " array_join(slice(words, k + 1, size(words)), ' ') AS right))")).alias("k", "cut"))
    for side, name in (("left", "l"), ("right", "r")):
        part = frequent.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
        cuts = cuts.withColumn(side, F.col(f"cut.{side}")).join(part, ["lang", side]).drop(side)
    score = F.expr(f"(CAST({SCORE_SCALE} AS DECIMAL(10, 0)) * CAST(a AS DECIMAL(20, 0))) DIV CAST(l + r AS DECIMAL(20, 0))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = phrases.filter("size(words) > 2").select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> transform(sequence(1, size(words) - n + 1),"
        " i -> array_join(slice(words, i, n), ' '))))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    kept = scored.join(inner, ["lang", "phrase"], "left").filter(
        F.col("inside").isNull() | (100 * F.col("inside") < INSIDE_PERCENT * F.col("a")))
    kept = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)).alias("part"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "part"], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("rank") <= top)
    words = frequent.filter("phrase = ''").select("lang", F.col("count").alias("n"))
    return (kept.join(words, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score")))


def collocations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations(read_table(spark, data_dir, "documents"))
