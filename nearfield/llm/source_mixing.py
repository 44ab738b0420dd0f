"""Mixing: sample documents so that sources, languages and topics reach target token weights.

Tokens are counted for each combination of source, language and topic.
Iterative proportional fitting then scales these counts to the target shares of
each of the three in turn, until all hold at once.  The ratio of fitted to
counted tokens is the chance to keep a document of that combination.

Names that have to grow or shrink alike, within ``STEP``, are fitted as one.  So
the table to fit stays small however many sources there are, and every name
still gets its target.

The mix is as large as the targets allow without using a document twice.  Names
that are too rare for their target don't limit it: all their documents are kept.
Topics are the nearest of a few centres, which start on a sample and settle over
all documents.
Tokens are counted as words.

Nulls and odd rows: null is a source or language of its own.  A text without
words has no weight; it is kept with the chance of its combination.  Rows with
the same id and text are kept or dropped together.  Columns of ``docs`` named
like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.llm.features import BINS, row_groups
from nearfield.llm.texts import find_words, whole_text, with_result_columns
from nearfield.session import broadcast_if_small, materialize
from nearfield.sources.tables import read_table

TOPICS = 8
# Documents on which topic centres start, and rounds over all documents after that.
TOPIC_SAMPLE = 2000
TOPIC_ROUNDS = 2
# Names whose target over natural share differs by less than this factor share a chance.
STEP = 1.02
# Names that are broadcast at most.
MAX_BROADCAST_NAMES = 200_000
# Target shares are natural shares to this power, unless they are given.
FLATTEN = 0.8
ROUNDS = 300
SIZES = 20
PRECISION = 1e-6
CLOSE = 1e-3  # how far a margin's share may be off
# A name that needs more than this times its natural share can't meet its target.
MAX_GAIN = 4
# Share of the mix that the targets of names that run out first may have.
SMALL = 0.005
SEED = 42
MARGINS = ["source", "lang", "topic"]


def word_shares(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, and square roots of the shares of hashed words."""
    rows, words = len(offsets) - 1, find_words(data, offsets)
    bins = words.row * BINS + (words.hash >> np.uint64(40)).astype(np.int64) % BINS
    counts = np.bincount(bins, minlength=rows * BINS).reshape(rows, BINS)
    n = counts.sum(axis=1)
    return n, np.sqrt(counts / np.maximum(1, n)[:, None]).astype(np.float32)


@dataclass
class Topics:
    """Topic centres among documents, seen apart from what is usual in their language."""

    usual: dict[str | None, np.ndarray]
    centres: np.ndarray

    def nearest(self, x: np.ndarray, langs: list[str | None]) -> np.ndarray:
        everywhere = self.usual[""]
        return ((x - np.stack([self.usual.get(lang, everywhere) for lang in langs])) @ self.centres.T).argmax(axis=1)


def usual_shares(docs: DataFrame) -> dict[str | None, np.ndarray]:
    """The mean word shares of each language over all documents, and of all languages under ``""``."""
    def read(rows: pa.RecordBatch, a: int, b: int, x: np.ndarray) -> Iterator[tuple[str | None, np.ndarray]]:
        return zip(rows.column(0)[a:b].to_pylist(), x)

    sums = summed_shares(docs, read, "string")
    counts = {lang: total[-1] for lang, total in sums.items()}
    everywhere = sum(sums.values(), np.zeros(BINS + 1))
    return {"": (everywhere[:-1] / max(1, everywhere[-1])).astype(np.float32)} | {
        lang: (total[:-1] / counts[lang]).astype(np.float32) for lang, total in sums.items() if lang}


def summed_shares(docs: DataFrame, read: Callable, key_type: str) -> dict:
    """Sums of word shares, then the number of documents, for each key that ``read`` gives them."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for a, b, data, offsets in row_groups(batch):
                for key, x in read(batch, a, b, word_shares(data, offsets)[1]):
                    total = sums.setdefault(key, np.zeros(BINS + 1))
                    total[:-1] += x
                    total[-1] += 1
        for key, total in sums.items():
            at = np.flatnonzero(total)
            yield pa.record_batch([pa.array([key] * len(at), pa.string() if key_type == "string" else pa.int64()),
                                   pa.array(at), pa.array(total[at])], names=["key", "bin", "total"])

    rows = (docs.select(F.col("lang").cast("string"), whole_text().alias("text")).mapInArrow(add, f"key {key_type}, bin long, total double")
            .groupBy("key", "bin").agg(F.sum("total").alias("total")).toPandas())
    out = {}
    for key, own in rows.groupby("key", dropna=False):
        out[None if pd.isna(key) else key] = total = np.zeros(BINS + 1)
        total[own["bin"]] = own["total"]
    return out


def find_topics(docs: DataFrame, topics: int, sample: int) -> Topics:
    """Spherical k-means: starts on documents that a hash of the id picks, and ends with rounds over all."""
    ids = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id", F.lit("topics")), "doc_id").limit(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in row_groups(batch):
                x = word_shares(data, offsets)[1].astype(np.float16)
                yield pa.record_batch([batch.column(0)[a:b], batch.column(1)[a:b],
                                       pa.array([r.tobytes() for r in x], pa.binary())], names=["doc_id", "lang", "x"])

    rows = (docs.join(F.broadcast(ids), "doc_id").select("doc_id", F.col("lang").cast("string"), whole_text().alias("text"))
            .mapInArrow(read, "doc_id long, lang string, x binary").toPandas().sort_values(["doc_id", "x"]))
    x = np.frombuffer(b"".join(rows["x"]), np.float16).reshape(-1, BINS).astype(np.float32)
    if not len(x):
        return Topics({"": np.zeros(BINS, np.float32)}, np.zeros((topics, BINS), np.float32))
    usual = usual_shares(docs)
    x = x - np.stack([usual.get(lang, usual[""]) for lang in rows["lang"]])
    centres = x[np.linspace(0, len(x) - 1, topics).astype(int)]

    def moved(centres: np.ndarray, sums: dict) -> np.ndarray:
        new = np.stack([sums.get(k, centres[k]) for k in range(topics)]).astype(np.float32)
        return new / np.maximum(1e-9, np.linalg.norm(new, axis=1, keepdims=True))

    for _ in range(20):
        own = (x @ centres.T).argmax(axis=1)
        centres = moved(centres, {k: x[own == k].mean(axis=0) for k in set(own.tolist())})
    for _ in range(TOPIC_ROUNDS):
        found = docs.sparkSession.sparkContext.broadcast(Topics(usual, centres))

        def nearest(batch: pa.RecordBatch, a: int, b: int, x: np.ndarray, found=found) -> Iterator[tuple[int, np.ndarray]]:
            langs = batch.column(0)[a:b].to_pylist()
            apart = x - np.stack([found.value.usual.get(lang, found.value.usual[""]) for lang in langs])
            return zip((apart @ found.value.centres.T).argmax(axis=1).tolist(), apart)

        centres = moved(centres, {k: total[:-1] / total[-1] for k, total in summed_shares(docs, nearest, "long").items()})
    return Topics(usual, centres)


def scarce_names(tokens: pd.Series, share: pd.Series) -> tuple[set, float]:
    """Names that are too rare for their target share, and the size of a mix in which all others meet theirs.

    A name is scarce if it would have to be more than ``MAX_GAIN`` times as
    frequent as it is, or if it is one of those that run out first and whose
    targets together are at most ``SMALL`` of the mix.
    """
    own = pd.DataFrame({"tokens": tokens, "share": share}).dropna().query("tokens > 0 and share > 0")
    own["room"] = own["tokens"] / own["share"]
    own = own.sort_values("room")
    scarce = (own["room"] * own["share"].sum() * MAX_GAIN < own["tokens"].sum()) | (own["share"].cumsum() <= SMALL)
    return set(own.index[scarce]), own["room"][~scarce].min()


def rake(cells: pd.DataFrame, targets: dict[str, pd.Series]) -> np.ndarray:
    """Tokens to keep of each cell, at most ``tokens``, so that each margin has its target shares.

    Scarce names keep all their tokens and fall short of their target.  Starts
    with as many tokens as the other names of each margin allow by itself, and
    takes fewer until all hold together.  Where they can't, because
    combinations are missing, the closest result is taken.
    """
    shares = {m: cells[m].map(t).fillna(0).to_numpy(float) for m, t in targets.items()}
    have = np.where(np.all([s > 0 for s in shares.values()], axis=0), cells["tokens"].to_numpy(float), 0)
    whole, size = np.zeros(len(cells), bool), have.sum()
    for m, t in targets.items():
        names, room = scarce_names(pd.Series(have).groupby(cells[m].to_numpy()).sum(), t)
        whole |= cells[m].isin(names).to_numpy()
        size = np.nanmin([size, room])
    fixed, free = np.where(whole, have, 0), np.where(whole, 0, have)
    margins = [(pd.factorize(cells[m])[0], share) for m, share in shares.items()]
    best = (np.inf, free)
    for _ in range(SIZES):
        # Tokens that each name still needs, with one sum for all margins.
        goals = []
        for at, share in margins:
            named = np.bincount(at, free) > 0
            want = np.zeros(len(named))
            want[at] = size * share
            goals.append(np.where(named, np.maximum(0, want - np.bincount(at, fixed)), 0))
        total = min(g.sum() for g in goals)
        goals = [g * (total / max(1e-12, g.sum())) for g in goals]
        keep = free * (total / max(1.0, free.sum()))
        for _ in range(ROUNDS):
            before, off = keep, 0.0
            for (at, _), goal in zip(margins, goals):
                now = np.bincount(at, keep)
                off = max(off, np.abs(now - goal).max(initial=0) / max(1.0, size))
                keep = np.minimum(free, keep * (goal / np.maximum(1e-12, now))[at])
            if np.abs(keep - before).max(initial=0) <= PRECISION * max(1.0, size):
                break
        if off < best[0]:
            best = (off, keep)
        if off <= CLOSE:
            break
        size *= 0.9
    return fixed + best[1]


def name_targets(counts: DataFrame, margin: str, given: dict | None) -> DataFrame:
    """``name, share, step`` of every source or language: its target share, and how much it has to grow.

    Targets that aren't given lie between the natural shares and equal ones.
    Names with a target of zero have no row.
    """
    names = counts.groupBy(F.col(margin).alias("name")).agg(F.sum("tokens").cast("double").alias("tokens"))
    if given is None:
        names = names.withColumn("share", F.pow("tokens", F.lit(FLATTEN)))
    else:
        want = [(name or "", float(share)) for name, share in given.items()]
        names = names.join(counts.sparkSession.createDataFrame(want, "name string, share double"), "name")
    whole = names.agg(F.sum("tokens"), F.sum("share")).first()
    total = sum(given.values()) if given else whole[1] or 1.0
    names = names.filter("share > 0 and tokens > 0").withColumn("share", F.col("share") / F.lit(float(total)))
    growth = F.col("share") / F.col("tokens") * F.lit(whole[0] or 1.0)
    return names.select("name", "share", F.floor(F.log(growth) / F.lit(float(np.log(STEP)))).alias("step"))


def topic_targets(counts: DataFrame, langs: DataFrame, given: dict | None) -> pd.Series:
    """Target shares of the topics.

    Topics follow words, and so languages: their shares are flattened within
    each language, which keeps them in step with the languages' own targets.
    """
    if given is not None:
        return pd.Series(given, dtype=float) / sum(given.values())
    own = (counts.groupBy("lang", "topic").agg(F.pow(F.sum("tokens"), F.lit(FLATTEN)).alias("own"))
           .withColumn("all", F.sum("own").over(Window.partitionBy("lang"))))
    found = (own.join(langs.withColumnRenamed("name", "lang"), "lang")
             .groupBy("topic").agg(F.sum(F.col("own") / F.greatest("all", F.lit(1e-12)) * F.col("share")).alias("share")).toPandas())
    return found.set_index("topic")["share"]


def mix_sources(docs: DataFrame, targets: dict[str, dict] | None = None, topics: int = TOPICS,
                seed: int = SEED) -> DataFrame:
    """``docs`` with ``topic``, ``n_tokens``, ``probability`` and ``selected``.

    ``targets`` may give shares by name for ``source``, ``lang`` and ``topic``;
    a name without one gets none.  A margin that isn't given is flattened.
    """
    docs = with_result_columns(docs, "topic", "n_tokens", "probability", "selected")
    spark = docs.sparkSession
    found = spark.sparkContext.broadcast(find_topics(docs, topics, TOPIC_SAMPLE))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(batch.schema.get_field_index("lang")).to_pylist()
            for a, b, data, offsets in row_groups(batch):
                n, x = word_shares(data, offsets)
                yield pa.record_batch([*[c[a:b] for c in batch.columns], pa.array(found.value.nearest(x, langs[a:b])),
                                       pa.array(n)], names=[*batch.schema.names, "topic", "n_tokens"])

    def tagged(frame: DataFrame) -> DataFrame:
        return frame.mapInArrow(tag, T.StructType([*frame.schema.fields, T.StructField("topic", T.LongType()),
                                                   T.StructField("n_tokens", T.LongType())]))

    def name_of(margin: str) -> Column:
        return F.coalesce(F.col(margin).cast("string"), F.lit(""))

    given = targets or {}
    counts = materialize(tagged(docs.select("source", "lang", "text"))
                         .groupBy(name_of("source").alias("source"), name_of("lang").alias("lang"), "topic")
                         .agg(F.sum("n_tokens").alias("tokens")))
    names = {m: materialize(name_targets(counts, m, given.get(m))) for m in ("source", "lang")}
    cells, shares = counts, {"topic": topic_targets(counts, names["lang"], given.get("topic"))}
    for m, own in names.items():
        cells = cells.join(own.select(F.col("name").alias(m), F.col("step").alias(f"{m}_step")), m)
        shares[m] = own.groupBy("step").agg(F.sum("share").alias("share")).toPandas().set_index("step")["share"]
    steps = [F.col("source_step").alias("source"), F.col("lang_step").alias("lang")]
    cells = cells.groupBy(*steps, "topic").agg(F.sum("tokens").alias("tokens")).toPandas().sort_values(MARGINS)
    kept = rake(cells, shares) if len(cells) else np.zeros(0)
    cells["probability"] = np.minimum(1, kept / np.maximum(1, cells["tokens"].to_numpy(float)))
    # One row for each combination of steps and topics.
    chances = spark.createDataFrame([(int(a), int(b), int(t), float(p)) for a, b, t, p in cells[[*MARGINS, "probability"]].values],
                                    "__source long, __lang long, __topic long, probability double")
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", whole_text(), F.lit(seed)), 11) / F.lit(2.0 ** 53)
    out = tagged(docs)
    for m, own in names.items():
        own = own.select(F.col("name").alias(f"__{m}_name"), F.col("step").alias(f"__{m}"))
        out = out.join(broadcast_if_small(own, MAX_BROADCAST_NAMES), name_of(m) == F.col(f"__{m}_name"), "left").drop(f"__{m}_name")
    out = out.withColumn("__topic", F.col("topic")).join(F.broadcast(chances), ["__source", "__lang", "__topic"], "left")
    return (out.drop("__source", "__lang", "__topic").withColumn("probability", F.coalesce("probability", F.lit(0.0)))
            .withColumn("selected", draw < F.col("probability")))


def source_mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's chance in the mix, and whether it was drawn."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "selected")
