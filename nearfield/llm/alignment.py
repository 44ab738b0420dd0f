"""Cross-tokenizer alignment: which tokens of two vocabularies cover the same text.

Equal texts are brought together by a shuffle on the whole text, so each
distinct text is tokenised and aligned once.  Two token occurrences are linked
when their bytes overlap.  Links of each pair of ids are counted over the
corpus, a text's links as often as documents have it, and the counts are looked
up again for the links of each text.  Documents then get the measures of their
text.

Counts of pairs are bounded by the vocabularies, not by the corpus.  They go to
the tasks in parts of ``PAIRS_AT_ONCE``.

Nulls and odd rows: a text that is null or empty has no tokens, nor has one
whose tokens don't spell it out.  Repeated rows count each time and get equal
measures.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearfield.llm.skew import join_hot_keys
from nearfield.llm.texts import whole_text
from nearfield.llm.tokens import piece_tokenizer, tokenizer
from nearfield.session import materialize
from nearfield.sources.tables import read_table

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
PAIRS_AT_ONCE = 1 << 22
LINKS_AT_ONCE = 1 << 21
MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
PAIR = np.dtype([("b", np.uint32), ("a", np.uint32), ("links", np.uint32)])
IN_GROUP, TO_B, NEXT_GROUP, LAST = range(4)
SIGNS = [",", "|", ";", ""]


class Aligner:
    """Two tokenizers, and the pieces of text that write down their groups."""

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = tokenizer(byte_path), piece_tokenizer(piece_path)
        self.size_a, self.size_b = (np.array([len(t) for t in x.token_bytes]) for x in (self.a, self.b))
        self.vocabulary = max(len(self.size_a), len(self.size_b))
        self.written = [f"{i}{sign}" for sign in SIGNS for i in range(self.vocabulary)]

    def align(self, text: str) -> tuple[list[int], str, np.ndarray] | None:
        """``MEASURES``, the groups as text, and counted ``PAIR``s; None if the tokens don't spell out the text."""
        whole = " " + text
        a = np.frombuffer(self.a.encode_plain(whole), self.a.dtype).astype(np.int64)
        b = self.b.encode(text)
        data = whole.encode()
        if any(b"".join(map(coder.token_bytes.__getitem__, ids.tolist())) != data for coder, ids in ((self.a, a), (self.b, b))):
            return None
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        # Both cut the same bytes, so every stretch between neighbouring ends is the overlap of one pair.
        at_a, at_b = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        at_a[end_a], at_b[end_b] = True, True
        ends, common = np.flatnonzero(at_a | at_b), np.flatnonzero(at_a & at_b)
        pairs = b[np.searchsorted(end_b, ends)] << 32 | a[np.searchsorted(end_a, ends)]
        pairs, links = np.unique(pairs, return_counts=True)
        counted = np.zeros(len(pairs), PAIR)
        counted["b"], counted["a"], counted["links"] = pairs >> 32, pairs & 0xFFFFFFFF, links
        return [len(a), len(b), len(common), len(ends)], self.groups(a, b, end_a, end_b, common), counted

    def groups(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, common: np.ndarray) -> str:
        """Ids of each group of tokens between common ends, as ``a1,a2|b1;a3|b2,b3``."""
        upto_a, upto_b = (np.searchsorted(end, common) + 1 for end in (end_a, end_b))
        sign = np.full(len(a) + len(b), IN_GROUP)
        ids = np.zeros(len(sign), np.int64)
        group_a, group_b = (np.searchsorted(common, end) for end in (end_a, end_b))
        # A token stands after all earlier ones of its kind, and those of the other kind that come before its group's.
        ids[np.arange(len(a)) + np.append(0, upto_b)[group_a]] = a
        ids[np.arange(len(b)) + upto_a[group_b]] = b
        sign[upto_a - 1 + np.append(0, upto_b[:-1])] = TO_B
        sign[upto_b - 1 + upto_a] = NEXT_GROUP
        sign[-1] = LAST
        return "".join(map(self.written.__getitem__, (sign * self.vocabulary + ids).tolist()))


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """``doc_id``, sizes and links of its tokens, and ``groups_sha256``.

    ``n_best`` counts links of pairs that are the most frequent ones of their
    piece id, ``count_sum`` adds up the corpus-wide counts of all links.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_path, piece_path)
        for batch in batches:
            rows = []
            for text in batch.column(2).to_pylist():
                found = aligner.align(text) if text else None
                counts, groups, pairs = found or ([0] * len(MEASURES), None, np.zeros(0, PAIR))
                rows.append((*counts, hashlib.sha256(groups.encode()).hexdigest() if groups else "", pairs.tobytes()))
            types = [*[pa.int64()] * len(MEASURES), pa.string(), pa.binary()]
            yield pa.record_batch([batch.column(0), batch.column(1), *[pa.array(c, t) for c, t in zip(zip(*rows), types)]]
                                  if rows else [pa.array([], f.type) for f in schema], schema=schema)

    schema = pa.schema([("key", pa.binary()), ("times", pa.int64()), *[(c, pa.int64()) for c in MEASURES],
                        ("groups_sha256", pa.string()), ("pairs", pa.binary())])
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    distinct = texts.groupBy("text").agg(F.count(F.lit(1)).alias("times")).select(key, "times", "text")
    aligned = materialize(distinct.mapInArrow(align, "key binary, times long, " + ", ".join(f"{c} long" for c in MEASURES)
                                              + ", groups_sha256 string, pairs binary"))
    counts = materialize(pair_counts(aligned))
    looked_up = reduce(DataFrame.unionByName, look_up(aligned, counts))
    scores = looked_up.groupBy("key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    measured = aligned.drop("times", "pairs").join(scores, "key")
    return (join_hot_keys(materialize(texts.select("doc_id", key)), measured, "key")
            .select("doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256"))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``b, a, links, best``: links of each pair of ids over all documents, and whether ``b`` has none with more."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for times, pairs in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = np.frombuffer(pairs, PAIR)
                held.append((own["b"].astype(np.int64) << 32 | own["a"], own["links"].astype(np.int64) * times))
                size += len(own)
            if size >= LINKS_AT_ONCE:
                held = [total(held)]
                if len(held[0][0]) >= LINKS_AT_ONCE // 2:
                    yield counted(*held.pop())
                size = sum(len(k) for k, _ in held)
        if held:
            yield counted(*total(held))

    def total(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        pairs, links = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(pairs, kind="stable")
        pairs, links = pairs[order], links[order]
        first = np.flatnonzero(np.append(True, np.diff(pairs) > 0)) if len(pairs) else order
        return pairs[first], np.add.reduceat(links, first) if len(pairs) else links

    def counted(pairs: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(pairs), pa.array(links)], names=["pair", "links"])

    counts = (aligned.select("times", "pairs").mapInArrow(tally, "pair long, links long")
              .groupBy("pair").agg(F.sum("links").alias("links")).withColumn("b", F.shiftright("pair", 32)))
    most = F.max("links").over(Window.partitionBy("b"))
    return counts.select("pair", "links", (F.col("links") == most).alias("best"))


def look_up(aligned: DataFrame, counts: DataFrame) -> Iterator[DataFrame]:
    """``key, n_best, count_sum`` of each text, one frame for each part of the pairs."""
    parts = -(-max(1, counts.count()) // PAIRS_AT_ONCE)
    for i in range(parts):
        own = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == i).toPandas().sort_values("pair")
        table = aligned.sparkSession.sparkContext.broadcast(tuple(own[c].to_numpy() for c in ("pair", "links", "best")))

        def measure(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
            pair, links, best = table.value
            for batch in batches:
                n_best, count_sum = [], []
                for pairs in batch.column(1).to_pylist():
                    own = np.frombuffer(pairs, PAIR)
                    wanted, times = own["b"].astype(np.int64) << 32 | own["a"], own["links"].astype(np.int64)
                    at = np.minimum(np.searchsorted(pair, wanted), max(0, len(pair) - 1))
                    here = pair[at] == wanted if len(pair) else np.zeros(len(own), bool)
                    n_best.append(int(times[here][best[at[here]]].sum()))
                    count_sum.append(int((times * links[at])[here].sum()) if len(pair) else 0)
                yield pa.record_batch([batch.column(0), pa.array(n_best, pa.int64()), pa.array(count_sum, pa.int64())],
                                      names=["key", "n_best", "count_sum"])

        yield aligned.select("key", "pairs").mapInArrow(measure, "key binary, n_best long, count_sum long")


def align_tokens_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies line up in each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, BYTE_FILE), os.path.join(folder, PIECE_FILE))
