"""Line dedup: lines that many documents share stay in one of them.

Two Bloom filters over the hashes of all lines, one for hashes seen once and
one for hashes seen twice, name the lines that may repeat.  Only those lines
are shuffled, whole, to be counted exactly and to choose the document that
keeps them.

Two lines are equal when they are equal after white space is stripped at both
ends and A-Z is lower-cased.  Lines shorter than ``min_chars`` code points
never count as shared.

Nulls and odd rows: a null or empty text is one empty line.  Rows with the same
``doc_id`` are one document: they count once, and keep or lose the same lines.
A null ``doc_id`` is a document that comes before all others.  Columns of
``docs`` named like a result column are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nearfield.llm.sketches import KEYS_SCHEMA, TwoBlooms, gather_keys, repeated_keys, sketch_size
from nearfield.llm.skew import join_salted
from nearfield.llm.texts import WHITE_SPACE, order_id, whole_text, with_result_columns
from nearfield.session import materialize
from nearfield.sources.tables import read_table

MIN_CHARS = 20
MIN_DOCS = 3
BYTES_PER_LINE = 64


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """Key of each line; None for lines too short to be shared."""
    keys = [line.strip(WHITE_SPACE) for line in text.encode().lower().split(b"\n")]
    return [k if len(k) >= min_chars and (k.isascii() or len(k.decode()) >= min_chars) else None for k in keys]


def dedup_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, and ``n_lines`` and ``n_dropped``.

    A line found in at least ``min_docs`` documents (two or more) keeps all its
    occurrences in the document of the largest ``doc_id`` that holds it, and
    none elsewhere.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    docs = with_result_columns(docs, "n_lines", "n_dropped")
    texts = docs.select(order_id().alias("doc"), whole_text().alias("text"))

    size = sketch_size(texts, BYTES_PER_LINE)

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from gather_keys(
            (np.fromiter({xxhash.xxh3_64_intdigest(k) for k in line_keys(text, min_chars) if k}, np.uint64)
             for batch in batches for text in batch.column(0).to_pylist()), size)

    repeated = repeated_keys(texts.select("text").mapInArrow(hashes, KEYS_SCHEMA), TwoBlooms, size)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lines = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = list({k for k in line_keys(text, min_chars) if k})
                ids += [doc] * len(own)
                lines += own
            found = repeated.value.test(np.fromiter(map(xxhash.xxh3_64_intdigest, lines), np.uint64, len(lines)))
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())],
                                  names=["doc", "line"]).filter(pa.array(found))

    held = texts.mapInArrow(suspects, "doc long, line binary")
    shared = materialize(held.groupBy("line").agg(F.count_distinct("doc").alias("n_docs"), F.max("doc").alias("keeper"))
                         .filter(F.col("n_docs") >= min_docs))
    drops = (join_salted(held, shared, "line", "doc", "n_docs").filter("doc <> keeper")
             .groupBy("doc").agg(F.collect_set("line").alias("__drop")))

    schema = T.StructType([*[f for f in docs.schema.fields], T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, drop = (batch.column(batch.schema.get_field_index(c)).to_pylist() for c in ("text", "__drop"))
            n_lines, n_dropped = [], []
            for i, (text, gone) in enumerate(zip(texts, drop)):
                lines, n = (text or "").split("\n"), 0
                if gone:
                    gone = set(gone)
                    kept = [x for x, k in zip(lines, line_keys(text, min_chars)) if k not in gone]
                    n, texts[i] = len(lines) - len(kept), "\n".join(kept)
                n_lines.append(len(lines))
                n_dropped.append(n)
            columns = dict(zip(batch.schema.names, batch.columns)) | {"text": pa.array(texts, pa.string())}
            yield pa.record_batch([*[columns[f] for f in schema.names[:-2]], pa.array(n_lines, pa.int64()),
                                   pa.array(n_dropped, pa.int64())], names=schema.names)

    # The list of dropped lines is the small side, and its keys are unique.
    joined = docs.withColumn("__doc", order_id()).join(
        drops.withColumnRenamed("doc", "__doc").hint("shuffle_hash"), "__doc", "left").drop("__doc")
    return joined.mapInArrow(apply, schema)


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went because other documents hold them, and a digest of the rest."""
    kept = dedup_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(whole_text(), 256).alias("kept_sha256"))
