"""Packing: documents as token sequences of one size with next to no padding.

A document's tokens are cut into full sequences and a last piece.  Last pieces
are packed by cutting stock: a linear program over the histogram of their
lengths, with columns from a knapsack, says which lengths share a sequence and
how often.  Documents are then ranked within their length, and a rank's place
follows from the plan, so no task ever sees all documents.

Nulls and odd rows: a null text is empty, and an empty text is one end token.
Repeated rows and null ids are documents like any other.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nearfield.llm.packing_plan import PLAN_SCHEMA, packing_plan
from nearfield.llm.texts import whole_text
from nearfield.llm.tokens import tokenizer
from nearfield.session import materialize
from nearfield.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_TOKEN = 0
SALTS = 64
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECES_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
PIECES_AT_ONCE = 4096


def pack_documents(docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``size`` tokens.

    ``ids`` holds the piece's token ids as little-endian unsigned 32-bit
    numbers, ``start`` how many of its document's ids come before it.  A
    document ends with ``end_token``, which counts as one of its tokens.
    """
    spark = docs.sparkSession

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = tokenizer(tokenizer_path)
        end = np.array([end_token], coder.dtype).tobytes()
        for batch in batches:
            ids = [coder.encode(t) + end for t in batch.column(2).to_pylist()]
            n = [len(x) // coder.dtype().itemsize for x in ids]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(ids, pa.binary())],
                                  names=["doc_id", "row", "n", "ids"])

    tokens = materialize(docs.select(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("row"),
                                     whole_text().alias("text"))
                         .mapInArrow(encode, "doc_id long, row long, n long, ids binary"))
    # Ranks within a length are counted in salted parts, so that a length that very many documents have is split.
    tokens = tokens.withColumns({"last": F.col("n") % size, "salt": F.pmod(F.xxhash64("row"), F.lit(SALTS))})
    # At most ``size * SALTS`` rows, whatever the number of documents.
    parts = tokens.groupBy("last", "salt").count().toPandas().sort_values(["last", "salt"])
    parts["number"] = parts["count"].cumsum() - parts["count"]
    first = parts.groupby("last")["number"].transform("min")
    parts["skip"] = parts["number"] - first
    counts = np.bincount(parts["last"].astype(int), weights=parts["count"], minlength=size).astype(int)
    total, counts[0] = int(counts.sum()), 0
    plan, sequences = packing_plan(counts, size)
    skips = spark.createDataFrame(parts[["last", "salt", "number", "skip"]].values.tolist(),
                                  "last long, salt long, number long, skip long")
    places = spark.createDataFrame(plan, PLAN_SCHEMA)
    in_part = F.row_number().over(Window.partitionBy("last", "salt").orderBy("row")) - 1
    placed = (tokens.withColumn("rank", in_part).join(F.broadcast(skips), ["last", "salt"])
              .withColumns({"number": F.col("number") + F.col("rank"), "rank": F.col("skip") + F.col("rank")})
              .join(F.broadcast(places), (F.col("last") == F.col("length")) & (F.col("rank") >= F.col("low"))
                    & (F.col("rank") < F.col("high")), "left")
              .select("doc_id", "ids", "n", "number", (F.col("rank") - F.col("low")).alias("nth"), "parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dtype = tokenizer(tokenizer_path).dtype
        names = [c.split()[0] for c in PIECES_SCHEMA.split(", ")]
        types = [pa.binary() if c == "ids" else pa.int64() for c in names]
        out = []
        for batch in batches:
            for doc, ids, n, number, nth, last in zip(*[c.to_pylist() for c in batch.columns]):
                ids = np.frombuffer(ids, dtype).astype("<u4")
                full = n // size
                places = [(i * size, size, sequences + i * total + number, 0) for i in range(full)]
                places += [(full * size + p["begin"], p["size"], p["sequence"] + nth, p["offset"]) for p in last or []]
                out += [(doc, a, k, ids[a:a + k].tobytes(), n, s, at) for a, k, s, at in places]
                if len(out) >= PIECES_AT_ONCE:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
                    out = []
        if out:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    return placed.mapInArrow(cut, PIECES_SCHEMA)


def packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every document with its place in the packed sequences, and a checksum of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(read_table(spark, data_dir, "documents"), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
