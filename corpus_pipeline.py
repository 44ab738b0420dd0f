"""From raw documents to packed token sequences, in five stages.

Each stage reads what the one before it kept.  ``run`` writes every stage's
result as Parquet below the session's shared folder and reads it again, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from nearfield.llm.line_dedup import dedup_lines
from nearfield.llm.packing import TOKENIZER_FILE, pack_documents
from nearfield.llm.quality_rules import judge_quality
from nearfield.llm.simhash_dedup import drop_near_copies
from nearfield.llm.source_mixing import mix_sources
from nearfield.session import output_dir
from nearfield.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs, read_table(spark, sf_dir, "labels")).filter("kept").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others share, and without those that had no other lines."""
    kept = dedup_lines(docs)
    return kept.filter("n_dropped = 0 or trim(text) <> ''").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with flatter shares of sources, languages and topics."""
    return mix_sources(docs).filter("selected").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


STAGES = [("quality rules", keep_good), ("line dedup", drop_shared_lines), ("near dedup", drop_copies),
          ("source mixing", mix), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
