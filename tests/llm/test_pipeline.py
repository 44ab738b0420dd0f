"""Source mixing reaches its targets, and the pipeline's stages fit together."""

import os

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from nearfield.llm.source_mixing import mix_sources, rake
from nearfield.sources.tables import read_table
from rows import SCHEMA, frame, made_up_texts


def test_raking_meets_all_margins():
    rng = np.random.default_rng(1)
    cells = pd.DataFrame([(s, l, t, int(rng.integers(100, 10000))) for s in "abcd" for l in "xyz" for t in range(3)],
                         columns=["source", "lang", "topic", "tokens"])
    targets = {"source": pd.Series({"a": .4, "b": .3, "c": .2, "d": .1}), "lang": pd.Series({"x": .5, "y": .25, "z": .25}),
               "topic": pd.Series({0: .2, 1: .4, 2: .4})}
    keep = rake(cells, targets)
    assert (keep <= cells.tokens).all() and keep.sum() > 0.2 * cells.tokens.sum()
    for m, t in targets.items():
        share = pd.Series(keep).groupby(cells[m]).sum() / keep.sum()
        assert np.abs(share - t).max() < 0.02


def test_rare_names_do_not_shrink_the_mix(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents").select("doc_id", "text", "lang", "source")
    # Made up for the test: one document with a source and a language of its own.
    stray = spark.createDataFrame([(-1, "a stray note", None, "stray")], docs.schema)
    rows, more = (mix_sources(d).drop("text").toPandas() for d in (docs, docs.union(stray)))
    assert more.selected[more.doc_id == -1].all()
    assert more.selected.sum() > 0.95 * rows.selected.sum() and more.selected.mean() > 0.5
    few = mix_sources(docs.union(stray), {"source": {"stray": 1} | {r.source: 1 for r in docs.select("source").distinct().collect()}})
    assert few.filter("selected").count() > 0.5 * len(rows)


def test_mix(spark, data_root):
    docs = read_table(spark, os.path.join(data_root, "sf0.1"), "documents")
    rows = mix_sources(docs, {"lang": {"en": 1, "de": 1, "fr": 1, "es": 1}}).drop("text").toPandas()
    assert len(rows) == 10000 and 0.2 < rows.selected.mean() < 1
    own = rows[rows.selected]
    share = own.groupby("lang").n_tokens.sum() / own.n_tokens.sum()
    assert np.abs(share - 0.25).max() < 0.04
    expected = (rows.n_tokens * rows.probability).groupby(rows.lang).sum()
    assert np.abs(expected / expected.sum() - 0.25).max() < 0.01


def test_every_source_gets_its_target(spark):
    """Made-up corpora of many sources, of two sizes, that are to count the same."""
    rows = [(i, " ".join(f"w{(i * 7 + k) % 50}" for k in range(20)), "en", f"site{i % 1400}", 0) for i in range(1400 * 8)]
    rows += [(20000 + i, " ".join(f"w{(i * 3 + k) % 50}" for k in range(20)), "en", f"site{i % 700}", 0) for i in range(700 * 8)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(8)
    mixed = mix_sources(docs, {"source": {f"site{i}": 1 for i in range(1400)}}).filter("selected").toPandas()
    size = mixed.groupby("source").size()
    assert len(size) == 1400
    large = size[[int(s[4:]) < 700 for s in size.index]].mean()
    assert abs(large / size[[int(s[4:]) >= 700 for s in size.index]].mean() - 1) < 0.1


def test_mix_of_odd_tables(spark):
    docs = frame(spark, made_up_texts() + [(None, None)])
    assert mix_sources(docs).count() == len(made_up_texts()) + 1
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_stages(spark, data_root, table):
    d = os.path.join(data_root, table)
    docs = read_table(spark, d, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, d)
        assert out.columns == docs.columns
        left = {r.doc_id for r in out.select("doc_id").collect()}
        assert left <= ids and len(left) > 0.3 * len(ids)


def test_run(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.01"))
    size = packed.groupBy("sequence_id").sum("length").toPandas()["sum(length)"]
    assert size.max() <= 1024 and size.sum() > 0.99 * 1024 * len(size)
