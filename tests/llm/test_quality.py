"""Quality rules against plain Python, and both models on documents whose labels they never saw."""

import os
import re
from collections import Counter

import numpy as np

from nearfield.llm.quality_rules import judge_quality, quality_rules_job
from nearfield.llm.quality_voting import quality_voting_job, score_quality, held_out
from nearfield.llm.window_dedup import dedup_windows
from nearfield.sources.tables import read_table
from rows import frame, made_up_texts

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n = Counter(triples)
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        dup += bool(WORD.search(line)) and line in seen
        seen.add(line)
    repeat = len({i + k for i, t in enumerate(triples) if n[t] > 1 for k in range(3)})
    failed = len(words) < 50 or 100 * repeat > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, repeat, failed


def test_counts(spark):
    docs = made_up_texts() + [(500, "#a *b\n#a *b\n \n \n x $ & | <é>"), (501, "one two three " * 40 + "#" * 9)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(60)] + [(None, 1, 0), (3, None, 0), (4, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for own in (labels, labels.limit(0)):
        got = judge_quality(frame(spark, docs), own).collect()
        assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                for r in got} == {i: plain_counts(t or "") for i, t in docs}
        assert not any(r.kept and r.base_failed for r in got)
    assert all(r.kept != r.base_failed for r in got)
    assert judge_quality(frame(spark, docs).limit(0), labels).count() == 0
    assert {r.score for r in score_quality(frame(spark, docs), labels.limit(0), held_out()).collect()} == {0.5}
    assert score_quality(frame(spark, docs).limit(0), labels, held_out()).count() == 0


def test_long_words_of_two_letters_differ(spark):
    """Made-up words whose letters cancel out in sums of powers, which a polynomial hash would take for equal."""
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(2048))
    other = one.translate(str.maketrans("ab", "ba"))
    docs = frame(spark, [(1, f"{one} x y {other} x y"), (2, " ".join([one] * 20)), (4, " ".join([other] * 20))])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.doc_id: r.n_repeat_words for r in judge_quality(docs, labels).collect()} == {1: 0, 2: 20, 4: 20}
    assert {r.n_removed for r in dedup_windows(docs).collect()} == {0}


def test_held_out_accuracy(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    truth = read_table(spark, d, "labels").toPandas().set_index("doc_id").quality
    rows = quality_voting_job(spark, d).toPandas().set_index("doc_id")
    assert len(rows) == 10000 and rows.score.between(0, 1).all()
    own = rows[rows.held_out].join(truth, how="inner")
    good, bad = own.score[own.quality == 1].to_numpy(), own.score[own.quality == 0].to_numpy()
    assert np.mean(good[:, None] > bad[None, :]) > 0.97
    assert (own.predicted == own.quality).mean() > 0.93


def test_rules_keep_good_documents(spark, data_root):
    d = os.path.join(data_root, "sf0.1")
    rows = quality_rules_job(spark, d).toPandas().set_index("doc_id")
    own = rows[~rows.base_failed].join(read_table(spark, d, "labels").toPandas().set_index("doc_id").quality, how="inner")
    print(own.groupby("quality").kept.mean())
    assert own.kept[own.quality == 1].mean() > 0.95 and own.kept[own.quality == 0].mean() < 0.15
