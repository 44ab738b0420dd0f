"""Line, exact and SimHash dedup, and sharding, against plain Python over small tables."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from nearfield.llm import exact_dedup, sketches, skew
from nearfield.llm.exact_dedup import CuckooIndex, exact_dedup_job, exact_groups
from nearfield.llm.line_dedup import dedup_lines
from nearfield.llm.sharding import shard_documents, sharding_job
from nearfield.llm.simhash_dedup import fingerprint, simhash_components
from rows import frame, made_up_texts

SPACE = " \t\n\x0b\x0c\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


@pytest.mark.parametrize("large", [False, True])
def test_lines(spark, monkeypatch, large):
    """Also with the many slices of a large corpus, and with every shared line dealt over several tasks."""
    if large:
        monkeypatch.setattr(sketches, "MIN_SLICE_BITS", 9)
        monkeypatch.setattr(skew, "SALTS", 2)
    docs = made_up_texts()
    holders = defaultdict(set)
    key = lambda x: lower(x.strip(SPACE))
    for i, t in docs:
        for x in (t or "").split("\n"):
            holders[key(x)].add(i)
    want = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        want[i] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    got = {r.doc_id: (r.text or "", r.n_lines, r.n_dropped) for r in dedup_lines(frame(spark, docs)).collect()}
    assert got == want and sum(x[2] for x in want.values()) > 20


def test_slices_follow_the_keys():
    few, many = (sketches.SketchSize.of(n, 16) for n in (1000, 10 ** 9))
    assert few.slice_bits == sketches.MIN_SLICE_BITS and few.bits == sketches.MIN_BITS
    assert 10 ** 9 >> many.slice_bits <= sketches.KEYS_PER_SLICE and many.bits == sketches.MAX_BITS


def test_lines_of_odd_tables(spark):
    empty = dedup_lines(frame(spark, made_up_texts()).limit(0))
    assert empty.columns[-2:] == ["n_lines", "n_dropped"] and empty.count() == 0
    line = "the same line, longer than twenty"
    rows = [(None, line), (1, line), (1, line), (2, line)]
    got = sorted((r.doc_id or 0, r.text) for r in dedup_lines(frame(spark, rows).withColumnRenamed("lang", "N_LINES")).collect())
    assert got == [(0, ""), (1, ""), (1, ""), (2, line)]


@pytest.mark.parametrize("live", [1 << 20, 8])
def test_exact(spark, monkeypatch, live):
    """Also with tasks that hold few digests."""
    monkeypatch.setattr(exact_dedup, "MAX_LIVE", live)
    docs = made_up_texts() + [(5, made_up_texts()[5][1]), (None, "")]
    groups = defaultdict(list)
    plain = lambda t: "".join(c for c in t or "" if c not in SPACE)
    for i, t in docs:
        groups[plain(t)].append((-len(t or ""), -1 if i is None else i))
    got = exact_groups(frame(spark, docs)).collect()
    assert len(got) == len(docs)
    want = Counter((i, min(groups[plain(t)])[1], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest())
                   for i, t in docs)
    assert Counter((r.doc_id, -1 if r.keep_id is None else r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)
    assert all(r.keep_id == r.doc_id for r in got if r.kept)
    assert exact_groups(frame(spark, docs).limit(0)).count() == 0


def test_cuckoo_index_grows_and_deletes():
    rng = np.random.default_rng(3)
    digests = rng.integers(0, 2 ** 63, (5000, 4)).astype(np.uint64)
    digests[:50, 0] = 7  # fifty in one bucket
    index = CuckooIndex(buckets=16)
    for i in range(0, 4000, 500):
        assert (index.insert(digests[i:i + 500]) == np.arange(i, i + 500)).all()
    assert (index.find(digests) == np.where(np.arange(5000) < 4000, np.arange(5000), -1)).all()
    index.delete(np.arange(1000))
    assert (index.find(digests[:1000]) == -1).all() and (index.find(digests[1000:4000]) >= 0).all()
    assert (index.compact() == np.arange(1000, 4000)).all()
    assert (index.find(digests[1000:4000]) == np.arange(3000)).all()


def brute_components(marks):
    ids = sorted(marks)
    root = {i: i for i in ids}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in ids:
        for j in ids:
            if i < j and (marks[i] ^ marks[j]).bit_count() <= 2:
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in ids}


def test_simhash(spark):
    docs = made_up_texts()
    marks = {}
    for i, t in docs:
        words = lower(t or "").encode().split()
        shingles = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        h = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        marks[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
        assert fingerprint(t or "") == marks[i]
    got = simhash_components(frame(spark, docs)).collect()
    assert {r.doc_id: r.fingerprint & (2 ** 64 - 1) for r in got} == marks
    assert {r.doc_id: r.component_id for r in got} == brute_components(marks)
    assert simhash_components(frame(spark, docs).limit(0)).count() == 0


@pytest.mark.parametrize("most", [None, 40])
def test_simhash_tree_loses_no_pair(spark, monkeypatch, most):
    """Made-up fingerprints: clusters and chains a few bits apart, over many leaves; also with leaves searched in parts."""
    from nearfield.llm import simhash_dedup as s

    if most:
        monkeypatch.setattr(s, "MAX_HOMES", most)
        monkeypatch.setattr(s, "MAX_VISITORS", 2 * most)
    monkeypatch.setattr(s, "LEAF_SIZE", 64)
    monkeypatch.setattr(s, "PAIRS_AT_ONCE", 1 << 10)
    rng = np.random.default_rng(5)
    points = [int(x) for x in rng.integers(0, 2 ** 63, 300)]
    for p in points[:100]:
        for _ in range(8):
            p ^= (1 << int(rng.integers(64))) | (1 << int(rng.integers(64)))
            points.append(p)
    marks = {p: p for p in points}
    want = brute_components(marks)
    signed = lambda p: p - 2 ** 64 if p >= 2 ** 63 else p
    links = s.fingerprint_links(spark.createDataFrame([(signed(p),) for p in marks], "fingerprint long"), 2)
    from nearfield.llm.components import components
    root = {r.node: r.root for r in components(links).collect()}
    groups = lambda f: {frozenset(v) for v in f.values()}
    a, b = defaultdict(set), defaultdict(set)
    for p in marks:
        a[want[p]].add(p)
        b[root.get(signed(p), signed(p))].add(p)
    assert groups(a) == groups(b)


def test_shards(spark, data_root):
    rows = sharding_job(spark, os.path.join(data_root, "sf0.1")).toPandas()
    size = rows.groupby("shard")["size"].sum()
    assert list(size.index) == list(range(8)) and size.max() < 1.01 * size.min() and len(rows) == 10000
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert (rows.groupby("text_crc32").shard.nunique() > 1).sum() <= 8


def test_shards_split_a_hot_group(spark):
    rows = shard_documents(frame(spark, [(i, "same" if i % 3 else None) for i in range(900)])).toPandas()
    size = rows.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() < 1.15 * size.min()
    for _, own in rows.groupby("shard"):
        assert sorted(own.slot) == list(range(len(own)))
    assert shard_documents(frame(spark, [(1, "x")]).limit(0)).count() == 0
    assert shard_documents(frame(spark, [(1, None)])).first()["size"] == 1
