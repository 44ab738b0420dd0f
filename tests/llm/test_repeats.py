"""Removal of repeated byte strings and word windows, against plain Python over small tables."""

import numpy as np
import pytest

from nearfield.llm import repeats, sketches, suffix_dedup, window_dedup
from nearfield.llm.suffix_arrays import common_prefixes, suffix_array
from rows import frame, made_up_texts


@pytest.mark.parametrize("text", [b"", b"a", b"aaaaaaa", b"mississippi", b"abababab" * 9, bytes(range(255, 0, -1)),
                                  bytes(np.random.default_rng(1).integers(0, 3, 3000).astype(np.uint8)),
                                  b"\0\0\1" * 50 + b"xyz" * 40 + b"\0\0\1" * 20])
def test_suffix_array(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    if not text:
        return
    shared = common_prefixes(data, order)
    for a, b in zip(order[:-1].tolist(), order[1:].tolist()):
        n = shared[b]
        assert text[a:a + n] == text[b:b + n] and text[a + n:a + n + 1] != text[b + n:b + n + 1]


def covered_by_earlier(units, size):
    """Per document, which units a window covers that starts earlier too."""
    seen, out = set(), {}
    for i in sorted(units, key=lambda i: -1 if i is None else i):
        gone = [False] * len(units[i])
        for k in range(len(units[i]) - size + 1):
            window = tuple(units[i][k:k + size])
            if window in seen:
                gone[k:k + size] = [True] * size
            seen.add(window)
        out[i] = gone
    return out


@pytest.fixture(params=[False, True])
def heavy(request, monkeypatch):
    """Also with every anchor treated as heavy, and with tiny runs of texts."""
    if request.param:
        monkeypatch.setattr(sketches, "HEAVY_SHARE", 1e-9)
        monkeypatch.setattr(window_dedup, "WINDOWS_AT_ONCE", 500)
        monkeypatch.setattr(suffix_dedup, "PIECES_AT_ONCE", 300)


def rows_for(seed):
    return made_up_texts(seed) + [(-5, "ab " * 40), (None, made_up_texts(seed)[9][1])]


@pytest.mark.parametrize("seed", [1, 2])
def test_windows(spark, heavy, seed):
    docs = rows_for(seed)
    words = {i: (t or "").encode().split() for i, t in docs}
    gone = covered_by_earlier(words, 20)
    want = {i: (b" ".join(w for w, g in zip(words[i], gone[i]) if not g).decode(), len(words[i]), sum(gone[i])) for i in words}
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in window_dedup.dedup_windows(frame(spark, docs)).collect()}
    assert got == want and sum(x[2] for x in want.values()) > 500


@pytest.mark.parametrize("seed", [1, 2])
def test_strings(spark, heavy, seed):
    docs = rows_for(seed)
    data = {i: (t or "").encode() for i, t in docs}
    gone = covered_by_earlier(data, 100)
    want = {i: (bytes(b for b, g in zip(data[i], gone[i]) if not g), len(data[i]), sum(gone[i]),
                sum(g and not p for p, g in zip([False, *gone[i]], gone[i]))) for i in data}
    got = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
           for r in suffix_dedup.dedup_strings(frame(spark, docs)).collect()}
    assert got == want and sum(x[2] for x in want.values()) > 2000


def test_rows_repeated_whole_are_one_document(spark):
    text = made_up_texts()[5][1] + " " + "some more words to make the text long enough for a window " * 2
    docs = frame(spark, [(4, text), (4, text), (4, text)])
    first = {(r.n_removed) for r in window_dedup.dedup_windows(docs).collect()}
    assert len(first) == 1 and first.pop() < 30
    assert len({r.n_removed for r in suffix_dedup.dedup_strings(docs).collect()}) == 1
    for f in (window_dedup.dedup_windows, suffix_dedup.dedup_strings):
        assert f(docs.limit(0)).count() == 0
