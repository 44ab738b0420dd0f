"""Packing: the plan's arithmetic, and an exact round trip of token ids."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from nearfield.llm.packing import TOKENIZER_FILE, pack_documents
from nearfield.llm.packing_plan import packing_plan
from nearfield.llm.tokens import ByteTokenizer
from rows import frame, made_up_texts


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.mark.parametrize("low, high, n", [(1, 1024, 20000), (600, 700, 5000), (1, 30, 4000), (500, 520, 7), (900, 901, 1000)])
def test_plan_places_all_pieces_without_gaps(low, high, n):
    lengths = np.random.default_rng(n).integers(low, high, n)
    counts = np.bincount(lengths, minlength=1024)
    plan, sequences = packing_plan(counts, 1024)
    used, filled = np.zeros(sequences, int), {}
    seen = {k: np.zeros(c, int) for k, c in enumerate(counts)}
    for length, a, b, parts in plan:
        seen[length][a:b] += 1
        assert sum(p[1] for p in parts) == length and [p[0] for p in parts] == np.cumsum([0, *[p[1] for p in parts]])[:-1].tolist()
        for _, size, sequence, offset in parts:
            for i in range(b - a):
                filled.setdefault(sequence + i, []).append((offset, size))
                used[sequence + i] += size
    assert all((s == 1).all() for s in seen.values())
    assert used.sum() == lengths.sum() and used.max() <= 1024
    assert sequences * 1024 - used.sum() < 1024
    for own in filled.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *[s for _, s in own]])[:-1].tolist()


def test_tokenizer(path):
    want, got = Tokenizer.from_file(path), ByteTokenizer(path)
    texts = [t or "" for _, t in made_up_texts()] + ["a\n\n\nb  c \t d\x1c\x1d !\x1c e\x85\xa0f 　 g's don't 12ab3 <html> ", "\x00  x﻿", "🙂🙂 🙂"]
    # Made up for the test: texts that spell out the vocabulary's added token.
    texts += ["<|endoftext|>", "one <|endoftext|> two", "a  <|endoftext|><|endoftext|>\n b<|endoftext|", "x <|endoftext|>\n"]
    texts += ["x" + " " * 1_100_000 + "y"]
    for text in texts:
        assert np.frombuffer(got.encode(text), got.dtype).tolist() == want.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, path):
    docs = made_up_texts() + [(900, " ".join(t or "" for _, t in made_up_texts()))]
    rows = pack_documents(frame(spark, docs), path, size=256).toPandas()
    coder = Tokenizer.from_file(path)
    for i, text in docs:
        own = rows[rows.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == [*coder.encode(text or "", add_special_tokens=False).ids, 0]
        assert set(own.doc_tokens) == {len(ids)} and own.start.tolist() == np.cumsum([0, *own.length])[:-1].tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == np.cumsum([0, *own.length])[:-1].tolist() and own.length.sum() <= 256
    assert rows.sequence_id.nunique() * 256 - rows.length.sum() < 256
    assert pack_documents(frame(spark, docs).limit(0), path).count() == 0
