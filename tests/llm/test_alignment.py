"""Alignment of two tokenizers against a plain walk over all pairs of tokens."""

import hashlib
import os
import re
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from nearfield.llm import alignment
from nearfield.llm.alignment import align_tokens
from nearfield.llm.tokens import _byte_symbols
from rows import frame, made_up_texts


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in (alignment.BYTE_FILE, alignment.PIECE_FILE)]


def brute_force(texts, paths):
    coder, pieces, symbols = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1]), _byte_symbols()
    coder.encode_special_tokens = True

    def piece_bytes(i):
        byte = re.fullmatch("<0x(..)>", pieces.id_to_piece(i))
        return bytes([int(byte[1], 16)]) if byte else pieces.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, to_bytes):
        out, at = [], 0
        for i in ids:
            out.append((i, at, at + len(to_bytes(i))))
            at = out[-1][2]
        return out, b"".join(map(to_bytes, ids))

    found = []
    for text in texts:
        a, whole_a = spans(coder.encode(" " + (text or ""), add_special_tokens=False).ids,
                           lambda i: bytes(symbols[c] for c in coder.id_to_token(i)))
        b, whole_b = spans(pieces.encode(text or ""), piece_bytes)
        if not text or whole_a != whole_b or whole_a != (" " + text).encode():
            found.append((0, 0, 0, [], ""))
            continue
        common = sorted({x[2] for x in a} & {x[2] for x in b})
        groups = [[[str(i) for i, _, end in own if low < end <= high] for own in (a, b)] for low, high in zip([0, *common], common)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        digest = hashlib.sha256(";".join("|".join(map(",".join, g)) for g in groups).encode()).hexdigest()
        found.append((len(a), len(b), len(groups), links, digest))
    counts = Counter(pair for f in found for pair in f[3])
    best = Counter()
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    return [(a, b, g, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest)
            for a, b, g, links, digest in found]


@pytest.mark.parametrize("at_once", [alignment.PAIRS_AT_ONCE, 300])
def test_alignment(spark, monkeypatch, paths, at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", at_once)
    # Made up for the test: texts that look like special tokens, and bytes no vocabulary has whole.
    odd = ["<|endoftext|> a <s> </s><unk><0x41>", "  two  spaces ", "▁ x ▁", "\x00\x07 🙂🙂 é́", "New York, don't!", "\n\n\t x"]
    rows = [(i, (t or "")[:600] if t is not None else None) for i, t in made_up_texts()[-30:]]
    rows += [(500 + i, t) for i, t in enumerate(odd + odd[:3])]
    found = {r[0]: tuple(r[1:]) for r in align_tokens(frame(spark, rows), *paths).collect()}
    want = brute_force([t for _, t in rows], paths)
    assert found == {i: w for (i, _), w in zip(rows, want)}


def test_empty(spark, paths):
    assert align_tokens(frame(spark, [(1, "a")]).limit(0), *paths).count() == 0
    assert sorted(map(tuple, align_tokens(frame(spark, [(None, None), (1, "")]), *paths).collect()), key=str)[0][1:] == (0, 0, 0, 0, 0, 0, "")
