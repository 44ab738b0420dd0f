"""Token ids of texts, and the bytes that each id stands for."""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The splitting pattern can't take runs of white space much longer than this.
LONG_GAP = 100_000
_GAP = re.compile(r"\s{%d}" % LONG_GAP)


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary file; its added tokens have their own id wherever a text spells them out."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        odd = [t["content"] for t in model["added_tokens"] if t["lstrip"] or t["rstrip"] or t["single_word"]]
        if odd:
            raise ValueError(f"added tokens that depend on the text around them are not supported: {odd}")
        symbols = _byte_symbols()
        ranks = {bytes(symbols[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in added}
        self.token_bytes = [b""] * (1 + max([*ranks.values(), *added.values()]))
        for token, i in ranks.items():
            self.token_bytes[i] = token
        self.coder = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.dtype = np.uint16 if max([*ranks.values(), *added.values()]) < 2 ** 16 else np.uint32
        self.added = {token: np.array([i], self.dtype).tobytes() for token, i in added.items()}
        # Where several start at one place, the longest counts.
        self.cut = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True)))) if added else None

    def encode(self, text: str) -> bytes:
        """The text's ids, as packed numbers of ``dtype``."""
        out, at = [], 0
        for found in self.cut.finditer(text) if self.cut else ():
            out += [self.encode_plain(text[at:found.start()]), self.added[found.group()]]
            at = found.end()
        return b"".join([*out, self.encode_plain(text[at:])]) if out else self.encode_plain(text)

    def encode_plain(self, text: str) -> bytes:
        """As ``encode``, but added tokens in the text are text like any other."""
        if len(text) >= LONG_GAP and _GAP.search(text):
            slow = Tokenizer.from_file(self.path)
            slow.encode_special_tokens = True
            return np.array(slow.encode(text, add_special_tokens=False).ids, self.dtype).tobytes()
        return np.array(self.coder.encode_ordinary(text), self.dtype).tobytes()


class PieceTokenizer:
    """Ids of a sentencepiece model file."""

    def __init__(self, path: str):
        self.coder = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.coder.id_to_piece(i) for i in range(self.coder.get_piece_size())]
        self.token_bytes = [bytes([int(p[3:5], 16)]) if self.coder.is_byte(i) else p.replace("\u2581", " ").encode()
                            for i, p in enumerate(pieces)]

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.coder.encode(text), np.int64)


@lru_cache(1)
def tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer for each Python worker."""
    return ByteTokenizer(path)


@lru_cache(1)
def piece_tokenizer(path: str) -> PieceTokenizer:
    return PieceTokenizer(path)
