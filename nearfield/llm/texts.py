"""Text columns as NumPy arrays, and hashes of spans over them.

Tasks receive texts in Arrow batches.  ``text_runs`` cuts a batch into runs of
a few megabytes, so that the eight-byte hash arrays built over the bytes stay
small whatever the batch size; one very long text makes one long run.

White space means the six characters ``[\\x20\\x09-\\x0D]``.  A word is a
maximal run of other characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = b" \t\n\x0b\x0c\r"
IS_SPACE = np.isin(np.arange(256), np.frombuffer(WHITE_SPACE, np.uint8))
RUN_BYTES = 1 << 20
# Bases of the span hashes: odd, so that they can be inverted modulo 2^64.
BASE = 0x9E3779B97F4A7C15
SECOND_BASE = 0xC2B2AE3D27D4EB4F
LOWEST_ID = -(2 ** 63)
LONG_WORD = 64
# Masks that keep the first 0 to 8 bytes of a little-endian value.
LOW_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)

_powers: dict[int, np.ndarray] = {}


def whole_text(column: str = "text") -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def order_id(column: str = "doc_id") -> Column:
    """The document id for ordering and joining; a null id comes first."""
    return F.coalesce(F.col(column).cast("long"), F.lit(LOWEST_ID))


def with_result_columns(docs: DataFrame, *names: str) -> DataFrame:
    """``docs`` without columns that a result of the same name will replace."""
    lower = {n.lower() for n in names}
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in lower])


def text_runs(batch: pa.RecordBatch, column: str = "text",
              limit: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of rows: the first row, the runs's bytes, and the byte offset of each text and of the end."""
    n = batch.num_rows
    if not n:
        return
    texts = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < n:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2^64."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, RUN_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 4 * RUN_BYTES:
            _powers[base] = table
    return table[:n]


class Spans:
    """Hashes of any spans of a sequence, from running sums of its weighted values.

    Equal spans have equal hashes wherever they stand, so hashes can be
    compared between tasks.  Values that are hashes themselves may be trusted
    to tell short spans apart.  Spans of bytes may not: some long strings of
    few different bytes share a hash.
    """

    def __init__(self, values: np.ndarray, base: int = BASE):
        self.base = base
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers(base, len(values)), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        back = powers(pow(self.base, -1, 2 ** 64), len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * back[starts])

    def rolling(self, width: int) -> np.ndarray:
        """Hash of each span of ``width`` values, by its start."""
        n = len(self.sums) - width
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[width:] - self.sums[:n]) * powers(pow(self.base, -1, 2 ** 64), n))


@dataclass
class Words:
    """Words of a run of texts: row within the run, byte span and hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def offsets(self, rows: int) -> np.ndarray:
        """First word of each row, and the number of words."""
        return np.searchsorted(self.row, np.arange(rows + 1))


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each word, eight bytes at a time; the few very long words are hashed whole."""
    size = end - start
    padded = np.append(data, np.zeros(8, np.uint8))
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    h = mix(size.astype(np.uint64) * np.uint64(BASE) ^ eight[start] & LOW_BYTES[np.minimum(size, 8)])
    for at in range(8, LONG_WORD, 8):
        more = np.flatnonzero(size > at)
        if not len(more):
            return h
        h[more] = mix(h[more] * np.uint64(BASE) ^ eight[start[more] + at] & LOW_BYTES[np.minimum(size[more] - at, 8)])
    for i in np.flatnonzero(size > LONG_WORD).tolist():
        h[i] = xxhash.xxh3_64_intdigest(data[start[i]:end[i]])
    return h


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    gap = IS_SPACE[data]
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    before[edges] = True
    after[edges - 1] = True
    start, end = np.flatnonzero(before & ~gap), np.flatnonzero(after & ~gap) + 1
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(row, start, end, word_hashes(data, start, end))
