"""Whole text columns as NumPy arrays: slices, words and word hashes.

An Arrow text column is one buffer of UTF-8 bytes plus row offsets.  Finding
words and hashing them are array operations over that buffer, a few
nanoseconds a byte, with no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21  # text handled at once; a longer document is a slice of its own

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
#: Bytes of words made of digits, letters and everything beyond ASCII.
ALPHANUMERIC = ((_BYTE >= 0x30) & (_BYTE <= 0x39)) | _UPPER | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE >= 0x80)
#: Bytes of words that ASCII white space separates.
NOT_SPACE = ~((_BYTE == 0x20) | ((_BYTE >= 0x09) & (_BYTE <= 0x0D)))

#: ASCII letters (1) and punctuation (4) other than the apostrophe.
_KINDS = np.zeros(256, np.uint8)
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = 1
_KINDS[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and b != 0x27]] = 4

#: A random number for each byte; A-Z share those of a-z.
BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
BYTE_VALUES[0x41:0x5B] = BYTE_VALUES[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15 | 3
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class Words(NamedTuple):
    """Byte positions of words; the words of row i are ``first[i]`` to ``first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets; a null is an empty text."""
    column = (column.fill_null("") if column.null_count else column).cast(pa.large_string())
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with at most ``max_bytes`` of text, or one row."""
    for batch in batches:
        _, offsets = utf8(batch.column("text"))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end


def words(data: np.ndarray, offsets: np.ndarray, kept: np.ndarray, cuts: np.ndarray | None = None) -> Words:
    """The longest runs of ``kept`` bytes; none crosses a row or one of the positions ``cuts``."""
    inside = kept[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    edges = edges if cuts is None else np.append(edges, cuts)
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers evenly; equal numbers stay equal."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def token_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words between white space, cut also where ASCII letters and punctuation meet.

    Apostrophes stay with their letters.
    """
    kinds = _KINDS[data]
    cuts = np.flatnonzero(kinds[1:] + kinds[:-1] == 5) + 1
    return words(data, offsets, NOT_SPACE, cuts)


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    """A 64-bit hash of each word, equal for words that differ only in the case of A-Z.

    Differences of one running sum over all bytes give the hashes: a byte
    weighs its value times a power of its position, and a word's first
    position is divided out again.
    """
    powers = np.full(len(data), _BASE, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * np.cumprod(powers), out=sums[1:])
    powers.fill(_BASE_INVERSE)
    return mixed((sums[found.ends] - sums[found.starts]) * np.cumprod(powers)[found.starts])
