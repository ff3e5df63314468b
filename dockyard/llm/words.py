"""Vectorised word and shingle fingerprints over Arrow text columns.

Words are runs of bytes other than space, tab, newline, vertical tab, form
feed and carriage return; A-Z are folded to lower case.  A word's 64-bit
fingerprint comes from one prefix sum over the whole block of texts, so the
cost per byte is a few array operations and no Python loop runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
LONG_WORD = 512  # longer words get a cryptographic hash, since regular ones could share a prefix-sum fingerprint

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0x5851F42D4C957F2D
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    x = x.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes(fold: bool) -> np.ndarray:
    codes = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
    if fold:
        codes[65:91] = codes[97:123]
    return codes


FOLDED, EXACT = _byte_codes(True), _byte_codes(False)
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_SHINGLE_FACTORS = mix(np.arange(11, 75, dtype=np.uint64) * _GOLDEN) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + (1 << 17))
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


class Texts(NamedTuple):
    """A run of rows: their bytes, joined, and the n + 1 row boundaries."""
    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Start, end (exclusive), row and fingerprint of every word, in order."""
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    code: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column's texts (null: empty) in runs of about ``limit`` bytes; a
    longer text is a run of its own."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield Texts(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def prefix_sums(data: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """S with S[e] - S[s] = fingerprint of data[s:e], scaled by base**s."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data) + 1)[0][:len(data)], out=sums[1:])
    return sums


def span_codes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of data[start:end], equal for equal bytes anywhere."""
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64) * _GOLDEN)


def words_of(texts: Texts, fold: bool = True, gaps: np.ndarray = SPACE, starts: np.ndarray | None = None) -> Words:
    """The words between bytes marked in ``gaps``, within each text; a word also
    ends before each byte marked in ``starts`` (one mark per byte of the texts)."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    solid = ~gaps[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    opens = solid & begins[:-1]
    opens[1:] |= solid[1:] & ~solid[:-1]
    closes = solid & begins[1:]
    closes[:-1] |= solid[:-1] & ~solid[1:]
    if starts is not None:
        opens |= starts & solid
        closes[:-1] |= starts[1:] & solid[:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    code = span_codes(prefix_sums(data, FOLDED if fold else EXACT), start, end)
    for k in np.flatnonzero(end - start > LONG_WORD):
        word = data[start[k]:end[k]].tobytes()
        code[k] = int.from_bytes(blake2b(word.lower() if fold else word, digest_size=8).digest(), "little")
    return Words(start, end, row, code)


def shingles_of(words: Words, n_rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(fingerprint, row) of every run of ``size`` words within a row; a row
    with fewer words, but at least one, gives its whole sequence once."""
    code, row = words.code, words.row
    full = max(0, len(code) - size + 1)
    total = np.zeros(full, np.uint64)
    for k in range(size):
        total += code[k:k + full] * _SHINGLE_FACTORS[k]
    within = row[:full] == row[size - 1:size - 1 + full]
    found, rows = [mix(total[within])], [row[:full][within]]
    counts = np.bincount(row, minlength=n_rows)
    ends = np.cumsum(counts)
    for r in np.flatnonzero((counts > 0) & (counts < size)):
        own = code[ends[r] - counts[r]:ends[r]]
        found.append(mix(np.array([(own * _SHINGLE_FACTORS[:len(own)]).sum() + np.uint64(len(own))], np.uint64)))
        rows.append(np.array([r]))
    order = np.argsort(np.concatenate(rows), kind="stable")
    return np.concatenate(found)[order], np.concatenate(rows)[order]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle fingerprints, sorted."""
    for texts in text_blocks(column):
        n = len(texts.offsets) - 1
        code, row = shingles_of(words_of(texts), n, size)
        bounds = np.searchsorted(row, np.arange(n + 1))
        for a, b in zip(bounds, bounds[1:]):
            yield np.unique(code[a:b])
