"""Word and shingle hashes of whole Arrow batches, computed with numpy on the UTF-8 bytes.

A word is a run of bytes other than space and the ASCII controls tab to carriage return,
with A-Z lower-cased. Every function works on slices of about a MB of text, so memory does
not grow with the size of a batch; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C17)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LETTER = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)
#: Letter values that tell A-Z from a-z; everything else takes them as equal.
EXACT_LETTERS = _LETTER.copy()
_LETTER[ord("A"):ord("Z") + 1] = _LETTER[ord("a"):ord("z") + 1]
_PLACE = np.random.default_rng(20240301).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


class Words(NamedTuple):
    """The words of some rows: the row and byte span of each, its hash, and each row's first word."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(texts: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets) for runs of whole rows of about ``limit`` bytes; null counts as empty."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    base = 0
    for chunk in chunks:
        chunk = pc.fill_null(chunk.cast(pa.large_string()), "")
        n = len(chunk)
        if n:
            offsets = np.frombuffer(chunk.buffers()[1], np.int64)[chunk.offset:chunk.offset + n + 1]
            data = np.frombuffer(chunk.buffers()[2] or b"", np.uint8)
            at = 0
            while at < n:
                to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
                yield base + at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at]
                at = to
        base += n


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each.

    Only tables as long as a slice are kept; those for a longer text go with it.
    """
    if not _powers or len(_powers[0]) < n:
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        tables = []
        for b in (_BASE, inverse):
            p = np.full(max(n, SLICE_BYTES + 1), b, np.uint64)
            p[0] = 1
            tables.append(np.multiply.accumulate(p, out=p))
        if n > SLICE_BYTES + 1:
            return tables[0], tables[1]
        _powers[:] = tables
    return _powers[0], _powers[1]


def running_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` gets the hash of any span of ``values``."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def prefix_hashes(data: np.ndarray, letters: np.ndarray = _LETTER) -> np.ndarray:
    """Running sums from which ``span_hashes`` gets the hash of any byte span."""
    return running_sums(letters[data])


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * _power_tables(len(sums))[1][start])


def find_words(data: np.ndarray, offsets: np.ndarray, space: np.ndarray = _SPACE, letters: np.ndarray = _LETTER) -> Words:
    """All words of the rows at ``offsets``; ``space`` flags the byte values that part words."""
    rows, n = len(offsets) - 1, len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64))
    solid = ~space[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= ~solid[:-1]
    after[:-1] |= ~solid[1:]
    start, end = np.flatnonzero(solid & before), np.flatnonzero(solid & after) + 1
    first = np.searchsorted(start, offsets)
    row = np.repeat(np.arange(rows), np.diff(first))
    return Words(row, start, end, span_hashes(prefix_hashes(data, letters), start, end), first)


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(index of the first word, hash) of every run of ``size`` words inside one row, in order."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    if size <= len(_PLACE):
        total = np.zeros(n, np.uint64)
        for k in range(size):
            total += words.hash[k:k + n] * _PLACE[k]
    else:
        raise ValueError(f"windows of more than {len(_PLACE)} words are not supported")
    at = np.flatnonzero(words.row[:n] == words.row[size - 1:])
    return at, mix(total[at])


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Per row the sorted distinct hashes of its ``size``-word shingles.

    A row with fewer words has its whole sequence as one shingle, and a row without words none.
    """
    at, hashes = windows(words, size)
    cut = np.searchsorted(at, words.first)
    sets = []
    for r in range(len(words.first) - 1):
        if cut[r + 1] > cut[r]:
            sets.append(np.unique(hashes[cut[r]:cut[r + 1]]))
        elif n := int(words.first[r + 1] - words.first[r]):
            few = words.hash[words.first[r]:words.first[r + 1]]
            sets.append(mix(np.array([(few * _PLACE[:n]).sum(dtype=np.uint64) + np.uint64(n)], np.uint64)))
        else:
            sets.append(hashes[:0])
    return sets


def run_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; 0 where the row has fewer left."""
    n = len(words.hash)
    if n < size:
        return np.zeros(n, np.uint64)
    power, inverse = _power_tables(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hash * power[:n], out=sums[1:])
    out = np.zeros(n, np.uint64)
    out[:n - size + 1] = mix((sums[size:] - sums[:n - size + 1]) * inverse[:n - size + 1])
    out[:n - size + 1][words.row[:n - size + 1] != words.row[size - 1:]] = 0
    return out
