"""Benchmark items inside documents, also with small edits, by the q-gram lemma.

An item of m bytes that occurs with at most e edits shares at least m - q + 1 - e * q of its
q-grams with the occurrence, all of them near one diagonal (document position less item
position). Shared q-grams are counted in overlapping bands of diagonals; bands that reach the
bound are verified by an alignment restricted to the band. A q-gram that an item repeats counts
once for each stretch of the item as long as a band, so number grids and rulers stay cheap.

Texts are compared in lower case (A-Z) with every run of ASCII characters other than letters and
digits taken as one space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sluice.llm.frames import match_ids, read_table
from sluice.llm.words import text_slices

GRAM = 10
EDIT_SHARE = 0.08
#: Items searched for in one pass over the documents.
BLOCK_ITEMS = 20_000
_TABLE_BITS = 22
#: Shared q-grams held at once.
_PORTION = 2_000_000

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def plain_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, row offsets, place of each byte in ``data``) of the texts in comparable form."""
    plain = _PLAIN[data]
    space = plain == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    starts = offsets[:-1][offsets[:-1] < len(data)]
    keep[starts] = True
    place = np.flatnonzero(keep)
    return plain[place], np.searchsorted(place, offsets), place


def _grams(plain: np.ndarray) -> np.ndarray:
    """Hash of the q bytes from each position on."""
    n = len(plain) - GRAM + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    raw = np.ascontiguousarray(plain)
    head = np.ndarray((n,), "<u8", raw.data, strides=(1,))
    tail = np.ndarray((n,), "<u2", raw.data, offset=GRAM - 2, strides=(1,))
    return (head ^ (tail.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))) * np.uint64(0xD6E8FEB86659FD93)


class Items:
    """The benchmark items of one pass, with an index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.plain = [], []
        for i, text in zip(ids, texts):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            plain = plain_text(raw, np.array([0, len(raw)]))[0].tobytes().strip()
            if len(plain) >= GRAM:
                self.ids.append(i)
                self.plain.append(plain)
        length = np.array([len(p) for p in self.plain], np.int64)
        self.edits = np.minimum((length * EDIT_SHARE).astype(np.int64), (length - GRAM) // GRAM)
        self.need = length - GRAM + 1 - self.edits * GRAM
        grams = [_grams(np.frombuffer(p, np.uint8)) for p in self.plain] or [np.zeros(0, np.uint64)]
        hashes, size = np.concatenate(grams), [len(g) for g in grams]
        item, at = np.repeat(np.arange(len(size)), size), np.concatenate([np.arange(n) for n in size])
        cell = at // (self.edits[item] + 1) if len(item) else at
        order = np.lexsort((cell, item, hashes))
        hashes, item, cell = hashes[order], item[order], cell[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (item[1:] != item[:-1]) | (cell[1:] != cell[:-1])][:len(order)]
        self.hash, self.item, self.at = hashes[new], item[new], (cell * (self.edits[item] + 1) if len(item) else cell)[new]
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.hash >> np.uint64(64 - _TABLE_BITS)] = True


def _dense(position: np.ndarray, need: int, reach: int) -> np.ndarray:
    """Positions (sorted) that lie in some stretch of ``reach`` with ``need`` of them."""
    if len(position) < need:
        return np.zeros(len(position), bool)
    good = position[need - 1:] - position[:len(position) - need + 1] <= reach
    steps = np.zeros(len(position) + 1, np.int64)
    np.add.at(steps, np.flatnonzero(good), 1)
    np.add.at(steps, np.flatnonzero(good) + need, -1)
    return np.cumsum(steps[:-1]) > 0


def banded_alignment(item: bytes, text: bytes, low: int, high: int) -> tuple[int, int, int]:
    """(edits, start, end) of the best occurrence of ``item`` in ``text`` with text - item position in low..high.

    One row per item byte holds the cells of the band only; each carries the edits and where its
    alignment starts. Cells before the text's start or after its end are closed.
    """
    far, width = 1 << 20, high - low + 1
    diagonal = np.arange(low, high + 1)
    t = np.frombuffer(text, np.uint8)
    cost = np.where((diagonal >= 0) & (diagonal <= len(t)), 0, far)
    start = diagonal.copy()
    steps = np.arange(width)
    for i, byte in enumerate(item):
        at = diagonal + i
        inside = (at >= 0) & (at < len(t))
        differs = np.where(inside, t[np.clip(at, 0, max(0, len(t) - 1))] != byte, far)
        up = np.r_[cost[1:] + 1, far]
        new = np.minimum(cost + differs, up)
        begin = np.where(cost + differs <= up, start, np.r_[start[1:], 0])
        level = new - steps  # going right along the row costs one edit a cell
        best = np.minimum.accumulate(level)
        source = np.maximum.accumulate(np.where(level == best, steps, 0))
        cost, start = np.minimum(best + steps, far), begin[source]
    k = int(np.argmin(cost))
    return int(cost[k]), int(start[k]), int(diagonal[k] + len(item))


def _sums(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, each with the sum of its counts."""
    key, own = np.unique(np.concatenate(keys), return_inverse=True)
    return key, np.bincount(own, np.concatenate(counts), len(key)).astype(np.int64)


def likely_bands(items: Items, grams: np.ndarray, rows: np.ndarray, hit: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(row, item, band) wherever a band of diagonals shares enough q-grams with an item, in order.

    A band is three cells of the width that the edits allow. Item positions are rounded down to
    whole cells, so the grams of one occurrence spread over two widths, which some band holds.
    """
    first, last = (np.searchsorted(items.hash, grams[hit], side) for side in ("left", "right"))
    many = last - first
    cells = len(grams) + int(items.at.max()) + 4  # more than there are cells, also below zero
    keys, counts = [], []
    upto = np.cumsum(many)
    cuts = np.searchsorted(upto, np.arange(_PORTION, int(upto[-1]) + _PORTION, _PORTION), "right") if len(hit) else []
    for low, high in zip(np.r_[0, cuts].astype(int), np.r_[cuts, len(hit)].astype(int)):
        n = many[low:high]
        at = np.repeat(hit[low:high], n)
        entry = np.repeat(first[low:high], n) + np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        row = np.searchsorted(rows, at, "right") - 1
        within = at + GRAM <= rows[row + 1]
        at, entry, row = at[within], entry[within], row[within]
        item = items.item[entry]
        cell = (at - items.at[entry]) // (items.edits[item] + 1)
        key, n = np.unique((row * len(items.ids) + item) * (2 * cells) + cell + cells, return_counts=True)
        keys.append(key)
        counts.append(n)
    if not keys:
        return
    key, n = _sums(keys, counts)
    key, n = _sums([key, key - 1, key - 2], [n, n, n])
    where, band = key // (2 * cells), key % (2 * cells) - cells
    enough = n >= items.need[where % len(items.ids)]
    for at, b in zip(where[enough], band[enough]):
        yield int(at) // len(items.ids), int(at) % len(items.ids), int(b)


def shares_enough(item: bytes, text: bytes, width: int, need: int) -> bool:
    """Whether ``need`` places of a short text share a q-gram with the item within some two widths of diagonals."""
    own, other = (_grams(np.frombuffer(x, np.uint8)) for x in (item, text))
    order = np.argsort(own)
    first, last = (np.searchsorted(own, other, side, sorter=order) for side in ("left", "right"))
    many = last - first
    at = np.repeat(np.arange(len(other)), many)
    cell = (at - order[np.repeat(first, many) + np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)]) // width + len(item)
    bands = np.unique(np.r_[cell, cell - 1] * len(text) + np.r_[at, at]) // max(1, len(text))
    return len(at) > 0 and int(np.bincount(bands).max()) >= need


def search_slice(items: Items, data: np.ndarray, offsets: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """(row, item, start byte, end byte, edits) of the items found in the rows of one slice."""
    plain, rows, place = plain_text(data, offsets)
    grams = _grams(plain)
    hit = np.flatnonzero(items.table[grams >> np.uint64(64 - _TABLE_BITS)])
    if not len(hit) or not items.ids:
        return []
    lengths = np.array([len(p) for p in items.plain])
    hit = hit[_dense(hit, int(items.need.min()), int((lengths + 2 * items.edits).max()))]
    out, done, of, text = [], {}, -1, b""
    for r, i, b in likely_bands(items, grams, rows, hit):
        if r != of:
            of, text = r, plain[rows[r]:rows[r + 1]].tobytes()
        item, w = items.plain[i], int(items.edits[i]) + 1
        low = b * w - int(rows[r])
        if (r, i) in done and done[r, i] >= low:
            continue
        near = max(0, low - w), max(0, low + 3 * w + len(item))
        exact = text.find(item, *near)
        if exact < 0 and not shares_enough(item, text[slice(*near)], w, int(items.need[i])):
            continue
        edits, start, end = (0, exact, exact + len(item)) if exact >= 0 else banded_alignment(item, text, low - w, low + 3 * w)
        if edits <= items.edits[i] and start < end:
            done[r, i] = start + len(item) // 2
            spot = place[rows[r] + max(0, start)], place[min(rows[r] + end, rows[r + 1]) - 1] + 1
            out.append((r, i, int(spot[0]), int(spot[1]), edits))
    return out


def _search(ids: list[int], texts: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = Items(ids, texts)
        for batch in batches:
            docs, out = batch.column(0), []
            for at, data, offsets in text_slices(batch.column(1)):
                for row, item, start, end, edits in search_slice(items, data, offsets):
                    head, own = data[offsets[row]:start].tobytes(), data[start:end].tobytes()
                    out.append((docs[at + row].as_py(), items.ids[item], len(head.decode()), len(own.decode(errors="ignore")), edits))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in out], pa.int64()) for k in range(5)],
                                             ["doc_id", "item_id", "start_char", "n_chars", "edits"])
    return run


def find_items(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, item_id, start_char, n_chars, edits) of every benchmark item found in a document.

    Edits may touch 8 % of an item's length. Items under ten characters are too short to tell and
    are not searched for, nor are null ones; null and empty texts hold none. Rows without an id
    are left out, repeated rows are each searched. The benchmark goes to the tasks in blocks of
    20,000 items, each block in its own pass.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text")).filter("doc is not null")
    schema = "doc_id long, item_id long, start_char long, n_chars long, edits long"
    found, block = docs.sparkSession.createDataFrame([], schema), []
    rows = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).dropna().toLocalIterator()
    while block := [r for _, r in zip(range(BLOCK_ITEMS), rows)]:
        found = found.union(texts.mapInArrow(_search([r[0] for r in block], [r[1] for r in block]), schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    hit = find_items(docs, benchmark).select("doc_id").distinct().checkpoint()
    return match_ids(docs, "doc_id", hit, hit.count(), "left_anti")


def contaminated_documents(spark, folder: str) -> DataFrame:
    """Occurrences of the ``benchmark`` items in the whole ``documents`` table."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
