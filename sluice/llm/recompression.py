"""Repeated text of twenty words or more, found by recompressing all documents to common symbols.

Each round names the runs of equal symbols, then the pairs of a left and a right symbol, until a
document is one symbol or nearly so. A name is a hash of what it stands for, so every task gives the
same name to the same words, and equal passages get equal symbols but for a few at their ends. Spark
brings equal names together:

- A symbol of 40 or more words that occurred before shows a repeated passage at once. Whole copies
  end as one such symbol, so they cost one row, not one for each word.
- Short passages show by the symbols inside them. Every 20-word window has a symbol that the words
  of the window alone settle, so equal windows share it. A bitmap of the shared ones goes to all
  tasks, and only the windows around those are compared.

A name always goes with a second hash, taken from the words themselves. Rows are dealt out by name
and place, so that a passage found in a third of all documents is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sluice.llm.bitmap import Bitmap, key_bitmap
from sluice.llm.frames import match_ids, partitions, read_table, written
from sluice.llm.words import EXACT_LETTERS, Words, find_words, mix, running_sums, span_hashes, text_slices

WINDOW = 20
#: Symbols of this many words are compared as they are.
LONG = 40
#: A window's inner symbol is settled by at most so many words, so it begins at one of ``REACH`` places.
SETTLED = 10
REACH = WINDOW - SETTLED + 1
#: Turns of naming in all, and those that look for settled symbols.
TURNS, INNER_TURNS = 48, 3

_A, _B, _RUN = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)
_SIDES = np.random.default_rng(20240317).integers(1, 2**63, TURNS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FAR = 1 << 40
_PLACE = ["doc", "at"]
_FIELDS = [pa.field("proof", pa.int64()), pa.field("doc", pa.int64()), pa.field("version", pa.int64()), pa.field("at", pa.int32()), pa.field("size", pa.int32())]
_ROW = "key long, proof long, doc long, version long, at int, size int"


class Symbols(NamedTuple):
    """Symbols of some texts in order: their names, first words, and which begin a text."""

    name: np.ndarray
    start: np.ndarray
    head: np.ndarray


def name_runs(s: Symbols) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """One symbol for each run of equal ones; with the old places of all symbols, and which are new."""
    first = np.flatnonzero(np.append(True, s.name[1:] != s.name[:-1]) | s.head)
    count = np.diff(first, append=len(s.name))
    new, name = np.flatnonzero(count > 1), s.name[first]
    name[new] = mix(name[new] * _RUN + count[new].astype(np.uint64))
    return Symbols(name, s.start[first], s.head[first]), first, new


def name_pairs(s: Symbols, turn: int) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """One symbol for each left symbol with a right one after it; each turn deals the sides out anew."""
    left = _is_left(s.name, turn)
    joined = np.append(left[:-1] & ~left[1:] & ~s.head[1:], False)
    first = np.flatnonzero(~np.append(False, joined[:-1]))
    new, name = np.flatnonzero(joined[first]), s.name[first]
    name[new] = mix(name[new] * _A + s.name[first[new] + 1] * _B)
    return Symbols(name, s.start[first], s.head[first]), first, new


def _is_left(names: np.ndarray, turn: int) -> np.ndarray:
    return names * _SIDES[turn] >> np.uint64(63) == 0


def _around(low: np.ndarray, high: np.ndarray, head: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``low`` of the symbol before each one and ``high`` of the one after; out of reach at the ends of a text."""
    return np.where(head, -_FAR, np.append(0, low[:-1])), np.append(np.where(head[1:], _FAR, high[1:]), _FAR)


def _least_around(values: np.ndarray, size: int) -> np.ndarray:
    """Positions whose value is the least of some ``size`` neighbouring ones."""
    def widest(x: np.ndarray, best) -> np.ndarray:
        width = 1
        while width < size:
            step = min(width, size - width)
            x, width = best(x[:-step], x[step:]), width + step
        return x

    least = widest(np.append(values, np.full(size - 1, ~np.uint64(0))), np.minimum)
    return np.flatnonzero(values == widest(np.append(np.zeros(size - 1, np.uint64), least), np.maximum))


def inner_symbols(words: Words, sums: np.ndarray) -> tuple[Symbols, np.ndarray, np.ndarray]:
    """The symbols after a few turns, and (key, place) of one or more settled symbols in every window.

    A symbol is settled by the words from ``low`` to ``high`` if it occurs wherever they do: a run
    takes a different neighbour on both sides, a symbol that found no partner takes the one it could
    have joined. Of the settled symbols in reach, a window has the highest and, of those, the one with
    the least name, so equal windows have the same.
    """
    at = np.arange(len(words.hash))
    head = np.zeros(len(at), bool)
    head[words.first[:-1][np.diff(words.first) > 0]] = True
    s, low, high = Symbols(words.hash, at, head), at, at + 1
    until, rank = high.copy(), words.hash >> np.uint64(8) | np.uint64(255 << 56)
    for turn in range(INNER_TURNS):
        before, after = _around(low, high, s.head)
        s, first, _ = name_runs(s)
        low, high = before[first], after[np.append(first[1:], len(before)) - 1]
        before, after = _around(low, high, s.head)
        left = _is_left(s.name, turn)
        s, first, new = name_pairs(s, turn)
        alone = np.ones(len(first), bool)
        alone[new] = False
        last = first + ~alone
        low, high = np.where(alone & ~left[first], before[first], low[first]), np.where(alone & left[first], after[last], high[last])
        own = np.flatnonzero(high - low <= SETTLED)
        until[low[own]], rank[low[own]] = high[own], s.name[own] >> np.uint64(8) | np.uint64(254 - turn << 56)
    place = _least_around(rank, REACH)
    place = place[words.first[words.row[place] + 1] - words.first[words.row[place]] >= WINDOW]
    return s, mix(span_hashes(sums, place, until[place]) ^ rank[place]), place


def long_symbols(s: Symbols, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(name, first word, end) of all symbols of ``LONG`` words or more that further turns make of ``n`` words."""
    found = []
    for turn in range(INNER_TURNS, TURNS):
        for step in (name_runs, lambda x: name_pairs(x, turn)):
            s, _, new = step(s)
            end = np.append(s.start[1:], n)[new]
            long = end - s.start[new] >= LONG
            found.append((s.name[new[long]], s.start[new[long]], end[long]))
        if s.head.all():
            break
    return tuple(np.concatenate(x) for x in zip(*found))


def _rows(batch: pa.RecordBatch, row: np.ndarray, key: np.ndarray, proof: np.ndarray, at: np.ndarray, size: np.ndarray) -> pa.RecordBatch:
    doc, version = (batch.column(c).to_numpy()[row] for c in ("doc", "version"))
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key.view(np.int64), proof.view(np.int64), doc, version, at.astype(np.int32), size.astype(np.int32))],
                                      ["key", "proof", "doc", "version", "at", "size"])


def _name_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Long symbols with their places, and only the keys of inner ones."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets, letters=EXACT_LETTERS)
            if len(words.hash) >= WINDOW:
                sums = running_sums(words.hash)
                symbols, inner, _ = inner_symbols(words, sums)
                name, at, end = long_symbols(symbols, len(words.hash))
                row = words.row[at]
                yield _rows(batch, first + row, name, span_hashes(sums, at, end), at - words.first[row], end - at)
                keys, count = np.unique(inner, return_counts=True)
                keys = np.repeat(keys, np.minimum(count, 2))  # twice is enough to be shared
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *(pa.nulls(len(keys), f.type) for f in _FIELDS)], ["key", *(f.name for f in _FIELDS)])


def _windows(shared: Bitmap):
    """The windows around shared inner symbols, but for those inside a passage that is known to be repeated."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, letters=EXACT_LETTERS)
                n = len(words.hash)
                if n < WINDOW:
                    continue
                sums = running_sums(words.hash)
                _, inner, place = inner_symbols(words, sums)
                place = place[shared.has(inner)]
                likely = _cover(n, np.maximum(place - REACH + 1, 0), place + 1)
                if "found" in batch.schema.names:
                    at, size = _spans(batch, first, words.first)
                    likely &= ~_cover(n, at, at + size - WINDOW + 1)
                at = np.flatnonzero(likely)
                at = at[at + WINDOW <= words.first[words.row[at] + 1]]
                proof = span_hashes(running_sums(mix(words.hash)), at, at + WINDOW)
                row = words.row[at]
                yield _rows(batch, first + row, span_hashes(sums, at, at + WINDOW), proof, at - words.first[row], np.full(len(at), WINDOW))
    return run


def _cover(n: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the spans."""
    return np.cumsum(np.bincount(start, minlength=n + 1)[:n] - np.bincount(end, minlength=n + 1)[:n]) > 0


def _spans(batch: pa.RecordBatch, row: int, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First words and sizes of the spans listed for the texts from ``row`` on, whose words begin at ``first``."""
    lists = batch.column("found").slice(row, len(first) - 1)
    counts = lists.value_lengths().fill_null(0).to_numpy()
    sizes = batch.column("sizes").slice(row, len(first) - 1)
    return lists.flatten().to_numpy() + np.repeat(first[:-1], counts), sizes.flatten().to_numpy().astype(np.int64)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows that share their key, marked ``later`` unless they are at the first place that has it.

    Each batch is judged alone. What its first or last key still needs from other batches is left to
    few rows that keep their key.
    """
    for batch in batches:
        if batch.num_rows:
            key, proof, doc, at = (batch.column(c).to_numpy() for c in ("key", "proof", "doc", "at"))
            begin = np.append(True, (key[1:] != key[:-1]) | (proof[1:] != proof[:-1]))
            group, lead = np.cumsum(begin) - 1, np.flatnonzero(begin)
            later = (doc != doc[lead][group]) | (at != at[lead][group])
            shared = np.logical_or.reduceat(later, lead)[group]
            open_ = ~later & ((group == 0) | (group == group[-1]))
            keep = np.flatnonzero(shared | open_)
            known = ~open_[keep]
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[keep], mask=known), pa.array(proof[keep], mask=known), *batch.select(["doc", "version", "at", "size"]).take(pa.array(keep)).columns,
                 pa.array(later[keep]), pa.array(shared[keep])], ["key", "proof", "doc", "version", "at", "size", "later", "shared"])


def _shared(rows: DataFrame, name: str) -> DataFrame:
    """(doc, version, at, size, later) of the rows whose key occurs at more than one place."""
    order = ["key", "proof", *_PLACE]
    compared = written(rows.repartitionByRange(partitions(rows), *order).sortWithinPartitions(*order).mapInArrow(
        _compare, f"{_ROW}, later boolean, shared boolean"), name)
    rest = compared.filter("key is not null")
    place = F.struct(*_PLACE)
    ends = rest.groupBy("key", "proof").agg(F.min(place).alias("least"), F.max(place).alias("most"))
    settled = rest.join(ends, ["key", "proof"]).withColumns({"later": place != F.col("least"), "shared": F.col("shared") | (F.col("least") != F.col("most"))})
    columns = ["doc", "version", "at", "size", "later"]
    return compared.filter("key is null").select(columns).union(settled.filter("shared").select(columns))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts and the hash of the words that are left of each text."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets)
            kept = np.ones(len(words.hash), bool)
            if "found" in batch.schema.names:
                at, size = _spans(batch, first, words.first)
                kept = ~_cover(len(kept), at, at + size)
            count = np.diff(np.append(0, np.cumsum(kept))[words.first])
            start, size = words.start[kept], words.end[kept] - words.start[kept] + 1
            ends = np.append(0, np.cumsum(size))
            letters = np.append(data, np.uint8(32))[np.minimum(np.arange(ends[-1]) + np.repeat(start - ends[:-1], size), len(data))]
            letters[ends[1:] - 1] = 32
            cut = ends[np.append(0, np.cumsum(count))]
            digests = [hashlib.sha256(letters[a:max(a, b - 1)]).hexdigest() for a, b in zip(cut, cut[1:])]
            total = np.diff(words.first)
            yield pa.RecordBatch.from_arrays([batch.column("doc").slice(first, len(total)), pa.array(total), pa.array(total - count), pa.array(digests)],
                                             ["doc_id", "n_words", "n_removed", "kept_sha256"])


def _span_lists() -> list[Column]:
    return [F.collect_list("at").alias("found"), F.collect_list("size").alias("sizes")]


def find_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc, version, found, sizes): the words to remove of each text, as lists of first words and numbers of words.

    Every window of 20 words goes whose words also start at an earlier place, in a smaller id or
    earlier in the same text. ``version`` tells different texts under one id apart by their hash; the
    same place in two rows of an id is one place, so a repeated row doesn't remove itself. Rows
    without an id are neither searched nor compared.
    """
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.xxhash64(text).alias("version"), text.alias("text")).filter("doc is not null")
    symbols = written(texts.mapInArrow(_name_symbols, _ROW), "symbols")
    shared = key_bitmap(written(symbols.filter("doc is null").groupBy("key").count().filter("count > 1").select("key"), "inner_symbols"))
    long = written(_shared(symbols.filter("doc is not null"), "long_symbols").filter("later").groupBy("doc", "version").agg(*_span_lists()), "passages")
    hit, rest = _with_spans(texts, long)
    windows = written(rest.mapInArrow(_windows(shared), _ROW).union(hit.mapInArrow(_windows(shared), _ROW)), "windows")
    later = _shared(windows, "later_windows").filter("later").select("doc", "version", "at", "size")
    known = long.select("doc", "version", F.explode(F.arrays_zip("found", "sizes")).alias("x")).select("doc", "version", "x.found", "x.sizes")
    return later.union(known).groupBy("doc", "version").agg(*_span_lists())


def _with_spans(texts: DataFrame, spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The texts of ids that have spans, with those (null for another text of the id), and the other texts."""
    count, ids = spans.count(), spans.select("doc")
    return match_ids(texts, "doc", ids, count).join(spans, ["doc", "version"], "left"), match_ids(texts, "doc", ids, count, "left_anti")


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256) for every row of ``docs``.

    The hash is that of the words left, joined by single spaces. See ``find_repeats`` for what is
    removed. Null, blank and short texts lose nothing. Other columns are ignored.
    """
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), F.xxhash64(text).alias("version"), text.alias("text"))
    hit, rest = _with_spans(texts, written(find_repeats(docs, id_column, text_column), "repeats"))
    result = "doc_id long, n_words long, n_removed long, kept_sha256 string"
    return rest.mapInArrow(_digest, result).union(hit.mapInArrow(_digest, result))


def deduplicated_documents(spark, folder: str) -> DataFrame:
    """What is left of every text of the ``documents`` table without its repeated words."""
    return remove_repeats(read_table(spark, folder, "documents"))
