"""Passages of many words that recur across documents, found with a sparse suffix array.

Only suffixes at content-selected positions are kept: a position is selected if the hash of its
five words is the least among 16 neighbours, so equal text selects equal positions, about one in
nine. Suffixes are sorted by the fingerprint of their first 35 words and compared with their
neighbours. A repeated passage of 50 words always has such a suffix within its first 16 words.
The 50-word windows that start at a matching suffix or up to 15 words before it are then sorted
and compared in the same way, which extends the matches to the left and right up to their ends.

Both sorts are range-partitioned by fingerprint *and* position, so a passage that a third of all
documents share is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from sluice.llm.frames import fresh, match_ids, partitions, read_table, written
from sluice.llm.words import Words, find_words, run_hashes, text_slices

MIN_WORDS = 50
ANCHOR_WORDS = 5
SPACING = 16
SUFFIX_WORDS = MIN_WORDS - SPACING + 1

#: ``version`` is the hash of a row's text: it tells different texts under one id apart.
_ROW = "key long, doc long, version long, at int"
_PLACE = ["doc", "version", "at"]


def select_positions(words: Words) -> np.ndarray:
    """Words whose five-word hash is the least of some ``SPACING`` neighbouring ones."""
    hashes = run_hashes(words, ANCHOR_WORDS)
    hashes[hashes == 0] = ~np.uint64(0)
    least = np.r_[hashes, np.full(SPACING, ~np.uint64(0))]
    step = 1
    while step < SPACING:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    least = least[:len(hashes)]
    most = np.r_[np.zeros(SPACING - 1, np.uint64), least]
    step = 1
    while step < SPACING:
        most = np.maximum(most[:-step], most[step:])
        step *= 2
    return np.flatnonzero((most[:len(hashes)] == hashes) & (hashes != ~np.uint64(0)))


def _rows(keys: np.ndarray, batch: pa.RecordBatch, row: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    docs, versions = (batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("doc", "version"))
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(docs), pa.array(versions), pa.array(at.astype(np.int32))], ["key", *_PLACE])


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets)
            keys, at = run_hashes(words, SUFFIX_WORDS), select_positions(words)
            at = at[keys[at] != 0]
            yield _rows(keys[at], batch, first + words.row[at], at - words.first[words.row[at]])


def _windows_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 50-word windows that start at a matching suffix or up to 15 words before."""
    for batch in batches:
        for first, data, offsets in text_slices(batch.column("text")):
            words = find_words(data, offsets)
            keys, wanted = run_hashes(words, MIN_WORDS), np.zeros(len(words.hash), bool)
            for r in range(len(offsets) - 1):
                near = batch.column("found")[first + r].values.to_numpy()[:, None] - np.arange(SPACING)
                wanted[near[near >= 0] + words.first[r]] = True
            at = np.flatnonzero(wanted & (keys != 0))
            yield _rows(keys[at], batch, first + words.row[at], at - words.first[words.row[at]])


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows without those that equal the row before: a text that is there twice counts once."""
    before = None
    for batch in batches:
        if batch.num_rows:
            columns = [c.to_numpy() for c in batch.columns]
            new = np.r_[before != [c[0] for c in columns], np.any([c[1:] != c[:-1] for c in columns], axis=0)]
            before = [c[-1] for c in columns]
            yield batch if new.all() else batch.filter(pa.array(new))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key equals a neighbour's, and with its key the task's first and last row in any case."""
    before, held = None, None

    def out(batch: pa.RecordBatch, after: int | None) -> pa.RecordBatch:
        keys = batch.column("key").to_numpy()
        same = keys[1:] == keys[:-1]
        left, right = np.r_[before == keys[0], same], np.r_[same, after == keys[-1]]
        inner = np.ones(len(keys), bool)
        inner[0] &= before is not None
        inner[-1] &= after is not None
        keep = left | right | ~inner
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[keep], mask=inner[keep]), *batch.filter(pa.array(keep)).select(_PLACE).columns,
             pa.array((left | right)[keep]), pa.array(~left[keep])], ["edge", *_PLACE, "repeated", "first"])

    for batch in _distinct(batches):
        if batch.num_rows:
            if held is not None:
                yield out(held, batch.column("key")[0].as_py())
                before = held.column("key")[-1].as_py()
            held = batch
    if held is not None:
        yield out(held, None)


def _sorted_neighbours(rows: DataFrame) -> DataFrame:
    order = ["key", *_PLACE]
    return rows.repartitionByRange(partitions(rows), *order).sortWithinPartitions(*order).mapInArrow(
        _compare_neighbours, "edge long, doc long, version long, at int, repeated boolean, first boolean")


def repeated_windows(rows: DataFrame) -> DataFrame:
    """(doc, version, at, first) of the windows that occur at several places.

    ``first`` marks a window's smallest document and position. Windows whose rows reach over the
    border of two tasks are settled by the few border rows.
    """
    compared = written(_sorted_neighbours(rows), "windows")
    border = compared.filter("edge is not null")
    ends = border.groupBy("edge").agg(F.min(F.struct(*_PLACE)).alias("least"), F.max(F.struct(*_PLACE)).alias("most"))
    settled = border.join(ends, "edge").select(
        *_PLACE, (F.col("repeated") | (F.col("least") != F.col("most"))).alias("repeated"),
        (F.col("first") & (F.struct(*_PLACE) == F.col("least"))).alias("first"))
    return compared.filter("edge is null").select(*_PLACE, "repeated", "first").union(settled).filter("repeated").select(*_PLACE, "first")


def _spans(starts: pa.Table) -> pa.Table:
    """Join the overlapping windows of a text, kept and repeated ones apart."""
    doc, version, at, first = (starts.column(c).to_numpy() for c in (*_PLACE, "first"))
    out = []
    for kind in (True, False):
        own = np.unique(at[first == kind])
        if len(own):
            cut = np.flatnonzero(np.diff(own) > MIN_WORDS)
            begin, end = own[np.r_[0, cut + 1]], own[np.r_[cut, len(own) - 1]] + MIN_WORDS
            out += [(int(doc[0]), int(version[0]), int(b), int(e - b), kind) for b, e in zip(begin, end)]
    return pa.table({c: [x[k] for x in out] for k, c in enumerate(("doc_id", "version", "start_word", "n_words", "first"))})


def _version(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def _passages(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(doc_id, version, start_word, n_words, first) for each text of each id."""
    text = F.col(text_column).cast("string")
    texts = docs.select(F.col(id_column).cast("long").alias("doc"), _version(text).alias("version"), text.alias("text")).filter("doc is not null")
    found = _sorted_neighbours(texts.mapInArrow(_suffixes, _ROW)).groupBy("doc", "version").agg(F.collect_list("at").alias("found")).checkpoint()
    likely = match_ids(texts, "doc", found.select("doc"), found.count())
    windows = likely.join(found, ["doc", "version"]).select("doc", "version", "text", "found").mapInArrow(_windows_around, _ROW)
    return repeated_windows(windows).groupBy("doc", "version").applyInArrow(
        _spans, "doc_id long, version long, start_word long, n_words long, first boolean")


def find_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, start_word, n_words, first): every passage of 50 or more words that recurs.

    ``first`` marks the occurrence to keep: the one in the smallest id, and there the earliest.
    A passage may recur inside one document. Null, empty and short texts have none; rows without
    an id are left out. Rows that repeat an id and its text count once, so they don't make the
    text a repeated one; different texts under one id count as one text each. Other columns are
    ignored.
    """
    return _passages(docs, id_column, text_column).drop("version")


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The texts without the words of their spans, if they have any."""
    out = []
    for at, data, offsets in text_slices(texts):
        words = find_words(data, offsets)
        for r in range(len(offsets) - 1):
            own = slice(words.first[r], words.first[r + 1])
            start, end = words.start[own], words.end[own]
            parts, here = [], offsets[r]
            for span in sorted(spans[at + r].as_py() or [], key=lambda s: s["start_word"]):
                b, e = span["start_word"], min(span["start_word"] + span["n_words"], len(start))
                if b < e:
                    parts.append(data[here:max(here, start[b])].tobytes())
                    here = max(here, end[e - 1])
            out.append((b"".join(parts) + data[here:offsets[r + 1]].tobytes()).decode())
    return pa.array(out, pa.string())


def remove_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length_column: str | None = "n_chars") -> DataFrame:
    """The documents without passages that occur earlier; all other text stays as it is.

    Documents of which no word is left go. Rows that repeat an id all stay, each with its own text
    cut. ``length_column``, if there, is set to the new length of changed texts. Columns keep
    their names, order and types.
    """
    doc, version, own, new = (fresh(docs.columns, f"cut_{x}") for x in ("doc", "version", "spans", "text"))
    spans = _passages(docs, id_column, text_column).filter("not first").groupBy(F.col("doc_id").alias(doc), F.col("version").alias(version)).agg(
        F.collect_list(F.struct("start_word", "n_words")).alias(own)).checkpoint()
    count = spans.count()
    rest = match_ids(docs, id_column, spans.select(doc), count, "left_anti")
    hit = match_ids(docs, id_column, spans.select(doc), count)
    hit = hit.join(spans, (hit[id_column].cast("long") == spans[doc]) & (_version(hit[text_column]) == spans[version]), "left")
    # Declared nondeterministic so that the filter on its result doesn't run it a second time.
    cut = F.arrow_udf(_cut, "string").asNondeterministic()
    same = F.col(own).isNull()  # another text under the id of a cut one
    changed = hit.withColumn(new, cut(F.col(text_column).cast("string"), own)).filter(same | F.col(new).rlike(r"[^\x20\x09-\x0D]"))
    values = {text_column: F.col(new)} | ({length_column: F.length(new).cast(docs.schema[length_column].dataType)} if length_column in docs.columns else {})
    return rest.union(changed.select(*[(F.when(same, F.col(f"`{c}`")).otherwise(values[c]) if c in values else F.col(f"`{c}`")).alias(c) for c in docs.columns]))


def repeated_passages(spark, folder: str) -> DataFrame:
    """Repeated passages over the whole ``documents`` table."""
    return find_passages(read_table(spark, folder, "documents"))
