"""Collocations: phrases of two and three words that stand out in their language.

Documents are indexed in shards. A shard's index is a pair of Burrows-Wheeler transforms over word
ids: one lists the word before each place, in the order of what follows; the other lists the word
after each place, in the order of what precedes. A phrase is an interval of rows in both, so it can
be extended to either side: the distinct words in its interval are its extensions, their numbers
its counts. Nothing beyond three words is sorted, since no longer phrase is asked for.

Counts add up across shards. A phrase is frequent only if its words and word pairs are, so a first
pass sums those by hash and keeps the frequent ones as a bitmap; the second pass extends only what
the bitmap lets through and adds up the phrases themselves. The bitmap never misses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from sluice.llm.bitmap import Bitmap, key_bitmap
from sluice.llm.frames import read_table, written
from sluice.llm.words import find_words, mix, text_slices

MIN_COUNT = 10
COVER_PERCENT = 50
TOP = 2000
SCORE_SCALE = 1_000_000
SHARD_WORDS = 1 << 18
PORTION_BYTES = 1 << 20

_BREAK = np.zeros(256, bool)
_BREAK[[*b".,;:!?", *range(10, 14)]] = True
_APART = _BREAK.copy()
_APART[[9, 32]] = True
_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD1B54A32D192ED03)
_LOW = np.int64(0xFFFFFFFF)


class Shard(NamedTuple):
    """Word ids in text order, from 1 on, with 0 around each piece; and by id (from 0) what they stand for."""

    text: np.ndarray
    key: np.ndarray
    lang: np.ndarray
    word: pa.Array


class Index(NamedTuple):
    """The two transforms, and the first row of every word id in both."""

    before: np.ndarray
    after: np.ndarray
    start: np.ndarray


class Extensions(NamedTuple):
    """Intervals grown by one word: the interval, the word, its count, and the rows of smaller words."""

    owner: np.ndarray
    word: np.ndarray
    count: np.ndarray
    offset: np.ndarray

    def only(self, keep: np.ndarray) -> Extensions:
        return Extensions(*(x[keep] for x in self))


def build_index(text: np.ndarray) -> Index:
    after, before = np.append(text[1:], 0), np.append(0, text[:-1])
    return Index(before[np.argsort(text << 32 | after)], after[np.argsort(text << 32 | before)],
                 np.append(0, np.cumsum(np.bincount(text))))


def extend(transform: np.ndarray, first: np.ndarray, size: np.ndarray) -> Extensions:
    """All one-word extensions of the intervals that begin at ``first`` and have ``size`` rows."""
    begin = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(first)), size)
    both = np.sort(owner << 32 | transform[np.arange(len(owner)) + np.repeat(first - begin, size)])
    at = np.flatnonzero(np.diff(both, prepend=-1))
    owner, word = both[at] >> 32, both[at] & _LOW
    found = Extensions(owner, word, np.diff(at, append=len(both)), at - begin[owner])
    return found.only(word > 0)


def _portions(texts: pa.ChunkedArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of texts; a text longer than a slice is cut where a piece ends, so no phrase is lost."""
    for row, data, offsets in text_slices(texts, PORTION_BYTES):
        ends = np.flatnonzero(_BREAK[data]) if len(data) > PORTION_BYTES else data[:0]
        if len(ends):
            near = np.searchsorted(ends, np.arange(PORTION_BYTES, len(data), PORTION_BYTES))
            for part in np.split(data, np.unique(ends[np.minimum(near, len(ends) - 1)])):
                yield row, part, np.array([0, len(part)])
        else:
            yield row, data, offsets


def _assemble(parts: list[tuple[np.ndarray, ...]]) -> Shard:
    key, new, lang, start, size = (np.concatenate(x) for x in list(zip(*parts))[:5])
    data = np.concatenate([p[5] for p in parts])
    distinct, first, ids = np.unique(key, return_index=True, return_inverse=True)
    text = np.zeros(len(key) + int(new.sum()) + 1, np.int64)
    text[np.arange(len(key)) + np.cumsum(new)] = ids + 1
    start, size = start[first], size[first]
    ends = np.append(0, np.cumsum(size))
    letters = data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], size)]
    words = pa.Array.from_buffers(pa.large_string(), len(distinct), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)])
    return Shard(text, distinct, lang[first], pc.ascii_lower(words))


def _shards(batches: Iterator[pa.RecordBatch], langs: dict[str, int]) -> Iterator[Shard]:
    """The texts of a task as shards of about 260,000 words; ``langs`` numbers the languages met."""
    parts, words_held, bytes_held = [], 0, 0
    for batch in batches:
        own = np.array([langs.setdefault(x, len(langs)) for x in batch.column("lang").to_pylist()], np.int64)
        salt = batch.column("lang_key").to_numpy().view(np.uint64)
        for row, data, offsets in _portions(batch.column("text")):
            words = find_words(data, offsets, _APART)
            if not len(words.hash):
                continue
            piece = np.cumsum(_BREAK[data])[words.start]
            new = np.append(True, (np.diff(piece) > 0) | (np.diff(words.row) > 0))
            parts.append((mix(words.hash + salt[row + words.row]), new, own[row + words.row], words.start + bytes_held, words.end - words.start, data))
            words_held, bytes_held = words_held + len(new), bytes_held + len(data)
            if words_held >= SHARD_WORDS:
                shard = _assemble(parts)
                parts, words_held, bytes_held = [], 0, 0
                yield shard
    if parts:
        yield _assemble(parts)


def _pair_key(shard: Shard, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(shard.key[first - 1] * _FIRST + shard.key[second - 1] * _SECOND)


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, count) of every word and word pair of each shard."""
    for shard in _shards(batches, {}):
        index = build_index(shard.text)
        size = np.diff(index.start)[1:]
        pairs = extend(index.before, index.start[1:-1], size)
        keys = np.concatenate([shard.key, _pair_key(shard, pairs.word, pairs.owner + 1)])
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.concatenate([size, pairs.count]))], ["key", "f"])


def _count_phrases(frequent: Bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs: dict[str, int] = {}
        for shard in _shards(batches, langs):
            index = build_index(shard.text)
            size = np.diff(index.start)[1:]
            pairs = extend(index.before, index.start[1:-1], size)
            pairs = pairs.only(frequent.has(_pair_key(shard, pairs.word, pairs.owner + 1)))
            first, second = pairs.word, pairs.owner + 1
            triples = extend(index.after, index.start[second] + pairs.offset, pairs.count)
            triples = triples.only(frequent.has(_pair_key(shard, second[triples.owner], triples.word)))
            words = np.flatnonzero(frequent.has(shard.key)) + 1
            totals = np.bincount(shard.lang, weights=size, minlength=len(langs)).astype(np.int64)

            text = lambda *ids: pc.binary_join_element_wise(*[shard.word.take(pa.array(i - 1)) for i in ids], pa.scalar(" ", pa.large_string()))
            names = pa.array(list(langs), pa.string())
            for n, phrase, lang, count in (
                    (0, pa.array([""] * len(langs), pa.large_string()), np.arange(len(langs)), totals),
                    (1, shard.word.take(pa.array(words - 1)), shard.lang[words - 1], size[words - 1]),
                    (2, text(first, second), shard.lang[first - 1], pairs.count),
                    (3, text(first[triples.owner], second[triples.owner], triples.word), shard.lang[triples.word - 1], triples.count)):
                yield pa.RecordBatch.from_arrays([names.take(pa.array(lang)), phrase.cast(pa.string()), pa.array(np.full(len(count), n, np.int32)), pa.array(count)],
                                                 ["lang", "phrase", "n_words", "f"])
    return run


def count_phrases(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, n_words, f): phrases of one to three words that occur ``min_count`` times or more.

    The row with ``n_words`` 0 has the number of all words of the language.
    """
    lang = F.coalesce(F.col(lang_column).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col(text_column).cast("string").alias("text"))
    frequent = written(texts.mapInArrow(_count_keys, "key long, f long").groupBy("key").agg(F.sum("f").alias("f"))
                       .filter(F.col("f") >= min_count).select("key"), "frequent_keys")
    return (texts.mapInArrow(_count_phrases(key_bitmap(frequent)), "lang string, phrase string, n_words int, f long")
            .groupBy("lang", "phrase", "n_words").agg(F.sum("f").alias("f")).filter((F.col("f") >= min_count) | (F.col("n_words") == 0)))


def find_collocations(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = MIN_COUNT,
                      top: int = TOP, cover_percent: int = COVER_PERCENT) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of every language.

    ``a`` counts the phrase; ``l`` and ``r`` count its two parts at the cut that makes the score
    a*a/(l*r), in millionths, the lowest. A phrase is left out if a longer frequent phrase around it
    has at least ``cover_percent`` of its count. ``n`` is the number of words of the language.
    Letters A-Z count as lower-case; phrases don't reach over punctuation or line ends. Null texts
    count as empty, null languages as ``und``, repeated rows as often as they are there. Texts of any
    length are read whole. Other columns are ignored.
    """
    found = written(count_phrases(docs, text_column, lang_column, min_count), "phrases")
    phrases = found.filter("n_words > 0")
    wide = phrases.filter("n_words > 1").withColumnRenamed("f", "a")
    cuts = (wide.select("*", F.explode(F.expr("sequence(1, n_words - 1)")).alias("cut"))
            .withColumns({"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - n_words)")}))
    part = lambda name, f: phrases.select("lang", F.col("phrase").alias(name), F.col("f").alias(f))
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    scored = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).withColumns(
        {"up": exact("a") * exact("a") * F.lit(SCORE_SCALE), "down": exact("l") * exact("r")}).withColumn("score", F.expr("up div down"))
    best = scored.groupBy("lang", "phrase").agg(F.max("a").alias("a"), F.min(F.struct("score", "cut", "l", "r")).alias("best"))
    around = (wide.filter("n_words = 3").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "array(substring_index(phrase, ' ', 2), substring_index(phrase, ' ', -2))")).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = best.join(around, ["lang", "phrase"], "left").filter(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    totals = found.filter("n_words = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")


def document_collocations(spark, folder: str) -> DataFrame:
    """The leading collocations of every language of the ``documents`` table."""
    return find_collocations(read_table(spark, folder, "documents"))
