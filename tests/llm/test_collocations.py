"""Collocations compared with plain counting. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from sluice.llm.collocations import find_collocations


def plain_collocations(rows, min_count=10, top=2000):
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase in a dictionary."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                own.update(tuple(words[k:k + n]) for k in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        longest = Counter()
        for p, f in own.items():
            if len(p) == 3 and f >= min_count:
                for inner in (p[:2], p[1:]):
                    longest[inner] = max(longest[inner], f)
        found = []
        for p, a in own.items():
            if len(p) > 1 and a >= min_count and 100 * longest[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


def test_collocations_equal_plain_counts(spark):
    rng = random.Random(3)
    some = "the of a The OF é été new york city x y 東京 <b> a-b".split()
    mark = [" ", " ", " ", "  ", "\t", " ", ", ", ".", "\n", "\x0b", "!?"]
    rows = [("".join(rng.choice(some) + rng.choice(mark) for _ in range(rng.randrange(200))), rng.choice(["en", "en", "de", None, "und"])) for _ in range(60)]
    rows += [(None, "en"), ("", None), (" .\n, ", "fr"), ("na na na " * 3000, "en"), ("one two", "xx")] + [rows[0]] * 5
    docs = spark.createDataFrame([(t, l, "p", 1) for t, l in rows], "text string, lang string, phrase string, f int").repartition(4)
    assert sorted(map(tuple, find_collocations(docs).collect())) == plain_collocations(rows)
    assert sorted(map(tuple, find_collocations(docs, top=7).collect())) == plain_collocations(rows, top=7)
    assert find_collocations(docs.limit(0)).count() == 0


def test_long_texts_and_small_shards_lose_no_phrase(spark, monkeypatch):
    from sluice.llm import collocations as c

    rng = random.Random(4)
    text = " ".join(rng.choice("a b c d e, f. g".split()) for _ in range(30_000))
    monkeypatch.setattr(c, "PORTION_BYTES", 5000)
    monkeypatch.setattr(c, "SHARD_WORDS", 3000)
    import pyarrow as pa

    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "lang_key": [5], "text": [text]})
    shards = list(c._shards([batch], {}))
    assert len(shards) > 5
    found = Counter()
    for s in shards:
        index = c.build_index(s.text)
        pairs = c.extend(index.before, index.start[1:-1], c.np.diff(index.start)[1:])
        words = s.word.to_pylist()
        for owner, word, count in zip(pairs.owner, pairs.word, pairs.count):
            found[words[word - 1] + " " + words[owner]] += int(count)
    plain = Counter()
    for piece in re.split(r"[.,]", text):
        words = piece.split()
        plain.update(" ".join(words[k:k + 2]) for k in range(len(words) - 1))
    assert found == plain
