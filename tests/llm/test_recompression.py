"""Removal of repeated text compared with a dictionary of all windows. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

from sluice.llm.recompression import remove_repeats


def plain_removal(rows, size=20):
    """(doc_id, n_words, n_removed, kept_sha256) from the earliest place of every window."""
    texts = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first = {}
    for doc, words in texts:
        if doc is not None:
            for k in range(len(words) - size + 1):
                window = tuple(words[k:k + size])
                first[window] = min(first.get(window, (doc, k)), (doc, k))
    out = []
    for doc, words in texts:
        gone = set()
        if doc is not None:
            for k in range(len(words) - size + 1):
                if first[tuple(words[k:k + size])] < (doc, k):
                    gone.update(range(k, k + size))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def test_removal_equals_the_dictionary_of_windows(spark):
    rng = random.Random(6)
    some = lambda n, of=40: [f"{rng.choice('ab é Ü x'.split())}{rng.randrange(of)}" for _ in range(n)]
    base, rows = some(500), []
    for k in range(25):
        near = list(base)
        for _ in range(k):
            near[rng.randrange(500)] = "new"
        rows.append(" ".join(near))
    passages = [some(n) for n in (19, 20, 21, 39, 40, 41, 90)]
    rows += ["\n".join(some(rng.randrange(60)) + rng.choice(passages) + some(rng.randrange(60)) + rng.choice(passages)) for _ in range(60)]
    rows += [rows[3], rows[3].upper(), None, "", " \n ", "one", " ".join(some(30_000))]
    rows += [" ".join(["na"] * n) for n in (5, 19, 20, 21, 45, 300)] + [" ".join(["x", "y"] * n + ["end"]) for n in (9, 10, 30, 31)]
    rows += [" ".join(some(400, 1)) for _ in range(4)]
    ids = list(range(len(rows)))
    rng.shuffle(ids)
    table = [*zip(ids, rows), (ids[0], rows[0]), (ids[2], rows[30]), (None, rows[0]), (None, None)]
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in table], "doc_id long, text string, at int, version string").repartition(5)
    assert sorted(map(tuple, remove_repeats(docs).collect()), key=str) == plain_removal(table)
    assert remove_repeats(docs.limit(0)).count() == 0
