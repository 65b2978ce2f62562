"""Toxicity by a chain of linear classifiers on words and word beginnings.

Each category has a logistic model over hashed features of a text: its words and their first
four, five and six bytes. The models form a chain: a later one also sees the probabilities that
the earlier ones give. For training, those come from out-of-fold predictions, so a later model
meets earlier probabilities as good as on new texts, not as good as on learned ones.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from sluice.llm.frames import match_ids, read_table
from sluice.llm.words import find_words, prefix_hashes, span_hashes, text_slices

#: Labelled documents that the models are fitted on, at most; all documents are scored.
TRAINING_DOCUMENTS = 8000
FEATURE_BITS = 20
FEATURES = 600
BEGINNINGS = (4, 5, 6)
FOLDS = 3
RIDGE = 0.05
LEAST_DOCUMENTS = 5
#: Text whose features are held at once: they take many times its size.
HELD_BYTES = 1 << 18

_NO_LETTER = np.zeros(256, bool)
_NO_LETTER[:128] = True
_NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False


class Link(NamedTuple):
    """One model of the chain: chosen features, their weights, the bias, and weights of earlier links."""

    category: str
    features: np.ndarray
    weights: np.ndarray
    bias: float
    earlier: np.ndarray


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every word and word beginning, with repeats."""
    words = find_words(data, offsets, _NO_LETTER)
    if not len(words.hash):
        return words.row, words.row
    sums = prefix_hashes(data)
    hashes, rows = [words.hash], [words.row]
    for n in BEGINNINGS:
        longer = words.end - words.start > n
        hashes.append(span_hashes(sums, words.start[longer], words.start[longer] + n))
        rows.append(words.row[longer])
    return np.concatenate(rows), (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _sample_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for at, data, offsets in text_slices(batch.column("text"), HELD_BYTES):
            row, feature = text_features(data, offsets)
            both = np.unique((row << FEATURE_BITS) | feature)
            cut = np.searchsorted(both >> FEATURE_BITS, np.arange(len(offsets)))
            own = (both & ((1 << FEATURE_BITS) - 1)).astype(np.int32)
            out += [own[f:t].tobytes() for f, t in zip(cut, cut[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("labels"), pa.array(out, pa.binary())], ["labels", "features"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last column is the bias."""
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    penalty[-1] = 1e-6
    for _ in range(12):
        p = _sigmoid(x @ w)
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty), x.T @ (y - p) - penalty * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def _select(sets: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """The features whose documents differ most in the label from the rest."""
    size = 1 << FEATURE_BITS
    count = lambda rows: np.bincount(np.concatenate([sets[i] for i in rows] or [np.zeros(0, np.int32)]), minlength=size)
    yes, no = count(np.flatnonzero(y)), count(np.flatnonzero(~y))
    rate = (yes + no) / len(y)
    score = np.abs(yes / max(1, y.sum()) - no / max(1, (~y).sum())) / np.sqrt(rate * (1 - rate) + 1 / len(y))
    score[yes + no < LEAST_DOCUMENTS] = 0
    best = np.argsort(-score, kind="stable")[:FEATURES]
    return np.sort(best[score[best] > 0])


def _matrix(sets: list[np.ndarray], features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    x = np.zeros((len(sets), len(features) + earlier.shape[1] + 1))
    for i, s in enumerate(sets):
        x[i, :len(features)] = np.isin(features, s, assume_unique=True)
    x[:, len(features):-1], x[:, -1] = earlier, 1
    return x


def _fit(sets: list[np.ndarray], y: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features chosen on these labels, and the weights of features, earlier links and bias."""
    if y.any() and not y.all():
        features = _select(sets, y)
        return features, _logistic(_matrix(sets, features, earlier), y)
    weights = np.zeros(earlier.shape[1] + 1)  # one class only: nothing to learn but its share
    weights[-1] = 30.0 if y.any() else -30.0
    return np.zeros(0, np.int64), weights


def fit_chain(sets: list[np.ndarray], labels: np.ndarray, categories: Sequence[str]) -> list[Link]:
    """Fit the chain on feature sets and a 0/1 label row for each; every link sees those before it.

    A document's own labels have no part in the earlier probabilities that it is trained with: both
    features and weights for those come from the other folds.
    """
    chain, earlier = [], np.zeros((len(sets), 0))
    fold = np.arange(len(sets)) % FOLDS
    for k, category in enumerate(categories):
        y = labels[:, k].astype(bool)
        features, w = _fit(sets, y, earlier)
        n = len(features)
        chain.append(Link(category, features, w[:n], float(w[-1]), w[n:-1]))
        if k + 1 < len(categories):
            apart = np.zeros(len(sets))
            for f in range(FOLDS):
                rest, own = np.flatnonzero(fold != f), np.flatnonzero(fold == f)
                chosen, w = _fit([sets[i] for i in rest], y[rest], earlier[rest])
                apart[own] = _sigmoid(_matrix([sets[i] for i in own], chosen, earlier[own]) @ w)
            earlier = np.c_[earlier, apart]
    return chain


def _score(chain: list[Link]):
    known = np.unique(np.concatenate([link.features for link in chain]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot = np.full(1 << FEATURE_BITS, -1, np.int32)
        slot[known] = np.arange(len(known))
        weights = np.zeros((len(chain), len(known)))
        for own, link in zip(weights, chain):
            own[np.searchsorted(known, link.features)] = link.weights
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1), HELD_BYTES):
                row, feature = text_features(data, offsets)
                here = np.flatnonzero(slot[feature] >= 0)
                row, own = np.divmod(np.unique(row[here] * len(known) + slot[feature[here]]), max(1, len(known)))
                p = np.zeros((len(offsets) - 1, 0))
                for link, w in zip(chain, weights):
                    p = np.c_[p, _sigmoid(np.bincount(row, w[own], len(p)) + p @ link.earlier + link.bias)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(p)), *(pa.array(c) for c in p.T.copy())],
                                                 ["doc_id", *(link.category for link in chain)])
    return run


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], id_column: str = "doc_id", text_column: str = "text") -> list[Link]:
    """Fit the chain on at most ``TRAINING_DOCUMENTS`` labelled documents, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; rows with a null label are unused.
    Of several labels for a document, the highest counts in each category.
    """
    labels = labels.dropna(subset=["doc_id", *categories]).groupBy("doc_id").agg(*[F.max(c).alias(c) for c in categories])
    drawn = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).select(
        F.col("doc_id").alias("labelled"), F.array(*[F.col(c).cast("int") for c in categories]).alias("labels"))
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    rows = (texts.join(F.broadcast(drawn), F.col("doc") == F.col("labelled")).select("doc", "labels", "text").select("labels", "text")
            .mapInArrow(_sample_features, "labels array<int>, features binary").toArrow())
    sets = [np.frombuffer(x, np.int32) for x in rows.column("features").to_pylist()]
    known = np.array(rows.column("labels").to_pylist(), int).reshape(len(sets), len(categories))
    order = sorted(range(len(sets)), key=lambda i: (known[i].tolist(), sets[i].tobytes()))  # same folds in every run
    return fit_chain([sets[i] for i in order], known[order], categories)


def score(docs: DataFrame, chain: list[Link], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, one probability per category) for every row; null and empty texts have no features."""
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(_score(chain), ", ".join([f"doc_id {kind}", *(f"{link.category} double" for link in chain)]))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, low_quality, toxicity, toxic) for every document, from labels of quality and toxicity."""
    known = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), F.col("toxic").alias("toxicity"))
    return score(docs, train(docs, known, ["low_quality", "toxicity"])).withColumn("toxic", F.col("toxicity") >= 0.5)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the chain doesn't find toxic; rows without an id stay."""
    toxic = judge(docs, labels).filter("toxic").select("doc_id").distinct().checkpoint()
    return match_ids(docs, "doc_id", toxic, toxic.count(), "left_anti")


def judged_documents(spark, folder: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, learned from ``labels``."""
    return judge(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
