"""Mixing document sources to target weights by Poisson replication."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

from sluice.llm.frames import fresh, read_table

SOURCE_WEIGHTS = {"src0": 0.15, "src1": 0.10, "src2": 0.10}
SEED = 17


def poisson_steps(rate: float) -> list[float]:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, until the rest is below 2**-53."""
    steps, total = [], 0.0
    for k in range(int(rate + 40 * math.sqrt(rate + 1))):
        total += math.exp(k * math.log(rate) - rate - math.lgamma(k + 1))
        steps.append(total)
        if total >= 1 - 2**-53:
            break
    return steps


def repetitions(rate: float, uniform: Column) -> Column:
    """Invert the Poisson distribution: how many of its steps ``uniform`` has passed."""
    if rate <= 0:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, poisson_steps(rate))), lambda step: uniform >= step))


def mix_sources(docs: DataFrame, weights: Mapping[str, float], total: int | None = None, id_column: str = "doc_id",
                source_column: str = "source", seed: int = SEED) -> DataFrame:
    """Repeat or leave out documents so that each source's share of the rows meets its weight.

    ``weights`` gives shares of the result (summing to at most 1); the sources it does not name,
    a null source among them, keep their proportions in what is left. The result has about
    ``total`` rows (by default as many as the input). Every document is drawn on its own: the
    count comes from a Poisson variable whose mean is its source's repetition rate, inverted at
    a hash of id and seed, so a rerun gives the same rows. Copies are spread over all partitions
    and within them by a second hash.

    Returns the columns of ``docs`` and the copy's number from 1 (``copy``, with underscores if
    taken). Repeated rows of an id get the same count; rows without an id are drawn by their text
    of all columns. A weighted source without documents adds nothing. An empty input stays empty.
    """
    if any(w < 0 for w in weights.values()) or sum(weights.values()) > 1 + 1e-9:
        raise ValueError("weights must not be negative and must sum to at most 1")
    source = F.col(source_column)
    named = F.when(source.isin(*weights), source) if weights else F.lit(None)
    sizes = {r["name"]: r["n"] for r in docs.groupBy(named.alias("name")).agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values()) if total is None else total
    rest = max(0.0, 1 - sum(weights.values()))

    row_hash = F.coalesce(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(0))
    row_hash = F.when(F.col(id_column).isNotNull(), row_hash).otherwise(F.xxhash64(F.lit(seed), *docs.columns))
    uniform = F.shiftrightunsigned(row_hash, 11) / F.lit(float(2**53))
    count = repetitions(rest * total / sizes[None], uniform) if sizes.get(None) else F.lit(0)
    for name, weight in weights.items():
        if sizes.get(name):
            count = F.when(source == name, repetitions(weight * total / sizes[name], uniform)).otherwise(count)

    copy, place = fresh(docs.columns, "copy"), fresh([*docs.columns, "copy"], "place")
    return (docs.withColumn(copy, count).filter(F.col(copy) > 0)
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(copy))))
            .withColumn(place, F.xxhash64(F.lit(seed + 1), row_hash, F.col(copy)))
            .repartition(F.col(place)).sortWithinPartitions(place).drop(place))


def mixed_documents(spark, folder: str) -> DataFrame:
    """The whole ``documents`` table mixed to the standard source weights."""
    return mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
