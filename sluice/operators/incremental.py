"""Incremental extraction: watermark resolution and chunk planning.

A run resumes after the watermark the target already holds and reads at most a
configured reach beyond it, cut into numbered chunks. Instead of one query per chunk,
the whole reach is read with a single range filter that Parquet and JDBC sources push
down, and each row gets its chunk number from its watermark value.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.timeslice import ntz
from sluice.spec import ConfigError

Bound = Union[int, dt.datetime]
_DAY_US = 86_400_000_000


@dataclass(frozen=True)
class ChunkPlan:
    """Chunks ``(lower + i*size, min(lower + (i+1)*size, ceiling)]`` for ``i < count``."""

    kind: str  # "integer" or "datetime"
    lower: Bound
    ceiling: Bound
    size: int  # key units, or days for datetime
    count: int

    def bounds(self, i: int) -> tuple[Bound, Bound]:
        if self.kind == "integer":
            return self.lower + i * self.size, self.lower + (i + 1) * self.size
        step = dt.timedelta(days=self.size)
        return self.lower + i * step, min(self.lower + (i + 1) * step, self.ceiling)

    def limited(self, max_chunks: int | None) -> "ChunkPlan":
        """The same plan cut after its first `max_chunks` chunks."""
        if max_chunks is None or max_chunks >= self.count:
            return self
        n = max(max_chunks, 0)
        return ChunkPlan(self.kind, self.lower, self.bounds(n - 1)[1] if n else self.lower, self.size, n)

    def range_filter(self, c: Column) -> Column:
        return (c > self._lit(self.lower)) & (c <= self._lit(self.ceiling))

    def iteration(self, c: Column) -> Column:
        """Chunk number of a row from its watermark value (rows inside the range only)."""
        if self.kind == "integer":
            offset = c - F.lit(self.lower) - 1
            return F.floor(offset / F.lit(self.size)).cast("int")
        micros = F.timestamp_diff("MICROSECOND", self._lit(self.lower), c) - 1
        return F.floor(micros / F.lit(self.size * _DAY_US)).cast("int")

    def _lit(self, v: Bound) -> Column:
        return ntz(v) if isinstance(v, dt.datetime) else F.lit(v)


def plan_integer(start: int, size: int, offset: int) -> ChunkPlan:
    """Integer chunks from `start` while ``lower < start + offset``; the last is not clipped."""
    if size is None or size <= 0:
        raise ConfigError("chunk", ["bad_chunk_size"])
    count = max(math.ceil(offset / size), 0)
    return ChunkPlan("integer", start, start + count * size, size, count)


def datetime_ceiling(start: dt.datetime, offset_days: int, clock: dt.datetime) -> dt.datetime:
    """``start + offset``, or ``clock + 1 day`` once that lies after the clock."""
    reach = start + dt.timedelta(days=offset_days)
    return clock + dt.timedelta(days=1) if reach > clock else reach


def plan_datetime(start: dt.datetime, size_days: int, offset_days: int, clock: dt.datetime) -> ChunkPlan:
    """Day chunks from `start` up to the ceiling; the last chunk is clipped to it."""
    if size_days is None or size_days <= 0:
        raise ConfigError("chunk", ["bad_chunk_size"])
    ceiling = datetime_ceiling(start, offset_days, clock)
    span = (ceiling - start) / dt.timedelta(days=size_days)
    return ChunkPlan("datetime", start, ceiling, size_days, max(math.ceil(span), 0))


def select_chunks(df: DataFrame, column: str, plan: ChunkPlan) -> DataFrame:
    """Rows of the plan's range with their chunk number; the filter reaches the scan."""
    c = F.col(column)
    return df.filter(plan.range_filter(c)).withColumn("iteration", plan.iteration(c))


@dataclass(frozen=True)
class Watermark:
    value: Bound
    used_default: bool


def resolve_watermark(target: DataFrame | None, column: str, default: Bound) -> Watermark:
    """Largest non-null value of `column` in the target, or `default` when there is none.

    A stored 0 is a real watermark. The aggregate is computed by Spark; only the one
    resulting value reaches the driver.
    """
    if target is None:
        return Watermark(default, True)
    row = target.agg(F.max(column).alias("w")).first()
    value = row["w"] if row is not None else None
    if value is None:
        return Watermark(default, True)
    return Watermark(value, False)


def watermark_from_statement(rows: DataFrame, default: Bound) -> Watermark:
    """Watermark from the one-value result of a configured scalar statement."""
    row = rows.first()
    value = row[0] if row is not None else None
    if value is None:
        return Watermark(default, True)
    return Watermark(value, False)
