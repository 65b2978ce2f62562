"""Parallel JDBC reads of an extraction statement, one partition per chunk.

The statement is read once as a subquery over the run's whole range; each chunk's
bounds become a JDBC predicate, so Spark opens one connection per chunk and reads
them in parallel, and the database filters each range itself. Numbering rows by
chunk afterwards needs no second pass.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from sluice.operators.incremental import ChunkPlan, select_chunks
from sluice.sources.sql import JdbcRunner


def _literal(v: object) -> str:
    if isinstance(v, dt.datetime):
        return "'" + v.strftime("%Y-%m-%d %H:%M:%S.%f") + "'"
    return str(int(v))


def chunk_predicates(column: str, plan: ChunkPlan, splits_per_chunk: int = 1) -> list[str]:
    """``column > lower AND column <= upper`` predicates covering every chunk of the plan.

    Each chunk is cut into `splits_per_chunk` equal sub-ranges, so a chunk that holds
    a large share of the rows is read by several connections in parallel.
    """
    out = []
    for i in range(plan.count):
        lo, hi = plan.bounds(i)
        k = max(1, splits_per_chunk)
        edges = [lo + (hi - lo) * j / k if isinstance(lo, dt.datetime) else lo + (hi - lo) * j // k for j in range(k)]
        edges.append(hi)
        for a, b in zip(edges, edges[1:]):
            if a < b:
                out.append(f"{column} > {_literal(a)} AND {column} <= {_literal(b)}")
    return out


def range_predicates(column: str, bounds: Sequence[int]) -> list[str]:
    """Predicates of the key ranges between ascending `bounds`; the outer two are open, so no key falls outside."""
    if not bounds:
        return [f"{column} IS NULL OR {column} IS NOT NULL"]
    inner = [f"{column} > {int(a)} AND {column} <= {int(b)}" for a, b in zip(bounds, bounds[1:])]
    return [f"{column} IS NULL OR {column} <= {int(bounds[0])}", *inner, f"{column} > {int(bounds[-1])}"]


def scan_jdbc(runner: JdbcRunner, statement: str, column: str, plan: ChunkPlan, splits_per_chunk: int = 1) -> DataFrame:
    """Read `statement` in parallel chunk ranges and number its rows by chunk.

    Rows whose watermark is null or outside the plan are not read: every predicate
    bounds the column on both sides.
    """
    rows = runner.query(statement, predicates=chunk_predicates(column, plan, splits_per_chunk))
    return select_chunks(rows, column, plan)
