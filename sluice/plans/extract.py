"""Relational extraction jobs: full snapshot, incremental from a watermark, and backfill.

One job run: log the run, run the preparation steps once, resolve the watermark and
plan the chunks, run the extraction steps in priority order, conform the persisted
rows to the declared columns and land them, one partition per chunk, in a single
parallel write. Rows never pass through the driver; only the watermark does.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.audit import append_table, run_log_entry
from sluice.operators.conform import LINEAGE_COLUMNS, conform
from sluice.operators.incremental import (
    ChunkPlan,
    Watermark,
    plan_datetime,
    plan_integer,
    select_chunks,
    watermark_from_statement,
)
from sluice.operators.landing import landing_dir, read_landing, write_landing
from sluice.operators.steps import render, run_extraction_steps, run_setup_steps, step_variables
from sluice.sources.jdbc import chunk_predicates, range_predicates
from sluice.sources.sql import StatementRunner
from sluice.spec import ConfigError, EntitySpec, RunContext


@dataclass(frozen=True)
class Overrides:
    """Backfill settings that replace the stored watermark, its type, format or reach."""

    start: str | None = None
    watermark_type: str | None = None
    strptime_format: str | None = None
    offset: int | None = None

    def as_log(self) -> dict[str, object]:
        return {
            "OVERRIDE_WATERMARK_START": self.start,
            "OVERRIDE_WATERMARK_TYPE": self.watermark_type,
            "OVERRIDE_WATERMARK_FORMAT": self.strptime_format,
            "OVERRIDE_MAX_SOURCE_WATERMARK_OFFSET": self.offset,
        }

    def apply(self, spec: EntitySpec) -> EntitySpec:
        return replace(
            spec,
            watermark_type=self.watermark_type or spec.watermark_type,
            watermark_strptime_format=self.strptime_format or spec.watermark_strptime_format,
            max_source_watermark_offset=self.offset if self.offset is not None else spec.max_source_watermark_offset,
        )


@dataclass
class ExtractionRun:
    spec: EntitySpec
    ctx: RunContext
    landing_path: str
    plan: ChunkPlan | None = None
    watermark: Watermark | None = None
    steps_run: list[str] = field(default_factory=list)
    persisted: int = 0  # extraction steps that landed rows

    def landed(self, spark: SparkSession, with_file: bool = False) -> DataFrame:
        """The landed rows read back as text, with their chunk number first, after their step's priority if several steps landed rows."""
        cols = self.spec.declared_names + list(LINEAGE_COLUMNS)
        parts = {"step": T.IntegerType()} if self.persisted > 1 else {}
        parts["iteration"] = T.IntegerType()
        try:
            df = read_landing(spark, self.landing_path, self.spec.output_file_type, cols, parts, with_file=with_file)
        except Exception as e:  # nothing landed: every chunk was empty
            if "PATH_NOT_FOUND" not in str(e) and "UNABLE_TO_INFER_SCHEMA" not in str(e):
                raise
            schema = T.StructType([T.StructField(k, v) for k, v in parts.items()] + [T.StructField(c, T.StringType()) for c in cols])
            return spark.createDataFrame([], schema)
        extra = ["source_file"] if with_file else []
        return df.select(*parts, *cols, *extra)


def _bound_text(spec: EntitySpec, v: object) -> str:
    """A chunk bound for the source's statement; a fraction that the configured format would cut is kept."""
    if isinstance(v, dt.datetime):
        text = spec.watermark_strptime_format or "%Y-%m-%d %H:%M:%S.%f"
        return v.strftime("%Y-%m-%d %H:%M:%S.%f" if v != dt.datetime.strptime(v.strftime(text), text) else text)
    return str(v)


def extract(
    spark: SparkSession,
    spec: EntitySpec,
    source: StatementRunner,
    ctx: RunContext,
    landing_root: str,
    *,
    run_log_path: str,
    watermark_column: str | None = None,
    target: StatementRunner | None = None,
    overrides: Overrides | None = None,
    max_chunks: int | None = None,
    splits_per_chunk: int = 1,
    key_column: str | None = None,
    key_bounds: Sequence[int] = (),
) -> ExtractionRun:
    """Run one extraction of `spec` and land it under `landing_root`.

    Incremental runs resolve their start from the target with the configured
    watermark statement (the default when the target holds none), unless an override
    start is given, which is parsed by the declared type. `max_chunks` stops the run
    after that many chunks, as a throttle for long catch-ups. Sources read over
    connections get one range predicate per chunk (or `splits_per_chunk` per chunk),
    so the reach is read in parallel. A full extraction is read in the ranges of
    `key_column` between `key_bounds`, if given, and lands as one snapshot.
    """
    if spec.extraction_type not in ("incremental", "full"):
        raise ConfigError(spec.config_key, [f"not an extraction mode: {spec.extraction_type}"])
    if overrides is not None:
        spec = overrides.apply(spec)
    append_table(run_log_entry(spark, spec, ctx, overrides.as_log() if overrides else None), run_log_path)

    run = ExtractionRun(spec, ctx, landing_dir(spec, ctx, landing_root))
    variables = step_variables(spec, ctx)
    run.steps_run += run_setup_steps(source, spec.preparation_steps, variables)

    plan = None
    if spec.extraction_type == "incremental":
        if watermark_column is None:
            raise ValueError("an incremental extraction needs the watermark column of its source")
        if overrides is not None and overrides.start is not None:
            wm = Watermark(spec.parse_watermark(overrides.start), False)
        elif target is not None and spec.watermark_statement:
            sql = render(spec.watermark_statement, variables)
            wm = watermark_from_statement(target.query(sql), spec.parse_watermark(spec.watermark_default))
        else:
            wm = Watermark(spec.parse_watermark(spec.watermark_default), True)
        value = wm.value
        if spec.watermark_type == "datetime" and isinstance(value, str):
            value = spec.parse_watermark(value)
        if spec.watermark_type == "integer":
            plan = plan_integer(int(value), int(spec.chunk_size), int(spec.max_source_watermark_offset))
        else:
            plan = plan_datetime(value, int(spec.chunk_size), int(spec.max_source_watermark_offset), ctx.clock)
        plan = plan.limited(max_chunks)
        run.plan, run.watermark = plan, wm
        variables.update(lower_watermark_value=_bound_text(spec, plan.lower),
                         upper_watermark_value=_bound_text(spec, plan.ceiling))

    predicates = None
    if plan is not None and getattr(source, "parallel_ranges", False):
        predicates = chunk_predicates(watermark_column, plan, splits_per_chunk)
    elif plan is None and key_column is not None:
        predicates = range_predicates(key_column, key_bounds)
    persisted = run_extraction_steps(source, spec.extraction_steps, variables, predicates)
    run.steps_run += [s.sql for s, _ in persisted]
    run.persisted = len(persisted)
    for n, (step, rows) in enumerate(persisted):
        if plan is not None:
            rows = select_chunks(rows, watermark_column, plan)
        else:
            rows = rows.withColumn("iteration", F.lit(0))
        landed = conform(rows, spec.declared_names, ctx, keep=("iteration",))
        path = run.landing_path if len(persisted) == 1 else f"{run.landing_path}/step={step.priority}"
        write_landing(landed.select(*[c for c in landed.columns if c != "iteration"], "iteration"),
                      path, spec.output_file_type)
    return run
