"""Audit trail: the run log written before each extraction and row-count records after loads."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.timeslice import ntz
from sluice.spec import FREE_PARAMETERS, IDENTITY_FIELDS, EntitySpec, RunContext

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("source_server", T.StringType()),
    T.StructField("data", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("JOB_RUN_ID", T.StringType()),
    T.StructField("PIPELINE_RUN_ID", T.StringType()),
])

ROW_COUNT_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("source_server", T.StringType()),
    T.StructField("total_rows_loaded", T.LongType()),
    T.StructField("JOB_RUN_ID", T.StringType()),
    T.StructField("PIPELINE_RUN_ID", T.StringType()),
    T.StructField("note", T.StringType()),
])


def run_log_entry(spark: SparkSession, spec: EntitySpec, ctx: RunContext,
                  extra: Mapping[str, object] | None = None) -> DataFrame:
    """One run-log row: identity, the run's parameters as JSON text, time and run ids.

    The JSON holds the five free parameters (empty text when unset), the five
    identity fields and any overrides the run was started with.
    """
    fields = [F.lit(ctx.parameter(p)).alias(p) for p in FREE_PARAMETERS]
    fields += [F.lit(getattr(spec, f)).cast("string").alias(f) for f in IDENTITY_FIELDS]
    fields += [F.lit(None if v is None else str(v)).cast("string").alias(k) for k, v in (extra or {}).items()]
    one = spark.range(1).select(
        F.lit(spec.entity).cast("string").alias("entity"),
        F.lit(spec.source_server).cast("string").alias("source_server"),
        F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("data"),
        ntz(ctx.clock).alias("created_at"),
        F.lit(ctx.job_run_id).alias("JOB_RUN_ID"),
        F.lit(ctx.pipeline_run_id).alias("PIPELINE_RUN_ID"),
    )
    return one


def append_table(df: DataFrame, path: str) -> None:
    """Append rows to an audit table stored as Parquet."""
    df.write.mode("append").parquet(path)


def row_count_entry(spark: SparkSession, entity: str, source_server: str, total: int, ctx: RunContext,
                    note: str | None = None) -> DataFrame:
    return spark.createDataFrame(
        [(entity, source_server, int(total), ctx.job_run_id, ctx.pipeline_run_id, note)], ROW_COUNT_SCHEMA
    )
