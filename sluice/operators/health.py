"""Health checks: measuring tables, pairing targets with their sources, alarms and the gate.

A check definition names a table and a statement returning its row count and newest
change time. Measurements accumulate in a history table. Each checked target is
paired with its source through ``SOURCE_TABLE_ID``; the latest measurements of both
give a row-count gap and a freshness age, which are compared with the target's
thresholds. A null threshold turns its alarm off; otherwise a missing measurement
alarms, and a value alarms only when it exceeds its threshold strictly.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.timeslice import ntz, whole_minutes
from sluice.operators.steps import render
from sluice.sources.sql import StatementRunner
from sluice.spec import RunContext

MEASUREMENT_SCHEMA = T.StructType([
    T.StructField("LOG_DATETIME", T.TimestampNTZType()),
    T.StructField("TABLE_ID", T.LongType()),
    T.StructField("TABLE_NAME", T.StringType()),
    T.StructField("TOTAL", T.LongType()),
    T.StructField("MAX_DATETIME", T.TimestampNTZType()),
    T.StructField("ENVIRONMENT", T.StringType()),
    T.StructField("JOB_RUN_ID", T.StringType()),
    T.StructField("PIPELINE_RUN_ID", T.StringType()),
])

RESULT_COLUMNS = (
    "HEALTH_CHECK_DATETIME", "TGT_TABLE_ID", "TGT_TABLE_NAME", "SRC_ROW_COUNT", "TGT_ROW_COUNT",
    "ROW_COUNT_THRESHOLD_PERCENT", "ROW_COUNT_DIFFERENCE_PERCENTAGE", "ROW_COUNT_ALARM", "TGT_MAX_DATETIME",
    "DATA_FRESHNESS_THRESHOLD", "DATA_FRESHNESS_DIFFERENCE_MINUTES", "DATA_FRESHNESS_ALARM", "PIPELINE_RUN_ID",
)


class HealthGateError(RuntimeError):
    """Raised after the history is written when alarms exist and the job must fail on them."""


def qualified_name(prefix: str = "") -> Column:
    return F.concat_ws(".", F.col(f"{prefix}DATABASE_NAME"), F.col(f"{prefix}SCHEMA_NAME"), F.col(f"{prefix}TABLE_NAME"))


def select_checks(definitions: DataFrame, table_type: str, server: str) -> DataFrame:
    """Enabled definitions of one type (exact text) for one server or target label."""
    return definitions.filter(
        (F.col("TABLE_TYPE") == table_type) & F.coalesce(F.col("ENABLED"), F.lit(False)) & (F.col("SERVER_NAME") == server)
    )


def run_checks(spark: SparkSession, selected: DataFrame, runner: StatementRunner, ctx: RunContext,
               environment: str) -> DataFrame:
    """Run each selected check's statement, with the definition's names filled in, and stamp its result with the run identity.

    Definitions are configuration, so the selected few are fetched to plan one small
    aggregate query per check; the queries are unioned into one job.
    """
    parts = []
    for d in selected.select("*", qualified_name().alias("NAME")).collect():
        names = {n: d[n] for n in ("DATABASE_NAME", "SCHEMA_NAME", "TABLE_NAME", "SERVER_NAME")}
        names |= {n.lower(): v for n, v in names.items()}
        result = runner.query(render(d["SQL_STATEMENT"], names))
        parts.append(result.select(
            ntz(ctx.clock).alias("LOG_DATETIME"),
            F.lit(d["TABLE_ID"]).cast("bigint").alias("TABLE_ID"),
            F.lit(d["NAME"]).alias("TABLE_NAME"),
            F.col("TOTAL").cast("bigint").alias("TOTAL"),
            F.col("MAX_DATETIME").cast("timestamp_ntz").alias("MAX_DATETIME"),
            F.lit(environment).alias("ENVIRONMENT"),
            F.lit(ctx.job_run_id).alias("JOB_RUN_ID"),
            F.lit(ctx.pipeline_run_id).alias("PIPELINE_RUN_ID"),
        ))
    if not parts:
        return spark.createDataFrame([], MEASUREMENT_SCHEMA)
    return reduce(DataFrame.unionByName, parts)


def latest_measurements(measurements: DataFrame, by: tuple[str, ...] = ("TABLE_ID",)) -> DataFrame:
    """The latest measurement per group: greatest log time, then greatest total, then newest max time.

    Exact repeats collapse in the ``max``; the aggregate combines map-side.
    """
    rest = [c for c in MEASUREMENT_SCHEMA.fieldNames() if c not in by and c not in ("LOG_DATETIME", "TOTAL", "MAX_DATETIME")]
    best = measurements.groupBy(*by).agg(
        F.max(F.struct("LOG_DATETIME", "TOTAL", "MAX_DATETIME", *rest)).alias("m"))
    return best.select(*by, "m.*")


def latest_pairs(definitions: DataFrame, measurements: DataFrame, server: str = "wh_prod") -> DataFrame:
    """Latest source and target measurements of each selected target, side by side with its thresholds."""
    targets = select_checks(definitions, "target", server)
    defined = measurements.join(definitions.select("TABLE_ID"), "TABLE_ID", "left_semi")
    latest = latest_measurements(defined)
    tgt = latest.select(F.col("TABLE_ID").alias("TGT_TABLE_ID"), F.col("TOTAL").alias("TGT_ROW_COUNT"),
                        F.col("MAX_DATETIME").alias("TGT_MAX_DATETIME"), F.col("LOG_DATETIME").alias("TGT_LOG_DATETIME"))
    src = latest.select(F.col("TABLE_ID").alias("SRC_TABLE_ID"), F.col("TOTAL").alias("SRC_ROW_COUNT"),
                        F.col("LOG_DATETIME").alias("SRC_LOG_DATETIME"))
    t = targets.select(F.col("TABLE_ID").alias("TGT_TABLE_ID"), qualified_name().alias("TGT_TABLE_NAME"),
                       F.col("SOURCE_TABLE_ID").alias("SRC_TABLE_ID"), "ROW_COUNT_THRESHOLD_PERCENT",
                       "DATA_FRESHNESS_THRESHOLD")
    j = t.join(tgt, "TGT_TABLE_ID", "left").join(src, "SRC_TABLE_ID", "left")
    return j.select("TGT_TABLE_ID", "TGT_TABLE_NAME", "SRC_TABLE_ID", "SRC_ROW_COUNT", "SRC_LOG_DATETIME",
                    "TGT_ROW_COUNT", "TGT_MAX_DATETIME", "TGT_LOG_DATETIME", "ROW_COUNT_THRESHOLD_PERCENT",
                    "DATA_FRESHNESS_THRESHOLD")


def row_count_gap(src: Column, tgt: Column) -> Column:
    """Percentage gap: 0 when both counts are 0, 100 when only the source is 0, null if either is."""
    return (F.when(src.isNull() | tgt.isNull(), F.lit(None))
            .when((src == 0) & (tgt == 0), F.lit(0.0))
            .when(src == 0, F.lit(100.0))
            .otherwise(F.lit(100.0) * F.abs(src - tgt) / src)).cast("double")


def alarm(value: Column, threshold: Column) -> Column:
    """1 when the threshold is set and the value exceeds it strictly or is missing, else 0."""
    return F.when(threshold.isNotNull() & (value.isNull() | (value > threshold)), 1).otherwise(0).cast("int")


def evaluate(pairs: DataFrame, clock: dt.datetime, pipeline_run_id: str) -> DataFrame:
    """The 13 result columns of every selected target, alarming or not."""
    gap = row_count_gap(F.col("SRC_ROW_COUNT"), F.col("TGT_ROW_COUNT"))
    age = whole_minutes(F.col("TGT_MAX_DATETIME"), ntz(clock))
    df = pairs.select(
        ntz(clock).alias("HEALTH_CHECK_DATETIME"), "TGT_TABLE_ID", "TGT_TABLE_NAME", "SRC_ROW_COUNT", "TGT_ROW_COUNT",
        "ROW_COUNT_THRESHOLD_PERCENT", gap.alias("ROW_COUNT_DIFFERENCE_PERCENTAGE"), "TGT_MAX_DATETIME",
        "DATA_FRESHNESS_THRESHOLD", age.alias("DATA_FRESHNESS_DIFFERENCE_MINUTES"),
        F.lit(pipeline_run_id).alias("PIPELINE_RUN_ID"),
    )
    df = df.withColumn("ROW_COUNT_ALARM", alarm(F.col("ROW_COUNT_DIFFERENCE_PERCENTAGE"), F.col("ROW_COUNT_THRESHOLD_PERCENT")))
    df = df.withColumn("DATA_FRESHNESS_ALARM",
                       alarm(F.col("DATA_FRESHNESS_DIFFERENCE_MINUTES"), F.col("DATA_FRESHNESS_THRESHOLD")))
    return df.select(*RESULT_COLUMNS)


def missing_needed(pairs: DataFrame) -> Column:
    """A target lacks a needed latest measurement: its own, or its paired source's."""
    return F.col("TGT_LOG_DATETIME").isNull() | (F.col("SRC_TABLE_ID").isNotNull() & F.col("SRC_LOG_DATETIME").isNull())


def alarm_list(results: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per raised alarm: row_count and freshness per target, and one coverage row."""
    rc = results.filter(F.col("ROW_COUNT_ALARM") == 1).select(
        F.lit("row_count").alias("kind"), "TGT_TABLE_ID", "TGT_TABLE_NAME",
        F.col("ROW_COUNT_DIFFERENCE_PERCENTAGE").cast("double").alias("value"),
        F.col("ROW_COUNT_THRESHOLD_PERCENT").cast("double").alias("threshold"))
    fr = results.filter(F.col("DATA_FRESHNESS_ALARM") == 1).select(
        F.lit("freshness").alias("kind"), "TGT_TABLE_ID", "TGT_TABLE_NAME",
        F.col("DATA_FRESHNESS_DIFFERENCE_MINUTES").cast("double").alias("value"),
        F.col("DATA_FRESHNESS_THRESHOLD").cast("double").alias("threshold"))
    cov = pairs.agg(F.count(F.when(missing_needed(pairs), 1)).alias("n")).filter(F.col("n") > 0).select(
        F.lit("coverage").alias("kind"), F.lit(None).cast("bigint").alias("TGT_TABLE_ID"),
        F.lit(None).cast("string").alias("TGT_TABLE_NAME"), F.col("n").cast("double").alias("value"),
        F.lit(0.0).alias("threshold"))
    return rc.unionByName(fr).unionByName(cov)


def coverage_by_run(definitions: DataFrame, measurements: DataFrame, server: str = "wh_prod") -> DataFrame:
    """Per run: configured targets, targets whose needed measurements the run produced, alarm."""
    targets = select_checks(definitions, "target", server).select(
        F.col("TABLE_ID").alias("TGT"), F.col("SOURCE_TABLE_ID").alias("SRC"))
    n_targets = targets.count()
    measured = measurements.select("PIPELINE_RUN_ID", "TABLE_ID").distinct()
    own = measured.join(targets, measured["TABLE_ID"] == targets["TGT"], "inner").select("PIPELINE_RUN_ID", "TGT", "SRC")
    src_seen = measured.select("PIPELINE_RUN_ID", F.col("TABLE_ID").alias("SRC"), F.lit(True).alias("seen"))
    covered = own.join(src_seen, ["PIPELINE_RUN_ID", "SRC"], "left").filter(
        F.col("SRC").isNull() | F.col("seen").isNotNull())
    per_run = covered.groupBy("PIPELINE_RUN_ID").agg(F.countDistinct("TGT").alias("TOTAL_HEALTH_CHECK_ENTRIES"))
    runs = measurements.select("PIPELINE_RUN_ID").distinct()
    out = runs.join(per_run, "PIPELINE_RUN_ID", "left").select(
        "PIPELINE_RUN_ID", F.lit(n_targets).cast("bigint").alias("TOTAL_TARGET_ENTRIES"),
        F.coalesce("TOTAL_HEALTH_CHECK_ENTRIES", F.lit(0)).cast("bigint").alias("TOTAL_HEALTH_CHECK_ENTRIES"))
    return out.withColumn("HEALTH_CHECK_ALARM", F.col("TOTAL_TARGET_ENTRIES") != F.col("TOTAL_HEALTH_CHECK_ENTRIES"))


def definition_problems(definitions: DataFrame) -> DataFrame:
    """Malformed or unevaluable definitions, one row per (TABLE_ID, problem)."""
    d = definitions.alias("d")
    src = definitions.select(F.col("TABLE_ID").alias("S_ID"), F.col("TABLE_TYPE").alias("S_TYPE"),
                             F.col("ENABLED").alias("S_ENABLED"))
    j = d.join(src, F.col("d.SOURCE_TABLE_ID") == F.col("S_ID"), "left")
    is_target = F.col("TABLE_TYPE") == "target"
    paired = F.col("SOURCE_TABLE_ID").isNotNull()
    rules: Mapping[str, Column] = {
        "bad_table_type": ~F.col("TABLE_TYPE").isin("source", "target"),
        "enabled_null": F.col("ENABLED").isNull(),
        "unpaired_target": is_target & ~paired,
        "source_not_found": paired & ~F.coalesce(F.col("S_TYPE") == "source", F.lit(False)),
        "source_disabled": paired & F.col("S_ID").isNotNull() & ~F.coalesce(F.col("S_ENABLED"), F.lit(False)),
        "no_thresholds": is_target & F.col("ROW_COUNT_THRESHOLD_PERCENT").isNull() & F.col("DATA_FRESHNESS_THRESHOLD").isNull(),
        "negative_threshold": (F.col("ROW_COUNT_THRESHOLD_PERCENT") < 0) | (F.col("DATA_FRESHNESS_THRESHOLD") < 0),
    }
    found = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in rules.items()])
    return j.select(F.col("d.TABLE_ID").alias("TABLE_ID"), F.explode(F.array_compact(found)).alias("problem"))
