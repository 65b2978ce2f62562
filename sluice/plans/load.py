"""Load jobs: landed runs into typed targets, with row-count audit and re-run safety.

A load takes the landed rows of one or more runs, decodes them by the declared
types, drops whole runs that hold bad values, and publishes the rest with a single
write that replaces each published run's partition, so a failure before the commit
leaves the target as it was and a repeated load never doubles a run. Runs already
recorded as loaded in the row-count audit are skipped, which makes re-running a
load a no-op. The configured load steps run first, in priority order, with the
typed projection and the staged row total as template variables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators.audit import ROW_COUNT_SCHEMA, append_table
from sluice.operators.decode import BAD_VALUES, decode_landed
from sluice.operators.load import RUN, decode_runs, latest_versions, version_order
from sluice.operators.steps import render, step_variables
from sluice.session import ensure_checkpoint_dir
from sluice.sources.sql import StatementRunner
from sluice.spec import EntitySpec, RunContext, ordered_steps

log = logging.getLogger(__name__)
LOGGED_RUNS = 100  # rejected runs named in the log; the report lists all


def typed_columns_sql(spec: EntitySpec, sentinel: str = "NULL_VALUE") -> str:
    """The typed projection offered to load steps as ``{typed_columns}``."""
    parts = []
    for c in spec.target_columns:
        parts.append(f"TRY_CAST(NULLIF({c.normalized}, '{sentinel}') AS {c.spark_type.simpleString().upper()}) "
                     f"AS {c.normalized}")
    return ", ".join(parts)


@dataclass
class LoadReport:
    published: DataFrame  # rows appended by this load
    rejected: DataFrame   # rejected runs with their first bad value
    row_counts: DataFrame  # audit rows written by this load
    skipped_runs: DataFrame  # runs that an earlier load published


def loaded_runs(spark: SparkSession, row_count_path: str) -> DataFrame:
    """Runs the row-count audit records as loaded."""
    try:
        audit = spark.read.schema(ROW_COUNT_SCHEMA).parquet(row_count_path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], f"{RUN} string")
    return audit.filter(F.col("note") == "loaded").select(RUN).distinct()


def load_landed_runs(spark: SparkSession, landed: DataFrame, spec: EntitySpec, ctx: RunContext,
                     target_path: str, row_count_path: str, runner: StatementRunner | None = None) -> LoadReport:
    """Load every landed run not loaded before into the target at `target_path`.

    One aggregate pass decodes the landing and yields, per run, its rows, its bad
    values and the first of them. Which runs to publish is decided by joins with the
    row-count audit, so neither grows on the driver. A second pass writes the
    accepted runs' decoded rows at once.
    """
    same_run = F.col(RUN).eqNullSafe(F.col("_run"))  # rows without a run id are a run of their own
    done = loaded_runs(spark, row_count_path).select(F.col(RUN).alias("_run"), F.lit(True).alias("done"))
    decoded = decode_landed(landed, spec.declared_schema(), keep=[RUN, "JOB_RUN_ID", "JOB_RUN_AT", "source_file"])
    bad = F.col(BAD_VALUES)
    first_bad = F.when(F.size(bad) > 0, F.struct(F.col("source_file"), bad[0]["column"].alias("column"),
                                                   bad[0]["raw_value"].alias("raw_value")))
    stats = decoded.groupBy(RUN).agg(
        F.count("*").alias("rows"), F.count(F.when(F.size(bad) > 0, 1)).alias("bad_rows"),
        F.min(first_bad).alias("first_bad")).join(done, same_run, "left").drop("_run").withColumn(
        "note", F.when(F.col("done"), "skipped: already loaded").when(F.col("bad_rows") > 0, "rejected: bad values").otherwise("loaded"))
    ensure_checkpoint_dir(spark)
    stats = stats.checkpoint()  # fixed before the audit table changes
    accepted = stats.filter(F.col("note") == "loaded")
    total = accepted.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    if runner is not None:
        variables = step_variables(spec, ctx, typed_columns=typed_columns_sql(spec), total_rows_loaded=total)
        for step in ordered_steps(spec.load_steps):
            runner.execute(render(step.sql, variables))

    cols = spec.declared_names + ["PIPELINE_RUN_ID", "JOB_RUN_ID", "JOB_RUN_AT"]
    published = decoded.join(accepted.select(F.col(RUN).alias("_run")), same_run, "left_semi").withColumn(
        "JOB_RUN_AT", F.col("JOB_RUN_AT").try_cast("timestamp_ntz")).select(*cols)
    # Group each run's rows into few, reasonably sized files; adaptive execution splits a
    # run that is too large for one task.
    published = published.hint("rebalance", RUN)
    # One partition per run, replaced as a whole: if a load dies after publishing but
    # before its audit rows, loading the run again rewrites it instead of adding it twice.
    (published.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(RUN).parquet(target_path))

    counts = stats.select(
        F.lit(spec.entity).alias("entity"), F.lit(spec.source_server).alias("source_server"),
        F.when(F.col("note") == "loaded", F.col("rows")).otherwise(0).cast("bigint").alias("total_rows_loaded"),
        F.lit(ctx.job_run_id).alias("JOB_RUN_ID"), RUN, "note")
    append_table(counts, row_count_path)
    rejected = stats.filter(F.col("note").startswith("rejected")).select(RUN, F.col("bad_rows").cast("bigint").alias("bad_rows"), "first_bad.*")
    for r in rejected.orderBy(RUN).limit(LOGGED_RUNS).collect():
        log.warning("run %s rejected: %s holds %r in %s", r[RUN], r["column"], r["raw_value"], r["source_file"])
    if total == 0:
        log.warning("load of %s in %s loaded zero rows", spec.entity, ctx.pipeline_run_id)
    skipped = stats.filter(F.col("note").startswith("skipped")).select(RUN)
    return LoadReport(read_target(spark, target_path, spec), rejected, counts, skipped)


def read_target(spark: SparkSession, target_path: str, spec: EntitySpec) -> DataFrame:
    """A loaded target by its declared types; run ids stay text, and a target without rows is empty."""
    fields = {f.name: f for f in spec.declared_schema().fields}
    for name, kind in ((RUN, T.StringType()), ("JOB_RUN_ID", T.StringType()), ("JOB_RUN_AT", T.TimestampNTZType())):
        fields[name] = T.StructField(name, kind)
    schema = T.StructType(list(fields.values()))
    try:
        return spark.read.schema(schema).parquet(target_path).select(*schema.names)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], schema)


def upsert_latest(spark: SparkSession, landed: DataFrame, spec: EntitySpec, target_path: str | None,
                  key: str = "TXNID") -> DataFrame:
    """Merge the accepted landed versions into the keyed target, keeping the newest version.

    The existing target (if any) and the new versions are unioned and reduced to the
    greatest version per key, so applying runs in any order, or one run twice, gives
    the same target.
    """
    decoded = decode_runs(landed, spec.declared_schema())
    payload = spec.declared_names + [RUN]
    new = decoded.accepted.select(*payload, "JOB_RUN_AT")
    if target_path is not None:
        try:
            current = spark.read.parquet(target_path)
            new = new.unionByName(current.select(*payload, "JOB_RUN_AT"))
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
    merged = latest_versions(new, key, version_order(), payload + ["JOB_RUN_AT"])
    return merged.select(*payload, "JOB_RUN_AT")
