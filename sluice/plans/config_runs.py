"""Running every config of an entity as it stands, each by itself, with one report of what came of them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.audit import ROW_COUNT_SCHEMA, append_table, run_log_entry
from sluice.operators.configs import load_spec, validate_configs
from sluice.operators.conform import contract_report_columns
from sluice.plans.extract import extract
from sluice.plans.ledger import contract_run, source_runner
from sluice.session import new_workspace, read_table
from sluice.spec import RunContext

log = logging.getLogger(__name__)
OUTCOMES = "config_key string, outcome string, output_file_type string, outputs long, rows long"


def run_config(spark: SparkSession, configs: DataFrame, key: str, rows: DataFrame, watermark_columns: dict[str, str],
               ctx: RunContext, root: str) -> tuple[int, int]:
    """Run one valid config over its source rows; returns the outputs landed and the rows in them.

    Each output, one chunk of one persisted step, gets a line in the row-count audit. Health-check configs
    and those without a persisted step land nothing.
    """
    spec = load_spec(configs, key)
    if spec.extraction_type == "health_check":
        append_table(run_log_entry(spark, spec, ctx), f"{root}/run_log")
        return 0, 0
    run = extract(spark, spec, source_runner(spark, spec, rows), ctx, f"{root}/landing", run_log_path=f"{root}/run_log",
                  watermark_column=watermark_columns.get(spec.watermark_type))
    if not run.persisted:
        return 0, 0
    landed = run.landed(spark)
    parts = [c for c in ("step", "iteration") if c in landed.columns]
    note = F.concat_ws(", ", F.lit(key), *[F.concat(F.lit(f"{p} "), F.col(p)) for p in parts])
    outputs = landed.groupBy(*parts).agg(F.count("*").alias("rows")).select(
        F.lit(spec.entity).alias("entity"), F.lit(spec.source_server).alias("source_server"), F.col("rows").alias("total_rows_loaded"),
        F.lit(ctx.job_run_id).alias("JOB_RUN_ID"), F.lit(ctx.pipeline_run_id).alias("PIPELINE_RUN_ID"), note.alias("note"))
    append_table(outputs, f"{root}/row_counts")
    written = spark.read.schema(ROW_COUNT_SCHEMA).parquet(f"{root}/row_counts").filter(F.col("JOB_RUN_ID") == ctx.job_run_id)
    return tuple(written.agg(F.count("*"), F.coalesce(F.sum("total_rows_loaded"), F.lit(0))).first())


def run_configs(spark: SparkSession, configs: DataFrame, rows: DataFrame, watermark_columns: dict[str, str], root: str) -> DataFrame:
    """Run all of an entity's configs over its source rows; one that can't run or fails doesn't stop the others.

    The outcome is ``rejected`` for configs with errors, ``mismatch`` for those whose columns
    differ from the source's, ``failed`` if the run raised an error, else ``done``. Every run has a
    job id of its own, so its landing files, run log and row counts can be told apart.
    """
    matches = contract_report_columns(F.transform("target_columns", lambda c: c["name"]), rows.columns)["matches"]
    checked = configs.select("config_key", "output_file_type", matches.alias("matches")).join(validate_configs(configs), "config_key")
    report = []
    for n, c in enumerate(checked.orderBy("config_key").collect()):
        outcome, landed = "rejected" if not c.valid else "done" if c.matches else "mismatch", (0, 0)
        if outcome == "done":
            try:
                landed = run_config(spark, configs, c.config_key, rows, watermark_columns, contract_run(job=f"job-{n + 1:03}"), root)
            except Exception:
                log.exception("config %s failed", c.config_key)
                outcome = "failed"
        else:
            log.warning("config %s did not run: %s", c.config_key, ", ".join(c.errors) or "its columns don't match the source")
        report.append((c.config_key, outcome, c.output_file_type, *landed))
    return spark.createDataFrame(report, OUTCOMES)


def run_ledger_configs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every ledger config in its own mode and format over the source's rows."""
    configs = read_table(spark, sf_dir, "entity_configs").filter("entity = 'ledger'")
    return run_configs(spark, configs, read_table(spark, sf_dir, "ledger_rows"), {"datetime": "ModifiedAt", "integer": "TxnId"},
                       new_workspace(spark, "configs"))
