"""Streaming jobs run over a folder of arriving table files, until caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import reference_sql as R
from sluice.operators.health import select_checks
from sluice.plans.ledger import ledger_spec
from sluice.session import new_workspace, read_table
from sluice.streaming import jobs as S


def source(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> S.StreamSource:
    schema = read_table(spark, folder, table).schema
    return S.StreamSource(folder, table, schema, max_files_per_trigger)


def stream_document_slices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.document_slice_counts(spark, source(spark, sf_dir, "order_docs"), new_workspace(spark, "stream-slices"))


def stream_ledger_changes_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    declared = ledger_spec(spark, sf_dir).declared_schema()
    return S.ledger_changes_upsert(spark, source(spark, sf_dir, "ledger_landed"), declared,
                                   new_workspace(spark, "stream-upsert"))


def stream_landing_autoload(spark: SparkSession, sf_dir: str) -> DataFrame:
    declared = ledger_spec(spark, sf_dir).declared_schema()
    return S.landing_autoload(spark, source(spark, sf_dir, "ledger_landed"), declared,
                              new_workspace(spark, "stream-autoload"))


def stream_health_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.health_latest(spark, source(spark, sf_dir, "check_measurements"), new_workspace(spark, "stream-health"))


def stream_load_volume_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.load_volume_windows(spark, source(spark, sf_dir, "load_results"), new_workspace(spark, "stream-volume"))


def stream_run_log_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    return S.run_log_dedup(spark, source(spark, sf_dir, "run_log"), new_workspace(spark, "stream-runlog"))


def stream_silent_target_alarms(spark: SparkSession, sf_dir: str, server: str = "wh_prod") -> DataFrame:
    """Alarms for targets that stay silent for a day after their source was checked."""
    paired = select_checks(read_table(spark, sf_dir, "check_definitions"), "target", server).filter("SOURCE_TABLE_ID is not null")
    targets = paired.select(F.col("TABLE_ID").alias("TGT_TABLE_ID"), F.col("SOURCE_TABLE_ID").alias("SRC_TABLE_ID"))
    return S.silent_target_alarms(spark, source(spark, sf_dir, "check_measurements"), targets, new_workspace(spark, "stream-silence"))


# Reference SQL (DuckDB): the final state each stream reaches once every row has arrived.

STREAM_DOCUMENT_SLICES_SQL = f"""
SELECT created_at::DATE AS slice_date, {R.slice_label_sql('created_at', 60)} AS slice_label, count(*) AS documents
FROM order_docs WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_HEALTH_LATEST_SQL = """
SELECT TABLE_ID, LOG_DATETIME, TABLE_NAME, TOTAL, MAX_DATETIME, ENVIRONMENT, JOB_RUN_ID, PIPELINE_RUN_ID FROM (
  SELECT *, row_number() OVER (PARTITION BY TABLE_ID ORDER BY LOG_DATETIME DESC, TOTAL DESC NULLS LAST,
         MAX_DATETIME DESC NULLS LAST, TABLE_NAME DESC, ENVIRONMENT DESC, JOB_RUN_ID DESC, PIPELINE_RUN_ID DESC) AS rn
  FROM check_measurements) WHERE rn = 1
"""

STREAM_LOAD_VOLUME_WINDOWS_SQL = """
SELECT entity, date_trunc('hour', loaded_at) AS window_start, count(*) AS reports,
       coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded, count(*) FILTER (WHERE status = 'LOAD_FAILED') AS failed
FROM load_results GROUP BY 1, 2
"""

STREAM_RUN_LOG_DEDUP_SQL = "SELECT DISTINCT * FROM run_log"

STREAM_LANDING_AUTOLOAD_SQL = R.DECODABLE_ROWS

STREAM_LEDGER_CHANGES_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn, JOB_RUN_ID, JOB_RUN_AT, source_file) FROM (
  SELECT *, row_number() OVER (PARTITION BY TXNID ORDER BY MODIFIEDAT DESC NULLS LAST, JOB_RUN_AT DESC NULLS LAST,
                               ROWVERSION DESC NULLS LAST, PIPELINE_RUN_ID DESC) AS rn
  FROM ({R.DECODABLE_ROWS})) WHERE rn = 1
"""

STREAM_SILENT_TARGET_ALARMS_SQL = """
WITH s AS (SELECT m.PIPELINE_RUN_ID, d.TABLE_ID AS TGT_TABLE_ID, min(m.LOG_DATETIME) AS SRC_LOG_DATETIME
           FROM check_definitions d JOIN check_measurements m ON m.TABLE_ID = d.SOURCE_TABLE_ID
           WHERE d.TABLE_TYPE = 'target' AND d.ENABLED AND d.SERVER_NAME = 'wh_prod' GROUP BY 1, 2)
SELECT *, SRC_LOG_DATETIME + INTERVAL 24 HOUR AS ALARM_DATETIME FROM s
WHERE SRC_LOG_DATETIME + INTERVAL 24 HOUR < (SELECT max(LOG_DATETIME) FROM check_measurements)
  AND NOT EXISTS (SELECT 1 FROM check_measurements t WHERE t.PIPELINE_RUN_ID = s.PIPELINE_RUN_ID AND t.TABLE_ID = s.TGT_TABLE_ID
                  AND t.LOG_DATETIME <= s.SRC_LOG_DATETIME + INTERVAL 24 HOUR)
"""
