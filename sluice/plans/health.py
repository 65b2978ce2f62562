"""Health-check jobs and reports over check definitions and the measurement history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.functions.timeslice import whole_minutes
from sluice.operators.audit import append_table
from sluice.operators.health import (
    MEASUREMENT_SCHEMA,
    RESULT_COLUMNS,
    HealthGateError,
    alarm,
    alarm_list,
    coverage_by_run,
    definition_problems,
    evaluate,
    latest_measurements,
    latest_pairs,
    qualified_name,
    row_count_gap,
    run_checks,
    select_checks,
)
from sluice.operators.ordering import dense_index
from sluice.operators.steps import render, step_variables
from sluice.plans.ledger import CLOCK, contract_run, ledger_spec
from sluice.session import new_workspace, read_table
from sluice.sources.sql import SparkSqlRunner
from sluice.spec import RunContext, ordered_steps

log = logging.getLogger(__name__)
TARGET_LABEL = "wh_prod"
SOURCE_SERVER = "srv01"


def _defs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "check_definitions")


def _measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "check_measurements")


def source_tables(spark: SparkSession, sf_dir: str) -> dict[str, DataFrame]:
    """The srv01 source tables the source checks read, built from the ledger.

    The ledger itself; its accounts, one per account id with the latest change of
    that account; and the rate table, which this source holds no rows for.
    """
    ledger = read_table(spark, sf_dir, "ledger_rows")
    accounts = ledger.filter(F.col("AccountId").isNotNull()).groupBy("AccountId").agg(
        F.max("ModifiedAt").alias("MODIFIEDAT"))
    rates = ledger.select(F.col("ModifiedAt").alias("MODIFIEDAT")).filter(F.lit(False))
    return {"FINANCE.DBO.LEDGER": ledger, "FINANCE.DBO.ACCOUNTS": accounts, "FINANCE.DBO.FX_RATES": rates}


def target_tables(spark: SparkSession, sf_dir: str, selected: DataFrame) -> dict[str, DataFrame]:
    """The warehouse tables the target checks read: the loaded ledger, and empty others."""
    landed = read_table(spark, sf_dir, "ledger_landed")
    ledger = landed.select(F.col("JOB_RUN_AT").try_cast("timestamp_ntz").alias("LOADED_AT"))
    empty = ledger.filter(F.lit(False))
    names = [r["NAME"] for r in selected.select(qualified_name().alias("NAME")).collect()]
    return {n: (ledger if n.upper() == "RAW_FIN.PUBLIC.LEDGER" else empty) for n in names}


def measure(spark: SparkSession, definitions: DataFrame, table_type: str, server: str,
            tables: dict[str, DataFrame], ctx: RunContext, root: str) -> DataFrame:
    """Run the enabled checks of one server, land one output per check, append the measurements.

    All measurements of the run are appended with one write, so they commit together.
    """
    selected = select_checks(definitions, table_type, server)
    runner = SparkSqlRunner(spark, tables)
    # one row per configured check: run every check once and land and append those rows
    rows = run_checks(spark, selected, runner, ctx, server).collect()
    measured = spark.createDataFrame(rows, MEASUREMENT_SCHEMA)
    landing = f"{root}/landing/health/{server}/{ctx.pipeline_run_id}/{ctx.job_run_id}"
    measured.write.mode("errorifexists").partitionBy("TABLE_ID").json(landing)
    append_table(measured, f"{root}/check_measurements")
    return spark.read.parquet(f"{root}/check_measurements").filter(F.col("PIPELINE_RUN_ID") == ctx.pipeline_run_id)


def source_health_check_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_workspace(spark, "source-health")
    return measure(spark, _defs(spark, sf_dir), "source", SOURCE_SERVER, source_tables(spark, sf_dir),
                   contract_run(), root)


def target_health_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = new_workspace(spark, "target-health")
    defs = _defs(spark, sf_dir)
    tables = target_tables(spark, sf_dir, select_checks(defs, "target", TARGET_LABEL))
    return measure(spark, defs, "target", TARGET_LABEL, tables, contract_run(), root)


def health_latest_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return latest_pairs(_defs(spark, sf_dir), _measurements(spark, sf_dir), TARGET_LABEL)


def health_check_evaluation(spark: SparkSession, sf_dir: str, fail_on_alarm: bool = False) -> DataFrame:
    """Evaluate the latest pairs, keep every result in the alert history, report alarms, then give the verdict."""
    history = f"{new_workspace(spark, 'health-evaluation')}/health_check_history"
    pairs = health_latest_pairs(spark, sf_dir)
    newest = _measurements(spark, sf_dir).agg(F.max(F.struct("LOG_DATETIME", "PIPELINE_RUN_ID"))["PIPELINE_RUN_ID"]).first()[0]
    coverage = health_coverage(spark, sf_dir).filter(F.col("PIPELINE_RUN_ID") == newest)
    gate(spark, evaluate(pairs, CLOCK, "run-001"), pairs, coverage, history, fail_on_alarm)
    return spark.read.parquet(history)


def health_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    return coverage_by_run(_defs(spark, sf_dir), _measurements(spark, sf_dir), TARGET_LABEL)


def health_alarm_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    pairs = health_latest_pairs(spark, sf_dir)
    return alarm_list(evaluate(pairs, CLOCK, "run-001"), pairs)


def check_definition_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    return definition_problems(_defs(spark, sf_dir))


def gate(spark: SparkSession, results: DataFrame, pairs: DataFrame, coverage: DataFrame, history_path: str,
         fail_on_alarm: bool = False) -> DataFrame:
    """Append every result to the alert history, then report alarms and fail only if configured.

    The history write completes before the verdict, so it is kept even when the gate
    raises.
    """
    append_table(results.select(*RESULT_COLUMNS), history_path)
    alarms = alarm_list(results, pairs)
    cov = coverage.filter(F.col("HEALTH_CHECK_ALARM")).select(
        F.lit("coverage_run").alias("kind"), F.lit(None).cast("bigint").alias("TGT_TABLE_ID"),
        F.col("PIPELINE_RUN_ID").alias("TGT_TABLE_NAME"),
        (F.col("TOTAL_TARGET_ENTRIES") - F.col("TOTAL_HEALTH_CHECK_ENTRIES")).cast("double").alias("value"),
        F.lit(0.0).alias("threshold"))
    found = alarms.unionByName(cov).collect()
    for a in found:
        log.warning("health alarm %s on %s: %s (threshold %s)", a["kind"], a["TGT_TABLE_NAME"], a["value"], a["threshold"])
    if found and fail_on_alarm:
        raise HealthGateError(f"{len(found)} health alarms raised")
    return alarms


def target_health_check_job(spark: SparkSession, sf_dir: str, fail_on_alarm: bool = False) -> DataFrame:
    """Measure targets, append the run to the history, evaluate, record alarms and give the verdict."""
    ctx = contract_run()
    root = new_workspace(spark, "target-health-job")
    spec = ledger_spec(spark, sf_dir, "configs/fin/srv01/ledger_v2.json")
    steps = SparkSqlRunner(spark, {}, run_setup=False)
    for step in ordered_steps(spec.load_steps):
        steps.execute(render(step.sql, step_variables(spec, ctx)))
    defs = _defs(spark, sf_dir)
    tables = target_tables(spark, sf_dir, select_checks(defs, "target", TARGET_LABEL))
    measure(spark, defs, "target", TARGET_LABEL, tables, ctx, root)
    history = _measurements(spark, sf_dir).unionByName(spark.read.parquet(f"{root}/check_measurements"))
    pairs = latest_pairs(defs, history, TARGET_LABEL)
    results = evaluate(pairs, ctx.clock, ctx.pipeline_run_id)
    coverage = coverage_by_run(defs, history, TARGET_LABEL).filter(F.col("PIPELINE_RUN_ID") == ctx.pipeline_run_id)
    gate(spark, results, pairs, coverage, f"{root}/health_check_history", fail_on_alarm)
    return spark.read.parquet(f"{root}/health_check_history")


def _per_run_latest(defs: DataFrame, measurements: DataFrame) -> DataFrame:
    defined = measurements.join(defs.select("TABLE_ID"), "TABLE_ID", "left_semi")
    return latest_measurements(defined, by=("PIPELINE_RUN_ID", "TABLE_ID"))


def run_freshness_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run and paired target: how far the target's newest row trails its source's newest change."""
    defs = _defs(spark, sf_dir)
    latest = _per_run_latest(defs, _measurements(spark, sf_dir))
    targets = select_checks(defs, "target", TARGET_LABEL).filter(F.col("SOURCE_TABLE_ID").isNotNull()).select(
        F.col("TABLE_ID").alias("TGT_TABLE_ID"), F.col("SOURCE_TABLE_ID").alias("SRC_TABLE_ID"))
    tgt = latest.select("PIPELINE_RUN_ID", F.col("TABLE_ID").alias("TGT_TABLE_ID"),
                        F.col("MAX_DATETIME").alias("TGT_MAX_DATETIME"))
    src = latest.select("PIPELINE_RUN_ID", F.col("TABLE_ID").alias("SRC_TABLE_ID"),
                        F.col("MAX_DATETIME").alias("SRC_MAX_DATETIME"))
    j = tgt.join(targets, "TGT_TABLE_ID").join(src, ["PIPELINE_RUN_ID", "SRC_TABLE_ID"])
    return j.select("PIPELINE_RUN_ID", "TGT_TABLE_ID", "SRC_MAX_DATETIME", "TGT_MAX_DATETIME",
                    whole_minutes(F.col("TGT_MAX_DATETIME"), F.col("SRC_MAX_DATETIME")).alias("lag_minutes"))


def alarm_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maximal runs of consecutive health-check runs in which a target kept its row-count alarm.

    Runs get consecutive positions in time order. A target with a threshold alarms in
    every run except those where both it and its source were measured and the gap
    stayed within the threshold, so the streaks are the gaps between those quiet runs.
    Only the quiet (target, run) pairs are materialised, never targets times runs.
    """
    defs = _defs(spark, sf_dir)
    measurements = _measurements(spark, sf_dir)
    runs = measurements.groupBy("PIPELINE_RUN_ID").agg(F.min("LOG_DATETIME").alias("run_time"))
    runs = dense_index(runs.withColumn("_o", F.struct("run_time", "PIPELINE_RUN_ID")), "_o", "pos").drop("_o")
    n_runs = runs.count()
    targets = select_checks(defs, "target", TARGET_LABEL).filter(F.col("ROW_COUNT_THRESHOLD_PERCENT").isNotNull()).select(
        F.col("TABLE_ID").alias("TGT_TABLE_ID"), F.col("SOURCE_TABLE_ID").alias("SRC_TABLE_ID"),
        F.col("ROW_COUNT_THRESHOLD_PERCENT").alias("threshold"))
    latest = _per_run_latest(defs, measurements)
    tgt = latest.select("PIPELINE_RUN_ID", F.col("TABLE_ID").alias("TGT_TABLE_ID"), F.col("TOTAL").alias("tgt"))
    src = latest.select("PIPELINE_RUN_ID", F.col("TABLE_ID").alias("SRC_TABLE_ID"), F.col("TOTAL").alias("src"))
    measured = tgt.join(targets, "TGT_TABLE_ID").join(src, ["PIPELINE_RUN_ID", "SRC_TABLE_ID"])
    quiet = measured.filter(alarm(row_count_gap(F.col("src"), F.col("tgt")), F.col("threshold")) == 0).join(
        runs.select("PIPELINE_RUN_ID", "pos"), "PIPELINE_RUN_ID").select("TGT_TABLE_ID", "pos")
    # a sentinel quiet run after the last one closes each target's final streak
    bounds = targets.select("TGT_TABLE_ID", F.lit(n_runs).cast("bigint").alias("pos"))
    marks = quiet.unionByName(bounds)
    w = Window.partitionBy("TGT_TABLE_ID").orderBy("pos")
    gaps = marks.select("TGT_TABLE_ID", (F.coalesce(F.lag("pos").over(w), F.lit(-1)) + 1).alias("a"),
                        (F.col("pos") - 1).alias("b")).filter(F.col("a") <= F.col("b"))
    first = runs.select(F.col("pos").alias("a"), F.col("PIPELINE_RUN_ID").alias("first_run"),
                        F.col("run_time").alias("first_time"))
    last = runs.select(F.col("pos").alias("b"), F.col("PIPELINE_RUN_ID").alias("last_run"),
                       F.col("run_time").alias("last_time"))
    return gaps.join(first, "a").join(last, "b").select(
        "TGT_TABLE_ID", "first_run", "last_run", "first_time", "last_time", (F.col("b") - F.col("a") + 1).alias("runs"))


def daily_table_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each table's size per measured day and the change from its previous measured day."""
    m = _measurements(spark, sf_dir).filter(F.col("TOTAL").isNotNull())
    daily = m.groupBy("TABLE_ID", F.to_date("LOG_DATETIME").alias("day")).agg(
        F.max(F.struct("LOG_DATETIME", "TOTAL")).alias("m")).select("TABLE_ID", "day", F.col("m.TOTAL").alias("total"))
    w = Window.partitionBy("TABLE_ID").orderBy("day")
    return daily.withColumn("change", F.col("total") - F.lag("total").over(w))


def _target_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    targets = _defs(spark, sf_dir).filter(F.col("TABLE_TYPE") == "target").select("TABLE_ID")
    m = _measurements(spark, sf_dir).filter(F.col("MAX_DATETIME").isNotNull()).join(targets, "TABLE_ID", "left_semi")
    return m.withColumn("age", whole_minutes(F.col("MAX_DATETIME"), F.col("LOG_DATETIME")))


def approx_freshness_percentiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Typical staleness of each target's newest row when measured, from mergeable quantile sketches."""
    q = F.percentile_approx("age", [0.5, 0.95], accuracy)
    return _target_ages(spark, sf_dir).groupBy("TABLE_ID").agg(F.count("*").alias("n"), q.alias("q")).select(
        "TABLE_ID", "n", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p95"))


def learned_row_count_baseline(spark: SparkSession, sf_dir: str, z_limit: float = 4.0) -> DataFrame:
    """Expected row count of each target table learned from its history, and outlying measurements."""
    targets = _defs(spark, sf_dir).filter(F.col("TABLE_TYPE") == "target").select("TABLE_ID")
    history = _measurements(spark, sf_dir).join(targets, "TABLE_ID", "left_semi")
    return row_count_baseline(history, z_limit)


def row_count_baseline(measurements: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Per measurement: the expected total from its table's trend, the residual and an outlier flag.

    Tables grow, so the baseline is a linear trend of the total over time, fitted per
    table with the regression aggregates (one map-side-combined pass). The fit is
    repeated without the points the first fit marks as outliers, so a few bad
    measurements do not drag the trend. A measurement is flagged when its residual
    exceeds `z_limit` standard deviations of the refitted residuals.
    """
    m = (measurements.filter(F.col("TOTAL").isNotNull()).dropDuplicates()
         .withColumn("x", F.unix_micros(F.col("LOG_DATETIME").cast("timestamp")) / F.lit(86_400e6)))

    def fit(rows: DataFrame) -> DataFrame:
        return rows.groupBy("TABLE_ID").agg(
            F.regr_slope("TOTAL", "x").alias("slope"), F.regr_intercept("TOTAL", "x").alias("intercept"),
            F.avg("TOTAL").alias("mean"), F.count("*").alias("points"))

    def residuals(rows: DataFrame, model: DataFrame) -> DataFrame:
        expected = F.coalesce(F.col("intercept") + F.col("slope") * F.col("x"), F.col("mean"))
        return rows.join(model, "TABLE_ID").withColumn("expected_total", expected).withColumn(
            "residual", F.col("TOTAL") - F.col("expected_total"))

    first = residuals(m, fit(m))
    spread1 = first.groupBy("TABLE_ID").agg(F.stddev_pop("residual").alias("sd1"))
    kept = first.join(spread1, "TABLE_ID").filter(
        (F.col("sd1") == 0) | (F.abs(F.col("residual")) <= F.lit(z_limit) * F.col("sd1"))).select(*m.columns)
    model = fit(kept)
    second = residuals(m, model)
    spread = residuals(kept, model).groupBy("TABLE_ID").agg(F.stddev_pop("residual").alias("sd"))
    out = second.join(spread, "TABLE_ID", "left")
    z = F.when(F.col("sd") > 0, F.col("residual") / F.col("sd"))
    return out.select(
        "TABLE_ID", "LOG_DATETIME", "TOTAL", F.round("expected_total", 1).alias("expected_total"),
        F.round("residual", 1).alias("residual"), F.round(z, 2).alias("z_score"),
        F.coalesce(F.abs(z) > F.lit(z_limit), F.lit(False)).alias("flagged"), "points")


# Reference SQL (DuckDB) stating what each health report returns.

_SELECTED_TARGETS = """
SELECT * FROM check_definitions WHERE TABLE_TYPE = 'target' AND ENABLED AND SERVER_NAME = 'wh_prod'
"""


def _latest_sql(measurements: str, by: str) -> str:
    """Latest measurement per `by` over defined table ids: log time, then total, then max time."""
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {by} ORDER BY LOG_DATETIME DESC, TOTAL DESC NULLS LAST,
         MAX_DATETIME DESC NULLS LAST, TABLE_NAME DESC, ENVIRONMENT DESC, JOB_RUN_ID DESC, PIPELINE_RUN_ID DESC) AS rn
  FROM {measurements} WHERE TABLE_ID IN (SELECT TABLE_ID FROM check_definitions)
) WHERE rn = 1
"""


def _pairs_sql(measurements: str) -> str:
    return f"""
WITH d AS ({_SELECTED_TARGETS}), latest AS ({_latest_sql(measurements, 'TABLE_ID')})
SELECT d.TABLE_ID AS TGT_TABLE_ID, d.DATABASE_NAME || '.' || d.SCHEMA_NAME || '.' || d.TABLE_NAME AS TGT_TABLE_NAME,
       d.SOURCE_TABLE_ID AS SRC_TABLE_ID, s.TOTAL AS SRC_ROW_COUNT, s.LOG_DATETIME AS SRC_LOG_DATETIME,
       t.TOTAL AS TGT_ROW_COUNT, t.MAX_DATETIME AS TGT_MAX_DATETIME, t.LOG_DATETIME AS TGT_LOG_DATETIME,
       d.ROW_COUNT_THRESHOLD_PERCENT, d.DATA_FRESHNESS_THRESHOLD
FROM d LEFT JOIN latest t ON t.TABLE_ID = d.TABLE_ID LEFT JOIN latest s ON s.TABLE_ID = d.SOURCE_TABLE_ID
"""


def _gap_sql(src: str, tgt: str) -> str:
    return (f"(CASE WHEN {src} IS NULL OR {tgt} IS NULL THEN NULL WHEN {src} = 0 AND {tgt} = 0 THEN 0.0::DOUBLE "
            f"WHEN {src} = 0 THEN 100.0::DOUBLE ELSE 100.0::DOUBLE * abs({src} - {tgt}) / {src} END)")


def _evaluation_sql(measurements: str) -> str:
    return f"""
WITH p AS ({_pairs_sql(measurements)}),
e AS (SELECT *, {_gap_sql('SRC_ROW_COUNT', 'TGT_ROW_COUNT')} AS gap,
             floor((epoch_us(TIMESTAMP '2026-07-02 00:00:00') - epoch_us(TGT_MAX_DATETIME)) / 60000000)::BIGINT AS age
      FROM p)
SELECT TIMESTAMP '2026-07-02 00:00:00' AS HEALTH_CHECK_DATETIME, TGT_TABLE_ID, TGT_TABLE_NAME, SRC_ROW_COUNT,
       TGT_ROW_COUNT, ROW_COUNT_THRESHOLD_PERCENT, gap AS ROW_COUNT_DIFFERENCE_PERCENTAGE,
       (CASE WHEN ROW_COUNT_THRESHOLD_PERCENT IS NOT NULL AND (gap IS NULL OR gap > ROW_COUNT_THRESHOLD_PERCENT)
             THEN 1 ELSE 0 END)::INTEGER AS ROW_COUNT_ALARM,
       TGT_MAX_DATETIME, DATA_FRESHNESS_THRESHOLD, age AS DATA_FRESHNESS_DIFFERENCE_MINUTES,
       (CASE WHEN DATA_FRESHNESS_THRESHOLD IS NOT NULL AND (age IS NULL OR age > DATA_FRESHNESS_THRESHOLD)
             THEN 1 ELSE 0 END)::INTEGER AS DATA_FRESHNESS_ALARM,
       'run-001' AS PIPELINE_RUN_ID
FROM e
"""


HEALTH_LATEST_PAIRS_SQL = _pairs_sql("check_measurements")

HEALTH_CHECK_EVALUATION_SQL = _evaluation_sql("check_measurements")

HEALTH_ALARM_LIST_SQL = f"""
WITH r AS ({HEALTH_CHECK_EVALUATION_SQL}), p AS ({HEALTH_LATEST_PAIRS_SQL}),
c AS (SELECT count(*) FILTER (WHERE TGT_LOG_DATETIME IS NULL
                              OR (SRC_TABLE_ID IS NOT NULL AND SRC_LOG_DATETIME IS NULL)) AS n FROM p)
SELECT 'row_count' AS kind, TGT_TABLE_ID, TGT_TABLE_NAME, ROW_COUNT_DIFFERENCE_PERCENTAGE::DOUBLE AS value,
       ROW_COUNT_THRESHOLD_PERCENT::DOUBLE AS threshold FROM r WHERE ROW_COUNT_ALARM = 1
UNION ALL
SELECT 'freshness', TGT_TABLE_ID, TGT_TABLE_NAME, DATA_FRESHNESS_DIFFERENCE_MINUTES::DOUBLE,
       DATA_FRESHNESS_THRESHOLD::DOUBLE FROM r WHERE DATA_FRESHNESS_ALARM = 1
UNION ALL
SELECT 'coverage', NULL::BIGINT, NULL::VARCHAR, n::DOUBLE, 0.0::DOUBLE FROM c WHERE n > 0
"""

HEALTH_COVERAGE_SQL = f"""
WITH d AS ({_SELECTED_TARGETS}),
m AS (SELECT DISTINCT PIPELINE_RUN_ID, TABLE_ID FROM check_measurements),
runs AS (SELECT DISTINCT PIPELINE_RUN_ID FROM check_measurements),
cov AS (SELECT r.PIPELINE_RUN_ID, (SELECT count(*) FROM d) AS TOTAL_TARGET_ENTRIES,
               (SELECT count(*) FROM d
                WHERE EXISTS (SELECT 1 FROM m WHERE m.PIPELINE_RUN_ID = r.PIPELINE_RUN_ID AND m.TABLE_ID = d.TABLE_ID)
                  AND (d.SOURCE_TABLE_ID IS NULL OR EXISTS (SELECT 1 FROM m WHERE m.PIPELINE_RUN_ID = r.PIPELINE_RUN_ID
                                                            AND m.TABLE_ID = d.SOURCE_TABLE_ID))
               ) AS TOTAL_HEALTH_CHECK_ENTRIES
        FROM runs r)
SELECT PIPELINE_RUN_ID, TOTAL_TARGET_ENTRIES::BIGINT AS TOTAL_TARGET_ENTRIES,
       TOTAL_HEALTH_CHECK_ENTRIES::BIGINT AS TOTAL_HEALTH_CHECK_ENTRIES,
       TOTAL_TARGET_ENTRIES <> TOTAL_HEALTH_CHECK_ENTRIES AS HEALTH_CHECK_ALARM
FROM cov
"""

CHECK_DEFINITION_VALIDATION_SQL = """
SELECT TABLE_ID, 'bad_table_type' AS problem FROM check_definitions WHERE TABLE_TYPE NOT IN ('source', 'target')
UNION ALL SELECT TABLE_ID, 'enabled_null' FROM check_definitions WHERE ENABLED IS NULL
UNION ALL SELECT TABLE_ID, 'unpaired_target' FROM check_definitions WHERE TABLE_TYPE = 'target' AND SOURCE_TABLE_ID IS NULL
UNION ALL SELECT d.TABLE_ID, 'source_not_found' FROM check_definitions d
          WHERE d.SOURCE_TABLE_ID IS NOT NULL AND NOT EXISTS (
              SELECT 1 FROM check_definitions s WHERE s.TABLE_ID = d.SOURCE_TABLE_ID AND s.TABLE_TYPE = 'source')
UNION ALL SELECT d.TABLE_ID, 'source_disabled' FROM check_definitions d
          JOIN check_definitions s ON s.TABLE_ID = d.SOURCE_TABLE_ID WHERE NOT coalesce(s.ENABLED, false)
UNION ALL SELECT TABLE_ID, 'no_thresholds' FROM check_definitions
          WHERE TABLE_TYPE = 'target' AND ROW_COUNT_THRESHOLD_PERCENT IS NULL AND DATA_FRESHNESS_THRESHOLD IS NULL
UNION ALL SELECT TABLE_ID, 'negative_threshold' FROM check_definitions
          WHERE ROW_COUNT_THRESHOLD_PERCENT < 0 OR DATA_FRESHNESS_THRESHOLD < 0
"""

RUN_FRESHNESS_LAG_SQL = f"""
WITH d AS ({_SELECTED_TARGETS}), pl AS ({_latest_sql('check_measurements', 'PIPELINE_RUN_ID, TABLE_ID')})
SELECT t.PIPELINE_RUN_ID, d.TABLE_ID AS TGT_TABLE_ID, s.MAX_DATETIME AS SRC_MAX_DATETIME,
       t.MAX_DATETIME AS TGT_MAX_DATETIME,
       floor((epoch_us(s.MAX_DATETIME) - epoch_us(t.MAX_DATETIME)) / 60000000)::BIGINT AS lag_minutes
FROM d JOIN pl t ON t.TABLE_ID = d.TABLE_ID
JOIN pl s ON s.TABLE_ID = d.SOURCE_TABLE_ID AND s.PIPELINE_RUN_ID = t.PIPELINE_RUN_ID
WHERE d.SOURCE_TABLE_ID IS NOT NULL
"""

ALARM_STREAKS_SQL = f"""
WITH runs AS (SELECT PIPELINE_RUN_ID, min(LOG_DATETIME) AS run_time FROM check_measurements GROUP BY 1),
o AS (SELECT *, row_number() OVER (ORDER BY run_time, PIPELINE_RUN_ID) - 1 AS pos FROM runs),
d AS (SELECT * FROM ({_SELECTED_TARGETS}) WHERE ROW_COUNT_THRESHOLD_PERCENT IS NOT NULL),
pl AS ({_latest_sql('check_measurements', 'PIPELINE_RUN_ID, TABLE_ID')}),
g AS (SELECT d.TABLE_ID AS TGT_TABLE_ID, d.SOURCE_TABLE_ID, d.ROW_COUNT_THRESHOLD_PERCENT AS thr, o.*
      FROM d CROSS JOIN o),
e AS (SELECT g.*, {_gap_sql('s.TOTAL', 't.TOTAL')} AS gap FROM g
      LEFT JOIN pl t ON t.PIPELINE_RUN_ID = g.PIPELINE_RUN_ID AND t.TABLE_ID = g.TGT_TABLE_ID
      LEFT JOIN pl s ON s.PIPELINE_RUN_ID = g.PIPELINE_RUN_ID AND s.TABLE_ID = g.SOURCE_TABLE_ID),
a AS (SELECT *, pos - row_number() OVER (PARTITION BY TGT_TABLE_ID ORDER BY pos) AS grp
      FROM e WHERE gap IS NULL OR gap > thr)
SELECT TGT_TABLE_ID, arg_min(PIPELINE_RUN_ID, pos) AS first_run, arg_max(PIPELINE_RUN_ID, pos) AS last_run,
       min(run_time) AS first_time, max(run_time) AS last_time, count(*) AS runs
FROM a GROUP BY TGT_TABLE_ID, grp
"""

DAILY_TABLE_GROWTH_SQL = """
WITH d AS (SELECT TABLE_ID, LOG_DATETIME::DATE AS day, TOTAL,
                  row_number() OVER (PARTITION BY TABLE_ID, LOG_DATETIME::DATE ORDER BY LOG_DATETIME DESC, TOTAL DESC) AS rn
           FROM check_measurements WHERE TOTAL IS NOT NULL)
SELECT TABLE_ID, day, TOTAL AS total, TOTAL - lag(TOTAL) OVER (PARTITION BY TABLE_ID ORDER BY day) AS change
FROM d WHERE rn = 1
"""

SOURCE_HEALTH_CHECK_JOB_SQL = """
WITH acc AS (SELECT AccountId, max(ModifiedAt) AS m FROM ledger_rows WHERE AccountId IS NOT NULL GROUP BY 1)
SELECT TIMESTAMP '2026-07-02 00:00:00' AS LOG_DATETIME, TABLE_ID,
       DATABASE_NAME || '.' || SCHEMA_NAME || '.' || TABLE_NAME AS TABLE_NAME,
       (CASE TABLE_NAME WHEN 'LEDGER' THEN (SELECT count(*) FROM ledger_rows)
                        WHEN 'ACCOUNTS' THEN (SELECT count(*) FROM acc) ELSE 0 END)::BIGINT AS TOTAL,
       CASE TABLE_NAME WHEN 'LEDGER' THEN (SELECT max(ModifiedAt) FROM ledger_rows)
                       WHEN 'ACCOUNTS' THEN (SELECT max(m) FROM acc) END AS MAX_DATETIME,
       'srv01' AS ENVIRONMENT, 'job-001' AS JOB_RUN_ID, 'run-001' AS PIPELINE_RUN_ID
FROM check_definitions WHERE TABLE_TYPE = 'source' AND ENABLED AND SERVER_NAME = 'srv01'
"""

TARGET_HEALTH_MEASUREMENTS_SQL = """
SELECT TIMESTAMP '2026-07-02 00:00:00' AS LOG_DATETIME, TABLE_ID,
       DATABASE_NAME || '.' || SCHEMA_NAME || '.' || TABLE_NAME AS TABLE_NAME,
       (CASE WHEN upper(DATABASE_NAME || '.' || SCHEMA_NAME || '.' || TABLE_NAME) = 'RAW_FIN.PUBLIC.LEDGER'
             THEN (SELECT count(*) FROM ledger_landed) ELSE 0 END)::BIGINT AS TOTAL,
       CASE WHEN upper(DATABASE_NAME || '.' || SCHEMA_NAME || '.' || TABLE_NAME) = 'RAW_FIN.PUBLIC.LEDGER'
            THEN (SELECT max(TRY_CAST(JOB_RUN_AT AS TIMESTAMP)) FROM ledger_landed) END AS MAX_DATETIME,
       'wh_prod' AS ENVIRONMENT, 'job-001' AS JOB_RUN_ID, 'run-001' AS PIPELINE_RUN_ID
FROM check_definitions WHERE TABLE_TYPE = 'target' AND ENABLED AND SERVER_NAME = 'wh_prod'
"""

TARGET_HEALTH_CHECK_JOB_SQL = _evaluation_sql(
    f"(SELECT * FROM check_measurements UNION ALL ({TARGET_HEALTH_MEASUREMENTS_SQL}))")


def late_health_measurements(spark: SparkSession, sf_dir: str, hours: int = 24) -> DataFrame:
    """Measurements logged long after the rest of their health-check run.

    A run's measurements are normally logged within minutes; one logged more than
    `hours` after the run's first measurement was delayed, and using it as "latest"
    can hide a stale table. One row per such measurement with the delay in minutes.
    """
    m = _measurements(spark, sf_dir)
    first = m.groupBy("PIPELINE_RUN_ID").agg(F.min("LOG_DATETIME").alias("run_started_at"))
    delay = whole_minutes(F.col("run_started_at"), F.col("LOG_DATETIME"))
    return m.join(first, "PIPELINE_RUN_ID").withColumn("delay_minutes", delay).filter(
        F.col("delay_minutes") > F.lit(hours * 60)).select(
        "PIPELINE_RUN_ID", "TABLE_ID", "TABLE_NAME", "run_started_at", "LOG_DATETIME", "delay_minutes")


LATE_HEALTH_MEASUREMENTS_SQL = """
WITH f AS (SELECT PIPELINE_RUN_ID, min(LOG_DATETIME) AS run_started_at FROM check_measurements GROUP BY 1),
d AS (SELECT m.PIPELINE_RUN_ID, m.TABLE_ID, m.TABLE_NAME, f.run_started_at, m.LOG_DATETIME,
             floor((epoch_us(m.LOG_DATETIME) - epoch_us(f.run_started_at)) / 60000000)::BIGINT AS delay_minutes
      FROM check_measurements m JOIN f USING (PIPELINE_RUN_ID))
SELECT * FROM d WHERE delay_minutes > 24 * 60
"""


def health_history_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Alarm rates per target and week from the alert history, to tune thresholds; repeated rows count once."""
    history = read_table(spark, sf_dir, "alert_history").distinct()
    weekly = history.groupBy("TGT_TABLE_ID", F.to_date(F.date_trunc("week", "HEALTH_CHECK_DATETIME")).alias("week_start")).agg(
        F.count("*").alias("checks"), F.count_if(F.col("ROW_COUNT_ALARM") == 1).alias("row_count_alarms"),
        F.count_if(F.col("DATA_FRESHNESS_ALARM") == 1).alias("freshness_alarms"))
    return weekly.select("*", (F.col("row_count_alarms") / F.col("checks")).alias("row_count_alarm_rate"),
                         (F.col("freshness_alarms") / F.col("checks")).alias("freshness_alarm_rate"))


HEALTH_HISTORY_TREND_SQL = """
SELECT *, row_count_alarms / checks AS row_count_alarm_rate, freshness_alarms / checks AS freshness_alarm_rate
FROM (SELECT TGT_TABLE_ID, date_trunc('week', HEALTH_CHECK_DATETIME)::DATE AS week_start, count(*) AS checks,
             count(*) FILTER (ROW_COUNT_ALARM = 1) AS row_count_alarms,
             count(*) FILTER (DATA_FRESHNESS_ALARM = 1) AS freshness_alarms
      FROM (SELECT DISTINCT * FROM alert_history) GROUP BY ALL)
"""
