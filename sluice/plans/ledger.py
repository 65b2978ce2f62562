"""Jobs and reports for a relational entity: the finance ledger.

The ledger arrives as the result of its extraction statement (``ledger_rows``) and as
landing files that earlier runs wrote (``ledger_landed``). The functions here run
the extraction modes over it, load landed runs into typed targets, and produce the
landing and reconciliation reports a data team uses to run the entity.
"""

from __future__ import annotations

import datetime as dt
import itertools
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import reference_sql as R
from sluice.functions.timeslice import ntz, whole_minutes
from sluice.operators.configs import load_spec
from sluice.operators.decode import decode_landed, require_decoded
from sluice.plans.extract import ExtractionRun, Overrides, extract
from sluice.session import new_workspace, read_table
from sluice.sources.sql import SparkSqlRunner
from sluice.spec import EntitySpec, RunContext, Step

CLOCK = dt.datetime(2026, 7, 2)
LEDGER_CONFIG = "configs/fin/srv01/ledger.json"
LEDGER_FULL_CONFIG = "configs/fin/srv01/ledger_v1.json"
WATERMARK_COLUMN = "ModifiedAt"


def contract_run(pipeline: str = "run-001", job: str = "job-001", clock: dt.datetime = CLOCK) -> RunContext:
    return RunContext(pipeline, job, clock)


def ledger_spec(spark: SparkSession, sf_dir: str, config_key: str = LEDGER_CONFIG) -> EntitySpec:
    return load_spec(read_table(spark, sf_dir, "entity_configs"), config_key)


def source_runner(spark: SparkSession, spec: EntitySpec, rows: DataFrame) -> SparkSqlRunner:
    """Statements against ``{source_schema}.{entity}`` run on the given source rows.

    The configs' setup statements are written for the source database's session and
    are recorded rather than run.
    """
    return SparkSqlRunner(spark, {f"{spec.source_schema}.{spec.entity}": rows}, run_setup=False)


def target_runner(spark: SparkSession, spec: EntitySpec, target: DataFrame) -> SparkSqlRunner:
    """Statements against the target table, such as the configured watermark query."""
    names = {f"{spec.target_schema}.{spec.target_table}": target}
    return SparkSqlRunner(spark, names)


def extract_ledger(spark: SparkSession, spec: EntitySpec, ledger: DataFrame, ctx: RunContext, root: str,
                   target: DataFrame | None = None, watermark_column: str = WATERMARK_COLUMN,
                   **kw) -> ExtractionRun:
    return extract(
        spark, spec, source_runner(spark, spec, ledger), ctx, f"{root}/landing",
        run_log_path=f"{root}/run_log", watermark_column=watermark_column,
        target=target_runner(spark, spec, target) if target is not None else None, **kw,
    )


def incremental_extract_datetime_from(spark: SparkSession, sf_dir: str, target: DataFrame,
                                      ctx: RunContext | None = None) -> tuple[ExtractionRun, EntitySpec]:
    """Incremental datetime extraction of the ledger resuming from what `target` holds."""
    spec = ledger_spec(spark, sf_dir)
    root = new_workspace(spark, "incremental-datetime")
    ledger = read_table(spark, sf_dir, "ledger_rows")
    run = extract_ledger(spark, spec, ledger, ctx or contract_run(), root, target=target)
    return run, spec


def summarize_chunks(spark: SparkSession, run: ExtractionRun) -> DataFrame:
    """Per non-empty chunk: rows, amount total and change-time range, from the landed text."""
    landed = run.landed(spark)
    typed = decode_landed(landed, run.spec.declared_schema(), keep=["iteration"])
    return typed.groupBy("iteration").agg(
        F.count("*").alias("rows"),
        F.sum("AMOUNT").cast("decimal(38,2)").alias("total_amount"),
        F.min("MODIFIEDAT").alias("first_modified"),
        F.max("MODIFIEDAT").alias("last_modified"),
    )


def integer_spec(spec: EntitySpec, size: int, offset: int) -> EntitySpec:
    """The ledger entity extracted by its integer key instead of its change time."""
    statement = ("SELECT * FROM {source_schema}.", "{entity}", " WHERE TXNID > {lower_watermark_value}",
                 " AND TXNID <= {upper_watermark_value}")
    return replace(
        spec, watermark_type="integer", watermark_statement="SELECT MAX(TXNID) FROM {target_schema}.{target_table}",
        watermark_default="0", watermark_strptime_format=None, chunk_size=size, max_source_watermark_offset=offset,
        extraction_steps=(Step(12, statement, None, True),),
    )


def incremental_extract_integer_from(spark: SparkSession, sf_dir: str, target: DataFrame, size: int = 20_000,
                                     offset: int = 50_000) -> ExtractionRun:
    spec = integer_spec(ledger_spec(spark, sf_dir), size, offset)
    root = new_workspace(spark, "incremental-integer")
    ledger = read_table(spark, sf_dir, "ledger_rows")
    return extract_ledger(spark, spec, ledger, contract_run(), root, target=target, watermark_column="TxnId")


def full_extract_as(spark: SparkSession, sf_dir: str, fmt: str | None = None) -> ExtractionRun:
    """Full snapshot of the ledger as iteration 0, in the configured or the given format."""
    spec = ledger_spec(spark, sf_dir, LEDGER_FULL_CONFIG)
    if fmt is not None:
        spec = replace(spec, output_file_type=fmt)
    root = new_workspace(spark, f"full-{spec.output_file_type}")
    return extract_ledger(spark, spec, read_table(spark, sf_dir, "ledger_rows"), contract_run(), root)


def full_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ledger landed as iteration 0 in the configured format (CSV), read back as text."""
    return full_extract_as(spark, sf_dir).landed(spark)


def balanced_bounds(rows: DataFrame, key: str, ranges: int, accuracy: int = 100_000) -> list[int]:
    """Keys that cut `rows` into at most `ranges` ranges of similar row counts, however unevenly keys are spread.

    One pass over the key column with a mergeable quantile sketch; only the bounds reach the driver.
    """
    shares = [i / ranges for i in range(1, ranges)]
    cuts, last = rows.agg(F.percentile_approx(key, shares, accuracy), F.max(key)).first()
    return sorted({int(c) for c in cuts or () if c < last})


def full_extract_key_ranges(spark: SparkSession, sf_dir: str, ranges: int = 16) -> DataFrame:
    """The whole ledger extracted in key ranges that can be read side by side; rows per range."""
    spec = replace(ledger_spec(spark, sf_dir, LEDGER_FULL_CONFIG), output_file_type="parquet")
    ledger = read_table(spark, sf_dir, "ledger_rows")
    bounds = balanced_bounds(ledger, "TxnId", ranges)
    run = extract_ledger(spark, spec, ledger, contract_run(), new_workspace(spark, "full-ranges"),
                         key_column="TxnId", key_bounds=bounds)
    edges = [None, *bounds, None]
    listed = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(len(bounds) + 1)],
                                   "range_number int, lower_key bigint, upper_key bigint")
    key = F.col("TXNID").try_cast("bigint")
    below = F.array(*[F.lit(b) for b in bounds]) if bounds else F.array().cast("array<bigint>")
    number = F.coalesce(F.size(F.filter(below, lambda b: b < key)), F.lit(0))
    counts = run.landed(spark).groupBy(number.alias("range_number")).agg(F.count("*").alias("rows"))
    return listed.join(counts, "range_number", "left").select(
        "range_number", "lower_key", "upper_key", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def roundtrip(spark: SparkSession, sf_dir: str, fmt: str) -> DataFrame:
    """Full-extract the ledger in `fmt`, then load it back by the declared types."""
    run = full_extract_as(spark, sf_dir, fmt)
    return require_decoded(decode_landed(run.landed(spark), run.spec.declared_schema()))


def extract_land_load_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    return roundtrip(spark, sf_dir, "parquet")


def landing_roundtrip_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    return roundtrip(spark, sf_dir, "csv")


def landing_roundtrip_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    return roundtrip(spark, sf_dir, "json")


def backfill_extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Re-extract from an overridden start, type, format and reach, ignoring the target."""
    spec = ledger_spec(spark, sf_dir)
    root = new_workspace(spark, "backfill")
    overrides = Overrides(start="2026-02-01 00:00:00", watermark_type="datetime",
                          strptime_format="%Y-%m-%d %H:%M:%S", offset=45)
    run = extract_ledger(spark, spec, read_table(spark, sf_dir, "ledger_rows"), contract_run(), root,
                         overrides=overrides)
    return run.landed(spark)


def load_into(spark: SparkSession, run: ExtractionRun, target_path: str) -> DataFrame:
    """Load one run's landing into the typed target and return the target."""
    typed = require_decoded(decode_landed(run.landed(spark), run.spec.declared_schema()))
    typed.write.mode("append").parquet(target_path)
    return spark.read.parquet(target_path)


def extract_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A run stopped after two chunks, then a restart resolving its start from the target.

    Run 1 lands chunks 0 and 1 from 2026-03-01 and those rows are loaded. Run 2
    resolves its watermark from the loaded target, so together the two runs land
    every change once and the stopped run's landing is kept as it is.
    """
    spec = ledger_spec(spark, sf_dir)
    ledger = read_table(spark, sf_dir, "ledger_rows")
    root = new_workspace(spark, "restart")
    w1 = "2026-03-01 00:00:00.000000"
    run1 = extract_ledger(spark, spec, ledger, contract_run("run-001", "job-001"), root,
                          overrides=Overrides(start=w1), max_chunks=2)
    target = load_into(spark, run1, f"{root}/target")
    spec2 = replace(spec, watermark_default=w1)
    run2 = extract_ledger(spark, spec2, ledger, contract_run("run-002", "job-002"), root, target=target)
    parts = [r.landed(spark).select(F.lit(k).alias("run"), "iteration", "TXNID", "MODIFIEDAT")
             for k, r in ((1, run1), (2, run2))]
    return reduce(DataFrame.unionByName, parts)


def catch_up_incremental_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repeat incremental runs, each resuming from the target, until the source is caught up.

    Runs are sequential by nature: each one's start is the watermark its predecessor
    loaded. Each run is one parallel extraction and one load; only the watermark, the
    ceiling and the landed row count of each run reach the driver.
    """
    spec = ledger_spec(spark, sf_dir)
    ledger = read_table(spark, sf_dir, "ledger_rows")
    root = new_workspace(spark, "catch-up")
    source_max = ledger.agg(F.max(WATERMARK_COLUMN)).first()[0]
    target_path = f"{root}/target"
    target = None
    rows = []
    for k in itertools.count(1):
        run = extract_ledger(spark, spec, ledger, contract_run(f"run-{k:03d}", f"job-{k:03d}"), root,
                             target=target)
        landed = run.landed(spark).count()
        rows.append((k, run.plan.lower, run.plan.ceiling, landed))
        if landed:
            target = load_into(spark, run, target_path)
        if landed == 0 or source_max is None or run.plan.ceiling >= source_max:
            break
    return spark.createDataFrame(rows, "run int, watermark_start timestamp_ntz, ceiling timestamp_ntz, rows bigint")


def resolve_watermark_report(spark: SparkSession, sf_dir: str,
                             cutoffs: tuple[dt.datetime, ...] = (dt.datetime(2026, 4, 1), dt.datetime(2025, 6, 1)),
                             default_ts: dt.datetime = dt.datetime(2025, 12, 31), default_int: int = 0) -> DataFrame:
    """Resume points a target holding the ledger rows changed before each cutoff would give.

    All cutoffs are measured in one pass over the ledger with conditional maxima.
    """
    ledger = read_table(spark, sf_dir, "ledger_rows")
    aggs = []
    for i, t in enumerate(cutoffs):
        inside = F.col(WATERMARK_COLUMN) < ntz(t)
        aggs += [F.max(F.when(inside, F.col(WATERMARK_COLUMN))).alias(f"ts{i}"),
                 F.max(F.when(inside, F.col("TxnId"))).alias(f"int{i}")]
    one = ledger.agg(*aggs)
    rows = []
    for i, t in enumerate(cutoffs):
        ts, n = F.col(f"ts{i}"), F.col(f"int{i}")
        rows.append(F.struct(ntz(t).alias("cutoff"), F.lit("datetime").alias("watermark_type"),
                             F.lit(None).cast("bigint").alias("watermark_int"),
                             F.coalesce(ts, ntz(default_ts)).alias("watermark_ts"), ts.isNull().alias("used_default")))
        rows.append(F.struct(ntz(t).alias("cutoff"), F.lit("integer").alias("watermark_type"),
                             F.coalesce(n, F.lit(default_int)).cast("bigint").alias("watermark_int"),
                             F.lit(None).cast("timestamp_ntz").alias("watermark_ts"), n.isNull().alias("used_default")))
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def backdated_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source rows changed before they were created, which a run past that time would miss."""
    ledger = read_table(spark, sf_dir, "ledger_rows")
    return ledger.filter(F.col("ModifiedAt") < F.col("CreatedAt")).select(
        "TxnId", "CreatedAt", "ModifiedAt", whole_minutes(F.col("ModifiedAt"), F.col("CreatedAt")).alias("minutes_back")
    )


# Reference SQL (DuckDB) stating what the reports return.

BACKDATED_CHANGES_SQL = """
SELECT TxnId, CreatedAt, ModifiedAt,
       floor((epoch_us(CreatedAt) - epoch_us(ModifiedAt)) / 60000000)::BIGINT AS minutes_back
FROM ledger_rows WHERE ModifiedAt < CreatedAt
"""

RESOLVE_WATERMARK_REPORT_SQL = """
WITH c(cutoff) AS (VALUES (TIMESTAMP '2026-04-01 00:00:00'), (TIMESTAMP '2025-06-01 00:00:00')),
m AS (SELECT c.cutoff, max(l.ModifiedAt) AS ts, max(l.TxnId) AS n
      FROM c LEFT JOIN ledger_rows l ON l.ModifiedAt < c.cutoff GROUP BY c.cutoff)
SELECT cutoff, 'datetime' AS watermark_type, NULL::BIGINT AS watermark_int,
       coalesce(ts, TIMESTAMP '2025-12-31 00:00:00') AS watermark_ts, ts IS NULL AS used_default FROM m
UNION ALL
SELECT cutoff, 'integer', coalesce(n, 0)::BIGINT, NULL::TIMESTAMP, n IS NULL FROM m
"""

FULL_EXTRACT_SQL = f"SELECT 0 AS iteration, {R.LANDED_TEXT_SELECT} FROM ledger_rows"

EXTRACT_LAND_LOAD_ROUNDTRIP_SQL = R.SOURCE_AS_LOADED
LANDING_ROUNDTRIP_CSV_SQL = R.SOURCE_AS_LOADED
LANDING_ROUNDTRIP_JSON_SQL = R.SOURCE_AS_LOADED

BACKFILL_EXTRACT_SQL = f"""
SELECT {R.chunk_number_sql('ModifiedAt', '2026-02-01 00:00:00', 7)} AS iteration, {R.LANDED_TEXT_SELECT}
FROM ledger_rows
WHERE ModifiedAt > TIMESTAMP '2026-02-01 00:00:00' AND ModifiedAt <= TIMESTAMP '2026-03-18 00:00:00'
"""

EXTRACT_RESTART_AFTER_STOP_SQL = """
WITH r1 AS (SELECT * FROM ledger_rows
            WHERE ModifiedAt > TIMESTAMP '2026-03-01 00:00:00' AND ModifiedAt <= TIMESTAMP '2026-03-15 00:00:00'),
w AS (SELECT coalesce(max(ModifiedAt), TIMESTAMP '2026-03-01 00:00:00') AS w2 FROM r1),
h AS (SELECT w2, CASE WHEN w2 + INTERVAL 30 DAY > TIMESTAMP '2026-07-02 00:00:00'
                      THEN TIMESTAMP '2026-07-03 00:00:00' ELSE w2 + INTERVAL 30 DAY END AS h2 FROM w)
SELECT 1 AS run,
       floor((epoch_us(ModifiedAt) - epoch_us(TIMESTAMP '2026-03-01 00:00:00') - 1) / (7 * 86400000000))::INTEGER
         AS iteration, CAST(TxnId AS VARCHAR) AS TXNID, CAST(ModifiedAt AS VARCHAR) AS MODIFIEDAT
FROM r1
UNION ALL
SELECT 2, floor((epoch_us(l.ModifiedAt) - epoch_us(h.w2) - 1) / (7 * 86400000000))::INTEGER,
       CAST(l.TxnId AS VARCHAR), CAST(l.ModifiedAt AS VARCHAR)
FROM ledger_rows l, h WHERE l.ModifiedAt > h.w2 AND l.ModifiedAt <= h.h2
"""
