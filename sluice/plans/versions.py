"""Keeping versions: history with validity intervals, merges into a stored target, and repair from the source.

All three order versions as the upsert load does, so their newest rows are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions import reference_sql as R
from sluice.functions.codec import BLANK_CHARS
from sluice.operators.decode import decode_landed, require_decoded
from sluice.operators.load import RUN, decode_runs, latest_versions, version_order
from sluice.plans.ledger import LEDGER_FULL_CONFIG, contract_run, extract_ledger, ledger_spec
from sluice.plans.reconcile import source_as_landed_values, upsert_target
from sluice.session import new_workspace, read_table
from sluice.spec import EntitySpec

KEY, CHANGED = "TXNID", "MODIFIEDAT"


def _accepted(spark: SparkSession, sf_dir: str, spec: EntitySpec) -> DataFrame:
    landed = read_table(spark, sf_dir, "ledger_landed")
    return decode_runs(landed, spec.declared_schema()).accepted.filter(F.col(KEY).isNotNull())


def ledger_version_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every version of each transaction with the time it was valid, for reports as of any past time.

    Repeated landings of one change are reduced map-side first, so the window that looks up
    the next version sees each change time once.
    """
    spec = ledger_spec(spark, sf_dir)
    columns = spec.declared_names + [RUN]
    rows = _accepted(spark, sf_dir, spec)
    versions = latest_versions(rows, (KEY, CHANGED), version_order(), columns + ["JOB_RUN_AT"]).select(*columns)
    following = F.lead(CHANGED).over(Window.partitionBy(KEY).orderBy(F.col(CHANGED).asc_nulls_first()))
    return versions.select(*columns, F.col(CHANGED).alias("valid_from"), following.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull())


def merge_versions(stored: DataFrame | None, batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The keyed target after merging `batch`: the newer version of each key, and what became of it.

    ``merge_action`` is ``inserted``, ``updated`` or ``outdated`` (the stored version was at
    least as new) for the keys of the batch, and null for the others.
    """
    values = [c for c in columns if c != key]
    order = version_order()
    version = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], *values)
    new = latest_versions(batch, key, order, columns).select(key, version.alias("new"))
    if stored is None:
        merged = new.select(key, F.col("new").alias("v"), F.lit("inserted").alias("merge_action"))
    else:
        both = new.join(stored.select(key, version.alias("old")), key, "full_outer")
        action = (F.when(F.col("new").isNull(), F.lit(None)).when(F.col("old").isNull(), "inserted")
                  .when(F.col("new") > F.col("old"), "updated").otherwise("outdated"))
        both = both.withColumn("merge_action", action)
        newer = F.col("merge_action").isin("inserted", "updated")
        merged = both.select(key, F.when(newer, F.col("new")).otherwise(F.col("old")).alias("v"), "merge_action")
    return merged.select(key, *[F.col(f"v.`{c}`").alias(c) for c in values], "merge_action")


def merge_batches_into_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the accepted runs month by month into one stored target; report each merge.

    The decoded rows are stored once by month, so each merge reads its own month. A merge
    writes a new snapshot of the target and the next one starts from it; one that fails leaves
    the snapshot before it whole.
    """
    spec = ledger_spec(spark, sf_dir)
    columns = spec.declared_names + [RUN, "JOB_RUN_AT"]
    root = new_workspace(spark, "merge")
    rows = _accepted(spark, sf_dir, spec).select(*columns, F.trunc("JOB_RUN_AT", "month").alias("month"))
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(f"{root}/batches")
    batches = spark.read.schema(rows.schema).parquet(f"{root}/batches")

    stored, report = None, []
    for (month,) in batches.select("month").distinct().orderBy("month").collect():
        batch = batches.filter(F.col("month").eqNullSafe(F.lit(month))).drop("month")
        merged = merge_versions(stored, batch, KEY, columns)
        path = f"{root}/target/{month}"
        merged.write.parquet(path)
        stored = spark.read.schema(merged.schema).parquet(path)
        action = F.col("merge_action")
        counts = stored.agg(*[F.count_if(action == a).alias(a) for a in ("inserted", "updated", "outdated")],
                            F.count("*").alias("target_keys")).first()
        report.append((month, *counts))
    return spark.createDataFrame(
        report, "month date, inserted bigint, updated bigint, outdated bigint, target_keys bigint")


def repair_target_from_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land every source row that the target lacks or holds differently, and put it in place.

    Only the rows to repair are landed, as a full extraction of their own with its run-log row.
    The repaired target is published in one write and returned.
    """
    spec = ledger_spec(spark, sf_dir)
    names = spec.declared_names
    root = new_workspace(spark, "repair")
    upsert_target(spark, sf_dir).filter(F.col(KEY).isNotNull()).write.parquet(f"{root}/before")
    target = spark.read.parquet(f"{root}/before")

    types = {f.name: f.dataType for f in target.schema.fields}
    source = source_as_landed_values(spark, sf_dir).select(
        KEY, F.struct(*[F.col(c).cast(types[c]).alias(c) for c in names]).alias("source"))
    held = target.select(KEY, F.struct(*names).alias("held"))
    state = source.join(held, KEY, "left").select(
        KEY, F.when(F.col("held").isNull(), "added").when(~F.col("held").eqNullSafe(F.col("source")), "corrected")
        .otherwise("unchanged").alias("action"))
    state.write.parquet(f"{root}/state")
    state = spark.read.parquet(f"{root}/state")

    ledger = read_table(spark, sf_dir, "ledger_rows")
    wrong = state.filter(F.col("action") != "unchanged").select(F.col(KEY).alias("repair_key"))
    run = extract_ledger(spark, ledger_spec(spark, sf_dir, LEDGER_FULL_CONFIG),
                         ledger.join(wrong, ledger["TxnId"] == F.col("repair_key"), "left_semi"), contract_run(), root)
    repaired = require_decoded(decode_landed(run.landed(spark), spec.declared_schema(), keep=[RUN]))

    kept = target.join(wrong, target[KEY] == F.col("repair_key"), "left_anti")
    result = kept.select(*names, RUN).unionByName(repaired.select(*names, RUN)).join(state, KEY, "left").select(
        *names, F.coalesce("action", F.lit("target_only")).alias("action"), RUN)
    result.write.parquet(f"{root}/target")
    return spark.read.parquet(f"{root}/target")


# Reference SQL (DuckDB, tables as views under their names) stating what each report returns.

_ORDER = "MODIFIEDAT DESC NULLS LAST, JOB_RUN_AT DESC NULLS LAST, ROWVERSION DESC NULLS LAST, PIPELINE_RUN_ID DESC"

LEDGER_VERSION_INTERVALS_SQL = f"""
SELECT * EXCLUDE (JOB_RUN_ID, JOB_RUN_AT, rn), MODIFIEDAT AS valid_from,
       lead(MODIFIEDAT) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY TXNID) AS is_current
FROM (SELECT *, row_number() OVER (PARTITION BY TXNID, MODIFIEDAT ORDER BY {_ORDER}) AS rn
      FROM ({R.ACCEPTED_ROWS}) WHERE TXNID IS NOT NULL)
WHERE rn = 1
WINDOW w AS (PARTITION BY TXNID ORDER BY MODIFIEDAT NULLS FIRST)
"""

MERGE_BATCHES_INTO_TARGET_SQL = f"""
WITH best AS (
  SELECT *, date_trunc('month', JOB_RUN_AT)::DATE AS month FROM ({R.ACCEPTED_ROWS}) WHERE TXNID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY TXNID, date_trunc('month', JOB_RUN_AT) ORDER BY {_ORDER}) = 1
), ranked AS (
  SELECT TXNID, month, row_number() OVER (PARTITION BY TXNID ORDER BY month) AS nth,
         row_number() OVER (PARTITION BY TXNID ORDER BY MODIFIEDAT NULLS FIRST, JOB_RUN_AT, ROWVERSION, PIPELINE_RUN_ID) AS age
  FROM best
), merged AS (
  SELECT *, max(age) OVER (PARTITION BY TXNID ORDER BY month) = age AS newest FROM ranked
), monthly AS (
  SELECT month, count(*) FILTER (nth = 1) AS inserted, count(*) FILTER (nth > 1 AND newest) AS updated,
         count(*) FILTER (NOT newest) AS outdated
  FROM merged GROUP BY month
)
SELECT month, inserted, updated, outdated, (sum(inserted) OVER (ORDER BY month))::BIGINT AS target_keys FROM monthly
"""

_SAME = " AND ".join(f"s.{c} IS NOT DISTINCT FROM t.{c}" for c in R.LEDGER_COLUMNS)

REPAIR_TARGET_FROM_SOURCE_SQL = f"""
SELECT {', '.join(f'CASE WHEN s.TXNID IS NULL THEN t.{c} ELSE s.{c} END AS {c}' for c in R.LEDGER_COLUMNS)},
       CASE WHEN s.TXNID IS NULL THEN 'target_only' WHEN t.TXNID IS NULL THEN 'added'
            WHEN {_SAME} THEN 'unchanged' ELSE 'corrected' END AS action,
       CASE WHEN s.TXNID IS NULL OR (t.TXNID IS NOT NULL AND {_SAME}) THEN t.PIPELINE_RUN_ID ELSE 'run-001' END AS PIPELINE_RUN_ID
FROM ({R.SOURCE_AS_LOADED}) s FULL JOIN (SELECT * FROM ({R.UPSERT_TARGET}) WHERE TXNID IS NOT NULL) t ON s.TXNID = t.TXNID
"""


def month_restatements(rows: DataFrame) -> DataFrame:
    """Totals per month and currency as known when the month closed, and as known now.

    A transaction's versions are first reduced to the newest of each month of loading. As
    months close at their end, the newest version up to such a month is what was known at
    every closing until the next one, so it counts if its own month closed in that time.
    """
    order = version_order()
    version = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order)], "CREATEDAT", "CURRENCY", "AMOUNT")
    loaded = rows.filter(F.col(KEY).isNotNull()).groupBy(KEY, F.trunc("JOB_RUN_AT", "month").alias("loaded")).agg(F.max(version).alias("newest"))
    by_load = Window.partitionBy(KEY).orderBy(F.col("loaded").asc_nulls_last())
    known = loaded.select(
        F.max("newest").over(by_load.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("v"), "loaded",
        F.lead("loaded").over(by_load).alias("next"), F.lead(F.lit(False), 1, True).over(by_load).alias("current"))
    month = F.trunc("v.CREATEDAT", "month")
    closed = F.coalesce((month >= F.col("loaded")) & (F.col("next").isNull() | (month < F.col("next"))), F.lit(False))
    counted = known.select(month.alias("month"), F.upper(F.btrim("v.CURRENCY", F.lit(BLANK_CHARS))).alias("currency"),
                           F.col("v.AMOUNT").alias("amount"), closed.alias("closed"), "current").filter("month is not null and (closed or current)")
    amount = lambda when: F.coalesce(F.sum(F.when(F.col(when), F.col("amount"))), F.lit(0)).cast("decimal(38,2)")
    totals = counted.groupBy("month", "currency").agg(
        F.count_if("closed").alias("closed_transactions"), amount("closed").alias("closed_amount"),
        F.count_if("current").alias("current_transactions"), amount("current").alias("current_amount"))
    return totals.withColumn("restated_amount", (F.col("current_amount") - F.col("closed_amount")).cast("decimal(38,2)"))


def restated_month_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much late and corrected transactions changed each month's totals after it closed."""
    return month_restatements(_accepted(spark, sf_dir, ledger_spec(spark, sf_dir)))


RESTATED_MONTH_TOTALS_SQL = f"""
WITH v AS ({R.ACCEPTED_ROWS}),
m AS (SELECT DISTINCT date_trunc('month', CREATEDAT)::DATE AS month FROM v WHERE CREATEDAT IS NOT NULL),
c AS (SELECT m.month, v.*, row_number() OVER (PARTITION BY m.month, TXNID ORDER BY MODIFIEDAT DESC NULLS LAST, JOB_RUN_AT DESC NULLS LAST,
                                              ROWVERSION DESC NULLS LAST, PIPELINE_RUN_ID DESC) AS rn
      FROM m JOIN v ON v.JOB_RUN_AT < m.month + INTERVAL 1 MONTH WHERE TXNID IS NOT NULL),
a AS (SELECT month, upper(trim(CURRENCY)) AS currency, AMOUNT, 1 AS closed FROM c WHERE rn = 1 AND date_trunc('month', CREATEDAT) = month
      UNION ALL
      SELECT date_trunc('month', CREATEDAT)::DATE, upper(trim(CURRENCY)), AMOUNT, 0 FROM ({R.UPSERT_TARGET}) WHERE TXNID IS NOT NULL AND CREATEDAT IS NOT NULL)
SELECT month, currency, count(*) FILTER (closed = 1) AS closed_transactions, coalesce(sum(AMOUNT) FILTER (closed = 1), 0)::DECIMAL(38, 2) AS closed_amount,
       count(*) FILTER (closed = 0) AS current_transactions, coalesce(sum(AMOUNT) FILTER (closed = 0), 0)::DECIMAL(38, 2) AS current_amount,
       (coalesce(sum(AMOUNT) FILTER (closed = 0), 0) - coalesce(sum(AMOUNT) FILTER (closed = 1), 0))::DECIMAL(38, 2) AS restated_amount
FROM a GROUP BY 1, 2
"""
