"""Slow drift of targets away from their sources, found in the history of row-count checks.

Every check moves a target's drift up by its gap as a share of its alarm threshold, counted at
most as 1, less a slack; the drift never falls below zero. Gaps up to the slack therefore never
add up, one huge gap alone is no drift, and a row of gaps just under the threshold is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLACK = 0.5
LIMIT = 3.0


def row_count_drift(history: DataFrame, slack: float = SLACK, limit: float = LIMIT) -> DataFrame:
    """Checks, highest drift and the time at which it first passed `limit`, for each target of an alert history.

    Rows equal in every column count once; rows without a gap or a threshold are skipped. The
    drift after a check is the sum of all steps so far less the lowest such sum, zero included.
    Sums and lows are first taken within each month, so no task holds a target's whole history;
    the months before then shift them. Steps are decimals: their sums don't depend on the order
    in which they are added.
    """
    at, gap, threshold = "HEALTH_CHECK_DATETIME", F.col("ROW_COUNT_DIFFERENCE_PERCENTAGE"), F.col("ROW_COUNT_THRESHOLD_PERCENT")
    step = (F.least(gap / threshold, F.lit(1.0)) - F.lit(slack)).cast("decimal(28,12)")
    target, month = F.col("TGT_TABLE_ID"), F.trunc(at, "month")
    so_far = Window.partitionBy("target", "month").orderBy("at", "run", "gap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    checks = history.distinct().filter(gap.isNotNull() & (threshold != 0)).select(
        target.alias("target"), month.alias("month"), F.col(at).alias("at"), F.col("PIPELINE_RUN_ID").alias("run"), gap.alias("gap"), step.alias("step"))
    walk = checks.withColumn("sum", F.sum("step").over(so_far)).withColumn("low", F.min("sum").over(so_far))

    earlier = Window.partitionBy("target").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = (walk.groupBy("target", "month").agg(F.sum("step").alias("moved"), F.min("sum").alias("month_low"))
              .withColumn("base", F.coalesce(F.sum("moved").over(earlier), F.lit(0)))
              .withColumn("base_low", F.least(F.lit(0), F.min(F.col("base") + F.col("month_low")).over(earlier))))
    shifts = months.select(F.col("target").alias("_target"), F.col("month").alias("_month"), "base", "base_low")
    same = F.col("target").eqNullSafe(F.col("_target")) & F.col("month").eqNullSafe(F.col("_month"))
    drift = F.col("base") + F.col("sum") - F.least("base_low", F.col("base") + F.col("low"))
    return walk.join(shifts, same).withColumn("drift", drift).groupBy(F.col("target").alias("TGT_TABLE_ID")).agg(
        F.count("*").alias("checks"), F.max("drift").cast("double").alias("peak_drift"),
        F.min(F.when(F.col("drift") > limit, F.col("at"))).alias("drift_found_at"))
