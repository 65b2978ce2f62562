"""Consecutive positions inside groups (or over a whole table) without single-task windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir


def rank_keys(df: DataFrame, group_cols: list[str], order_col: str, name: str = "rank0",
              total_name: str | None = None) -> DataFrame:
    """The group and order columns of `df`, with the 0-based position of each row inside its group.

    `order_col` must be unique within a group. A window partitioned by the group would
    put a whole group in one task, and one group may hold a large share of all rows.
    Instead the narrow (group, order) keys are range-partitioned, so a large group
    spans many tasks, and numbered inside each task. The numbered keys are
    checkpointed once, so the per-(group, partition) counts and the rows they offset
    come from one fixed numbering; the counts (groups x partitions rows) are
    prefix-summed. With `total_name`, the group's size is added as well.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = df.select(*group_cols, order_col)
    numbered = keys.orderBy(*group_cols, order_col).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33))
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy(*group_cols, "_pid").agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    w = Window.partitionBy(*group_cols).orderBy("_pid")
    counts = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n"))
    if total_name:
        counts = counts.withColumn(total_name, F.sum("_n").over(Window.partitionBy(*group_cols)))
    groups = [*group_cols, "_pid"]
    counts = counts.withColumnsRenamed({c: f"_of_{c}" for c in groups})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in groups])
    return numbered.join(counts, same).select(
        *group_cols, order_col, (F.col("_offset") + F.col("_local") - F.col("_first")).alias(name),
        *([total_name] if total_name else []))


def with_ranks(df: DataFrame, ranked: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    """`df` with the other columns of `ranked`, joined on the unique (group, order) key."""
    r = ranked.alias("_r")
    cond = reduce(lambda a, b: a & b, [df[c].eqNullSafe(F.col(f"_r.{c}")) for c in [*group_cols, order_col]])
    extra = [F.col(f"_r.{c}") for c in ranked.columns if c not in (*group_cols, order_col)]
    return df.join(r, cond, "inner").select(*[df[c] for c in df.columns], *extra)


def rank_within_groups(df: DataFrame, group_cols: list[str], order_col: str, name: str = "rank0",
                       total_name: str | None = None) -> DataFrame:
    """`df` with the 0-based position of each row inside its group; see ``rank_keys``."""
    return with_ranks(df, rank_keys(df, group_cols, order_col, name, total_name), group_cols, order_col)


def dense_index(df: DataFrame, order_col: str, name: str) -> DataFrame:
    """Add ``name`` = 0, 1, 2, ... over the whole table by `order_col` (unique), in parallel."""
    one = df.withColumn("_all", F.lit(0))
    return rank_within_groups(one, ["_all"], order_col, name).drop("_all")
