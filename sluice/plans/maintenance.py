"""Upkeep of what has landed and loaded: merging small files, repairing drifted key ranges, crossing gaps."""

from __future__ import annotations

import datetime as dt
import itertools
import uuid
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timeslice import ntz
from sluice.operators.audit import append_table, run_log_entry
from sluice.operators.conform import LINEAGE_COLUMNS
from sluice.operators.incremental import datetime_ceiling, resolve_watermark
from sluice.operators.landing import landing_dir
from sluice.operators.published import fingerprint, publish, published_folders, read_folders, read_published, row_hash
from sluice.plans.extract import Overrides
from sluice.plans.ledger import WATERMARK_COLUMN, contract_run, extract_ledger, load_into
from sluice.session import new_workspace
from sluice.spec import EntitySpec, RunContext

MOST_ROWS = 2000


def _fill(sizes: Iterable[int], least: int) -> tuple[list[int], bool]:
    """Number of the bin that each size goes to, and whether the last bin is still short of `least`."""
    bins, held, number = [], 0, 0
    for size in sizes:
        bins.append(number)
        held += size
        if held >= least:
            held, number = 0, number + 1
    return bins, held > 0


def pack_files(sizes: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """(source_file, rows, compacted_file) for a stored table of (source_file, rows).

    Files of half of `most` rows or more stay alone; the others fill up bins until those hold half.
    So no bin exceeds `most` unless a single file does, and at most one is less than half full. Every
    task packs its own files; the one bin that each leaves unfinished is packed once more.
    """
    least = -(-most // 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [b for b in batches if b.num_rows]
        if own:
            files = pa.Table.from_batches(own)
            bins, short = _fill(files.column("rows").to_pylist(), least)
            task = files.column("task")[0].as_py()
            yield pa.RecordBatch.from_arrays(
                [*(files.column(c).combine_chunks() for c in ("source_file", "rows")), pa.array([f"{task:05d}-{b:06d}" for b in bins]),
                 pa.array([short and b == bins[-1] for b in bins])], ["source_file", "rows", "bin", "short"])

    tasks = sizes.sparkSession.sparkContext.defaultParallelism
    small = sizes.filter(F.col("rows") < least).repartitionByRange(tasks, "source_file").sortWithinPartitions("source_file").withColumn(
        "task", F.spark_partition_id())
    packed = small.mapInArrow(pack, "source_file string, rows long, bin string, short boolean").checkpoint()
    rest = packed.filter("short").groupBy("bin").agg(F.sum("rows").alias("rows")).orderBy("bin").collect()  # one for each task
    joined = [(r.bin, f"joined-{b:06d}") for r, b in zip(rest, _fill([r.rows for r in rest], least)[0])]
    again = sizes.sparkSession.createDataFrame(joined, "bin string, joined string")
    alone = sizes.filter(F.col("rows") >= least).select("source_file", "rows", F.concat(F.lit("single-"), F.sha1("source_file")).alias("compacted_file"))
    return alone.union(packed.join(F.broadcast(again), "bin", "left").select("source_file", "rows", F.coalesce("joined", "bin")))


def compact(spark: SparkSession, root: str, rows: DataFrame, most: int = MOST_ROWS) -> DataFrame:
    """Merge the small files behind the published table `rows` and return where each went.

    ``source_file`` tells a row's original file and stays with it. Readers are switched only after the
    new files were found to hold exactly the old rows.
    """
    version, _ = published_folders(spark, root)
    sizes = rows.groupBy("source_file").agg(F.count("*").alias("rows")).checkpoint()
    plan = pack_files(sizes, most).checkpoint()
    folder = f"{root}/compacted-{uuid.uuid4().hex[:12]}"
    target = plan.select(F.col("source_file").alias("_file"), "compacted_file")
    moved = rows.join(target, rows["source_file"].eqNullSafe(F.col("_file"))).drop("_file")
    moved.repartition("compacted_file").write.partitionBy("compacted_file").parquet(folder)
    before, after = (fingerprint(x).first() for x in (rows, read_folders(spark, [folder], rows.schema)))
    if before != after:
        raise RuntimeError(f"{folder} holds {after}, not {before}: the old files stay in use")
    publish(spark, root, [folder], version + 1)
    return plan


def compact_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger's landing files packed into few larger ones; one row for every original file."""
    root, path = new_workspace(spark, "compaction"), f"{sf_dir}/ledger_landed.parquet"
    publish(spark, root, [path], 1)
    return compact(spark, root, read_published(spark, root, spark.read.parquet(path).schema))


def range_start(key: str, width: int) -> Column:
    return (F.floor(F.col(key) / width) * width).cast("long")


def store_by_range(rows: DataFrame, key: str, width: int, path: str) -> dict[int, str]:
    """Write `rows` with a folder for each key range and return the folders; rows without a key are left out."""
    keyed = rows.filter(F.col(key).isNotNull()).withColumn("range_start", range_start(key, width))
    keyed.hint("rebalance", "range_start").write.partitionBy("range_start").parquet(path)
    ranges = rows.sparkSession.read.schema("range_start long").parquet(path).distinct().collect()
    return {r.range_start: f"{path}/range_start={r.range_start}" for r in ranges}


def drifted_ranges(source: DataFrame, target: DataFrame, key: str, width: int) -> DataFrame:
    """(range_start, source_rows, target_rows, missing, extra, changed) of the key ranges that differ.

    Checksums by range come first; keys are compared only in ranges whose checksums differ. Rows with
    equal keys are compared as a group.
    """
    def side(rows: DataFrame, sign: int) -> DataFrame:
        return rows.filter(F.col(key).isNotNull()).select(
            range_start(key, width).alias("range_start"), F.col(key).alias("key"), F.lit(sign).alias("side"),
            (row_hash(rows).cast("decimal(20,0)") * sign).cast("decimal(38,0)").alias("content"))

    both = side(source, 1).union(side(target.select(source.columns), -1))
    differ = both.groupBy("range_start").agg(F.sum("side").alias("rows"), F.sum("content").alias("content")).filter("rows != 0 OR content != 0")
    keys = both.join(differ.select("range_start"), "range_start", "left_semi").groupBy("range_start", "key").agg(
        F.count_if(F.col("side") == 1).alias("s"), F.count_if(F.col("side") == -1).alias("t"), F.sum("content").alias("content"))
    return keys.groupBy("range_start").agg(
        F.sum("s").alias("source_rows"), F.sum("t").alias("target_rows"), F.count_if(F.expr("t = 0")).alias("missing"),
        F.count_if(F.expr("s = 0")).alias("extra"), F.count_if(F.expr("s > 0 AND t > 0 AND (s != t OR content != 0)")).alias("changed"))


def backfill_drift(spark: SparkSession, source: DataFrame, root: str, spec: EntitySpec, ctx: RunContext, key: str, width: int) -> DataFrame:
    """Extract the drifted key ranges again, land them as a run of their own and publish the repaired target.

    The target is the table published under `root`, stored by ``store_by_range``. Folders of the other
    ranges stay in use as they are. Returns what had drifted. Only range numbers reach the driver.
    """
    version, folders = published_folders(spark, root)
    drift = drifted_ranges(source, read_published(spark, root, source.schema), key, width).checkpoint()
    wrong = {r.range_start: r.source_rows for r in drift.collect()}
    append_table(run_log_entry(spark, spec, ctx, {"DRIFTED_RANGES": len(wrong)}), f"{root}/run_log")
    if wrong:
        spans = reduce(lambda a, b: a | b, [(F.col(key) >= r) & (F.col(key) < r + width) for r in sorted(wrong)])
        lineage = dict(zip(LINEAGE_COLUMNS, map(F.lit, (ctx.pipeline_run_id, ctx.job_run_id, ctx.clock.strftime("%Y-%m-%d %H:%M:%S")))))
        landed = store_by_range(source.filter(spans).withColumns(lineage), key, width, landing_dir(spec, ctx, f"{root}/landing"))
        kept = [f for f in folders if int(f.rsplit("=", 1)[1]) not in wrong]
        publish(spark, root, [*kept, *landed.values()], version + 1)
    return drift


def catch_up_over_gaps(spark: SparkSession, ledger: DataFrame, spec: EntitySpec, clock: dt.datetime) -> DataFrame:
    """Incremental runs until the source is caught up, stepping over stretches without changes.

    A run starts at the watermark that the target holds. If its reach has no change, it starts right
    before the next one instead, so a pause longer than the reach doesn't stall the runs. Each such gap
    is reported in ``gaps`` beside the run log. What a run has covered isn't looked at again: changes that
    the configured statement leaves out don't hold up the runs.
    """
    root, fmt = new_workspace(spark, "catch-up-gaps"), "%Y-%m-%d %H:%M:%S.%f"
    changed, end = F.col(WATERMARK_COLUMN), clock + dt.timedelta(days=1)
    target, covered, runs, gaps = None, None, [], []
    for k in itertools.count(1):
        mark = resolve_watermark(target, WATERMARK_COLUMN, spec.parse_watermark(spec.watermark_default)).value
        following = ledger.filter((changed > ntz(covered or mark)) & (changed <= ntz(end))).agg(F.min(changed)).first()[0]
        if following is None:
            break
        start = mark
        if following > datetime_ceiling(mark, int(spec.max_source_watermark_offset), clock):
            start = following - dt.timedelta(microseconds=1)
            gaps.append((k, mark, following))
        ctx = contract_run(f"run-{k:03d}", f"job-{k:03d}", clock)
        run = extract_ledger(spark, spec, ledger, ctx, root, overrides=Overrides(start=start.strftime(fmt), strptime_format=fmt))
        covered = run.plan.ceiling
        runs.append((k, mark, start, covered, run.landed(spark).count()))
        target = load_into(spark, run, f"{root}/target")
    append_table(spark.createDataFrame(gaps, "run int, quiet_after timestamp_ntz, next_change timestamp_ntz"), f"{root}/gaps")
    return spark.createDataFrame(runs, "run int, watermark timestamp_ntz, range_start timestamp_ntz, ceiling timestamp_ntz, rows bigint")
