"""Structured Streaming jobs over arriving landing files, documents, measurements and logs.

Every job keeps its progress in a checkpoint under the shared folder, so a restart
resumes where the previous run stopped. Sinks are either the file sink, which commits
each micro-batch exactly once, or ``foreachBatch`` writers that overwrite the
micro-batch's own ``epoch`` partition, so a replayed batch replaces rather than
duplicates its output. None of these jobs sets a watermark: no row is dropped as
late, however far behind it arrives. Their state is bounded by keys (transactions,
tables, slices, hours), not by rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.timeslice import ntz, slice_label
from sluice.operators.decode import BAD_VALUES, decode_landed
from sluice.operators.health import MEASUREMENT_SCHEMA
from sluice.operators.load import latest_versions, version_order

LANDED_COLUMNS = ("TXNID", "ACCOUNTID", "BRANCHCODE", "TXNTYPE", "AMOUNT", "CURRENCY", "MEMO", "ISVOIDED", "SCORE",
                  "CREATEDAT", "MODIFIEDAT", "ROWVERSION", "PIPELINE_RUN_ID", "JOB_RUN_ID", "JOB_RUN_AT", "source_file")


@dataclass(frozen=True)
class StreamSource:
    """A table in a folder: ``{table}.parquet``, a file or a folder of part files, and ``{table}-*.parquet`` arriving beside it."""

    folder: str
    table: str
    schema: T.StructType
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        r = spark.readStream.schema(self.schema)
        if self.max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return r.parquet(f"{self.folder.rstrip('/')}/{self.table}{{.parquet,-*.parquet}}")


def run_until_caught_up(writer) -> None:
    """Process everything available now, then stop (a restartable batch-style run)."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def epoch_writer(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch to its own epoch partition."""

    def write(batch: DataFrame, epoch: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("epoch").format(fmt).save(path))

    return write


def read_epochs(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    full = T.StructType(schema.fields + [T.StructField("epoch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], full)


def last_complete_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The output of the newest epoch of a complete-mode job."""
    df = read_epochs(spark, path, schema)
    latest = df.agg(F.max("epoch")).first()[0]
    return df.filter(F.col("epoch") == F.lit(latest)).drop("epoch")


# --- document slice counts -------------------------------------------------------------

SLICE_COUNTS = T.StructType([T.StructField("slice_date", T.DateType()), T.StructField("slice_label", T.StringType()),
                             T.StructField("documents", T.LongType())])


def document_slice_counts(spark: SparkSession, source: StreamSource, root: str, minutes: int = 60) -> DataFrame:
    """Running document counts per creation day and intraday slice."""
    docs = source.read(spark).filter(F.col("created_at").isNotNull())
    counts = docs.groupBy(F.to_date("created_at").alias("slice_date"),
                          slice_label(F.col("created_at"), minutes).alias("slice_label")).agg(
        F.count("*").alias("documents"))
    run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(epoch_writer(f"{root}/out"))
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return last_complete_result(spark, f"{root}/out", SLICE_COUNTS)


# --- landed ledger rows: autoload and upsert ----------------------------------------------

def _decode_batch(batch: DataFrame, declared: T.StructType) -> DataFrame:
    keep = ["PIPELINE_RUN_ID", "JOB_RUN_ID", "JOB_RUN_AT", "source_file"]
    return decode_landed(batch, declared, keep=keep)


def _quarantine(decoded: DataFrame) -> DataFrame:
    return decoded.filter(F.size(BAD_VALUES) > 0).select(
        "source_file", "PIPELINE_RUN_ID", F.explode(BAD_VALUES).alias("b")).select(
        "source_file", "PIPELINE_RUN_ID", F.col("b.column").alias("column"), F.col("b.raw_value").alias("raw_value"))


def landing_autoload(spark: SparkSession, source: StreamSource, declared: T.StructType, root: str) -> DataFrame:
    """Load arriving landed rows into the typed target, each landed row exactly once.

    Rows with a value that does not decode go to the quarantine table with their
    file, column and raw text; row counts per run are appended per micro-batch.
    """
    target, quarantine, counts = f"{root}/target", f"{root}/quarantine", f"{root}/row_counts"

    def load(batch: DataFrame, epoch: int) -> None:
        decoded = _decode_batch(batch, declared).persist()
        good = decoded.filter(F.size(BAD_VALUES) == 0).drop(BAD_VALUES).withColumn(
            "JOB_RUN_AT", F.col("JOB_RUN_AT").try_cast("timestamp_ntz"))
        epoch_writer(target)(good, epoch)
        epoch_writer(quarantine)(_quarantine(decoded), epoch)
        epoch_writer(counts)(good.groupBy("PIPELINE_RUN_ID").agg(F.count("*").alias("rows_loaded")), epoch)
        decoded.unpersist()

    run_until_caught_up(source.read(spark).writeStream.foreachBatch(load)
                        .option("checkpointLocation", f"{root}/checkpoint"))
    out = declared.fields + [T.StructField("PIPELINE_RUN_ID", T.StringType()), T.StructField("JOB_RUN_ID", T.StringType()),
                             T.StructField("JOB_RUN_AT", T.TimestampNTZType()), T.StructField("source_file", T.StringType())]
    return read_epochs(spark, target, T.StructType(out)).drop("epoch")


def ledger_changes_upsert(spark: SparkSession, source: StreamSource, declared: T.StructType, root: str,
                          key: str = "TXNID") -> DataFrame:
    """Keep a target upserted to the newest version of each key as landed rows stream in.

    The newest version per key is a streaming ``max(struct)`` aggregate whose state
    holds one row per key. Update mode emits only the keys a micro-batch changed,
    which are written to their epoch partition; the target is the newest row per key
    over those partitions. Undecodable rows go to quarantine.
    """
    changes, quarantine = f"{root}/changes", f"{root}/quarantine"
    payload = [f.name for f in declared.fields] + ["PIPELINE_RUN_ID", "JOB_RUN_AT"]

    decoded = _decode_batch(source.read(spark), declared)
    good = decoded.filter(F.size(BAD_VALUES) == 0).withColumn("JOB_RUN_AT", F.col("JOB_RUN_AT").try_cast("timestamp_ntz"))
    newest = latest_versions(good, key, version_order(), payload)
    run_until_caught_up(newest.writeStream.outputMode("update").foreachBatch(epoch_writer(changes))
                        .option("checkpointLocation", f"{root}/checkpoint"))
    run_until_caught_up(_quarantine(decoded).writeStream.format("parquet").option("path", quarantine)
                        .option("checkpointLocation", f"{root}/checkpoint_quarantine"))
    schema = T.StructType([f for f in declared.fields] + [T.StructField("PIPELINE_RUN_ID", T.StringType()),
                                                          T.StructField("JOB_RUN_AT", T.TimestampNTZType())])
    merged = latest_versions(read_epochs(spark, changes, schema), key, version_order(), payload)
    return merged.drop("JOB_RUN_AT")


# --- measurements, load results, run log --------------------------------------------------

def health_latest(spark: SparkSession, source: StreamSource, root: str) -> DataFrame:
    """The latest measurement of every table, kept current as measurements stream in."""
    m = source.read(spark)
    rest = ["TABLE_NAME", "ENVIRONMENT", "JOB_RUN_ID", "PIPELINE_RUN_ID"]
    newest = m.groupBy("TABLE_ID").agg(F.max(F.struct("LOG_DATETIME", "TOTAL", "MAX_DATETIME", *rest)).alias("m")).select(
        "TABLE_ID", "m.*")
    run_until_caught_up(newest.writeStream.outputMode("update").foreachBatch(epoch_writer(f"{root}/changes"))
                        .option("checkpointLocation", f"{root}/checkpoint"))
    schema = T.StructType([MEASUREMENT_SCHEMA["TABLE_ID"]] + [f for f in MEASUREMENT_SCHEMA.fields if f.name != "TABLE_ID"])
    changes = read_epochs(spark, f"{root}/changes", T.StructType(
        [schema["TABLE_ID"], schema["LOG_DATETIME"], schema["TOTAL"], schema["MAX_DATETIME"]]
        + [schema[c] for c in rest]))
    best = changes.groupBy("TABLE_ID").agg(F.max(F.struct("LOG_DATETIME", "TOTAL", "MAX_DATETIME", *rest)).alias("m"))
    return best.select("TABLE_ID", "m.LOG_DATETIME", "m.TABLE_NAME", "m.TOTAL", "m.MAX_DATETIME", "m.ENVIRONMENT",
                       "m.JOB_RUN_ID", "m.PIPELINE_RUN_ID")


VOLUME = T.StructType([T.StructField("entity", T.StringType()), T.StructField("window_start", T.TimestampNTZType()),
                       T.StructField("reports", T.LongType()), T.StructField("rows_loaded", T.LongType()),
                       T.StructField("failed", T.LongType())])


def load_volume_windows(spark: SparkSession, source: StreamSource, root: str) -> DataFrame:
    """Load reports, rows loaded and failures per entity and hour of load time."""
    r = source.read(spark)
    hourly = r.groupBy("entity", F.window("loaded_at", "1 hour").alias("w")).agg(
        F.count("*").alias("reports"), F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_loaded"),
        F.count(F.when(F.col("status") == "LOAD_FAILED", 1)).alias("failed"))
    out = hourly.select("entity", F.col("w.start").alias("window_start"), "reports", "rows_loaded", "failed")
    run_until_caught_up(out.writeStream.outputMode("complete").foreachBatch(epoch_writer(f"{root}/out"))
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return last_complete_result(spark, f"{root}/out", VOLUME)


def run_log_dedup(spark: SparkSession, source: StreamSource, root: str) -> DataFrame:
    """Append the run log to an audit table once per distinct row, across restarts.

    ``dropDuplicates`` over all columns keeps the distinct rows seen so far in its
    state; the file sink commits each micro-batch exactly once.
    """
    log = source.read(spark)
    distinct = log.dropDuplicates(log.columns)
    run_until_caught_up(distinct.writeStream.format("parquet").option("path", f"{root}/audit")
                        .option("checkpointLocation", f"{root}/checkpoint"))
    return spark.read.schema(source.schema).parquet(f"{root}/audit")


# --- silent targets -----------------------------------------------------------------------

SEEN = T.StructType([T.StructField("PIPELINE_RUN_ID", T.StringType()), T.StructField("TABLE_ID", T.LongType()),
                     T.StructField("first", T.TimestampNTZType()), T.StructField("last", T.TimestampNTZType())])
SILENCE = T.StructType([T.StructField("PIPELINE_RUN_ID", T.StringType()), T.StructField("TGT_TABLE_ID", T.LongType()),
                        T.StructField("SRC_LOG_DATETIME", T.TimestampNTZType()), T.StructField("ALARM_DATETIME", T.TimestampNTZType())])


def silent_target_alarms(spark: SparkSession, source: StreamSource, targets: DataFrame, root: str, hours: int = 24) -> DataFrame:
    """One alarm per run and target that was not measured within `hours` of its source.

    `targets` pairs TGT_TABLE_ID with SRC_TABLE_ID. Time passes with the log times that arrive: an
    alarm is due once a later measurement of any table is logged past the limit, and no
    measurement takes it back. Each micro-batch is reduced to the first and last log time of
    each run and table, and only these are kept. Both they and the alarms are written by
    epoch, so a batch that is repeated after a restart replaces its own rows; alarms that an
    earlier epoch raised are left out. Measurements without a run id belong to no run.
    """
    seen_path, alarm_path = f"{root}/seen", f"{root}/alarms"
    run, due = "PIPELINE_RUN_ID", F.col("SRC_LOG_DATETIME") + F.make_dt_interval(hours=F.lit(hours))

    def watch(batch: DataFrame, epoch: int) -> None:
        epoch_writer(seen_path)(batch.groupBy(run, "TABLE_ID").agg(
            F.min("LOG_DATETIME").alias("first"), F.max("LOG_DATETIME").alias("last")), epoch)
        seen = read_epochs(spark, seen_path, SEEN).filter(F.col("epoch") <= epoch).groupBy(run, "TABLE_ID").agg(
            F.min("first").alias("first"), F.max("last").alias("last"))
        now = seen.agg(F.max("last")).first()[0]
        checked = seen.join(targets.distinct(), F.col("TABLE_ID") == F.col("SRC_TABLE_ID")).select(
            run, "TGT_TABLE_ID", F.col("first").alias("SRC_LOG_DATETIME")).withColumn("ALARM_DATETIME", due)
        measured = seen.select(F.col(run).alias("_run"), "TABLE_ID", "first")
        silent = checked.filter(F.col("ALARM_DATETIME") < ntz(now)).join(
            measured, (F.col(run) == F.col("_run")) & (F.col("TGT_TABLE_ID") == F.col("TABLE_ID")) & (F.col("first") <= F.col("ALARM_DATETIME")), "left_anti")
        raised = read_epochs(spark, alarm_path, SILENCE).filter(F.col("epoch") < epoch).select(run, "TGT_TABLE_ID")
        epoch_writer(alarm_path)(silent.join(raised, [run, "TGT_TABLE_ID"], "left_anti").select(*SILENCE.names), epoch)

    run_until_caught_up(source.read(spark).writeStream.foreachBatch(watch).option("checkpointLocation", f"{root}/checkpoint"))
    return read_epochs(spark, alarm_path, SILENCE).drop("epoch")
