"""Document export: date windows, intraday slices, batches and typed extended JSON.

A document belongs to a (day, slice) when one of its date fields falls in it; with
several date fields it is emitted once per distinct matching slice. Slices are
numbered into batches of at most ``batch_size`` documents by their id order, and each
batch lands as one JSON array file tagged with its slice, date, run stamp and number.
"""

from __future__ import annotations

import datetime as dt
import errno
import itertools
import os
import re
import shutil
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Sequence, Union

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.timeslice import ntz, slice_label
from sluice.operators.ordering import rank_keys, with_ranks
from sluice.spec import ConfigError, EntitySpec

Predicate = Union[str, Column]


@dataclass(frozen=True)
class Window:
    """Half-open day window ``[start, end)``."""

    start: dt.date
    end: dt.date

    def contains(self, ts: Column) -> Column:
        return (ts >= ntz(self.start)) & (ts < ntz(self.end))


def export_window(spec: EntitySpec, today: dt.date) -> Window:
    """The window a document run reads: a look-back of N days including today, or the
    configured dates with the end defaulting to tomorrow."""
    n = spec.previous_x_days
    if n is not None and (n == 0 or n < -1):
        raise ConfigError(spec.config_key, ["bad_lookback"])
    if n is not None and n >= 1:
        return Window(today - dt.timedelta(days=n - 1), today + dt.timedelta(days=1))
    if spec.start_date is None:
        raise ConfigError(spec.config_key, ["missing start_date"])
    start = dt.date.fromisoformat(spec.start_date)
    end = dt.date.fromisoformat(spec.end_date) if spec.end_date else today + dt.timedelta(days=1)
    if end <= start:
        raise ConfigError(spec.config_key, ["bad_window"])
    return Window(start, end)


def check_document_spec(spec: EntitySpec) -> None:
    if spec.incremental is not True:
        raise ConfigError(spec.config_key, ["not_incremental"])
    if not spec.date_fields:
        raise ConfigError(spec.config_key, ["no_date_field"])


def as_column(p: Predicate) -> Column:
    return F.expr(p) if isinstance(p, str) else p


def slices(docs: DataFrame, date_fields: Sequence[str], window: Window, minutes: int,
           filters: Sequence[Predicate] = ()) -> DataFrame:
    """Documents with ``slice_date`` and ``slice_label``, once per distinct matching slice.

    The window test on every date field is also applied as a plain OR filter, so it
    reaches the scan before the per-document slices are built.
    """
    fields = [F.col(f) for f in date_fields]
    in_window = reduce(lambda a, b: a | b, [window.contains(f) for f in fields])
    extra = [as_column(p) for p in filters]
    selected = docs.filter(reduce(lambda a, b: a & b, [in_window, *extra]))
    candidates = F.array(*[
        F.when(window.contains(f), F.struct(F.to_date(f).alias("slice_date"), slice_label(f, minutes).alias("slice_label")))
        for f in fields
    ])
    return selected.withColumn("_slice", F.explode(F.array_distinct(F.array_compact(candidates)))).select(
        "_slice.slice_date", "_slice.slice_label", *docs.columns)


#: Documents that one task of an export writes on average, at most.
DOCUMENTS_PER_TASK = 100_000


_SLICE = ["slice_date", "slice_label"]


def batch_keys(sliced: DataFrame, batch_size: int, id_column: str = "_id") -> DataFrame:
    """Slice, id and ``batch_number`` = (rank of the id within its slice - 1) div batch size.

    The ranks come from one checkpointed numbering, so what is written and what is reported agree.
    """
    ranked = rank_keys(sliced, _SLICE, id_column, total_name="slice_size")
    return ranked.withColumn("batch_number", F.floor(F.col("rank0") / F.lit(batch_size)).cast("int"))


def with_batches(sliced: DataFrame, keys: DataFrame, id_column: str = "_id") -> DataFrame:
    """The sliced documents with the rank, slice size and batch number that `keys` gives them."""
    return with_ranks(sliced, keys, _SLICE, id_column)


def number_batches(sliced: DataFrame, batch_size: int, id_column: str = "_id") -> DataFrame:
    """The sliced documents with their rank, slice size and batch number."""
    return with_batches(sliced, batch_keys(sliced, batch_size, id_column), id_column)


def batch_tag(runstamp: str) -> Column:
    """File tag ``_HHMM-HHMM_YYYY-MM-DD_<runstamp>_batch_<n>`` of a slice batch."""
    return F.concat(F.lit("_"), F.col("slice_label"), F.lit("_"), F.date_format("slice_date", "yyyy-MM-dd"),
                    F.lit(f"_{runstamp}_batch_"), F.col("batch_number").cast("string"))


def mounted_folder(spark: SparkSession, path: str) -> str | None:
    """`path` as a folder of the file system that the machines mount, or None if another store holds it."""
    found = re.fullmatch(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://[^/]*)?(/.*)", path, re.DOTALL)
    scheme = found and (found[1] or spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS").split(":")[0])
    return found[2] if scheme == "file" else None


def _write_files(folder: str, unfinished: str):
    """Write (file, value) rows, sorted by file, to ``{folder}/file=.../part-0.txt``.

    Each file is made in a folder of the task's own under `unfinished` and moved in place once it is complete.
    Tasks that made them side by side in `folder` would wait for each other at every file. A task that runs
    twice or is ended leaves whole files only.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, own = None, None, f"{unfinished}/{uuid.uuid4().hex}"
        os.mkdir(own)

        def finish() -> None:
            if out is not None:
                out.close()
                try:
                    os.rename(os.path.dirname(out.name), f"{folder}/file={name}")
                except OSError as e:
                    if e.errno not in (errno.ENOTEMPTY, errno.EEXIST):  # an earlier run of this task has written it
                        raise

        for batch in batches:
            for file, rows in itertools.groupby(zip(*(c.to_pylist() for c in batch.columns)), lambda row: row[0]):
                if file != name:
                    finish()
                    name = file
                    os.mkdir(f"{own}/{file}")
                    out = open(f"{own}/{file}/part-0.txt", "wb")
                out.writelines(value for _, value in rows)
        finish()
        yield from ()
    return run


def write_mounted(lines: DataFrame, folder: str) -> None:
    """Write (file, value) rows, sorted by file within their partitions, as text files under the new `folder`.

    The layout is that of Spark's text writer. For a mounted folder that writer starts a process for every
    file it creates, to set permissions, which costs far more than a small batch itself. The folder
    appears in one step when all its files are complete.
    """
    if os.path.exists(folder):
        raise FileExistsError(folder)
    parent, name = os.path.split(folder.rstrip("/"))
    staged = f"{parent}/.{name}-{uuid.uuid4().hex[:12]}"
    unfinished = f"{staged}/.unfinished"
    os.makedirs(unfinished)
    try:
        ended = F.concat(F.col("value").cast("binary"), F.lit(b"\n"))
        lines.select("file", ended.alias("value")).mapInArrow(_write_files(staged, unfinished), "file string").collect()
        shutil.rmtree(unfinished, ignore_errors=True)
        open(f"{staged}/_SUCCESS", "wb").close()
        os.rename(staged, folder)
    except BaseException:
        shutil.rmtree(staged, ignore_errors=True)
        raise


def write_batches(batched: DataFrame, path: str, runstamp: str, document: Column, batch_size: int,
                  documents: int | None = None) -> None:
    """Land each non-empty slice batch as one uncompressed JSON array file.

    A batch holds at most `batch_size` documents, so each batch is written by one task,
    sorted by id; each line carries the array's opening bracket, separating comma or
    closing bracket, and the file streams out of the writer without building the
    batch in memory. The file tag is the partition directory name. `documents` is the number
    of rows, if known.
    """
    i = F.col("rank0") % F.lit(batch_size)
    size = F.least(F.lit(batch_size), F.col("slice_size") - F.col("batch_number") * F.lit(batch_size))
    line = F.concat(F.when(i == 0, F.lit("[")).otherwise(F.lit("")), document,
                    F.when(i == size - 1, F.lit("]")).otherwise(F.lit(",")))
    out = batched.select(batch_tag(runstamp).alias("file"), i.alias("_i"), line.alias("value"))
    # Small batches cost per file, so they are spread over every core at least; large exports
    # get more tasks. Adaptive execution does not coalesce an explicit partition count.
    tasks = max(batched.sparkSession.sparkContext.defaultParallelism, -(-(batched.count() if documents is None else documents) // DOCUMENTS_PER_TASK))
    lines = out.repartition(tasks, "file").sortWithinPartitions("file", "_i").drop("_i")
    folder = mounted_folder(batched.sparkSession, path)
    if folder is not None:
        write_mounted(lines, folder)
    else:
        lines.write.mode("errorifexists").partitionBy("file").text(path)


def extended_json(df: DataFrame, object_ids: Sequence[str] = ("_id",)) -> Column:
    """Typed extended JSON of each row: ``{"$oid": ...}`` for object ids, ``{"$date": ...}``
    (UTC, milliseconds) for timestamps, nested structs as objects, nulls kept."""
    return F.to_json(F.struct(*[_ext(F.col(f"`{f.name}`"), f.dataType, f.name in object_ids).alias(f.name)
                                for f in df.schema.fields]), {"ignoreNullFields": "false"})


def _ext(c: Column, dtype: T.DataType, is_oid: bool = False) -> Column:
    if is_oid:
        return F.when(c.isNotNull(), F.struct(c.alias("$oid")))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        if isinstance(dtype, T.TimestampType):  # an instant: show it in UTC whatever the session's zone
            c = F.convert_timezone(F.current_timezone(), F.lit("UTC"), c.cast("timestamp_ntz"))
        text = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
        return F.when(c.isNotNull(), F.struct(text.alias("$date")))
    if isinstance(dtype, T.BinaryType):
        value = F.struct(F.base64(c).alias("base64"), F.lit("00").alias("subType"))
        return F.when(c.isNotNull(), F.struct(value.alias("$binary")))
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[_ext(c[f.name], f.dataType).alias(f.name) for f in dtype.fields]))
    if isinstance(dtype, T.ArrayType) and _is_wrapped(dtype.elementType):
        return F.transform(c, lambda x: _ext(x, dtype.elementType))
    return c


def _is_wrapped(dtype: T.DataType) -> bool:
    """Whether some value of the type is written as an object of its own."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType, T.BinaryType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_is_wrapped(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _is_wrapped(dtype.elementType)
    return False
