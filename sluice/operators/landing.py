"""Landing sinks and the landing scan.

Each run lands under a directory rendered from the config's layout template. The
template's file part ``{iteration}.{output_file_type}`` becomes a partition
directory ``iteration=N`` holding part files of that format, so one write lands all
chunks in parallel and empty chunks make no directory. All columns are text.
"""

from __future__ import annotations

from typing import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.spec import EntitySpec, RunContext

# CSV settings that keep text byte for byte: RFC 4180 quoting with doubled quotes,
# no trimming and multi-line values. Every field is written quoted, so an empty text
# lands as "" and no field is ever an unquoted empty one. On read, Spark maps fields
# equal to `nullValue` to null and its default is the empty text, which would turn
# "" into null; the reader's null marker is therefore text the writer never emits.
CSV_NO_NULL = "\u0000sluice:no-null\u0000"
CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false", "quoteAll": "true", "lineSep": "\n"}
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "mode": "FAILFAST",
            "nullValue": CSV_NO_NULL, "emptyValue": ""}


def render_path(template: str, variables: Mapping[str, object]) -> str:
    out = template
    for k, v in variables.items():
        out = out.replace("{" + k + "}", "" if v is None else str(v))
    return out


def landing_dir(spec: EntitySpec, ctx: RunContext, root: str) -> str:
    """Directory of one run's landing: the layout template without its file part."""
    variables = dict(spec.identity, output_file_type=spec.output_file_type, **ctx.variables())
    directory = spec.layout.rsplit("/", 1)[0]
    return f"{root.rstrip('/')}/{render_path(directory, variables)}"


MAX_RECORDS_PER_FILE = 1_000_000


def write_landing(df: DataFrame, path: str, fmt: str, partition_by: Iterable[str] = ("iteration",),
                  max_records_per_file: int = MAX_RECORDS_PER_FILE) -> None:
    """Write text rows as CSV, JSON or Parquet, one partition directory per chunk.

    The path is new for every run, so the write refuses to replace existing files.
    Files are capped at `max_records_per_file` rows: multi-line CSV cannot be split on
    read, so bounded files keep the load parallel.
    """
    w = (df.write.mode("errorifexists").option("maxRecordsPerFile", max_records_per_file)
         .partitionBy(*partition_by))
    if fmt == "csv":
        w.options(**CSV_WRITE).csv(path)
    elif fmt == "json":
        w.json(path)
    elif fmt == "parquet":
        w.parquet(path)
    else:
        raise ValueError(f"unsupported landing format: {fmt!r}")


def text_schema(columns: Iterable[str], partitions: Mapping[str, T.DataType] | None = None) -> T.StructType:
    fields = [T.StructField(c, T.StringType()) for c in columns]
    fields += [T.StructField(k, t) for k, t in (partitions or {}).items()]
    return T.StructType(fields)


def read_landing(spark: SparkSession, path: str, fmt: str, columns: Iterable[str],
                 partitions: Mapping[str, T.DataType] | None = None, with_file: bool = False,
                 json_arrays: bool = False) -> DataFrame:
    """Read landed files back with every column as text, plus their partition values.

    `with_file` adds ``source_file``, the landed file each row came from. With
    `json_arrays`, JSON landing files hold one array of row objects each (as other
    extract tools write them) instead of one object per line.
    """
    parts = dict(partitions if partitions is not None else {"iteration": T.IntegerType()})
    schema = text_schema(columns, parts)
    r = spark.read.schema(schema).option("basePath", path)
    if fmt == "csv":
        opts = {k: v for k, v in CSV_READ.items() if v is not None}
        df = r.options(**opts).csv(path)
    elif fmt == "json":
        df = r.option("multiLine", json_arrays).json(path)
    elif fmt == "parquet":
        df = r.parquet(path)
    else:
        raise ValueError(f"unsupported landing format: {fmt!r}")
    if with_file:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df
