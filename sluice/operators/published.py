"""A table whose readers move to new files in one step.

The table's content is a list of folders. Each version of the list is one small file, which appears
as a whole or not at all, so a reader sees the old folders or the new ones, never a mixture, and a job
that fails before it publishes leaves everything in use as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_VERSION = "version long, folder string"


def _versions(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(_VERSION).parquet(f"{root}/versions/*")


def published_folders(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """The newest version's number and folders."""
    rows = _versions(spark, root)
    newest = rows.agg(F.max("version")).first()[0]
    return newest, [r.folder for r in rows.filter(F.col("version") == newest).collect()]


def publish(spark: SparkSession, root: str, folders: Sequence[str], version: int) -> None:
    """Make `folders` the content as `version`; fails if another writer has published that one."""
    rows = spark.createDataFrame([(version, f) for f in folders], _VERSION)
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{root}/versions/{version:08d}")


def read_published(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest version's rows; columns that only name a folder are left out."""
    _, folders = published_folders(spark, root)
    return read_folders(spark, folders, schema)


def read_folders(spark: SparkSession, folders: Sequence[str], schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders).select(*[F.col(f"`{c}`") for c in schema.names])


def fingerprint(rows: DataFrame) -> DataFrame:
    """(rows, content): equal for tables that hold the same rows, repeats included, in any order."""
    return rows.agg(F.count("*").alias("rows"), F.sum(row_hash(rows).cast("decimal(38,0)")).alias("content"))


def row_hash(rows: DataFrame) -> Column:
    """Hash of a row that tells a null from a missing neighbour: plain hashing passes over nulls."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    return F.xxhash64(*columns, *[c.isNull() for c in columns])
