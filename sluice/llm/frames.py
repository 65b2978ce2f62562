"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, functions as F

from sluice.session import new_workspace

BROADCAST_IDS = 1_000_000


def fresh(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no column has it (Spark ignores case)."""
    used = {x.lower() for x in taken}
    while name.lower() in used:
        name += "_"
    return name


def match_ids(docs: DataFrame, id_column: str, ids: DataFrame, count: int, how: str = "left_semi") -> DataFrame:
    """Semi or anti join of ``docs`` with the one-column table ``ids`` of ``count`` rows.

    Up to a million ids (16 MB) travel to the documents; beyond that both sides are shuffled.
    Columns of ``docs`` keep their names and order whatever they are called.
    """
    key = fresh(docs.columns, "match_id")
    ids = ids.select(F.col(ids.columns[0]).alias(key))
    if count <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    return docs.join(ids, docs[id_column] == ids[key], how)


def partitions(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def read_table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read again: a checkpoint that is compressed."""
    path = f"{new_workspace(df.sparkSession, name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
