"""Reading a document collection whole, with its nested structure kept.

A collection exported as JSON (one document per line, or JSON array files) or
Parquet becomes a DataFrame with the given schema; any connector's DataFrame can
stand in. Predicates given here are applied before anything else so that file
sources can prune and push them down.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sluice.operators.documents import Predicate, as_column


def scan_documents(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "json",
                   json_arrays: bool = False, predicates: Sequence[Predicate] = ()) -> DataFrame:
    """Documents at `path` matching every predicate; no projection, no order.

    With `json_arrays`, each file is one JSON array of documents (read whole, since an
    array cannot be split); otherwise JSON files hold one document per line.
    """
    reader = spark.read.schema(schema)
    if fmt == "json":
        df = reader.option("multiLine", json_arrays).json(path)
    elif fmt == "parquet":
        df = reader.parquet(path)
    else:
        raise ValueError(f"unsupported document format: {fmt!r}")
    if predicates:
        df = df.filter(reduce(lambda a, b: a & b, [as_column(p) for p in predicates]))
    return df
