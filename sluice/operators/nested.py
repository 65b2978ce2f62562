"""Loading landed extended JSON back into nested, typed documents.

The decoder is built from the declared schema. JSON is first parsed with every leaf as text, so a
value that does not fit its declared type can be told from one that is missing, and is reported with
its path. Null, an empty list, a list of nulls and a struct of nulls stay four different things.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.codec import NULL_SENTINEL

_TIMES = (T.TimestampType, T.TimestampNTZType)
UNREADABLE = "_unreadable"


def _wrapper(name: str, inner: T.DataType = T.StringType()) -> T.StructType:
    return T.StructType([T.StructField(name, inner)])


def landed_type(kind: T.DataType, object_id: bool = False) -> T.DataType:
    """The shape that a declared type has in extended JSON, with text leaves."""
    if object_id:
        return _wrapper("$oid")
    if isinstance(kind, _TIMES):
        return _wrapper("$date")
    if isinstance(kind, T.BinaryType):
        return _wrapper("$binary", _wrapper("base64"))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, landed_type(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(landed_type(kind.elementType))
    return T.StringType()


def _leaf(c: Column, kind: T.DataType, object_id: bool) -> Column:
    if object_id:
        return c["$oid"]
    if isinstance(kind, _TIMES):
        local = F.regexp_replace(c["$date"], "Z$", "").try_cast("timestamp_ntz")
        return local if isinstance(kind, T.TimestampNTZType) else F.convert_timezone(F.lit("UTC"), F.current_timezone(), local).cast(kind)
    if isinstance(kind, T.BinaryType):
        return F.try_to_binary(c["$binary"]["base64"], F.lit("base64"))
    return c.try_cast(kind)


def decoded(c: Column, kind: T.DataType, object_id: bool = False) -> Column:
    """`c`, in the shape of ``landed_type``, as a value of the declared type; null where it doesn't fit."""
    if isinstance(kind, T.StructType):
        return F.when(c.isNotNull(), F.struct(*[decoded(c[f.name], f.dataType).alias(f.name) for f in kind.fields]))
    if isinstance(kind, T.ArrayType):
        return F.transform(c, lambda x: decoded(x, kind.elementType))
    return _leaf(c, kind, object_id)


def misfits(c: Column, kind: T.DataType, path: str, object_id: bool = False) -> Column:
    """Paths of the values in `c` that are there but don't fit their declared type."""
    none = F.array().cast("array<string>")
    if isinstance(kind, T.StructType):
        return F.concat(none, *[misfits(c[f.name], f.dataType, f"{path}.{f.name}") for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return F.coalesce(F.flatten(F.transform(c, lambda x: misfits(x, kind.elementType, path))), none)
    return F.when(c.isNotNull() & _leaf(c, kind, object_id).isNull(), F.array(F.lit(path))).otherwise(none)


def parse_documents(landed: DataFrame, schema: T.StructType, object_ids: Sequence[str] = ("_id",)) -> DataFrame:
    """Typed documents from the column ``document`` of extended JSON text, with their ``misfits``.

    ``misfits`` lists the paths of values that don't fit; it holds ``_unreadable`` for text that is no
    JSON document. A top-level text that is exactly the null marker becomes null.
    """
    shape = T.StructType([T.StructField(f.name, landed_type(f.dataType, f.name in object_ids)) for f in schema.fields]
                         + [T.StructField(UNREADABLE, T.StringType())])
    parsed = landed.select(F.from_json("document", shape, {"columnNameOfCorruptRecord": UNREADABLE}).alias("d"))
    value = lambda f: F.col("d")[f.name]
    columns = []
    for f in schema.fields:
        c = decoded(value(f), f.dataType, f.name in object_ids)
        columns.append((F.when(c != NULL_SENTINEL, c) if isinstance(f.dataType, T.StringType) else c).alias(f.name))
    wrong = [misfits(value(f), f.dataType, f.name, f.name in object_ids) for f in schema.fields]
    broken = F.when(F.col("d")[UNREADABLE].isNotNull(), F.array(F.lit(UNREADABLE))).otherwise(F.array().cast("array<string>"))
    return parsed.select(*columns, F.array_distinct(F.concat(broken, *wrong)).alias("misfits"))
