"""Restoring declared types from landing text, and finding values that do not decode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.codec import NULL_SENTINEL, decode_landing_text

BAD_VALUES = "_bad_values"


def typed_projection(declared: T.StructType, sentinel: str = NULL_SENTINEL) -> tuple[list[Column], Column]:
    """Decoded declared columns and one array of ``(column, raw_value)`` for bad values."""
    values, bad = [], []
    for f in declared.fields:
        raw = F.col(f"`{f.name}`")
        d = decode_landing_text(raw, f.dataType, sentinel)
        values.append(d.value.alias(f.name))
        bad.append(F.when(d.bad, F.struct(F.lit(f.name).alias("column"), raw.alias("raw_value"))))
    return values, F.array_compact(F.array(*bad))


def decode_landed(df: DataFrame, declared: T.StructType, keep: list[str] | tuple[str, ...] = (),
                  sentinel: str = NULL_SENTINEL) -> DataFrame:
    """Declared columns decoded by type, the `keep` columns untouched, and the bad values."""
    values, bad = typed_projection(declared, sentinel)
    return df.select(*values, *[F.col(k) for k in keep], bad.alias(BAD_VALUES))


def bad_value_rows(df: DataFrame, declared: T.StructType, keep: list[str] | tuple[str, ...] = (),
                   sentinel: str = NULL_SENTINEL) -> DataFrame:
    """One row per landed row and typed column whose text is not a valid value."""
    _, bad = typed_projection(declared, sentinel)
    return df.select(*[F.col(k) for k in keep], F.explode(bad).alias("b")).select(
        *keep, F.col("b.column").alias("column"), F.col("b.raw_value").alias("raw_value")
    )


def require_decoded(decoded: DataFrame) -> DataFrame:
    """The decoded rows; reading them fails on the first value that its declared type cannot hold."""
    bad = F.col(BAD_VALUES)
    message = F.concat(F.lit("undecodable value in "), bad[0]["column"], F.lit(": "), bad[0]["raw_value"])
    return decoded.filter(F.assert_true(F.size(bad) == 0, message).isNull()).drop(BAD_VALUES)
