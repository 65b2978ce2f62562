"""Landing text codec: typed values to landing text and back.

Landing files hold every value as text so that any source type survives any file
format. Encoding writes nulls and NaN as a sentinel; decoding maps the sentinel back
to null and parses the text strictly by the declared type. Both directions are
plain Catalyst expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for SQL NULL (and NaN) in landing files.
NULL_SENTINEL = "NULL_VALUE"

# Strict shapes of landed text accepted by the loader, one per declared kind.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0+)?$"
DOUBLE_TEXT = r"^[+-]?(([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|Infinity)$"
BOOLEAN_TEXT = r"^(?i)(true|false)$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SURROUNDING_BLANKS = r"^\s+|\s+$"
# Characters trimmed from both ends of typed text: the same set as the pattern above.
BLANK_CHARS = " \t\n\r\f\u000b"


def decimal_text(scale: int) -> str:
    """Pattern of a decimal with at most `scale` fraction digits."""
    if scale <= 0:
        return r"^[+-]?[0-9]+$"
    return r"^[+-]?[0-9]+(\.[0-9]{1," + str(scale) + r"})?$"


def normalize_name(name: str) -> str:
    """Column-name normaliser shared by extraction and loading: upper-case, drop spaces."""
    return name.upper().replace(" ", "")


_DECLARED = re.compile(r"^\s*([A-Za-z_]+)\s*(?:\(\s*(\d+)\s*(?:,\s*(\d+)\s*)?\))?\s*$")


def declared_type(text: str) -> T.DataType:
    """Map a declared warehouse type such as ``NUMBER(18,2)`` to a Spark type."""
    m = _DECLARED.match(text or "")
    if not m:
        raise ValueError(f"unsupported declared type: {text!r}")
    base = m.group(1).upper()
    p = int(m.group(2)) if m.group(2) else None
    s = int(m.group(3)) if m.group(3) else 0
    if base in ("NUMBER", "NUMERIC", "DECIMAL"):
        if p is None:
            return T.DecimalType(38, 0)
        if s == 0:
            if p <= 9:
                return T.IntegerType()
            if p <= 18:
                return T.LongType()
        return T.DecimalType(p, s)
    if base in ("INT", "INTEGER"):
        return T.IntegerType()
    if base in ("BIGINT",):
        return T.LongType()
    if base in ("SMALLINT", "TINYINT"):
        return T.ShortType()
    if base in ("FLOAT", "DOUBLE", "REAL", "FLOAT4", "FLOAT8"):
        return T.DoubleType()
    if base in ("BOOLEAN", "BOOL"):
        return T.BooleanType()
    if base in ("TIMESTAMP", "TIMESTAMP_NTZ", "DATETIME", "DATETIME2"):
        return T.TimestampNTZType()
    if base in ("TIMESTAMP_TZ", "TIMESTAMP_LTZ", "DATETIMEOFFSET"):
        return T.TimestampType()
    if base == "DATE":
        return T.DateType()
    if base in ("VARCHAR", "CHAR", "TEXT", "STRING", "NVARCHAR", "NCHAR", "TIME"):
        return T.StringType()
    raise ValueError(f"unsupported declared type: {text!r}")


def to_landing_text(c: Column, dtype: T.DataType, sentinel: str = NULL_SENTINEL) -> Column:
    """Encode one typed column as landing text; null and NaN become the sentinel."""
    if isinstance(dtype, T.StringType):
        text = c
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = F.when(~F.isnan(c), c.cast("string"))
    elif isinstance(dtype, T.BinaryType):
        text = F.hex(c)
    elif isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        text = F.to_json(c)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(sentinel))


@dataclass(frozen=True)
class Decoded:
    """A decoded column and a flag telling that its text was not a valid value."""

    value: Column
    bad: Column


def decode_landing_text(raw: Column, dtype: T.DataType, sentinel: str = NULL_SENTINEL) -> Decoded:
    """Decode landing text strictly by a declared type.

    The sentinel is null in every column and never an error. Text columns are kept
    as they are. For typed columns surrounding blanks are ignored and anything that
    does not have the declared shape, or does not fit the type, is a bad value.
    """
    is_null = raw.isNull() | (raw == F.lit(sentinel))
    if isinstance(dtype, T.StringType):
        return Decoded(F.when(~is_null, raw), F.lit(False))
    t = F.btrim(raw, F.lit(BLANK_CHARS))
    if isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        shaped = t.rlike(INTEGER_TEXT)
        value = F.substring_index(t, ".", 1).try_cast(dtype)
    elif isinstance(dtype, T.DecimalType):
        shaped = t.rlike(decimal_text(dtype.scale))
        value = t.try_cast(dtype)
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        shaped = t.rlike(DOUBLE_TEXT)
        value = t.try_cast(dtype)
    elif isinstance(dtype, T.BooleanType):
        shaped = F.lower(t).isin("true", "false")
        value = F.lower(t) == F.lit("true")
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        shaped = t.rlike(TIMESTAMP_TEXT)
        value = t.try_cast(dtype)  # the cast reads both "YYYY-MM-DD HH:MM:SS" and the ISO "T" form
    elif isinstance(dtype, T.DateType):
        shaped = t.rlike(DATE_TEXT)
        value = t.try_cast(dtype)
    else:
        raise ValueError(f"no landing decoder for {dtype.simpleString()}")
    ok = shaped & value.isNotNull()
    return Decoded(F.when(~is_null & ok, value), ~is_null & ~ok)
