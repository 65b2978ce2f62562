"""Landing text encoding and strict decoding."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.codec import NULL_SENTINEL, declared_type, decode_landing_text, normalize_name, to_landing_text


def test_declared_types():
    assert declared_type("NUMBER(18,0)") == T.LongType()
    assert declared_type("NUMBER(9,0)") == T.IntegerType()
    assert declared_type("NUMBER(18,2)") == T.DecimalType(18, 2)
    assert declared_type("NUMBER(38,0)") == T.DecimalType(38, 0)
    assert declared_type("VARCHAR(3)") == T.StringType()
    assert declared_type("FLOAT") == T.DoubleType()
    assert declared_type("TIMESTAMP_NTZ") == T.TimestampNTZType()
    assert declared_type("boolean") == T.BooleanType()
    with pytest.raises(ValueError):
        declared_type("GEOGRAPHY")


def test_normalize_name_removes_only_spaces():
    assert normalize_name("Txn Id") == "TXNID"
    assert normalize_name("seen\tat") == "SEEN\tAT"


def test_encode_values(spark):
    schema = T.StructType([
        T.StructField("i", T.LongType()), T.StructField("s", T.StringType()), T.StructField("d", T.DecimalType(12, 2)),
        T.StructField("f", T.DoubleType()), T.StructField("b", T.BooleanType()), T.StructField("t", T.TimestampNTZType()),
    ])
    rows = [
        (1, 'a,"b"', decimal.Decimal("1.50"), 0.5, True, dt.datetime(2024, 1, 1, 0, 0, 7, 170000)),
        (2, "", None, math.nan, False, None),
        (3, None, decimal.Decimal("-0.01"), None, None, dt.datetime(2024, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schema)
    out = df.select(*[to_landing_text(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields]).collect()
    assert [tuple(r) for r in out] == [
        ("1", 'a,"b"', "1.50", "0.5", "true", "2024-01-01 00:00:07.17"),
        ("2", "", NULL_SENTINEL, NULL_SENTINEL, "false", NULL_SENTINEL),
        ("3", NULL_SENTINEL, "-0.01", NULL_SENTINEL, NULL_SENTINEL, "2024-01-01 00:00:00"),
    ]


# Landed texts made up for the test; some are deliberately malformed.
@pytest.mark.parametrize("dtype,text,value,bad", [
    (T.LongType(), "2", 2, False),
    (T.LongType(), "2.0", 2, False),
    (T.LongType(), " -7 ", -7, False),
    (T.LongType(), "2.5", None, True),
    (T.LongType(), "abc", None, True),
    (T.LongType(), "99999999999999999999", None, True),
    (T.IntegerType(), "3.00", 3, False),
    (T.DecimalType(18, 2), "1250.5", decimal.Decimal("1250.50"), False),
    (T.DecimalType(18, 2), "1,250.00", None, True),
    (T.DecimalType(18, 2), "1.234", None, True),
    (T.DecimalType(18, 2), "99999999999999.99", decimal.Decimal("99999999999999.99"), False),
    (T.BooleanType(), "True", True, False),
    (T.BooleanType(), "false", False, False),
    (T.BooleanType(), "yes", None, True),
    (T.DoubleType(), "1.0E-4", 1.0e-4, False),
    (T.DoubleType(), "NaN", None, True),
    (T.TimestampNTZType(), "2026-04-24T05:02:32.221877", dt.datetime(2026, 4, 24, 5, 2, 32, 221877), False),
    (T.TimestampNTZType(), "2026-04-24 05:02:32", dt.datetime(2026, 4, 24, 5, 2, 32), False),
    (T.TimestampNTZType(), "2026-13-01 00:00:00", None, True),
    (T.TimestampNTZType(), "2026-04-24", None, True),
    (T.StringType(), "  padded ", "  padded ", False),
    (T.StringType(), "", "", False),
    (T.LongType(), NULL_SENTINEL, None, False),
    (T.StringType(), NULL_SENTINEL, None, False),
])
def test_decode(spark, dtype, text, value, bad):
    df = spark.createDataFrame([(text,)], "raw string")
    d = decode_landing_text(F.col("raw"), dtype)
    row = df.select(d.value.alias("v"), d.bad.alias("b")).first()
    assert row["v"] == value
    assert row["b"] is bad


def test_decode_round_trips_encode(spark):
    schema = T.StructType([T.StructField("f", T.DoubleType()), T.StructField("t", T.TimestampNTZType())])
    rows = [(0.1 + 0.2, dt.datetime(2026, 1, 1, 1, 2, 3, 456789)), (1e-7, dt.datetime(1999, 12, 31, 23, 59, 59)),
            (123456789.125, None)]
    df = spark.createDataFrame(rows, schema)
    enc = df.select(*[to_landing_text(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    dec = enc.select(*[decode_landing_text(F.col(f.name), f.dataType).value.alias(f.name) for f in schema.fields])
    assert [tuple(r) for r in dec.collect()] == rows
