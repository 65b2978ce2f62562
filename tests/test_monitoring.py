"""Drift, renamed columns, silent targets and restated months on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from sluice.operators.drift import row_count_drift
from sluice.operators.renames import renamed_columns
from sluice.plans.versions import month_restatements
from sluice.streaming.jobs import StreamSource, silent_target_alarms

HISTORY = """HEALTH_CHECK_DATETIME timestamp_ntz, TGT_TABLE_ID long, ROW_COUNT_THRESHOLD_PERCENT double,
    ROW_COUNT_DIFFERENCE_PERCENTAGE double, PIPELINE_RUN_ID string"""


def test_drift_adds_up_over_months_and_one_huge_gap_is_none(spark):
    day = lambda n: dt.datetime(2026, 1, 1) + dt.timedelta(days=n)
    gaps = {1: [0.0] * 20 + [8.0] * 40, 2: [500.0] + [0.0] * 59, 3: [5.0] * 60, 4: [None] * 59 + [9.0]}
    rows = [(day(n), t, 10.0, g, f"r{n:02}") for t, values in gaps.items() for n, g in enumerate(values)]
    rows += rows[:30] + [(day(0), 5, None, 1.0, "r"), (day(0), 6, 0.0, 1.0, "r")]  # repeated rows, and targets without a threshold
    got = {r[0]: tuple(r)[1:] for r in row_count_drift(spark.createDataFrame(rows, HISTORY)).collect()}
    assert got == {1: (60, pytest.approx(12.0), day(30)), 2: (60, 0.5, None), 3: (60, 0.0, None), 4: (1, pytest.approx(0.4), None)}
    assert row_count_drift(spark.createDataFrame([], HISTORY)).count() == 0


def test_renamed_columns_are_told_from_dropped_and_added_ones(spark):
    nan = float("nan")
    old = spark.createDataFrame([(i, i * 7, f"t{i}" if i % 3 else None, nan if i % 2 else i / 2, i == 5, "same") for i in range(40)],
                                "id long, account long, memo string, score double, flag boolean, kept string")
    new = old.selectExpr("id", "account as holder", "account + 1 as other", "if(id < 3, 'x', memo) as remark", "score as b", "score as a",
                         "id = 7 as manual", "kept as KEPT")
    got = {r[0]: tuple(r)[1:] for r in renamed_columns(old, new, "id").collect()}
    # Nearly all flags are false on both sides, which says nothing; equally good names go by the alphabet.
    assert got == {"account": ("holder", 1.0), "memo": ("remark", pytest.approx(37 / 40)), "score": ("a", 1.0), "flag": (None, None)}
    assert renamed_columns(old, old, "id").count() == 0
    assert [tuple(r) for r in renamed_columns(old.select("id", "memo"), new.select("id").limit(0), "id").collect()] == [("memo", None, None)]


def test_silent_targets_alarm_once_across_restarts(spark, scratch):
    schema = "LOG_DATETIME timestamp_ntz, TABLE_ID long, PIPELINE_RUN_ID string"
    at = lambda hour: dt.datetime(2026, 3, 1) + dt.timedelta(hours=hour)
    targets = spark.createDataFrame([(10, 1), (20, 2), (10, 1)], "TGT_TABLE_ID long, SRC_TABLE_ID long")

    def arrive(name, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(scratch, "in", name))
        source = StreamSource(os.path.join(scratch, "in"), "m", spark.createDataFrame([], schema).schema)
        return sorted(tuple(r) for r in silent_target_alarms(spark, source, targets, os.path.join(scratch, "job")).collect())

    assert arrive("m.parquet", [(at(0), 1, "a"), (at(0), 1, "a"), (at(0), 2, "a"), (at(24), 20, "a")]) == []
    first = ("a", 10, at(0), at(24))
    assert arrive("m-1.parquet", [(at(25), 10, "a"), (at(25), 1, "b")]) == [first]  # too late to take the alarm back
    assert arrive("m-2.parquet", [(at(26), 1, "a"), (at(49), 10, "b")]) == [first]
    assert arrive("m-3.parquet", [(at(60), 2, "c"), (at(84), 1, "d")]) == [first]  # due at 84, not past it
    assert arrive("m-4.parquet", [(at(85), 9, "d")]) == [first, ("c", 20, at(60), at(84))]


def test_months_are_restated_by_late_and_corrected_transactions(spark):
    rows = [  # key, created, changed, loaded, amount, currency
        (1, "2026-01-05", "2026-01-05", "2026-01-06", 10, " usd"), (1, "2026-01-05", "2026-02-03", "2026-02-04", 15, "USD"),  # corrected later
        (2, "2026-01-31", "2026-01-31", "2026-02-01", 7, "USD"),  # loaded when the month had closed
        (3, "2026-01-09", "2026-01-09", "2026-01-10", 1, "EUR"), (3, "2026-02-09", "2026-02-09", "2026-02-10", 1, "EUR"),  # moved to the next month
        (4, "2026-02-01", "2026-02-01", "2026-02-02", None, None), (None, "2026-02-01", "2026-02-01", "2026-02-02", 9, "EUR")]
    df = spark.createDataFrame(rows + rows[:3], "TXNID long, c string, m string, j string, a int, CURRENCY string").selectExpr(
        "TXNID", "cast(c as timestamp_ntz) CREATEDAT", "cast(m as timestamp_ntz) MODIFIEDAT", "cast(j as timestamp_ntz) JOB_RUN_AT", "1 ROWVERSION",
        "'r' PIPELINE_RUN_ID", "cast(a as decimal(18,2)) AMOUNT", "CURRENCY")
    got = {(r[0].month, r[1]): tuple(map(int, r[2:])) for r in month_restatements(df).collect()}
    assert got == {(1, "USD"): (1, 10, 2, 22, 12), (1, "EUR"): (1, 1, 0, 0, -1), (2, "EUR"): (1, 1, 1, 1, 0), (2, None): (1, 0, 1, 0, 0)}
