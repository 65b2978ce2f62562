"""Loading landed runs (rejection, re-runs, upserts) and the health-check alarm rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.operators import health as H
from sluice.plans.health import gate
from sluice.plans.load import load_landed_runs, upsert_latest
from sluice.spec import Column, EntitySpec, RunContext

SPEC = EntitySpec(config_key="k", system="s", source_server="srv", source_database="d", source_schema="dbo",
                  entity="t", target_columns=(Column("K", "NUMBER(18,0)"), Column("AMOUNT", "NUMBER(18,2)"),
                                              Column("MODIFIEDAT", "TIMESTAMP_NTZ"), Column("ROWVERSION", "NUMBER(9,0)")))
LANDED = "K string, AMOUNT string, MODIFIEDAT string, ROWVERSION string, PIPELINE_RUN_ID string, JOB_RUN_ID string, " \
         "JOB_RUN_AT string, source_file string"


def landed(spark, rows):
    return spark.createDataFrame(rows, LANDED)


# Landed rows made up for the test, including deliberately undecodable values.
ROWS = [
    ("1", "1.00", "2026-01-01 00:00:00", "1", "r1", "j1", "2026-01-02 00:00:00", "f1"),
    ("1", "1.00", "2026-01-01 00:00:00", "1", "r1", "j1", "2026-01-02 00:00:00", "f1"),  # landed twice
    ("2", "NULL_VALUE", "NULL_VALUE", "2.0", "r1", "j1", "2026-01-02 00:00:00", "f1"),
    ("1", "5.00", "2026-01-03 00:00:00", "2", "r2", "j2", "2026-01-04 00:00:00", "f2"),
    ("2", "abc", "2026-01-03 00:00:00", "3", "r3", "j3", "2026-01-05 00:00:00", "f3"),  # bad amount rejects r3
    ("3", "1,250.00", "2026-01-03 00:00:00", "1", "r3", "j3", "2026-01-05 00:00:00", "f3"),
]


def test_load_rejects_whole_runs_and_skips_loaded_ones(spark, scratch):
    ctx = RunContext("p", "load-1", dt.datetime(2026, 2, 1))
    first = load_landed_runs(spark, landed(spark, ROWS), SPEC, ctx, f"{scratch}/t", f"{scratch}/c")
    assert sorted(r["PIPELINE_RUN_ID"] for r in first.published.collect()) == ["r1", "r1", "r1", "r2"]
    assert [r["PIPELINE_RUN_ID"] for r in first.rejected.collect()] == ["r3"]
    second = load_landed_runs(spark, landed(spark, ROWS), SPEC, ctx, f"{scratch}/t", f"{scratch}/c")
    assert second.published.count() == 4 and sorted(r["PIPELINE_RUN_ID"] for r in second.skipped_runs.collect()) == ["r1", "r2"]
    notes = {(r["PIPELINE_RUN_ID"], r["note"]) for r in spark.read.parquet(f"{scratch}/c").collect()}
    assert ("r1", "skipped: already loaded") in notes and ("r3", "rejected: bad values") in notes


def test_upsert_is_order_independent_and_idempotent(spark, scratch):
    rows = landed(spark, ROWS)
    once = {tuple(r) for r in upsert_latest(spark, rows, SPEC, None, key="K").collect()}
    assert {r[0]: r[4] for r in once} == {1: "r2", 2: "r1"}
    path = f"{scratch}/target"
    upsert_latest(spark, rows.filter("PIPELINE_RUN_ID = 'r2'"), SPEC, None, key="K").write.parquet(path)
    merged = upsert_latest(spark, rows.filter("PIPELINE_RUN_ID <> 'r2'").unionByName(rows), SPEC, path, key="K")
    assert {tuple(r) for r in merged.collect()} == once


DEFS = T.StructType([
    T.StructField("TABLE_ID", T.LongType()), T.StructField("DATABASE_NAME", T.StringType()),
    T.StructField("SCHEMA_NAME", T.StringType()), T.StructField("TABLE_NAME", T.StringType()),
    T.StructField("SQL_STATEMENT", T.StringType()), T.StructField("TABLE_TYPE", T.StringType()),
    T.StructField("ENABLED", T.BooleanType()), T.StructField("SERVER_NAME", T.StringType()),
    T.StructField("SOURCE_TABLE_ID", T.LongType()), T.StructField("ROW_COUNT_THRESHOLD_PERCENT", T.DoubleType()),
    T.StructField("DATA_FRESHNESS_THRESHOLD", T.LongType()),
])
SQL = "SELECT COUNT(*) AS TOTAL, MAX(M) AS MAX_DATETIME FROM D.S.T"
CLOCK = dt.datetime(2026, 7, 2)


def defs(spark):
    return spark.createDataFrame([
        (1, "D", "S", "A", SQL, "source", True, "src", None, None, None),
        (11, "W", "P", "A", SQL, "target", True, "wh", 1, 10.0, 60),      # gap exactly 10%: no alarm
        (2, "D", "S", "B", SQL, "source", True, "src", None, None, None),
        (12, "W", "P", "B", SQL, "target", True, "wh", 2, 10.0, None),    # empty source, target has rows
        (13, "W", "P", "C", SQL, "target", True, "wh", 3, None, 60),      # source never measured; gap alarm off
        (14, "W", "P", "D", SQL, "target", False, "wh", 1, 1.0, 1),       # disabled
        (15, "W", "P", "E", SQL, "Target", True, "wh", 1, 1.0, 1),        # dirty type
    ], DEFS)


def measurements(spark, rows):
    return spark.createDataFrame(rows, H.MEASUREMENT_SCHEMA)


def m(t, table, total, mx, run="r"):
    return (t, table, "x", total, mx, "e", "j", run)


def test_alarm_rules(spark):
    old = dt.datetime(2026, 7, 1)
    rows = [m(old, 1, 100, old), m(old + dt.timedelta(hours=1), 1, 999, old),
            m(dt.datetime(2026, 7, 1, 2), 1, 100, old),  # the newest source measurement wins
            m(old, 11, 90, dt.datetime(2026, 7, 1, 23, 0)),
            m(old, 2, 0, None), m(old, 12, 5, dt.datetime(2026, 7, 1, 23, 30)),
            m(old, 13, 5, dt.datetime(2026, 6, 1)), m(old, 99, 1, None)]
    pairs = H.latest_pairs(defs(spark), measurements(spark, rows), "wh")
    res = {r["TGT_TABLE_ID"]: r for r in H.evaluate(pairs, CLOCK, "run-1").collect()}
    assert sorted(res) == [11, 12, 13]
    assert res[11]["ROW_COUNT_DIFFERENCE_PERCENTAGE"] == 10.0 and res[11]["ROW_COUNT_ALARM"] == 0
    assert res[11]["DATA_FRESHNESS_DIFFERENCE_MINUTES"] == 60 and res[11]["DATA_FRESHNESS_ALARM"] == 0
    assert res[12]["ROW_COUNT_DIFFERENCE_PERCENTAGE"] == 100.0 and res[12]["ROW_COUNT_ALARM"] == 1
    assert res[12]["DATA_FRESHNESS_ALARM"] == 0
    assert res[13]["ROW_COUNT_DIFFERENCE_PERCENTAGE"] is None and res[13]["ROW_COUNT_ALARM"] == 0
    assert res[13]["DATA_FRESHNESS_ALARM"] == 1
    alarms = {(r["kind"], r["TGT_TABLE_ID"]) for r in H.alarm_list(H.evaluate(pairs, CLOCK, "r"), pairs).collect()}
    assert alarms == {("row_count", 12), ("freshness", 13), ("coverage", None)}


def test_gate_writes_history_before_failing(spark, scratch):
    rows = [m(CLOCK, 11, 1, None)]
    pairs = H.latest_pairs(defs(spark), measurements(spark, rows), "wh")
    results = H.evaluate(pairs, CLOCK, "run-1")
    cov = H.coverage_by_run(defs(spark), measurements(spark, rows), "wh")
    with pytest.raises(H.HealthGateError):
        gate(spark, results, pairs, cov, f"{scratch}/history", fail_on_alarm=True)
    assert spark.read.parquet(f"{scratch}/history").count() == 3
    assert gate(spark, results, pairs, cov, f"{scratch}/history2", fail_on_alarm=False).count() > 0


def test_coverage_needs_own_and_source_measurements(spark):
    rows = [m(CLOCK, 11, 1, None, "a"), m(CLOCK, 1, 1, None, "a"), m(CLOCK, 12, 1, None, "a"),
            m(CLOCK, 13, 1, None, "a"), m(CLOCK, 11, 1, None, "b")]
    cov = {r["PIPELINE_RUN_ID"]: r for r in H.coverage_by_run(defs(spark), measurements(spark, rows), "wh").collect()}
    assert (cov["a"]["TOTAL_TARGET_ENTRIES"], cov["a"]["TOTAL_HEALTH_CHECK_ENTRIES"]) == (3, 1)
    assert cov["b"]["TOTAL_HEALTH_CHECK_ENTRIES"] == 0 and cov["b"]["HEALTH_CHECK_ALARM"]


def test_definition_problems(spark):
    found = {(r["TABLE_ID"], r["problem"]) for r in H.definition_problems(defs(spark)).collect()}
    assert (15, "bad_table_type") in found
    assert (13, "source_not_found") in found
    assert (13, "no_thresholds") not in found and (11, "no_thresholds") not in found


def test_reloading_a_run_without_its_audit_replaces_it(spark, scratch):
    ctx = RunContext("p", "load-1", dt.datetime(2026, 2, 1))
    load_landed_runs(spark, landed(spark, ROWS), SPEC, ctx, f"{scratch}/t", f"{scratch}/c1")
    # the same runs loaded again with a fresh audit, as after a crash before the audit write
    again = load_landed_runs(spark, landed(spark, ROWS), SPEC, ctx, f"{scratch}/t", f"{scratch}/c2")
    assert sorted(r["PIPELINE_RUN_ID"] for r in again.published.collect()) == ["r1", "r1", "r1", "r2"]


def test_health_scenario_on_shared_tables(spark, data_dir):
    """Checks over customer, orders and events: one complete copy, one lossy, one stale."""
    from sluice.operators.health import run_checks
    from sluice.session import read_table

    folder = f"{data_dir}/sf0.01"
    customer, orders, events = (read_table(spark, folder, t) for t in ("customer", "orders", "events"))
    no_time = "CAST(NULL AS TIMESTAMP_NTZ)"
    defs = spark.createDataFrame([
        (1, "SRC", "P", "CUSTOMER", f"SELECT COUNT(*) AS TOTAL, {no_time} AS MAX_DATETIME FROM SRC.P.CUSTOMER",
         "source", True, "src", None, None, None),
        (2, "SRC", "P", "ORDERS", "SELECT COUNT(*) AS TOTAL, MAX(o_orderdate) AS MAX_DATETIME FROM SRC.P.ORDERS",
         "source", True, "src", None, None, None),
        (3, "SRC", "P", "EVENTS", "SELECT COUNT(*) AS TOTAL, MAX(ts) AS MAX_DATETIME FROM SRC.P.EVENTS",
         "source", True, "src", None, None, None),
        (11, "TGT", "P", "CUSTOMER", f"SELECT COUNT(*) AS TOTAL, {no_time} AS MAX_DATETIME FROM TGT.P.CUSTOMER",
         "target", True, "wh", 1, 5.0, None),
        (12, "TGT", "P", "ORDERS", "SELECT COUNT(*) AS TOTAL, MAX(o_orderdate) AS MAX_DATETIME FROM TGT.P.ORDERS",
         "target", True, "wh", 2, 5.0, None),
        (13, "TGT", "P", "EVENTS", "SELECT COUNT(*) AS TOTAL, MAX(ts) AS MAX_DATETIME FROM TGT.P.EVENTS",
         "target", True, "wh", 3, 10.0, 1440),
    ], DEFS)
    tables = {"SRC.P.CUSTOMER": customer, "SRC.P.ORDERS": orders, "SRC.P.EVENTS": events,
              "TGT.P.CUSTOMER": customer, "TGT.P.ORDERS": orders.filter(F.col("o_orderkey") % 10 != 0),
              "TGT.P.EVENTS": events.filter(F.col("ts") < F.lit("2024-01-29").cast("timestamp_ntz"))}
    clock = dt.datetime(2024, 1, 31)
    ctx = RunContext("run-1", "job-1", clock)
    from sluice.sources.sql import SparkSqlRunner

    runner = SparkSqlRunner(spark, tables)
    measured = run_checks(spark, H.select_checks(defs, "source", "src"), runner, ctx, "src").unionByName(
        run_checks(spark, H.select_checks(defs, "target", "wh"), runner, ctx, "wh"))
    pairs = H.latest_pairs(defs, measured, "wh")
    res = {r["TGT_TABLE_ID"]: r for r in H.evaluate(pairs, clock, "run-1").collect()}
    assert (res[11]["SRC_ROW_COUNT"], res[11]["TGT_ROW_COUNT"], res[11]["ROW_COUNT_ALARM"]) == (1500, 1500, 0)
    assert (res[12]["TGT_ROW_COUNT"], res[12]["ROW_COUNT_DIFFERENCE_PERCENTAGE"], res[12]["ROW_COUNT_ALARM"]) == \
        (13500, 10.0, 1)
    assert res[13]["TGT_ROW_COUNT"] == 9326 and round(res[13]["ROW_COUNT_DIFFERENCE_PERCENTAGE"], 2) == 6.74
    assert res[13]["ROW_COUNT_ALARM"] == 0 and res[13]["DATA_FRESHNESS_DIFFERENCE_MINUTES"] == 2880
    assert res[13]["DATA_FRESHNESS_ALARM"] == 1 and res[12]["DATA_FRESHNESS_ALARM"] == 0
    cov = H.coverage_by_run(defs, measured, "wh").first()
    assert (cov["TOTAL_TARGET_ENTRIES"], cov["TOTAL_HEALTH_CHECK_ENTRIES"], cov["HEALTH_CHECK_ALARM"]) == (3, 3, False)
    fewer = H.coverage_by_run(defs, measured.filter(F.col("TABLE_ID") != 3), "wh").first()
    assert (fewer["TOTAL_HEALTH_CHECK_ENTRIES"], fewer["HEALTH_CHECK_ALARM"]) == (2, True)


def test_run_ids_stay_text_and_a_first_load_may_reject_every_run(spark, scratch):
    ctx = RunContext("p", "load-1", dt.datetime(2026, 2, 1))
    only_bad = landed(spark, [r for r in ROWS if r[4] == "r3"])
    report = load_landed_runs(spark, only_bad, SPEC, ctx, f"{scratch}/bad", f"{scratch}/bad_counts")
    assert report.published.count() == 0 and report.rejected.count() == 1
    numbered = landed(spark, [(*ROWS[0][:4], run, *ROWS[0][5:]) for run in ("007", "0012")])
    report = load_landed_runs(spark, numbered, SPEC, ctx, f"{scratch}/ids", f"{scratch}/id_counts")
    assert sorted(r["PIPELINE_RUN_ID"] for r in report.published.collect()) == ["0012", "007"]


def test_a_stored_target_takes_further_merges(spark, scratch):
    """Merging runs one at a time, in any order, equals merging them all at once."""
    all_at_once = upsert_latest(spark, landed(spark, ROWS), SPEC, None, key="K").collect()
    path = None
    for k, run in enumerate(("r2", "r1", "r3", "r2")):
        upsert_latest(spark, landed(spark, [r for r in ROWS if r[4] == run]), SPEC, path, key="K").write.parquet(f"{scratch}/t{k}")
        path = f"{scratch}/t{k}"
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, all_at_once))
