"""SQL load steps and merges on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.operators.health import run_checks
from sluice.plans.versions import merge_versions
from sluice.sources.sql import SparkSqlRunner
from sluice.spec import RunContext, Step

COUNT = Step(20, ("SELECT PIPELINE_RUN_ID, count(*) AS rows_loaded FROM {staged} GROUP BY ALL",))


def test_merging_again_or_older_versions_keeps_the_newest(spark):
    schema = "TXNID bigint, MODIFIEDAT timestamp_ntz, JOB_RUN_AT timestamp_ntz, ROWVERSION int, PIPELINE_RUN_ID string"
    columns = ["TXNID", "MODIFIEDAT", "JOB_RUN_AT", "ROWVERSION", "PIPELINE_RUN_ID"]
    day = [dt.datetime(2026, 1, d) for d in (1, 2, 3)]
    first = spark.createDataFrame([(1, day[1], day[1], 1, "a"), (2, None, day[1], 1, "a")], schema)
    second = spark.createDataFrame([(1, day[0], day[2], 9, "b"), (2, day[0], day[0], 0, "b"), (3, None, None, None, "b")], schema)
    target = merge_versions(None, first, "TXNID", columns)
    merged = merge_versions(target, second, "TXNID", columns)
    got = {r["TXNID"]: (r["PIPELINE_RUN_ID"], r["merge_action"]) for r in merged.collect()}
    assert got == {1: ("a", "outdated"), 2: ("b", "updated"), 3: ("b", "inserted")}
    again = merge_versions(merged, second, "TXNID", columns)
    assert sorted(map(str, again.drop("merge_action").collect())) == sorted(map(str, merged.drop("merge_action").collect()))


def test_checks_get_the_names_of_their_definition(spark):
    definition = spark.createDataFrame(
        [(1, "DB", "S", "T", "SELECT count(*) AS TOTAL, max(at) AS MAX_DATETIME FROM {DATABASE_NAME}.{SCHEMA_NAME}.{table_name}", "srv")],
        "TABLE_ID bigint, DATABASE_NAME string, SCHEMA_NAME string, TABLE_NAME string, SQL_STATEMENT string, SERVER_NAME string")
    runner = SparkSqlRunner(spark, {"DB.S.T": spark.sql("SELECT timestamp_ntz'2026-01-01' AS at")})
    [row] = run_checks(spark, definition, runner, RunContext("p", "j", dt.datetime(2026, 1, 2)), "srv").collect()
    assert row["TOTAL"] == 1 and row["TABLE_NAME"] == "DB.S.T"
