"""Chunk planning, conforming, landing round trips and the extraction job over built rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.codec import NULL_SENTINEL
from sluice.operators.conform import ColumnContractError, compare_columns, conform
from sluice.operators.decode import decode_landed
from sluice.operators.incremental import plan_datetime, plan_integer, resolve_watermark
from sluice.operators.landing import read_landing, write_landing
from sluice.plans import ledger
from sluice.plans.extract import Overrides, extract
from sluice.sources.sql import SparkSqlRunner
from sluice.spec import Column, ConfigError, EntitySpec, RunContext, Step

CTX = RunContext("run-001", "job-001", dt.datetime(2024, 1, 31))


def test_integer_plan_is_not_clipped():
    p = plan_integer(100, 300, 1000)
    assert p.count == 4 and p.ceiling == 1300
    assert [p.bounds(i) for i in range(4)] == [(100, 400), (400, 700), (700, 1000), (1000, 1300)]
    with pytest.raises(ConfigError):
        plan_integer(0, 0, 10)


def test_datetime_plan_clips_last_chunk_and_caps_at_clock():
    start = dt.datetime(1997, 12, 30)
    p = plan_datetime(start, 30, 100, dt.datetime(2024, 1, 31))
    assert p.count == 4 and p.bounds(3) == (start + dt.timedelta(days=90), start + dt.timedelta(days=100))
    late = plan_datetime(dt.datetime(2024, 1, 20), 7, 30, dt.datetime(2024, 1, 31))
    assert late.ceiling == dt.datetime(2024, 2, 1)
    assert late.count == 2 and late.bounds(1) == (dt.datetime(2024, 1, 27), dt.datetime(2024, 2, 1))
    assert late.limited(1).count == 1 and late.limited(1).ceiling == dt.datetime(2024, 1, 27)


@settings(max_examples=25, deadline=None)
@given(start=st.integers(-50, 50), size=st.integers(1, 40), offset=st.integers(0, 200),
       keys=st.lists(st.integers(-100, 400), max_size=60))
def test_chunk_numbers_cover_the_range_exactly_once(start, size, offset, keys):
    p = plan_integer(start, size, offset)
    expected = {}
    for k in set(keys):
        for i in range(p.count):
            lo, hi = p.bounds(i)
            if lo < k <= hi:
                expected.setdefault(k, []).append(i)
    for k, chunks in expected.items():
        assert len(chunks) == 1
        assert (k - start - 1) // size == chunks[0]


def test_chunk_numbers_in_spark(spark):
    p = plan_datetime(dt.datetime(2024, 1, 1), 2, 5, dt.datetime(2024, 3, 1))
    rows = [(dt.datetime(2024, 1, 1),), (dt.datetime(2024, 1, 3),), (dt.datetime(2024, 1, 3, 0, 0, 0, 1),),
            (dt.datetime(2024, 1, 6),), (dt.datetime(2024, 1, 6, 0, 0, 1),), (None,)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = df.filter(p.range_filter(F.col("ts"))).select("ts", p.iteration(F.col("ts")).alias("i")).collect()
    assert sorted((r["ts"], r["i"]) for r in got) == [
        (dt.datetime(2024, 1, 3), 0), (dt.datetime(2024, 1, 3, 0, 0, 0, 1), 1), (dt.datetime(2024, 1, 6), 2)]


def test_resolve_watermark_treats_zero_as_real(spark):
    assert resolve_watermark(spark.createDataFrame([(0,), (None,)], "k bigint"), "k", 5).value == 0
    empty = resolve_watermark(spark.createDataFrame([], "k bigint"), "k", 5)
    assert empty.value == 5 and empty.used_default


def test_contract_reports():
    assert compare_columns(["a", "B c"], ["A", "BC"]).matches
    r = compare_columns(["A", "B", "C"], ["B", "A", "D"])
    assert (r.missing, r.extra, r.misplaced) == (["D"], ["C"], ["B", "A"])
    assert compare_columns(["A"], ["A", "a"]).collisions == ["A"]


ODD = T.StructType([
    T.StructField("Row Id", T.LongType()), T.StructField("full name", T.StringType()),
    T.StructField("Amount", T.DecimalType(12, 2)), T.StructField("score", T.DoubleType()),
    T.StructField("Active", T.BooleanType()), T.StructField("seen at", T.TimestampNTZType()),
])
# Text values made up for the test: separators, quotes, line breaks, blanks, Unicode, long text.
ODD_ROWS = [
    (1, 'a,"b"', decimal.Decimal("1.50"), 0.5, True, dt.datetime(2024, 1, 1, 0, 0, 7, 170000)),
    (2, "", None, math.nan, False, None),
    (3, None, decimal.Decimal("-0.01"), None, None, None),
    (4, "line1\r\nline2\rline3\n", decimal.Decimal("0.00"), 1e-7, True, dt.datetime(2024, 2, 29, 23, 59, 59, 1)),
    (5, "  lead and trail \t", decimal.Decimal("99999999.99"), -0.0, False, dt.datetime(1999, 1, 1)),
    (6, "naïve 日本 \\ back\\slash \"q\"", None, 123.456, None, None),
    (7, NULL_SENTINEL, None, None, None, None),
    (8, "x" * 5000, None, None, None, None),
]


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet"])
def test_landing_round_trip(spark, scratch, fmt):
    df = spark.createDataFrame(ODD_ROWS, ODD).withColumn("iteration", F.lit(0))
    declared = ["ROWID", "FULLNAME", "AMOUNT", "SCORE", "ACTIVE", "SEENAT"]
    landed = conform(df, declared, CTX, keep=("iteration",))
    write_landing(landed.select(*declared, "PIPELINE_RUN_ID", "JOB_RUN_ID", "JOB_RUN_AT", "iteration"),
                  f"{scratch}/land", fmt)
    back = read_landing(spark, f"{scratch}/land", fmt, declared + ["PIPELINE_RUN_ID", "JOB_RUN_ID", "JOB_RUN_AT"])
    text = {r["ROWID"]: r for r in back.collect()}
    assert text["1"]["FULLNAME"] == 'a,"b"' and text["1"]["SEENAT"] == "2024-01-01 00:00:07.17"
    assert text["2"]["FULLNAME"] == "" and text["2"]["SCORE"] == NULL_SENTINEL and text["2"]["AMOUNT"] == NULL_SENTINEL
    assert text["3"]["FULLNAME"] == NULL_SENTINEL and text["1"]["JOB_RUN_AT"] == "2024-01-31 00:00:00"
    typed = T.StructType([T.StructField(n, f.dataType) for n, f in zip(declared, ODD.fields)])
    decoded = {r["ROWID"]: r for r in decode_landed(back, typed).collect()}
    for row in ODD_ROWS:
        got = decoded[row[0]]
        want = list(row)
        want[3] = None if (row[3] is None or math.isnan(row[3])) else row[3]
        want[1] = None if row[1] == NULL_SENTINEL else row[1]
        assert [got[n] for n in declared] == want
        assert got["_bad_values"] == []


def test_conform_rejects_contract_mismatches(spark):
    df = spark.createDataFrame([(1, "a")], "`Row Id` bigint, name string")
    with pytest.raises(ColumnContractError):
        conform(df, ["ROWID"], CTX)
    with pytest.raises(ColumnContractError):
        conform(df, ["NAME", "ROWID"], CTX)
    with pytest.raises(ColumnContractError):
        conform(spark.createDataFrame([(1, 2)], "`a b` int, ab int"), ["AB"], CTX)


def _spec(**kw) -> EntitySpec:
    base = EntitySpec(
        config_key="k", system="fin", source_server="srv", source_database="db", source_schema="dbo", entity="t",
        extraction_type="incremental", output_file_type="parquet", watermark_statement="SELECT MAX(K) FROM RAW.T",
        watermark_type="integer", watermark_default="0", chunk_size=3, max_source_watermark_offset=7,
        preparation_steps=(Step(1, ("SET SESSION_THING = 1",)),),
        extraction_steps=(Step(2, ("CREATE OR REPLACE TEMP VIEW tmp_keys AS SELECT 1 AS one",), None, None),
                          Step(3, ("SELECT * FROM {source_schema}.{entity} WHERE k > {lower_watermark_value} ",
                                   "AND k <= {upper_watermark_value}"), None, True)),
        target_schema="RAW", target_table="T",
        target_columns=(Column("K", "NUMBER(18,0)"), Column("V", "VARCHAR")),
    )
    return replace(base, **kw)


def test_incremental_job_lands_chunks_and_keeps_empty_numbers(spark, scratch):
    src = spark.createDataFrame([(k, f"v{k}") for k in (1, 2, 3, 7, 8, 9, 10, 11, 20)] + [(None, "null key")],
                                "k bigint, v string")
    target = spark.createDataFrame([(2,)], "K bigint")
    runner = SparkSqlRunner(spark, {"dbo.t": src}, run_setup=False)
    run = extract(spark, _spec(), runner, CTX, f"{scratch}/landing", run_log_path=f"{scratch}/log",
                  watermark_column="k", target=SparkSqlRunner(spark, {"RAW.T": target}))
    assert run.watermark.value == 2 and run.plan.count == 3 and run.plan.ceiling == 11
    got = sorted((r["iteration"], r["K"]) for r in run.landed(spark).collect())
    # chunk 0 is (2, 5], chunk 1 (5, 8] and chunk 2 (8, 11]; the last is not clipped
    assert got == [(0, "3"), (1, "7"), (1, "8"), (2, "10"), (2, "11"), (2, "9")]
    log = spark.read.parquet(f"{scratch}/log").collect()
    assert len(log) == 1 and '"entity":"t"' in log[0]["data"]
    assert [kind for kind, _ in runner.log] == ["execute", "execute", "query"]
    assert runner.log[0][1] == "SET SESSION_THING = 1"
    assert runner.log[2][1] == "SELECT * FROM dbo.t WHERE k > 2 AND k <= 11"


def test_backfill_override_parses_by_declared_type(spark, scratch):
    src = spark.createDataFrame([(k, "v") for k in range(0, 30)], "k bigint, v string")
    runner = SparkSqlRunner(spark, {"dbo.t": src})
    run = extract(spark, _spec(), runner, CTX, f"{scratch}/landing", run_log_path=f"{scratch}/log",
                  watermark_column="k", overrides=Overrides(start="20", offset=4))
    assert sorted(int(r["K"]) for r in run.landed(spark).collect()) == [21, 22, 23, 24, 25, 26]
    assert "OVERRIDE_WATERMARK_START" in spark.read.parquet(f"{scratch}/log").first()["data"]


def test_full_extract_is_iteration_zero_and_contract_checked(spark, scratch):
    src = spark.createDataFrame([(1, "a"), (2, None)], "k bigint, v string")
    spec = _spec(extraction_type="full", output_file_type="csv",
                 extraction_steps=(Step(1, ("SELECT * FROM {source_schema}.{entity}",), None, True),))
    run = extract(spark, spec, SparkSqlRunner(spark, {"dbo.t": src}), CTX, f"{scratch}/l", run_log_path=f"{scratch}/g")
    assert sorted(tuple(r) for r in run.landed(spark).select("iteration", "K", "V").collect()) == [
        (0, "1", "a"), (0, "2", NULL_SENTINEL)]
    bad = replace(spec, target_columns=(Column("V", "VARCHAR"), Column("K", "NUMBER(18,0)")))
    with pytest.raises(ColumnContractError):
        extract(spark, bad, SparkSqlRunner(spark, {"dbo.t": src}), CTX, f"{scratch}/l2", run_log_path=f"{scratch}/g")


def test_catch_up_runs_resume_from_loaded_target(spark, sf_small):
    from sluice.plans.ledger import catch_up_incremental_runs
    from sluice.session import read_table

    runs = catch_up_incremental_runs(spark, sf_small).orderBy("run").collect()
    ledger = read_table(spark, sf_small, "ledger_rows")
    first, last = runs[0], runs[-1]
    assert first["watermark_start"] == dt.datetime(2025, 12, 31)
    covered = ledger.filter((F.col("ModifiedAt") > F.lit(first["watermark_start"]).cast("timestamp_ntz"))
                            & (F.col("ModifiedAt") <= F.lit(last["ceiling"]).cast("timestamp_ntz"))).count()
    assert sum(r["rows"] for r in runs) == covered
    for prev, nxt in zip(runs, runs[1:]):
        loaded_max = ledger.filter(
            (F.col("ModifiedAt") > F.lit(first["watermark_start"]).cast("timestamp_ntz"))
            & (F.col("ModifiedAt") <= F.lit(prev["ceiling"]).cast("timestamp_ntz"))).agg(F.max("ModifiedAt")).first()[0]
        assert nxt["watermark_start"] == loaded_max
    source_max = ledger.agg(F.max("ModifiedAt")).first()[0]
    assert last["ceiling"] >= source_max or last["rows"] == 0


def test_two_consecutive_runs_equal_one_longer_run(spark, scratch):
    src = spark.createDataFrame([(k, f"v{k}") for k in range(0, 200, 3)], "k bigint, v string")
    runner = SparkSqlRunner(spark, {"dbo.t": src})

    def keys(run):
        return sorted(int(r["K"]) for r in run.landed(spark).collect())

    first = extract(spark, _spec(chunk_size=10, max_source_watermark_offset=40), runner, CTX, f"{scratch}/a",
                    run_log_path=f"{scratch}/log", watermark_column="k", overrides=Overrides(start="5"))
    second = extract(spark, _spec(chunk_size=10, max_source_watermark_offset=60), runner,
                     RunContext("run-002", "job-002", CTX.clock), f"{scratch}/a", run_log_path=f"{scratch}/log",
                     watermark_column="k", overrides=Overrides(start=str(first.plan.ceiling)))
    longer = extract(spark, _spec(chunk_size=10, max_source_watermark_offset=100), runner,
                     RunContext("run-003", "job-003", CTX.clock), f"{scratch}/a", run_log_path=f"{scratch}/log",
                     watermark_column="k", overrides=Overrides(start="5"))
    assert keys(first) + keys(second) == keys(longer)
    assert keys(longer) == [k for k in range(0, 200, 3) if 5 < k <= 105]


def test_setup_steps_prepare_state_for_the_persisted_step(spark, scratch):
    src = spark.createDataFrame([(k, f"v{k}") for k in range(1, 10)], "k bigint, v string")
    spec = _spec(
        extraction_type="full", output_file_type="json",
        preparation_steps=(Step(1, ("CREATE OR REPLACE TEMP VIEW wanted_keys AS ",
                                    "SELECT k FROM {source_schema}.{entity} WHERE k % 2 = 0"),),),
        extraction_steps=(Step(3, ("SELECT t.* FROM {source_schema}.{entity} t ",
                                   "JOIN wanted_keys w ON t.k = w.k"), None, True),
                          Step(2, ("CREATE OR REPLACE TEMP VIEW unused AS SELECT 1 AS one",), False, None)),
    )
    runner = SparkSqlRunner(spark, {"dbo.t": src})
    run = extract(spark, spec, runner, CTX, f"{scratch}/l", run_log_path=f"{scratch}/g")
    assert sorted(int(r["K"]) for r in run.landed(spark).collect()) == [2, 4, 6, 8]
    assert [kind for kind, _ in runner.log] == ["execute", "query"]


def test_connection_sources_get_one_range_per_chunk(spark, scratch):
    class RangeReadingRunner(SparkSqlRunner):
        parallel_ranges = True

        def query(self, sql, predicates=None):
            self.seen = list(predicates or [])
            return super().query(sql, predicates)

    src = spark.createDataFrame([(k, "v") for k in range(0, 40)], "k bigint, v string")
    runner = RangeReadingRunner(spark, {"dbo.t": src}, run_setup=False)
    run = extract(spark, _spec(), runner, CTX, f"{scratch}/l", run_log_path=f"{scratch}/g", watermark_column="k",
                  overrides=Overrides(start="10"), splits_per_chunk=2)
    assert runner.seen[:2] == ["k > 10 AND k <= 11", "k > 11 AND k <= 13"] and len(runner.seen) == 6
    assert sorted(int(r["K"]) for r in run.landed(spark).collect()) == list(range(11, 20))


@pytest.mark.parametrize("sf,expected", [
    ("sf0.001", [(0, 17, "4654821.53"), (1, 27, "5666807.33"), (2, 16, "3505547.04"), (3, 7, "1715259.93")]),
    ("sf0.01", [(0, 178, "47054448.05"), (1, 181, "49193911.16"), (2, 181, "46323732.56"), (3, 67, "15726566.31")]),
])
def test_orders_resume_after_loaded_history(spark, data_dir, scratch, sf, expected):
    """Another entity through the same job: orders loaded up to 1998 resume in 30-day chunks."""
    from sluice.session import read_table

    orders = read_table(spark, f"{data_dir}/{sf}", "orders")
    target = orders.filter(F.col("o_orderdate") < F.lit("1998-01-01").cast("timestamp_ntz")).select(
        F.col("o_orderdate").alias("O_ORDERDATE"))
    spec = EntitySpec(
        config_key="orders", system="shop", source_server="src1", source_database="sales", source_schema="public",
        entity="orders", extraction_type="incremental", output_file_type="parquet",
        watermark_statement="SELECT MAX(O_ORDERDATE) FROM {target_schema}.{target_table}", watermark_type="datetime",
        watermark_strptime_format="%Y-%m-%d %H:%M:%S", watermark_default="1994-12-31 00:00:00", chunk_size=30,
        max_source_watermark_offset=100, target_schema="DW", target_table="ORDERS",
        extraction_steps=(Step(1, ("SELECT * FROM {source_schema}.{entity} WHERE o_orderdate > ",
                                   "'{lower_watermark_value}' AND o_orderdate <= '{upper_watermark_value}'"), None, True),),
        target_columns=(Column("O_ORDERKEY", "NUMBER(18,0)"), Column("O_CUSTKEY", "NUMBER(18,0)"),
                        Column("O_ORDERSTATUS", "VARCHAR"), Column("O_TOTALPRICE", "NUMBER(18,2)"),
                        Column("O_ORDERDATE", "TIMESTAMP_NTZ"), Column("O_ORDERPRIORITY", "VARCHAR")),
    )
    run = extract(spark, spec, SparkSqlRunner(spark, {"public.orders": orders}), CTX, f"{scratch}/landing",
                  run_log_path=f"{scratch}/log", watermark_column="o_orderdate",
                  target=SparkSqlRunner(spark, {"DW.ORDERS": target}))
    typed = decode_landed(run.landed(spark), spec.declared_schema(), keep=["iteration"])
    got = typed.groupBy("iteration").agg(F.count("*").alias("n"), F.sum("O_TOTALPRICE").alias("p")).collect()
    assert sorted((r["iteration"], r["n"], str(r["p"])) for r in got) == expected
    assert typed.filter(F.size("_bad_values") > 0).count() == 0
    from sluice.plans.load import load_landed_runs

    report = load_landed_runs(spark, run.landed(spark, with_file=True), spec, RunContext("run-001", "load-1", CTX.clock),
                              f"{scratch}/target", f"{scratch}/row_counts")
    audit = report.row_counts.collect()
    assert [(r["PIPELINE_RUN_ID"], r["total_rows_loaded"], r["note"]) for r in audit] == [
        ("run-001", sum(n for _, n, _ in expected), "loaded")]


def test_full_extract_in_key_ranges_is_balanced_and_whole(spark, sf_mid):
    rows = sorted(ledger.full_extract_key_ranges(spark, sf_mid).collect())
    n = spark.read.parquet(f"{sf_mid}/ledger_rows.parquet").count()
    assert sum(r["rows"] for r in rows) == n
    assert len(rows) <= 16 and max(r["rows"] for r in rows) <= 1.25 * n / 16 + 1
    assert rows[0]["lower_key"] is None and rows[-1]["upper_key"] is None
    assert all(a["upper_key"] == b["lower_key"] for a, b in zip(rows, rows[1:]))


def test_key_bounds_of_repeated_and_missing_keys(spark):
    repeated = spark.createDataFrame([(7,)] * 50 + [(None,), (9,)], "k bigint")  # made up for the test
    assert ledger.balanced_bounds(repeated, "k", 4) == [7]
    assert ledger.balanced_bounds(repeated.limit(0), "k", 4) == []
