"""Estimates checked against exact answers, and the statement runners."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sluice.operators.incremental import plan_datetime, plan_integer
from sluice.plans import approx, documents, health, reconcile
from sluice.session import read_table
from sluice.sources.jdbc import chunk_predicates
from sluice.sources.sql import JdbcRunner, SparkSqlRunner


def test_distinct_keys_within_five_percent(spark, sf_mid):
    got = {r["PIPELINE_RUN_ID"]: r for r in approx.approx_distinct_keys_per_run(spark, sf_mid).collect()}
    exact = read_table(spark, sf_mid, "ledger_landed").groupBy("PIPELINE_RUN_ID").agg(
        F.count("*").alias("rows"), F.countDistinct("TXNID").alias("keys")).collect()
    for r in exact:
        g = got[r["PIPELINE_RUN_ID"]]
        assert g["rows"] == r["rows"]
        tolerance = 2 if r["keys"] < 40 else 0.05 * r["keys"]
        assert abs(g["approx_keys"] - r["keys"]) <= tolerance


def _rank_ok(values: list, v, q: float) -> bool:
    n = len(values)
    lo = max(1, math.floor((q - 0.01) * n))
    hi = min(n, math.ceil((q + 0.01) * n))
    return values[lo - 1] <= v <= values[hi - 1]


def test_amount_quantiles_within_rank_error(spark, sf_mid):
    ledger = read_table(spark, sf_mid, "ledger_rows").filter(F.col("Amount").isNotNull())
    by_type: dict = {}
    for r in ledger.select("TxnType", "Amount").collect():
        by_type.setdefault(r["TxnType"], []).append(r["Amount"])
    for r in approx.approx_amount_quantiles_by_type(spark, sf_mid).collect():
        values = sorted(by_type[r["TxnType"]])
        assert r["n"] == len(values)
        for q, col in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
            assert _rank_ok(values, r[col], q)


def test_top_accounts_bounds(spark, sf_mid):
    ledger = read_table(spark, sf_mid, "ledger_rows").filter(F.col("AccountId").isNotNull())
    n = ledger.count()
    exact = {r["AccountId"]: r["count"] for r in ledger.groupBy("AccountId").count().collect()}
    got = {r["AccountId"]: r["approx_rows"] for r in approx.approx_top_accounts(spark, sf_mid).collect()}
    assert all(a in got for a, c in exact.items() if c >= 0.01 * n)
    assert all(exact[a] >= 0.005 * n and abs(c - exact[a]) <= 0.005 * n for a, c in got.items())


def test_document_size_and_freshness_quantiles(spark, sf_mid):
    docs = read_table(spark, sf_mid, "order_docs").select("status", F.coalesce(F.size("lines"), F.lit(0)).alias("k"))
    sizes: dict = {}
    for r in docs.collect():
        sizes.setdefault(r["status"], []).append(r["k"])
    for r in documents.approx_document_size_quantiles(spark, sf_mid).collect():
        values = sorted(sizes[r["status"]])
        assert r["n"] == len(values)
        assert all(_rank_ok(values, r[c], q) for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")))
    ages: dict = {}
    for r in health._target_ages(spark, sf_mid).select("TABLE_ID", "age").collect():
        ages.setdefault(r["TABLE_ID"], []).append(r["age"])
    for r in health.approx_freshness_percentiles(spark, sf_mid).collect():
        values = sorted(ages[r["TABLE_ID"]])
        assert r["n"] == len(values) and _rank_ok(values, r["p50"], 0.5) and _rank_ok(values, r["p95"], 0.95)


def test_spot_check_sample_is_consistent(spark, sf_mid):
    r = reconcile.sampled_value_spot_check(spark, sf_mid).first()
    p, n = 0.01, r["keys_both"]
    assert abs(r["sampled"] - n * p) <= 4 * math.sqrt(n * p * (1 - p)) + 1
    src, tgt, columns = reconcile._comparable(spark, sf_mid)
    differing = reconcile.value_differences(src, tgt, columns).select("TXNID").distinct()
    s = differing.count() / n
    if r["sampled"]:
        assert abs(r["estimated_share"] - s) <= 4 * math.sqrt(s * (1 - s) / r["sampled"]) + 1 / r["sampled"]
    sampled_diff = differing.filter(reconcile.sampled(F.col("TXNID"), p, 17)).count()
    assert sampled_diff == r["differing_sampled"]


def test_learned_baseline_flags_planted_outlier(spark):
    from sluice.operators.health import MEASUREMENT_SCHEMA

    start = dt.datetime(2026, 1, 1)
    rows = [(start + dt.timedelta(days=d), 7, "t", 1000 + 50 * d + (d % 3), None, "e", "j", f"r{d}")
            for d in range(60)]
    rows[40] = (start + dt.timedelta(days=40), 7, "t", 90, None, "e", "j", "r40")  # a collapsed load
    out = health.row_count_baseline(spark.createDataFrame(rows, MEASUREMENT_SCHEMA))
    flagged = [r["TOTAL"] for r in out.filter("flagged").collect()]
    assert flagged == [90]
    row = out.filter(F.col("TOTAL") == 1000 + 50 * 10 + 1).first()
    assert abs(row["expected_total"] - row["TOTAL"]) < 5


def test_jdbc_predicates_one_per_chunk():
    p = plan_integer(100, 300, 1000)
    assert chunk_predicates("ID", p) == ["ID > 100 AND ID <= 400", "ID > 400 AND ID <= 700",
                                         "ID > 700 AND ID <= 1000", "ID > 1000 AND ID <= 1300"]
    d = plan_datetime(dt.datetime(2026, 1, 1), 7, 10, dt.datetime(2026, 7, 1))
    assert chunk_predicates("M", d)[1] == "M > '2026-01-08 00:00:00.000000' AND M <= '2026-01-11 00:00:00.000000'"
    split = chunk_predicates("ID", p, splits_per_chunk=3)
    assert len(split) == 12 and split[:3] == ["ID > 100 AND ID <= 200", "ID > 200 AND ID <= 300",
                                              "ID > 300 AND ID <= 400"]


def test_jdbc_runner_replays_setup_on_each_connection(spark):
    # a made-up connection: nothing is read, only the connection settings are checked
    r = JdbcRunner(spark, "jdbc:example://host/db", {"user": "reader"})
    r.execute("SET NOCOUNT ON")
    r.execute("CREATE TABLE #keys (id int)")
    props = r.connection_properties()
    assert props["sessionInitStatement"] == "SET NOCOUNT ON\nCREATE TABLE #keys (id int)"
    assert props["fetchsize"] == "10000" and props["user"] == "reader"


def test_spark_sql_runner_binds_qualified_names(spark):
    t = spark.createDataFrame([(1,), (2,)], "x int")
    r = SparkSqlRunner(spark, {"FINANCE.DBO.LEDGER": t, "dbo.ledger": t})
    assert r.query("SELECT COUNT(*) AS n FROM finance.dbo.ledger").first()["n"] == 2
    assert r.query("SELECT MAX(x) AS m FROM dbo.ledger WHERE x < 2").first()["m"] == 1
    # names inside longer identifiers are left alone
    assert r.bind("SELECT 1 FROM other.dbo.ledger, dbo.ledgers") == "SELECT 1 FROM other.dbo.ledger, dbo.ledgers"
