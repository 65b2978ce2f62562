"""Document slicing and batching, extended JSON, streaming restarts and plan shape."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.operators.documents import Window as DayWindow
from sluice.operators.documents import export_window, extended_json, number_batches, slices, write_batches
from sluice.operators.ordering import rank_within_groups
from sluice.session import read_table
from sluice.spec import ConfigError, EntitySpec
from sluice.streaming import jobs as S

DOCS = "_id string, created_at timestamp_ntz, updated_at timestamp_ntz, status string, n int"


def test_slices_place_documents_once_per_slice(spark):
    rows = [
        ("a", dt.datetime(2026, 6, 10, 0, 0), None, "paid", 1),                    # exactly midnight
        ("b", dt.datetime(2026, 6, 10, 6, 59, 59), dt.datetime(2026, 6, 10, 6, 1), "paid", 2),  # both in one slice
        ("c", dt.datetime(2026, 6, 10, 20, 0), dt.datetime(2026, 6, 11, 23, 59), None, 3),  # two slices
        ("d", None, None, "paid", 4),                                               # no date at all
        ("e", dt.datetime(2026, 6, 9, 23, 59), dt.datetime(2026, 6, 12, 0, 0), "cancelled", 5),
    ]
    docs = spark.createDataFrame(rows, DOCS)
    w = DayWindow(dt.date(2026, 6, 10), dt.date(2026, 6, 12))
    got = sorted((r["_id"], str(r["slice_date"]), r["slice_label"]) for r in
                 slices(docs, ["created_at", "updated_at"], w, 420, ["NOT (status <=> 'cancelled')"]).collect())
    assert got == [("a", "2026-06-10", "0000-0700"), ("b", "2026-06-10", "0000-0700"),
                   ("c", "2026-06-10", "1400-2100"), ("c", "2026-06-11", "2100-2400")]


def test_export_window_rules():
    spec = EntitySpec("k", "s", "v", "d", "c", "e", date_fields=("created_at",), incremental=True,
                      start_date="2026-06-10", end_date=None)
    assert export_window(spec, dt.date(2026, 7, 2)) == DayWindow(dt.date(2026, 6, 10), dt.date(2026, 7, 3))
    from dataclasses import replace

    assert export_window(replace(spec, previous_x_days=7), dt.date(2026, 6, 30)) == \
        DayWindow(dt.date(2026, 6, 24), dt.date(2026, 7, 1))
    for bad in (dict(previous_x_days=0), dict(previous_x_days=-2), dict(end_date="2026-06-10")):
        with pytest.raises(ConfigError):
            export_window(replace(spec, **bad), dt.date(2026, 7, 2))


def test_rank_within_groups_matches_row_number_on_a_hot_group(spark):
    # one group holds most rows and spans many partitions
    df = spark.range(0, 20000, numPartitions=13).select(
        F.when(F.col("id") % 10 < 8, F.lit("hot")).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        F.format_string("k%06d", (F.col("id") * 7919) % 20000).alias("k"),
        F.lit("payload").alias("p"))
    ranked = rank_within_groups(df, ["g"], "k", total_name="size")
    ref = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1).withColumn(
        "n", F.count("*").over(Window.partitionBy("g")))
    j = ranked.join(ref, ["g", "k"])
    assert j.count() == 20000
    assert j.filter((F.col("rank0") != F.col("rn")) | (F.col("size") != F.col("n"))).count() == 0


def test_batches_land_as_json_arrays(spark, scratch):
    docs = spark.createDataFrame(
        [(f"{i:024x}", dt.datetime(2026, 6, 10, i % 3), None, "paid", i) for i in range(25)], DOCS)
    w = DayWindow(dt.date(2026, 6, 10), dt.date(2026, 6, 11))
    batched = number_batches(slices(docs, ["created_at"], w, 60), 4)
    write_batches(batched, f"{scratch}/out", "20260702000000", extended_json(docs), 4)
    files = sorted(glob.glob(f"{scratch}/out/file=*/part-*"))
    tags = sorted(os.path.basename(os.path.dirname(f)) for f in files)
    assert tags[0] == "file=_0000-0100_2026-06-10_20260702000000_batch_0"
    total, seen = 0, set()
    for f in files:
        arr = json.loads(open(f, encoding="utf-8").read())
        assert 1 <= len(arr) <= 4
        ids = [d["_id"]["$oid"] for d in arr]
        assert ids == sorted(ids)
        seen.update(ids)
        total += len(arr)
    assert total == 25 and len(seen) == 25
    from sluice.plans.documents import read_batches

    back = read_batches(spark, f"{scratch}/out")
    got = sorted((r["_id"], str(r["slice_date"]), r["slice_label"], r["batch_number"]) for r in back.collect())
    want = sorted((r["_id"], str(r["slice_date"]), r["slice_label"], r["batch_number"]) for r in batched.collect())
    assert got == want


def test_extended_json_keeps_types(spark):
    docs = spark.createDataFrame([("0123456789abcdef01234567", dt.datetime(2026, 6, 10, 1, 2, 3, 456789), None,
                                   'qu"ote é', 7)], DOCS)
    doc = json.loads(docs.select(extended_json(docs).alias("j")).first()["j"])
    assert doc["_id"] == {"$oid": "0123456789abcdef01234567"}
    assert doc["created_at"] == {"$date": "2026-06-10T01:02:03.456Z"}
    assert doc["updated_at"] is None and doc["status"] == 'qu"ote é' and doc["n"] == 7


def _split_copy(spark, src_dir: str, table: str, out: str, parts: int) -> None:
    df = read_table(spark, src_dir, table)
    for i, part in enumerate(df.randomSplit([1.0] * parts, seed=3)):
        part.coalesce(1).write.parquet(f"{out}/tmp-{i}")
        (f,) = glob.glob(f"{out}/tmp-{i}/part-*.parquet")
        os.link(f, f"{out}/{table}-{i}.parquet")


def test_streams_survive_restarts(spark, sf_small, scratch):
    """Files arrive in two waves with a restart between; the final state equals a batch run."""
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    _split_copy(spark, sf_small, "run_log", f"{scratch}/split_log", 4)
    schema = read_table(spark, sf_small, "run_log").schema
    src = S.StreamSource(inbox, "run_log", schema, max_files_per_trigger=1)
    for i in range(2):
        os.link(f"{scratch}/split_log/run_log-{i}.parquet", f"{inbox}/run_log-{i}.parquet")
    S.run_log_dedup(spark, src, f"{scratch}/dedup")
    for i in range(2, 4):
        os.link(f"{scratch}/split_log/run_log-{i}.parquet", f"{inbox}/run_log-{i}.parquet")
    out = S.run_log_dedup(spark, src, f"{scratch}/dedup")
    expected = read_table(spark, sf_small, "run_log").distinct()
    assert out.count() == expected.count()
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_autoload_restart_loads_each_row_once(spark, sf_small, scratch):
    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    _split_copy(spark, sf_small, "ledger_landed", f"{scratch}/split", 3)
    from sluice.plans.ledger import ledger_spec

    declared = ledger_spec(spark, sf_small).declared_schema()
    src = S.StreamSource(inbox, "ledger_landed", read_table(spark, sf_small, "ledger_landed").schema, 1)
    os.link(f"{scratch}/split/ledger_landed-0.parquet", f"{inbox}/ledger_landed-0.parquet")
    S.landing_autoload(spark, src, declared, f"{scratch}/load")
    for i in (1, 2):
        os.link(f"{scratch}/split/ledger_landed-{i}.parquet", f"{inbox}/ledger_landed-{i}.parquet")
    out = S.landing_autoload(spark, src, declared, f"{scratch}/load")
    from sluice.operators.decode import decode_landed

    landed = read_table(spark, sf_small, "ledger_landed")
    decoded = decode_landed(landed, declared, keep=["PIPELINE_RUN_ID"])
    assert out.count() == decoded.filter(F.size("_bad_values") == 0).count()
    bad_values = decoded.select(F.explode("_bad_values")).count()
    from pyspark.sql import types as T

    q = T.StructType([T.StructField(c, T.StringType()) for c in ("source_file", "PIPELINE_RUN_ID", "column",
                                                                   "raw_value")])
    assert S.read_epochs(spark, f"{scratch}/load/quarantine", q).count() == bad_values


def test_incremental_scan_pushes_range_filter(spark, sf_small):
    from sluice.operators.incremental import plan_datetime, select_chunks

    plan = plan_datetime(dt.datetime(2026, 3, 1), 7, 30, dt.datetime(2026, 7, 2))
    df = select_chunks(read_table(spark, sf_small, "ledger_rows"), "ModifiedAt", plan).select("TxnId", "iteration")
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ModifiedAt), GreaterThan(ModifiedAt" in text
    assert "ReadSchema: struct<TxnId:bigint,ModifiedAt:timestamp_ntz>" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_extended_json_round_trips_every_document(spark, sf_mid):
    from pyspark.sql import types as T

    docs = read_table(spark, sf_mid, "order_docs")
    wrapped = T.StructType([
        T.StructField(f.name, T.StructType([T.StructField("$oid", T.StringType())]) if f.name == "_id" else
                      T.StructType([T.StructField("$date", T.StringType())])
                      if isinstance(f.dataType, T.TimestampNTZType) else f.dataType)
        for f in docs.schema.fields])
    parsed = docs.select(extended_json(docs).alias("j")).select(F.from_json("j", wrapped).alias("d")).select("d.*")
    back = parsed.select(*[
        F.col("_id.$oid").alias("_id") if f.name == "_id" else
        F.to_timestamp(F.col(f"{f.name}.$date"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").cast("timestamp_ntz").alias(f.name)
        if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
        for f in docs.schema.fields])
    truncated = docs.select(*[F.date_trunc("millisecond", F.col(f.name)).cast("timestamp_ntz").alias(f.name)
                              if isinstance(f.dataType, T.TimestampNTZType) else F.col(f.name)
                              for f in docs.schema.fields])
    assert back.count() == docs.count()
    assert back.exceptAll(truncated).count() == 0 and truncated.exceptAll(back).count() == 0


def test_slice_count_stream_restart_matches_batch(spark, sf_small, scratch):
    from sluice.plans.streams import STREAM_DOCUMENT_SLICES_SQL

    inbox = f"{scratch}/inbox"
    os.makedirs(inbox)
    _split_copy(spark, sf_small, "order_docs", f"{scratch}/split", 3)
    src = S.StreamSource(inbox, "order_docs", read_table(spark, sf_small, "order_docs").schema, 1)
    for i in (1, 2, 0):
        os.link(f"{scratch}/split/order_docs-{i}.parquet", f"{inbox}/order_docs-{i}.parquet")
        out = S.document_slice_counts(spark, src, f"{scratch}/slices")
    import duckdb

    from _compare import diff, rows_of_duckdb, rows_of_spark

    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_docs AS SELECT * FROM read_parquet('{sf_small}/order_docs.parquet')")
    _, expected = rows_of_duckdb(con, STREAM_DOCUMENT_SLICES_SQL)
    problem = diff(rows_of_spark(out), expected)
    assert not problem, problem


def test_scan_documents_and_json_array_landing(spark, scratch):
    from pyspark.sql import types as T

    from sluice.operators.landing import read_landing
    from sluice.sources.documents import scan_documents

    os.makedirs(f"{scratch}/docs")
    # made-up documents: one JSON array file, as a document export writes it
    with open(f"{scratch}/docs/batch.json", "w", encoding="utf-8") as f:
        f.write('[{"_id": "a", "n": 1, "c": {"id": 7}},\n{"_id": "b", "n": 2, "c": null},\n{"_id": "c", "n": 3}]')
    schema = T.StructType([T.StructField("_id", T.StringType()), T.StructField("n", T.LongType()),
                           T.StructField("c", T.StructType([T.StructField("id", T.LongType())]))])
    docs = scan_documents(spark, f"{scratch}/docs", schema, json_arrays=True, predicates=["n >= 2"])
    assert sorted((r["_id"], r["c"]) for r in docs.collect()) == [("b", None), ("c", None)]
    os.makedirs(f"{scratch}/land/iteration=0")
    with open(f"{scratch}/land/iteration=0/0.json", "w", encoding="utf-8") as f:
        f.write('[{"A": "1", "B": "NULL_VALUE"}, {"A": "2", "B": ""}]')
    rows = read_landing(spark, f"{scratch}/land", "json", ["A", "B"], json_arrays=True).collect()
    assert sorted((r["A"], r["B"], r["iteration"]) for r in rows) == [("1", "NULL_VALUE", 0), ("2", "", 0)]


@pytest.mark.parametrize("sf,expected", [
    ("sf0.001", dict(window=125, slices=12, batches=18, filtered=39, both_rows=210, both_docs=125, lookback=207)),
    ("sf0.01", dict(window=1024, slices=12, batches=108, filtered=352, both_rows=1714, both_docs=1040, lookback=2331)),
])
def test_event_documents_slice_and_batch(spark, data_dir, sf, expected):
    """Documents derived from the events table, exported by the same operators."""
    events = read_table(spark, f"{data_dir}/{sf}", "events")
    docs = events.select(
        F.lpad(F.hex("event_id"), 24, "0").alias("_id"), F.col("ts").alias("created_at"),
        F.timestamp_add("MINUTE", F.col("event_id") % 90, F.col("ts")).alias("updated_at"),
        F.col("event_type").alias("type"), "value", F.struct(F.col("user_id").alias("id")).alias("user"))
    w = DayWindow(dt.date(2024, 1, 10), dt.date(2024, 1, 13))
    one = slices(docs, ["created_at"], w, 420)
    assert one.count() == expected["window"]
    assert one.select("slice_date", "slice_label").distinct().count() == expected["slices"]
    assert number_batches(one, 10).select("slice_date", "slice_label", "batch_number").distinct().count() == \
        expected["batches"]
    assert slices(docs, ["created_at"], w, 420, ["type IN ('purchase', 'signup')", "value >= 10"]).count() == \
        expected["filtered"]
    both = slices(docs, ["created_at", "updated_at"], w, 60)
    assert both.count() == expected["both_rows"]
    assert both.select("_id").distinct().count() == expected["both_docs"]
    spec = EntitySpec("k", "s", "v", "d", "c", "e", date_fields=("created_at",), incremental=True,
                      previous_x_days=7)
    assert slices(docs, ["created_at"], export_window(spec, dt.date(2024, 1, 30)), 60).count() == expected["lookback"]
