"""Self-running exports, configured filters and the way back from extended JSON. All documents are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from _compare import diff, rows_of_duckdb, rows_of_spark
from sluice.operators import documents
from sluice.operators.documents import write_batches
from sluice.operators.filters import document_filter
from sluice.operators.nested import parse_documents
from sluice.plans import exports as E
from sluice.spec import EntitySpec

DOCS = "_id string, created_at timestamp_ntz, status string, total double, customer struct<tier:string>, is_test boolean"
SPEC = EntitySpec("k", "s", "v", "d", "c", "e", date_fields=("created_at",), incremental=True, output_file_type="json", minutes_interval=360,
                  start_date="2026-06-01", end_date="2026-06-03", batch_size=2)


@pytest.fixture(scope="module")
def docs(spark):
    at = lambda d, h: dt.datetime(2026, 6, d, h)
    rows = [("a", at(1, 3), "paid", 5.0, ("gold",), None), ("b", at(1, 13), None, 10.0, (None,), False), ("c", at(1, 14), "Paid", None, None, True),
            ("d", at(1, 15), "paid", 12.0, ("gold",), None), ("e", at(4, 0), "", float("nan"), ("x",), None), ("f", None, "paid", 1.0, None, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.mark.parametrize("text, kept", [
    ('{"status": {"$ne": "paid"}}', "bce"), ('{"total": {"$gte": 10}}', "bde"), ('{"is_test": {"$ne": true}}', "abdef"),
    ('{"customer.tier": {"$ne": "gold"}}', "bcef"), ('{"absent": {"$ne": 1}}', "abcdef"), ('{"absent": {"$gte": 1}}', ""),
    ('{"status": {"$ne": 5}}', "abcdef"), ('{"status": {"$gte": 5}}', ""), ('{"created_at": {"$gte": {"$date": "2026-06-01T14:00:00Z"}}}', "cde"),
])
def test_filters_mean_what_they_do_in_a_document_store(docs, text, kept):
    assert sorted(r["_id"] for r in docs.filter(document_filter(text, docs.schema)).collect()) == list(kept)


def test_export_follows_the_config_and_reports_what_it_refuses(spark, docs, scratch):
    specs = [SPEC, replace(SPEC, config_key="paid", additional_filter=('{"status": {"$ne": "paid"}}',)),
             replace(SPEC, config_key="odd", additional_filter=('{"status": {"$regex": "p"}}',)), replace(SPEC, config_key="open", start_date=None, end_date=None)]
    got = sorted((r.config_key, r.slice_label, r.batch_number, r.documents) for r in E.export_configs(spark, docs, specs, dt.datetime(2026, 6, 5), scratch).collect())
    assert got == [("k", "0000-0600", 0, 1), ("k", "1200-1800", 0, 2), ("k", "1200-1800", 1, 1), ("paid", "1200-1800", 0, 2)]
    assert {r.config_key for r in spark.read.parquet(f"{scratch}/refused").collect()} == {"odd", "open"}


def _files(folder):
    return {os.path.relpath(f"{at}/{n}", folder): open(f"{at}/{n}", "rb").read() for at, _, names in os.walk(folder) for n in names}


def test_every_batch_is_one_file_in_any_store(spark, scratch):
    texts = ["é", "", '"a"', "b\u2028", "c"]
    rows = [(dt.date(2026, 6, 1), "0000-2400", i, 5, i // 2, t) for i, t in enumerate(texts)]
    batched = spark.createDataFrame(rows, "slice_date date, slice_label string, rank0 bigint, slice_size bigint, batch_number int, text string")
    write = lambda path: write_batches(batched, path, "x", F.col("text"), 2)
    write(f"{scratch}/mounted")
    folder = "file=_0000-2400_2026-06-01_x_batch_"
    want = {f"{folder}0/part-0.txt": "[é,\n]\n", f"{folder}1/part-0.txt": '["a",\nb\u2028]\n', f"{folder}2/part-0.txt": "[c]\n"}
    assert _files(f"{scratch}/mounted") == {k: v.encode() for k, v in want.items()} | {"_SUCCESS": b""}
    with pytest.raises(FileExistsError):
        write(f"{scratch}/mounted")
    spark.conf.set("fs.viewfs.mounttable.exports.link./out", f"file://{scratch}")
    write("viewfs://exports/out/other")
    other = {os.path.dirname(k): v.decode() for k, v in _files(f"{scratch}/other").items() if k.endswith(".txt")}
    assert other == {os.path.dirname(k): v for k, v in want.items()}
    assert sorted(os.listdir(scratch)) == ["mounted", "other"]


def test_batch_files_appear_whole_and_once(tmp_path):
    folder, unfinished, seen = tmp_path / "landing", tmp_path / "unfinished", []
    folder.mkdir(), unfinished.mkdir()

    def rows():
        for file, value in (("a", b"1"), ("a", b"2"), ("b", b"3")):
            yield pa.RecordBatch.from_pydict({"file": [file], "value": [value]})
            seen.append(sorted(os.listdir(folder)))

    for _ in range(2):  # the second time as a task that runs again
        assert not list(documents._write_files(str(folder), str(unfinished))(rows()))
        assert _files(folder) == {"file=a/part-0.txt": b"12", "file=b/part-0.txt": b"3"}
    assert seen[:3] == [[], [], ["file=a"]]


def test_catch_up_steps_over_empty_days_and_waits_for_open_slices(spark, docs, scratch):
    E.record_slices(spark, [(dt.date(2026, 6, 1), "0600-1200", dt.datetime(2026, 6, 1, 12), None)], "run-000", f"{scratch}/completed")
    run = lambda clock: [tuple(r)[1:] for r in E.catch_up_exports(spark, docs, SPEC, clock, scratch).orderBy("run").collect()]
    day = lambda d: dt.date(2026, 6, d)
    assert run(dt.datetime(2026, 6, 1, 17)) == []
    assert run(dt.datetime(2026, 6, 4, 7)) == [(day(1), "1200-1800", 3, 2), (day(2), "0000-0600", 0, 0), (day(3), "0000-0600", 0, 0), (day(4), "0000-0600", 1, 1)]
    assert run(dt.datetime(2026, 6, 4, 7)) == []
    assert spark.read.parquet(f"{scratch}/completed").count() == 12


NESTED = ("_id string, at timestamp_ntz, name string, raw binary, n bigint, who struct<id:bigint,seen:timestamp_ntz>, "
          "rows array<struct<sku:string,qty:int,at:array<timestamp_ntz>>>, tags array<string>")


def test_documents_survive_landing_and_loading(spark, scratch):
    t = dt.datetime(2026, 6, 1, 2, 3, 4, 567000)
    rows = [("a" * 24, t, ' "q"\n,]\r[ é ', b"\x00\xff", 2**60, (None, None), [("s", None, [t, None]), None, (None, None, None)], ["x", None, "x", "NULL_VALUE"]),
            ("b" * 24, None, "", b"", None, None, [], []), ("c" * 24, t, "NULL_VALUE", None, -1, (1, t), [None], [None]), ("d" * 24, None, None, None, None, None, None, None)]
    docs = spark.createDataFrame(rows, NESTED)
    schema = docs.schema
    E.land_documents(docs, f"{scratch}/a", 3, dt.datetime(2026, 6, 1))
    once = E.load_documents(spark, f"{scratch}/a", schema)
    want = [list(r) for r in docs.orderBy("_id").collect()]
    want[2][2] = None
    assert [list(r)[:-1] for r in once.orderBy("_id").collect()] == want and once.filter("size(misfits) > 0").count() == 0
    E.land_documents(once.drop("misfits"), f"{scratch}/b", 2, dt.datetime(2026, 6, 1))
    assert [list(r)[:-1] for r in E.load_documents(spark, f"{scratch}/b", schema).orderBy("_id").collect()] == want


def test_values_that_do_not_fit_are_reported(spark):
    bad = [{"_id": {"$oid": "a"}, "n": "many", "who": {"id": 1.5e40, "seen": {"$date": "soon"}}, "rows": [{"qty": 1}, {"qty": "x"}, {"qty": "y"}]}]
    lines = spark.createDataFrame([(json.dumps(d),) for d in bad] + [("{broken",)], "document string")
    got = parse_documents(lines, T._parse_datatype_string(NESTED)).orderBy(F.col("_id").isNull()).collect()
    assert sorted(got[0].misfits) == ["n", "rows.qty", "who.id", "who.seen"] and [r.qty for r in got[0].rows] == [1, None, None]
    assert got[1].misfits == ["_unreadable"]


@pytest.mark.parametrize("name", ["document_export_by_config", "document_export_catch_up"])
def test_reports_equal_their_sql(spark, sf_mid, duck_mid, name):
    got = getattr(E, name)(spark, sf_mid)
    columns, want = rows_of_duckdb(duck_mid, getattr(E, name.upper() + "_SQL"))
    assert got.columns == columns and not diff(rows_of_spark(got), want)


def test_order_documents_come_back_as_they_were(spark, sf_mid):
    from sluice.session import read_table

    got = E.document_land_load_roundtrip(spark, sf_mid)
    docs = read_table(spark, sf_mid, "order_docs").withColumns({c: F.date_trunc("millisecond", c).cast("timestamp_ntz") for c in ("created_at", "updated_at")})
    as_text = lambda df: df.select(*[F.when(F.col(c) != "NULL_VALUE", F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes])
    assert got.dtypes == docs.dtypes
    assert got.exceptAll(as_text(docs)).count() == 0 and got.count() == docs.count()
