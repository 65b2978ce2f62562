"""Streams over tables of one or many files, and values that loads must carry unchanged."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace

import pytest

from sluice.functions.codec import decode_landing_text, to_landing_text
from sluice.operators.filters import UnknownFilter
from sluice.plans.documents import ORDERS, doc_spec, document_filters
from sluice.plans.extract import _bound_text
from sluice.plans.ledger import ledger_spec
from sluice.plans.streams import stream_load_volume_windows, stream_run_log_dedup
from sluice.session import read_table


@pytest.mark.parametrize("job", [stream_run_log_dedup, stream_load_volume_windows])
def test_stream_reads_a_folder_of_part_files_and_no_neighbour(spark, sf_small, scratch, job):
    for name in ("run_log", "load_results"):
        table = read_table(spark, sf_small, name)
        table.repartition(3).write.parquet(os.path.join(scratch, f"{name}.parquet"))
        table.write.parquet(os.path.join(scratch, f"{name}_archive.parquet"))
    whole, parts = job(spark, sf_small), job(spark, scratch)
    assert whole.count() > 0
    assert whole.exceptAll(parts).count() == parts.exceptAll(whole).count() == 0


def test_infinite_doubles_survive_landing(spark):
    df = spark.createDataFrame([(float("inf"),), (float("-inf"),), (1.5,)], "x double")
    text = df.select(to_landing_text(df.x, df.schema["x"].dataType).alias("t"))
    back = decode_landing_text(text.t, df.schema["x"].dataType)
    assert [tuple(r) for r in text.select(back.value, back.bad).collect()] == [(float("inf"), False), (float("-inf"), False), (1.5, False)]


def test_bounds_keep_fractions_that_the_format_lacks(spark, sf_small):
    spec = replace(ledger_spec(spark, sf_small), watermark_strptime_format="%Y-%m-%d %H:%M:%S")
    assert _bound_text(spec, dt.datetime(2026, 1, 2, 3, 4, 5)) == "2026-01-02 03:04:05"
    assert _bound_text(spec, dt.datetime(2026, 1, 2, 3, 4, 5, 50_000)) == "2026-01-02 03:04:05.050000"


def test_configured_filters_are_applied_or_refused(spark, sf_small):
    spec, schema = doc_spec(spark, sf_small, ORDERS), read_table(spark, sf_small, "order_docs").schema
    assert len(document_filters(replace(spec, additional_filter=('{"status": {"$ne": "cancelled"}}', '{"total": {"$gte": 1}}')), schema)) == 2
    for other in ("status <> 'cancelled'", '{"status": {"$in": ["paid"]}}', '{"a": {"$ne": 1}, "b": {"$ne": 1}}', "[]", '{"total": {"$ne": null}}'):
        with pytest.raises(UnknownFilter):
            document_filters(replace(spec, additional_filter=(other,)), schema)
