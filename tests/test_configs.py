"""Config validation, defaults, steps and chunk planning over built config rows."""

from __future__ import annotations

import datetime as dt

import pytest

from sluice.operators import configs as C
from sluice.operators.steps import render
from sluice.spec import ConfigError, RunContext, Step, ordered_steps

STEP = "struct<priority int, statement array<string>, enabled boolean, persist boolean>"
LOAD = "struct<priority int, statement array<string>, enabled boolean, check_rows_loaded boolean>"
SCHEMA = (
    "config_key string, system string, source_server string, source_database string, source_schema string, "
    "entity string, extraction_type string, output_file_type string, watermark_statement string, "
    "watermark_type string, watermark_strptime_format string, watermark_default string, chunk_size bigint, "
    f"max_source_watermark_offset bigint, preparation_steps array<{STEP}>, extraction_steps array<{STEP}>, "
    f"load_steps array<{LOAD}>, target_schema string, target_table string, row_count_table string, "
    "output_path_format string, target_columns array<struct<name string, type string>>, autocommit boolean, "
    "incremental boolean, date_fields array<string>, minutes_interval int, hours_interval int, batch_size int, "
    "previous_x_days int, start_date string, end_date string, additional_filter array<string>"
)


def config(**kw):
    base = dict(system="fin", source_server="srv", source_database="db", source_schema="dbo", entity="t",
                extraction_type="incremental", output_file_type="parquet", watermark_statement="SELECT 1",
                watermark_type="integer", watermark_strptime_format=None, watermark_default="0", chunk_size=10,
                max_source_watermark_offset=25, target_columns=[("Id", "NUMBER(18,0)")])
    base.update(kw)
    return base


def frame(spark, rows):
    names = ["config_key", "system", "source_server", "source_database", "source_schema", "entity",
             "extraction_type", "output_file_type", "watermark_statement", "watermark_type",
             "watermark_strptime_format", "watermark_default", "chunk_size", "max_source_watermark_offset",
             "preparation_steps", "extraction_steps", "load_steps", "target_schema", "target_table",
             "row_count_table", "output_path_format", "target_columns", "autocommit", "incremental", "date_fields",
             "minutes_interval", "hours_interval", "batch_size", "previous_x_days", "start_date", "end_date",
             "additional_filter"]
    data = [tuple(r.get(n) if n != "config_key" else key for n in names) for key, r in rows.items()]
    return spark.createDataFrame(data, SCHEMA)


def errors_of(spark, **rows):
    out = C.validate_configs(frame(spark, rows)).collect()
    return {r["config_key"]: r["errors"] for r in out}


def test_validation_codes(spark):
    doc = dict(date_fields=["created_at"], incremental=True, output_file_type="json", extraction_type="incremental",
               watermark_type=None, watermark_statement=None, chunk_size=None, max_source_watermark_offset=None,
               start_date="2026-06-10", end_date="2026-06-13")
    got = errors_of(
        spark,
        ok=config(),
        no_entity=config(entity=""),
        null_entity=config(entity=None),
        upper=config(extraction_type="Incremental"),
        avro=config(output_file_type="avro"),
        wm=config(watermark_type="date"),
        missing=config(watermark_statement=None),
        zero=config(chunk_size=0),
        dup=config(extraction_steps=[(5, ["a"], None, True), (5, ["b"], True, None), (6, ["c"], False, None)]),
        dup_disabled=config(extraction_steps=[(5, ["a"], None, True), (5, ["b"], False, None)]),
        collide=config(target_columns=[("Txn Id", "NUMBER(18,0)"), ("TXNID", "NUMBER(18,0)")]),
        doc_ok=config(**doc),
        doc_csv=config(**{**doc, "output_file_type": "csv"}),
        doc_not_inc=config(**{**doc, "incremental": False}),
        doc_window=config(**{**doc, "end_date": "2026-06-10", "start_date": "2026-06-10"}),
        doc_lookback0=config(**{**doc, "previous_x_days": 0}),
        doc_lookback2=config(**{**doc, "previous_x_days": -2}),
        doc_no_field=config(**{**doc, "date_fields": []}),
    )
    assert got["ok"] == [] and got["doc_ok"] == [] and got["dup_disabled"] == []
    assert got["no_entity"] == ["missing_identity"] and got["null_entity"] == ["missing_identity"]
    assert got["upper"] == ["bad_extraction_type"]
    assert got["avro"] == ["bad_output_file_type"] and got["doc_csv"] == ["bad_output_file_type"]
    assert got["wm"] == ["bad_watermark_type"]
    assert got["missing"] == ["missing_watermark"]
    assert got["zero"] == ["bad_chunk_size"]
    assert got["dup"] == ["duplicate_priority"]
    assert got["collide"] == ["column_collision"]
    assert got["doc_not_inc"] == ["not_incremental"]
    assert got["doc_window"] == ["bad_window"]
    assert got["doc_lookback0"] == ["bad_lookback"] and got["doc_lookback2"] == ["bad_lookback"]
    assert got["doc_no_field"] == ["no_date_field"]


def test_chunk_plan_integer_overshoots_and_datetime_clips(spark):
    rows = {
        "int": config(watermark_default="100", chunk_size=300, max_source_watermark_offset=1000),
        "ts": config(watermark_type="datetime", watermark_strptime_format="%Y-%m-%d %H:%M:%S",
                     watermark_default="2026-06-20 00:00:00", chunk_size=7, max_source_watermark_offset=30),
    }
    plan = {(r["config_key"], r["iteration"]): r for r in
            C.chunk_plan(frame(spark, rows), dt.datetime(2026, 7, 2)).collect()}
    assert [(plan[("int", i)]["lower_int"], plan[("int", i)]["upper_int"]) for i in range(4)] == [
        (100, 400), (400, 700), (700, 1000), (1000, 1300)]
    assert ("int", 4) not in plan
    # the reach (2026-07-20) lies after the clock, so the ceiling is clock + 1 day
    assert plan[("ts", 1)]["upper_ts"] == dt.datetime(2026, 7, 3)
    assert ("ts", 2) not in plan


def test_one_malformed_config_does_not_stop_the_others(spark):
    rows = {
        "bad_date": config(date_fields=["created_at"], incremental=True, output_file_type="json", start_date="2026-13-45"),
        "iso": config(watermark_type="datetime", watermark_strptime_format="%Y-%m-%dT%H:%M:%S",
                      watermark_default="2026-06-01T06:00:00", chunk_size=7, max_source_watermark_offset=7),
    }
    assert errors_of(spark, **rows) == {"bad_date": ["bad_window"], "iso": []}
    [chunk] = C.chunk_plan(frame(spark, rows), dt.datetime(2026, 7, 2)).collect()
    assert chunk["lower_ts"] == dt.datetime(2026, 6, 1, 6) and chunk["upper_ts"] == dt.datetime(2026, 6, 8, 6)


def test_ordered_steps_and_render():
    steps = [Step(20, ("b",)), Step(10, ("a", "{entity}"), True), Step(15, ("x",), False)]
    assert [s.priority for s in ordered_steps(steps)] == [10, 20]
    with pytest.raises(ConfigError):
        ordered_steps([Step(1, ("a",)), Step(1, ("b",), True)])
    assert render("SELECT {a} FROM {b}.{c} WHERE x > '{lower}'", {"a": "*", "b": "dbo", "c": None}) == \
        "SELECT * FROM dbo.{c} WHERE x > '{lower}'"


def test_step_plan_fills_names_and_parameters(spark):
    rows = {"k": config(extraction_steps=[(2, ["SELECT * FROM {source_schema}.", "{entity} -- {CONFIG_PARAMETER_01}",
                                               " {lower_watermark_value}"], None, True),
                                         (1, ["SET X; -- {PIPELINE_RUN_ID}"], True, None)])}
    out = C.step_plan(frame(spark, rows), RunContext("run-9", "job-9", dt.datetime(2026, 1, 1))).collect()
    assert [(r["position"], r["priority"], r["flag"], r["sql"]) for r in out] == [
        (1, 1, False, "SET X; -- run-9"),
        (2, 2, True, "SELECT * FROM dbo.t --  {lower_watermark_value}"),
    ]
