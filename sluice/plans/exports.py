"""Exports of the order collection that run themselves, and its way back into typed tables.

One job exports the collection for every config that names it, one catches up day by day from a
record of completed slices, and one lands whole documents and loads them back by declared types.
"""

from __future__ import annotations

import datetime as dt
import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.timeslice import MINUTES_PER_DAY, ntz
from sluice.operators.audit import append_table, run_log_entry
from sluice.operators.configs import valid_configs
from sluice.operators.documents import Window, batch_keys, check_document_spec, extended_json, number_batches, slices, with_batches, write_batches
from sluice.operators.filters import UnknownFilter
from sluice.operators.landing import landing_dir
from sluice.operators.nested import parse_documents
from sluice.plans.documents import ORDERS, export_sql, doc_spec, document_filters, export_documents, slice_end
from sluice.session import new_workspace, read_table
from sluice.spec import ConfigError, EntitySpec, RunContext

TODAY = dt.datetime(2026, 7, 2)
COLLECTION = {"system": "shop", "source_server": "docdb1", "source_database": "shop", "source_schema": "orders", "entity": "orders"}

#: Order documents as the warehouse declares them.
ORDER_DOCUMENT = ("_id string, created_at timestamp_ntz, updated_at timestamp_ntz, status string, channel string, "
                  "customer struct<id:bigint,tier:string,region:string>, "
                  "lines array<struct<sku:string,qty:int,unit_price:double,discount:double>>, "
                  "total double, currency string, tags array<string>, notes string, is_test boolean")

MANIFEST = "config_key string, slice_date date, slice_label string, batch_number int, documents bigint"


def export_configs(spark: SparkSession, docs: DataFrame, specs: list[EntitySpec], clock: dt.datetime, root: str) -> DataFrame:
    """Export `docs` once for every config and return the batches written, with their document counts.

    Each config brings its own window, slices, batch size and filters. A config that can't be exported
    as it is configured writes nothing; it is reported in ``{root}/refused`` with the reason.
    """
    written, refused = [], []
    for k, spec in enumerate(specs, 1):
        ctx = RunContext(f"run-{k:03d}", f"job-{k:03d}", clock)
        try:
            keys = export_documents(spark, docs, spec, ctx, root)
        except (ConfigError, UnknownFilter) as e:
            refused.append((spec.config_key, str(e)))
            continue
        counts = keys.groupBy("slice_date", "slice_label", "batch_number").agg(F.count("*").alias("documents"))
        written.append(counts.select(F.lit(spec.config_key).alias("config_key"), *counts.columns))
    append_table(spark.createDataFrame(refused, "config_key string, reason string"), f"{root}/refused")
    return reduce(DataFrame.unionByName, written, spark.createDataFrame([], MANIFEST))


def collection_specs(configs: DataFrame, identity: dict[str, str]) -> list[EntitySpec]:
    """Specs of the valid document configs of one collection, by key."""
    own = reduce(lambda a, b: a & b, [F.col(c) == v for c, v in identity.items()])
    rows = valid_configs(configs).filter(own & F.col("date_fields").isNotNull()).orderBy("config_key").collect()
    return [EntitySpec.from_row(r.asDict(recursive=True)) for r in rows]


def document_export_by_config(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Batches that the order collection's own configs export, whatever windows and filters they state."""
    specs = collection_specs(read_table(spark, sf_dir, "entity_configs"), COLLECTION)
    return export_configs(spark, read_table(spark, sf_dir, "order_docs"), specs, TODAY, new_workspace(spark, "doc-by-config"))


COMPLETED = "slice_date date, slice_label string, slice_end timestamp_ntz, documents bigint, PIPELINE_RUN_ID string"


def slices_after(moment: dt.datetime, minutes: int, until: dt.datetime) -> list[tuple[dt.date, str, dt.datetime]]:
    """(date, label, end) of the slices from `moment` to the end of its day that have ended by `until`."""
    day = dt.datetime.combine(moment.date(), dt.time())
    out = []
    for low in range(int((moment - day).total_seconds()) // 60, MINUTES_PER_DAY, minutes):
        high = min(low + minutes, MINUTES_PER_DAY)
        if day + dt.timedelta(minutes=high) <= until:
            out.append((day.date(), f"{low // 60:02d}{low % 60:02d}-{high // 60:02d}{high % 60:02d}", day + dt.timedelta(minutes=high)))
    return out


def record_slices(spark: SparkSession, completed: list[tuple], run: str, path: str) -> None:
    """Append (date, label, end, documents) of completed slices, empty ones included, in one commit."""
    append_table(spark.createDataFrame([(*s, run) for s in completed], COMPLETED).coalesce(1), path)


def catch_up_exports(spark: SparkSession, docs: DataFrame, spec: EntitySpec, clock: dt.datetime, root: str) -> DataFrame:
    """Export day after day from the last slice recorded in ``{root}/completed`` until `clock`.

    A run begins where the record ends, covers the rest of that day, and records every slice it
    covered after the files are committed. So a run without documents moves on too, and a run that
    fails is repeated by the next. Slices still open at `clock` wait. Only one day's slice counts reach
    the driver at a time.
    """
    check_document_spec(spec)
    size, record, report = int(spec.batch_size or 100_000), f"{root}/completed", []
    document = extended_json(docs)
    for k in itertools.count(1):
        last = spark.read.schema(COMPLETED).parquet(record).agg(F.max("slice_end")).first()[0]
        due = slices_after(last, spec.slice_minutes, clock)
        if not due:
            break
        ctx = RunContext(f"run-{k:03d}", f"job-{k:03d}", clock)
        append_table(run_log_entry(spark, spec, ctx, {"FIRST_SLICE": due[0][1]}), f"{root}/run_log")
        day = Window(last.date(), last.date() + dt.timedelta(days=1))
        sliced = slices(docs, spec.date_fields, day, spec.slice_minutes, document_filters(spec, docs.schema)).filter(
            (slice_end() > ntz(last)) & (slice_end() <= ntz(due[-1][2])))
        keys = batch_keys(sliced, size)
        counts = {r.slice_label: (r.documents, r.batches) for r in keys.groupBy("slice_label").agg(
            F.count("*").alias("documents"), (F.max("batch_number") + 1).alias("batches")).collect()}
        total = sum(n for n, _ in counts.values())
        if total:
            path = landing_dir(spec, ctx, f"{root}/landing")
            write_batches(with_batches(sliced, keys), path, clock.strftime("%Y%m%d%H%M%S"), document, size, total)
        record_slices(spark, [(*s, counts.get(s[1], (0, 0))[0]) for s in due], ctx.pipeline_run_id, record)
        report.append((k, due[0][0], due[0][1], total, sum(b for _, b in counts.values())))
    return spark.createDataFrame(report, "run int, slice_date date, first_slice string, documents bigint, files bigint")


def document_export_catch_up(spark: SparkSession, sf_dir: str, last_day: dt.date = dt.date(2026, 6, 1),
                             last_slice: str = "1100-1200") -> DataFrame:
    """Export runs from the slice after the last completed one until today is reached."""
    spec, root = doc_spec(spark, sf_dir, ORDERS), new_workspace(spark, "doc-catch-up")
    end = dt.datetime.combine(last_day, dt.time()) + dt.timedelta(hours=int(last_slice[5:7]), minutes=int(last_slice[7:]))
    record_slices(spark, [(last_day, last_slice, end, None)], "run-000", f"{root}/completed")
    return catch_up_exports(spark, read_table(spark, sf_dir, "order_docs"), spec, TODAY, root)


def land_documents(docs: DataFrame, path: str, batch_size: int, clock: dt.datetime) -> None:
    """Land whole documents as extended JSON, in files of one array of at most `batch_size` each."""
    whole_day = docs.withColumns({"slice_date": F.lit(clock.date()), "slice_label": F.lit("0000-2400")})
    write_batches(number_batches(whole_day, batch_size), path, clock.strftime("%Y%m%d%H%M%S"), extended_json(docs), batch_size)


def load_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Landed documents by their declared types, with the ``misfits`` of each; see ``parse_documents``."""
    lines = spark.read.text(path, recursiveFileLookup=True)
    return parse_documents(lines.select(F.regexp_replace("value", r"^\[|[,\]]$", "").alias("document")), schema)


def document_land_load_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every order document landed as extended JSON and loaded back from those files alone.

    Values that don't fit their declared type are counted by path in ``misfits`` beside the landing.
    """
    docs, spec = read_table(spark, sf_dir, "order_docs"), doc_spec(spark, sf_dir, ORDERS)
    root = new_workspace(spark, "doc-roundtrip")
    path = landing_dir(spec, RunContext("run-001", "job-001", TODAY), f"{root}/landing")
    land_documents(docs, path, int(spec.batch_size or 100_000), TODAY)
    schema = T._parse_datatype_string(ORDER_DOCUMENT)
    load_documents(spark, path, schema).write.parquet(f"{root}/target")
    loaded = spark.read.parquet(f"{root}/target")
    append_table(loaded.select(F.explode("misfits").alias("field")).groupBy("field").agg(F.count("*").alias("documents")), f"{root}/misfits")
    return loaded.select(*schema.names)


# Reference SQL (DuckDB, tables as views under their names) stating what each job returns.

_BY_CONFIG = {
    "configs/shop/docdb1/orders.json": export_sql(["created_at"], "2026-06-10", "2026-06-13", 60, 100_000, "true"),
    "configs/shop/docdb1/orders_v1.json": export_sql(["created_at", "updated_at"], "2026-06-10", "2026-07-03", 420, 10,
                                                      "status IS DISTINCT FROM 'cancelled'"),
    "configs/shop/docdb1/orders_v2.json": export_sql(["updated_at"], "2026-06-26", "2026-07-03", 120, 5000,
                                                      "is_test IS DISTINCT FROM true AND total >= 10"),
}

DOCUMENT_EXPORT_BY_CONFIG_SQL = " UNION ALL ".join(
    f"SELECT '{key}' AS config_key, slice_date, slice_label, batch_number, count(*) AS documents FROM ({sql}) GROUP BY ALL"
    for key, sql in _BY_CONFIG.items())

DOCUMENT_EXPORT_CATCH_UP_SQL = """
WITH d AS (SELECT created_at::DATE AS day, count(*) AS documents, count(DISTINCT hour(created_at)) AS files FROM order_docs
           WHERE created_at >= TIMESTAMP '2026-06-01 12:00:00' AND created_at < TIMESTAMP '2026-07-02' GROUP BY 1)
SELECT (i + 1)::INTEGER AS run, DATE '2026-06-01' + i::INTEGER AS slice_date,
       CASE WHEN i = 0 THEN '1200-1300' ELSE '0000-0100' END AS first_slice,
       coalesce(documents, 0) AS documents, coalesce(files, 0) AS files
FROM range(31) t(i) LEFT JOIN d ON d.day = DATE '2026-06-01' + i::INTEGER
"""
