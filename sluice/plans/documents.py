"""Document collection jobs: sliced exports, look-back re-exports, resumable exports and profiles.

The collection is read whole into a DataFrame (any connector's DataFrame will do);
time predicates are pushed to the scan, each document is placed in its intraday
slices, slices are cut into numbered batches and every batch lands as a JSON array.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import reference_sql as R
from sluice.functions.timeslice import MINUTES_PER_DAY
from sluice.operators.audit import append_table, run_log_entry
from sluice.operators.configs import load_spec
from sluice.operators.documents import (
    Predicate,
    batch_keys,
    check_document_spec,
    export_window,
    extended_json,
    slices,
    with_batches,
    write_batches,
)
from sluice.operators.filters import document_filter
from sluice.operators.landing import landing_dir
from sluice.session import new_workspace, read_table
from sluice.spec import EntitySpec, RunContext

ORDERS = "configs/shop/docdb1/orders.json"
ORDERS_MULTI_FIELD = "configs/shop/docdb1/orders_v1.json"
ORDERS_LOOKBACK = "configs/shop/docdb1/orders_v2.json"


def doc_spec(spark: SparkSession, sf_dir: str, key: str) -> EntitySpec:
    return load_spec(read_table(spark, sf_dir, "entity_configs"), key)


def _ctx(clock: dt.datetime) -> RunContext:
    return RunContext("run-001", "job-001", clock)


def slice_end():
    """Timestamp at which a slice ends, from its date and label."""
    hi = F.split(F.col("slice_label"), "-")[1]
    mins = F.substring(hi, 1, 2).cast("int") * 60 + F.substring(hi, 3, 2).cast("int")
    return F.timestamp_add("MINUTE", F.least(mins, F.lit(MINUTES_PER_DAY)), F.col("slice_date").cast("timestamp_ntz"))


def document_filters(spec: EntitySpec, schema: T.StructType) -> list[Column]:
    """The config's own filters for documents of `schema`; unknown ones raise, so none is left out unseen."""
    return [document_filter(text, schema) for text in spec.additional_filter]


def export_documents(spark: SparkSession, docs: DataFrame, spec: EntitySpec, ctx: RunContext, root: str,
                     filters: Sequence[Predicate] | None = None, cutoff: dt.datetime | None = None,
                     manifest_path: str | None = None) -> DataFrame:
    """Export the documents of the config's window in slices and batches.

    Only slices that have ended by `cutoff` are exported. When `manifest_path` names
    the export's manifest, slices it records as complete are skipped, and the slices
    written by this run are recorded there after their files have been committed.
    `filters` replace the config's own. Returns slice, batch and id of the exported documents.
    """
    check_document_spec(spec)
    filters = document_filters(spec, docs.schema) if filters is None else filters
    window = export_window(spec, ctx.today)
    run_log = f"{root}/run_log"
    append_table(run_log_entry(spark, spec, ctx), run_log)
    sliced = slices(docs, spec.date_fields, window, spec.slice_minutes, filters)
    if cutoff is not None:
        sliced = sliced.filter(slice_end() <= F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    if manifest_path is not None:
        try:
            done = spark.read.parquet(manifest_path).select("slice_date", "slice_label").distinct()
            sliced = sliced.join(done, ["slice_date", "slice_label"], "left_anti")
        except Exception as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
    batch = int(spec.batch_size or 100_000)
    exported = batch_keys(sliced, batch)
    path = landing_dir(spec, ctx, f"{root}/landing")
    write_batches(with_batches(sliced, exported), path, ctx.clock.strftime("%Y%m%d%H%M%S"), extended_json(docs), batch, exported.count())
    if manifest_path is not None:
        completed = exported.groupBy("slice_date", "slice_label").agg(F.count("*").alias("documents")).select(
            "slice_date", "slice_label", "documents", F.lit(ctx.pipeline_run_id).alias("PIPELINE_RUN_ID"))
        append_table(completed, manifest_path)
    return exported.select("slice_date", "slice_label", "batch_number", "_id")


BATCH_TAG = r"^_([0-9]{4}-[0-9]{4})_([0-9]{4}-[0-9]{2}-[0-9]{2})_[^_]+_batch_([0-9]+)$"
OBJECT_ID = r'^\[?\{"_id":\{"\$oid":"([^"]*)"\}'


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows of landed batch files: slice, batch and id from the file tag and the document."""
    try:
        lines = spark.read.option("basePath", path).schema("value string, file string").text(path)
    except Exception as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return spark.createDataFrame([], "slice_date date, slice_label string, batch_number int, _id string, "
                                         "document string")
    doc = F.regexp_replace(F.col("value"), r"^\[|[,\]]$", "")
    return lines.select(
        F.to_date(F.regexp_extract("file", BATCH_TAG, 2)).alias("slice_date"),
        F.regexp_extract("file", BATCH_TAG, 1).alias("slice_label"),
        F.regexp_extract("file", BATCH_TAG, 3).cast("int").alias("batch_number"),
        F.regexp_extract("value", OBJECT_ID, 1).alias("_id"),
        doc.alias("document"),
    )


def document_slice_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "order_docs")
    spec = doc_spec(spark, sf_dir, ORDERS)
    exported = export_documents(spark, docs, spec, _ctx(dt.datetime(2026, 7, 2)), new_workspace(spark, "doc-export"))
    return exported.join(docs.select("_id", extended_json(docs).alias("document")), "_id").select(
        "slice_date", "slice_label", "batch_number", "_id", "document")


def document_multi_field_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "order_docs")
    spec = doc_spec(spark, sf_dir, ORDERS_MULTI_FIELD)
    root = new_workspace(spark, "doc-multi")
    return export_documents(spark, docs, spec, _ctx(dt.datetime(2026, 7, 2)), root)


def document_lookback_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "order_docs")
    spec = doc_spec(spark, sf_dir, ORDERS_LOOKBACK)
    root = new_workspace(spark, "doc-lookback")
    return export_documents(spark, docs, spec, _ctx(dt.datetime(2026, 6, 30)), root)


def slice_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents per slice and batch of the multi-field export: the export's manifest."""
    docs = read_table(spark, sf_dir, "order_docs")
    spec = doc_spec(spark, sf_dir, ORDERS_MULTI_FIELD)
    check_document_spec(spec)
    size = int(spec.batch_size or 100_000)
    sliced = slices(docs, spec.date_fields, export_window(spec, _ctx(dt.datetime(2026, 7, 2)).today), spec.slice_minutes,
                    document_filters(spec, docs.schema))
    # Batches are filled in order, so a slice's document count gives the size of each.
    counts = sliced.groupBy("slice_date", "slice_label").agg(F.count("*").alias("total"))
    numbered = counts.withColumn("batch_number", F.explode(F.sequence(F.lit(0), F.ceil(F.col("total") / size).cast("int") - 1)))
    return numbered.select("slice_date", "slice_label", "batch_number",
                           F.least(F.lit(size).cast("long"), F.col("total") - F.col("batch_number") * size).alias("documents"))


def document_export_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A sliced export stopped part-way, then resumed: the rerun writes only missing slices.

    Run 1 runs at midday of 2026-06-11 and can export only slices that have ended by
    then; run 2 exports the rest of the window, skipping the slices the manifest
    records as complete.
    """
    docs = read_table(spark, sf_dir, "order_docs")
    spec = doc_spec(spark, sf_dir, ORDERS)
    root = new_workspace(spark, "doc-resume")
    manifest = f"{root}/export_manifest"
    stopped_at = dt.datetime(2026, 6, 11, 12, 0)
    r1 = export_documents(spark, docs, spec, RunContext("run-001", "job-001", stopped_at), root,
                          cutoff=stopped_at, manifest_path=manifest)
    r2 = export_documents(spark, docs, spec, RunContext("run-002", "job-002", dt.datetime(2026, 7, 2)), root,
                          manifest_path=manifest)
    cols = ["slice_date", "slice_label", "batch_number", "_id"]
    return r1.select(F.lit(1).alias("run"), *cols).unionByName(r2.select(F.lit(2).alias("run"), *cols))


def encode_extended_json(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "order_docs")
    return docs.select("_id", extended_json(docs).alias("json"))


TOP_FIELDS = ("_id", "created_at", "updated_at", "status", "channel", "customer", "lines", "total", "currency",
              "tags", "notes", "is_test")


def document_lines_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The order lines as a relational table, one row per list entry, null entries included."""
    lines = read_table(spark, sf_dir, "order_docs").select(
        "_id", "created_at", "status", "currency", F.col("customer.id").alias("customer_id"), F.posexplode("lines"))
    return lines.select("_id", (F.col("pos") + 1).alias("line_number"), "col.sku", "col.qty", "col.unit_price",
                        "col.discount", "created_at", "status", "currency", "customer_id")


def document_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each field path is present: top-level and customer fields per document,
    line fields per line entry. One aggregation pass, no explode."""
    docs = read_table(spark, sf_dir, "order_docs")
    aggs = []
    paths = [(f, F.col(f)) for f in TOP_FIELDS] + [(f"customer.{f}", F.col("customer")[f]) for f in ("id", "tier", "region")]
    for name, c in paths:
        aggs += [F.count(c).alias(f"p|{name}"), F.count(F.when(c.isNull(), 1)).alias(f"m|{name}")]
    for f in ("sku", "qty", "unit_price", "discount"):
        present = F.size(F.filter(F.col("lines"), _field_test(f, True)))
        missing = F.size(F.filter(F.col("lines"), _field_test(f, False)))
        aggs += [F.coalesce(F.sum(present), F.lit(0)).alias(f"p|lines.{f}"),
                 F.coalesce(F.sum(missing), F.lit(0)).alias(f"m|lines.{f}")]
    one = docs.agg(*aggs)
    names = [n for n, _ in paths] + [f"lines.{f}" for f in ("sku", "qty", "unit_price", "discount")]
    rows = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"`p|{n}`").cast("bigint").alias("present"),
                              F.col(f"`m|{n}`").cast("bigint").alias("missing")) for n in names])
    return one.select(F.explode(rows).alias("r")).select("r.*")


def _field_test(name: str, present: bool):
    def test(x):
        return x[name].isNotNull() if present else x[name].isNull()

    return test


def approx_document_size_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate distribution of order lines per document by status, to size export batches."""
    docs = read_table(spark, sf_dir, "order_docs")
    n_lines = F.coalesce(F.size("lines"), F.lit(0))
    q = F.percentile_approx(n_lines, [0.5, 0.9, 0.99], accuracy)
    return docs.groupBy("status").agg(F.count("*").alias("n"), q.alias("q")).select(
        "status", "n", *[F.col("q")[i].cast("int").alias(a) for i, a in enumerate(("p50", "p90", "p99"))])


# Reference SQL (DuckDB) stating what each export and profile returns.


def export_sql(fields: list[str], start: str, end: str, minutes: int, batch: int, where: str) -> str:
    picks = " UNION ALL ".join(f"SELECT _id, {f} AS ts FROM d" for f in fields)
    return f"""
WITH d AS (SELECT * FROM order_docs WHERE {where}),
f AS ({picks}),
w AS (SELECT DISTINCT _id, ts::DATE AS slice_date, {R.slice_label_sql('ts', minutes)} AS slice_label
      FROM f WHERE ts >= TIMESTAMP '{start}' AND ts < TIMESTAMP '{end}')
SELECT slice_date, slice_label,
       ((row_number() OVER (PARTITION BY slice_date, slice_label ORDER BY _id) - 1) // {batch})::INTEGER AS batch_number,
       _id
FROM w
"""


DOCUMENT_MULTI_FIELD_EXPORT_SQL = export_sql(["created_at", "updated_at"], "2026-06-10", "2026-07-03", 420, 10,
                                              "NOT (status IS NOT DISTINCT FROM 'cancelled')")

DOCUMENT_LOOKBACK_EXPORT_SQL = export_sql(["updated_at"], "2026-06-24", "2026-07-01", 120, 5000,
                                           "NOT (is_test IS NOT DISTINCT FROM true) AND total >= 10")

SLICE_MANIFEST_SQL = f"""
SELECT slice_date, slice_label, batch_number, count(*) AS documents FROM ({DOCUMENT_MULTI_FIELD_EXPORT_SQL})
GROUP BY 1, 2, 3
"""

DOCUMENT_EXPORT_RESUME_SQL = f"""
SELECT CASE WHEN slice_date::TIMESTAMP + to_minutes(
                 (substr(slice_label, 6, 2)::INTEGER * 60 + substr(slice_label, 8, 2)::INTEGER))
                 <= TIMESTAMP '2026-06-11 12:00:00' THEN 1 ELSE 2 END AS run, *
FROM ({export_sql(["created_at"], "2026-06-10", "2026-06-13", 60, 100000, "true")})
"""

DOCUMENT_FIELD_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT '{f}' AS field, count({f}) AS present, count(*) - count({f}) AS missing FROM order_docs"
     for f in TOP_FIELDS]
    + [f"SELECT 'customer.{f}', count(customer.{f}), count(*) - count(customer.{f}) FROM order_docs"
       for f in ("id", "tier", "region")]
    + [f"SELECT 'lines.{f}', coalesce(sum(len(list_filter(lines, lambda x: x.{f} IS NOT NULL))), 0)::BIGINT, "
       f"coalesce(sum(len(list_filter(lines, lambda x: x.{f} IS NULL))), 0)::BIGINT FROM order_docs"
       for f in ("sku", "qty", "unit_price", "discount")])

DOCUMENT_LINES_LOAD_SQL = """
SELECT _id, n::INTEGER AS line_number, lines[n].sku AS sku, lines[n].qty AS qty, lines[n].unit_price AS unit_price,
       lines[n].discount AS discount, created_at, status, currency, customer.id AS customer_id
FROM (SELECT *, unnest(range(1, len(lines) + 1)) AS n FROM order_docs)
"""


def lookback_miss_rate(spark: SparkSession, sf_dir: str, longest: int = 60) -> DataFrame:
    """Share of last document changes that each look-back length would miss, to choose ``previous_x_days``.

    A daily export of the documents created in the last N calendar days, that day included,
    misses a change made N or more days after the creation. One aggregate counts all lengths.
    """
    docs = read_table(spark, sf_dir, "order_docs").filter("created_at is not null and updated_at is not null")
    age = F.datediff("updated_at", "created_at")
    total, lengths = F.col("updated_documents"), range(1, longest + 1)
    counts = docs.agg(F.count("*").alias("updated_documents"), *[F.count_if(age >= n).alias(f"m{n}") for n in lengths])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("previous_x_days"), total.alias("updated_documents"), F.col(f"m{n}").alias("missed_documents"),
                 F.try_divide(F.col(f"m{n}"), total).alias("missed_share")) for n in lengths])))


LOOKBACK_MISS_RATE_SQL = """
WITH d AS (SELECT datediff('day', created_at::DATE, updated_at::DATE) AS age FROM order_docs WHERE created_at IS NOT NULL AND updated_at IS NOT NULL)
SELECT n::INTEGER AS previous_x_days, count(age) AS updated_documents, count(*) FILTER (age >= n) AS missed_documents,
       count(*) FILTER (age >= n) / nullif(count(age), 0) AS missed_share
FROM range(1, 61) r(n) LEFT JOIN d ON true GROUP BY n
"""
