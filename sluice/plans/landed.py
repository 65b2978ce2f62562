"""Loads of landed ledger runs and reports over the landing files and load results.

Landing files are all text; the loader decodes them by the declared types. The
reports here answer the questions an operator asks about a landing area: which files
were never loaded, which loads disagree with what was landed, which values will not
decode, and what the landed columns look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions import reference_sql as R
from sluice.functions.codec import NULL_SENTINEL, SURROUNDING_BLANKS, decode_landing_text, declared_type
from sluice.operators.decode import bad_value_rows
from sluice.plans.ledger import contract_run, ledger_spec
from sluice.plans.load import load_landed_runs as run_load
from sluice.plans.load import read_target, upsert_latest
from sluice.session import new_workspace, read_table
from sluice.sources.sql import SparkSqlRunner

RUN = "PIPELINE_RUN_ID"
LANDING_PATH = (r"^landing/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([^/]+)/([0-9]+)\.([^/.]+)$")
LANDING_PARTS = ("system", "source_server", "source_database", "source_schema", "entity",
                 "PIPELINE_RUN_ID", "JOB_RUN_ID", "iteration", "format")


def _landed(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "ledger_landed")


def load_landed_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed run loaded into a fresh typed target; runs with bad values are rejected whole."""
    spec = ledger_spec(spark, sf_dir)
    root = new_workspace(spark, "load")
    runner = SparkSqlRunner(spark, {}, run_setup=False)
    report = run_load(spark, _landed(spark, sf_dir), spec, contract_run(), f"{root}/target",
                      f"{root}/row_counts", runner)
    return report.published


def load_upsert_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The keyed target holding the newest accepted version of each transaction."""
    spec = ledger_spec(spark, sf_dir)
    root = new_workspace(spark, "upsert")
    merged = upsert_latest(spark, _landed(spark, sf_dir), spec, None)
    merged.write.mode("errorifexists").parquet(f"{root}/target")  # later merges need JOB_RUN_AT
    return spark.read.parquet(f"{root}/target").drop("JOB_RUN_AT")


def load_rerun_idempotent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all landed runs twice; the second pass skips every run already loaded."""
    spec = ledger_spec(spark, sf_dir)
    root = new_workspace(spark, "rerun")
    landed = _landed(spark, sf_dir)
    target, audit = f"{root}/target", f"{root}/row_counts"
    for job in ("job-001", "job-002"):
        run_load(spark, landed, spec, contract_run("run-001", job), target, audit)
    counts = read_target(spark, target, spec).groupBy(RUN).agg(F.count("*").alias("rows_in_target"))
    audit_df = spark.read.parquet(audit).groupBy(RUN).agg(
        F.count(F.when((F.col("note") == "loaded") & (F.col("total_rows_loaded") > 0), 1)).cast("int").alias("loads"),
        F.max(F.col("note").startswith("rejected")).alias("rejected"),
    )
    runs = landed.select(RUN).distinct()
    return runs.join(counts, RUN, "left").join(audit_df, RUN, "left").select(
        RUN,
        F.coalesce("rows_in_target", F.lit(0)).cast("bigint").alias("rows_in_target"),
        F.coalesce("loads", F.lit(0)).cast("int").alias("loads"),
        F.coalesce("rejected", F.lit(False)).alias("rejected"),
    )


def landed_value_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every landed value that does not decode to its declared type."""
    spec = ledger_spec(spark, sf_dir)
    return bad_value_rows(_landed(spark, sf_dir), spec.declared_schema(), keep=(RUN, "source_file", "TXNID"))


def _decoded(c: str, spec_type: str) -> Column:
    return decode_landing_text(F.col(c), declared_type(spec_type)).value


def _iteration_of(path: Column) -> Column:
    return F.regexp_extract(path, r"/([0-9]+)\.[^/.]*$", 1).try_cast("int")


def landing_file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed file: run ids, chunk number, rows, distinct keys and change-time range."""
    modified = _decoded("MODIFIEDAT", "TIMESTAMP_NTZ")
    return _landed(spark, sf_dir).groupBy("source_file").agg(
        F.min(RUN).alias(RUN),
        F.min("JOB_RUN_ID").alias("JOB_RUN_ID"),
        F.count("*").alias("rows"),
        F.countDistinct("TXNID").alias("distinct_keys"),
        F.min(modified).alias("first_modified"),
        F.max(modified).alias("last_modified"),
    ).select("source_file", RUN, "JOB_RUN_ID", _iteration_of(F.col("source_file")).alias("iteration"),
             "rows", "distinct_keys", "first_modified", "last_modified")


def txn_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per transaction: how many runs re-landed it and over what span."""
    run_at = F.col("JOB_RUN_AT").try_cast("timestamp_ntz")
    modified = _decoded("MODIFIEDAT", "TIMESTAMP_NTZ")
    return _landed(spark, sf_dir).groupBy("TXNID").agg(
        F.countDistinct(RUN).alias("versions"),
        F.min(run_at).alias("first_run_at"),
        F.max(run_at).alias("last_run_at"),
        F.min(modified).alias("first_modified"),
        F.max(modified).alias("last_modified"),
        F.max(_decoded("ROWVERSION", "NUMBER(9,0)")).alias("max_rowversion"),
    )


def landed_duplicate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed rows present more than once (all 16 columns equal), as left by files landed twice."""
    landed = _landed(spark, sf_dir)
    return (landed.groupBy(*landed.columns).count().filter(F.col("count") > 1)
            .select("source_file", RUN, "TXNID", F.col("count").alias("copies")))


def landing_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed column: sentinels, empty and padded text, longest value and distinct values.

    The table is unpivoted to (column, value) and reduced twice: first to distinct
    values per column with their counts, then to one row per column. Both steps
    combine map-side, so a value that fills most of a column costs one row per task.
    """
    landed = _landed(spark, sf_dir)
    long = landed.unpivot([], landed.columns, "column", "value")
    per_value = long.groupBy("column", "value").agg(F.count("*").alias("n"))
    v, n = F.col("value"), F.col("n")
    padded = v != F.regexp_replace(v, SURROUNDING_BLANKS, "")
    return per_value.groupBy("column").agg(
        F.sum(F.when(v == NULL_SENTINEL, n).otherwise(0)).cast("bigint").alias("sentinel"),
        F.sum(F.when(v == "", n).otherwise(0)).cast("bigint").alias("empty"),
        F.sum(F.when(padded, n).otherwise(0)).cast("bigint").alias("padded"),
        F.max(F.char_length(v)).cast("int").alias("max_chars"),
        F.count(v).alias("distinct_values"),
    )


def parse_landing_path(path: Column) -> list[Column]:
    """The identity, run ids, chunk number and format a landing path encodes (null if malformed)."""
    ok = path.rlike(LANDING_PATH)
    out = []
    for i, name in enumerate(LANDING_PARTS, start=1):
        part = F.when(ok, F.regexp_extract(path, LANDING_PATH, i))
        out.append((part.try_cast("int") if name == "iteration" else part).alias(name))
    return out


def landing_path_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    paths = (_landed(spark, sf_dir).select(F.col("source_file").alias("path"))
             .unionByName(read_table(spark, sf_dir, "load_results").select(F.col("file").alias("path")))
             .filter(F.col("path").isNotNull()).distinct())
    return paths.select("path", *parse_landing_path(F.col("path")))


def unloaded_landing_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landed files that no load ever reported."""
    reported = read_table(spark, sf_dir, "load_results").filter(F.col("file").isNotNull()).select(
        F.col("file").alias("source_file")).distinct()
    files = _landed(spark, sf_dir).groupBy("source_file").agg(
        F.min(RUN).alias(RUN), F.min("JOB_RUN_ID").alias("JOB_RUN_ID"), F.count("*").alias("rows"))
    return files.join(reported, "source_file", "left_anti")


def file_load_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each landed file's row count against its most recent load report."""
    results = read_table(spark, sf_dir, "load_results").filter(F.col("file").isNotNull())
    last = results.groupBy(F.col("file").alias("source_file")).agg(
        F.count("*").alias("reports"),
        F.max(F.struct("loaded_at", "rows_loaded", "status")).alias("last"),
    )
    files = _landed(spark, sf_dir).groupBy("source_file").agg(F.count("*").alias("landed_rows"))
    j = files.join(last, "source_file", "left")
    return j.select(
        "source_file", "landed_rows",
        F.coalesce("reports", F.lit(0)).cast("bigint").alias("reports"),
        F.col("last.status").alias("last_status"),
        F.col("last.rows_loaded").alias("last_rows_loaded"),
        (F.col("landed_rows") - F.col("last.rows_loaded")).alias("difference"),
    )


def run_lineage_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per landed run: landed rows and files, rows its loads reported, and whether it was logged."""
    results = read_table(spark, sf_dir, "load_results").filter(F.col("file").isNotNull()).groupBy(
        F.col("file").alias("source_file")).agg(F.sum("rows_loaded").alias("reported"))
    files = _landed(spark, sf_dir).groupBy(RUN, "source_file").agg(F.count("*").alias("rows"))
    logged = read_table(spark, sf_dir, "run_log").select(RUN).distinct().withColumn("logged", F.lit(True))
    per_run = files.join(results, "source_file", "left").groupBy(RUN).agg(
        F.sum("rows").alias("landed_rows"),
        F.count("*").alias("landed_files"),
        F.coalesce(F.sum("reported"), F.lit(0)).cast("bigint").alias("reported_rows"),
    )
    loaded = files.join(results.select("source_file"), "source_file", "left_semi").groupBy(RUN).agg(
        F.count("*").alias("loaded_files"))
    return per_run.join(loaded, RUN, "left").join(logged, RUN, "left").select(
        RUN, "landed_rows", "landed_files", "reported_rows",
        F.coalesce("loaded_files", F.lit(0)).cast("bigint").alias("loaded_files"),
        F.coalesce("logged", F.lit(False)).alias("logged"),
        (F.col("landed_rows") != F.col("reported_rows")).alias("mismatch"),
    )


def rows_loaded_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows each load job reported per entity and run, flagging loads that loaded nothing.

    The totals are also appended to a row-count audit table with their run identity.
    """
    results = read_table(spark, sf_dir, "load_results")
    totals = results.groupBy("entity", RUN, "JOB_RUN_ID").agg(
        F.count("file").alias("files"),
        F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("total_rows_loaded"),
        F.count(F.when(F.col("status") == "LOAD_FAILED", 1)).alias("failed_files"),
    ).withColumn("zero_rows", F.col("total_rows_loaded") <= 0)
    root = new_workspace(spark, "row-counts")
    totals.write.mode("errorifexists").parquet(f"{root}/row_counts")
    return spark.read.parquet(f"{root}/row_counts")


def load_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load outcomes per entity and status with the most common first error."""
    results = read_table(spark, sf_dir, "load_results")
    keys = ["entity", "status"]
    errors = results.filter(F.col("first_error").isNotNull()).groupBy(*keys, "first_error").count()
    top = errors.groupBy(*keys).agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("first_error").alias("e"))).alias("top"))
    summary = results.groupBy(*keys).agg(
        F.count("*").alias("reports"),
        F.countDistinct("file").alias("files"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_parsed", "rows_loaded", "errors_seen")],
    )
    return summary.join(top, keys, "left").select(*keys, "reports", "files", "rows_parsed", "rows_loaded",
                                                  "errors_seen", F.col("top.e").alias("top_error"))


# Reference SQL (DuckDB, tables as views under their names) stating what each report returns.

LOAD_LANDED_RUNS_SQL = R.ACCEPTED_ROWS

LOAD_UPSERT_LATEST_SQL = f"SELECT * EXCLUDE (JOB_RUN_ID, JOB_RUN_AT) FROM ({R.UPSERT_TARGET})"

LOAD_RERUN_IDEMPOTENT_SQL = f"""
SELECT l.PIPELINE_RUN_ID,
       CASE WHEN a.PIPELINE_RUN_ID IS NULL THEN 0 ELSE count(*) END::BIGINT AS rows_in_target,
       CASE WHEN a.PIPELINE_RUN_ID IS NULL THEN 0 ELSE 1 END::INTEGER AS loads,
       a.PIPELINE_RUN_ID IS NULL AS rejected
FROM ledger_landed l LEFT JOIN ({R.ACCEPTED_RUNS}) a ON a.PIPELINE_RUN_ID = l.PIPELINE_RUN_ID
GROUP BY l.PIPELINE_RUN_ID, a.PIPELINE_RUN_ID
"""

LANDED_VALUE_ERRORS_SQL = " UNION ALL ".join(
    f"SELECT PIPELINE_RUN_ID, source_file, TXNID, '{c}' AS \"column\", {c} AS raw_value FROM ledger_landed "
    f"WHERE {R.is_bad(c, R.LEDGER_TYPES[c])}" for c in R.TYPED_COLUMNS)

LANDING_FILE_MANIFEST_SQL = f"""
SELECT source_file, min(PIPELINE_RUN_ID) AS PIPELINE_RUN_ID, min(JOB_RUN_ID) AS JOB_RUN_ID,
       TRY_CAST(regexp_extract(source_file, '/([0-9]+)\\.[^/.]*$', 1) AS INTEGER) AS iteration,
       count(*) AS rows, count(DISTINCT TXNID) AS distinct_keys,
       min({R.decoded('MODIFIEDAT', 'timestamp')}) AS first_modified,
       max({R.decoded('MODIFIEDAT', 'timestamp')}) AS last_modified
FROM ledger_landed GROUP BY source_file
"""

TXN_VERSION_HISTORY_SQL = f"""
SELECT TXNID, count(DISTINCT PIPELINE_RUN_ID) AS versions,
       min(TRY_CAST(JOB_RUN_AT AS TIMESTAMP)) AS first_run_at, max(TRY_CAST(JOB_RUN_AT AS TIMESTAMP)) AS last_run_at,
       min({R.decoded('MODIFIEDAT', 'timestamp')}) AS first_modified,
       max({R.decoded('MODIFIEDAT', 'timestamp')}) AS last_modified,
       max({R.decoded('ROWVERSION', 'int')}) AS max_rowversion
FROM ledger_landed GROUP BY TXNID
"""

LANDED_DUPLICATE_ROWS_SQL = """
SELECT source_file, PIPELINE_RUN_ID, TXNID, count(*) AS copies FROM ledger_landed
GROUP BY TXNID, ACCOUNTID, BRANCHCODE, TXNTYPE, AMOUNT, CURRENCY, MEMO, ISVOIDED, SCORE, CREATEDAT, MODIFIEDAT,
         ROWVERSION, PIPELINE_RUN_ID, JOB_RUN_ID, JOB_RUN_AT, source_file
HAVING count(*) > 1
"""

LANDING_COLUMN_PROFILE_SQL = """
WITH long AS (UNPIVOT ledger_landed ON COLUMNS(*) INTO NAME "column" VALUE value)
SELECT "column",
       count(*) FILTER (WHERE value = 'NULL_VALUE') AS sentinel,
       count(*) FILTER (WHERE value = '') AS empty,
       count(*) FILTER (WHERE value <> regexp_replace(value, '^\\s+|\\s+$', '', 'g')) AS padded,
       max(length(value))::INTEGER AS max_chars,
       count(DISTINCT value) AS distinct_values
FROM long GROUP BY "column"
"""

LANDING_PATH_PARSE_SQL = "WITH p AS (SELECT source_file AS path FROM ledger_landed UNION " \
    "SELECT file FROM load_results WHERE file IS NOT NULL) SELECT path, " + ", ".join(
        (f"TRY_CAST(CASE WHEN regexp_full_match(path, '{LANDING_PATH[1:-1]}') "
         f"THEN regexp_extract(path, '{LANDING_PATH}', {i}) END AS INTEGER) AS {n}") if n == "iteration" else
        (f"CASE WHEN regexp_full_match(path, '{LANDING_PATH[1:-1]}') "
         f"THEN regexp_extract(path, '{LANDING_PATH}', {i}) END AS {n}")
        for i, n in enumerate(LANDING_PARTS, start=1)) + " FROM p"

UNLOADED_LANDING_FILES_SQL = """
SELECT source_file, min(PIPELINE_RUN_ID) AS PIPELINE_RUN_ID, min(JOB_RUN_ID) AS JOB_RUN_ID, count(*) AS rows
FROM ledger_landed l
WHERE NOT EXISTS (SELECT 1 FROM load_results r WHERE r.file = l.source_file)
GROUP BY source_file
"""

FILE_LOAD_RECONCILE_SQL = """
WITH f AS (SELECT source_file, count(*) AS landed_rows FROM ledger_landed GROUP BY 1),
r AS (SELECT file, status, rows_loaded, count(*) OVER (PARTITION BY file) AS reports,
             row_number() OVER (PARTITION BY file ORDER BY loaded_at DESC, rows_loaded DESC NULLS LAST,
                                status DESC) AS rn
      FROM load_results WHERE file IS NOT NULL)
SELECT f.source_file, f.landed_rows, coalesce(r.reports, 0)::BIGINT AS reports, r.status AS last_status,
       r.rows_loaded AS last_rows_loaded, f.landed_rows - r.rows_loaded AS difference
FROM f LEFT JOIN r ON r.file = f.source_file AND r.rn = 1
"""

RUN_LINEAGE_RECONCILE_SQL = """
WITH files AS (SELECT PIPELINE_RUN_ID, source_file, count(*) AS rows FROM ledger_landed GROUP BY 1, 2),
rep AS (SELECT file, sum(rows_loaded) AS reported FROM load_results WHERE file IS NOT NULL GROUP BY 1),
per AS (SELECT f.PIPELINE_RUN_ID, sum(f.rows)::BIGINT AS landed_rows, count(*)::BIGINT AS landed_files,
               coalesce(sum(rep.reported), 0)::BIGINT AS reported_rows, count(rep.file)::BIGINT AS loaded_files
        FROM files f LEFT JOIN rep ON rep.file = f.source_file GROUP BY 1)
SELECT per.*, EXISTS (SELECT 1 FROM run_log g WHERE g.PIPELINE_RUN_ID = per.PIPELINE_RUN_ID) AS logged,
       landed_rows <> reported_rows AS mismatch
FROM per
"""

ROWS_LOADED_PER_RUN_SQL = """
SELECT entity, PIPELINE_RUN_ID, JOB_RUN_ID, count(file) AS files,
       coalesce(sum(rows_loaded), 0)::BIGINT AS total_rows_loaded,
       count(*) FILTER (WHERE status = 'LOAD_FAILED') AS failed_files,
       coalesce(sum(rows_loaded), 0) <= 0 AS zero_rows
FROM load_results GROUP BY 1, 2, 3
"""

LOAD_ERROR_SUMMARY_SQL = """
WITH e AS (SELECT entity, status, first_error, count(*) AS n FROM load_results
           WHERE first_error IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT entity, status, first_error AS top_error,
             row_number() OVER (PARTITION BY entity, status ORDER BY n DESC, first_error) AS rn FROM e),
s AS (SELECT entity, status, count(*) AS reports, count(DISTINCT file) AS files,
             coalesce(sum(rows_parsed), 0)::BIGINT AS rows_parsed, coalesce(sum(rows_loaded), 0)::BIGINT AS rows_loaded,
             coalesce(sum(errors_seen), 0)::BIGINT AS errors_seen
      FROM load_results GROUP BY 1, 2)
SELECT s.*, t.top_error FROM s LEFT JOIN t ON t.entity = s.entity AND t.status = s.status AND t.rn = 1
"""


def file_reload_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Landing files reported by more than one load, with every outcome they had.

    One row per file with at least two load reports: the number of reports and of
    distinct loading jobs, the distinct statuses (sorted), the first and last report
    time, and whether the last report (latest time, then most rows) was LOADED.
    """
    results = read_table(spark, sf_dir, "load_results").filter(F.col("file").isNotNull())
    per_file = results.groupBy("file").agg(
        F.count("*").alias("reports"), F.countDistinct("JOB_RUN_ID").alias("jobs"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
        F.min("loaded_at").alias("first_loaded_at"), F.max("loaded_at").alias("last_loaded_at"),
        F.max(F.struct("loaded_at", "rows_loaded", "status")).alias("last"))
    return per_file.filter(F.col("reports") > 1).select(
        "file", "reports", "jobs", "statuses", "first_loaded_at", "last_loaded_at",
        (F.col("last.status") == "LOADED").alias("ends_loaded"))


FILE_RELOAD_HISTORY_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY loaded_at DESC, rows_loaded DESC NULLS LAST,
                                        status DESC) AS rn
           FROM load_results WHERE file IS NOT NULL)
SELECT file, count(*) AS reports, count(DISTINCT JOB_RUN_ID) AS jobs, list_sort(list_distinct(list(status))) AS statuses,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       bool_or(rn = 1 AND status = 'LOADED') AS ends_loaded
FROM r GROUP BY file HAVING count(*) > 1
"""
