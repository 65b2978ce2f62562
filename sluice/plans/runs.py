"""Reports over the extraction run log: parameters, parameter changes and missed days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.timeslice import whole_minutes
from sluice.operators.ordering import rank_within_groups
from sluice.session import read_table
from sluice.spec import FREE_PARAMETERS, IDENTITY_FIELDS

KNOWN_KEYS = FREE_PARAMETERS + IDENTITY_FIELDS
RUN_LOG_COLUMNS = ("entity", "source_server", "data", "created_at", "JOB_RUN_ID", "PIPELINE_RUN_ID")


def _parsed(spark: SparkSession, sf_dir: str) -> DataFrame:
    log = read_table(spark, sf_dir, "run_log")
    return log.withColumn("_m", F.from_json("data", "map<string,string>"))


def _param(name: str) -> Column:
    v = F.col("_m")[name]
    return F.when(v != "", v)


def run_log_expanded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every run-log row with its JSON parameters as columns, repeats kept."""
    log = _parsed(spark, sf_dir)
    extra = F.array_sort(F.array_except(F.map_keys("_m"), F.array(*[F.lit(k) for k in KNOWN_KEYS])))
    matches = F.coalesce((F.col("_m")["entity"] == F.col("entity")) &
                         (F.col("_m")["source_server"] == F.col("source_server")), F.lit(False))
    return log.select(
        "PIPELINE_RUN_ID", "JOB_RUN_ID", "entity", "source_server", "created_at",
        *[_param(p).alias(p) for p in FREE_PARAMETERS],
        *[F.col("_m")[k].alias(k) for k in ("system", "source_database", "source_schema")],
        F.coalesce(extra, F.array().cast("array<string>")).alias("extra_keys"),
        matches.alias("identity_matches"),
    )


def run_log_param_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Runs whose free parameters differ from the same entity's previous run.

    Each entity's runs are numbered in time order with a skew-safe rank, and every run
    is joined with its predecessor on (entity, server, number - 1), so no entity's
    whole history has to sit in one task.
    """
    log = _parsed(spark, sf_dir).select(*RUN_LOG_COLUMNS, "_m").dropDuplicates(list(RUN_LOG_COLUMNS))
    params = [_param(p).alias(p) for p in FREE_PARAMETERS]
    keyed = log.select("entity", "source_server", "PIPELINE_RUN_ID", "created_at", *params,
                       F.struct("created_at", "PIPELINE_RUN_ID", "JOB_RUN_ID", "data").alias("_ord"))
    ranked = rank_within_groups(keyed, ["entity", "source_server"], "_ord", "pos")
    prev = ranked.select("entity", "source_server", (F.col("pos") + 1).alias("pos"),
                         *[F.col(p).alias(f"prev_{p}") for p in FREE_PARAMETERS])
    j = ranked.join(prev, ["entity", "source_server", "pos"])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(p).eqNullSafe(F.col(f"prev_{p}")), F.lit(p)) for p in FREE_PARAMETERS]))
    return j.select("entity", "source_server", "PIPELINE_RUN_ID", "created_at", changed.alias("changed")).filter(
        F.size("changed") > 0)


def missed_run_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days inside an entity's run span on which it logged no run."""
    log = read_table(spark, sf_dir, "run_log").select("entity", "source_server", F.to_date("created_at").alias("day"))
    keys = ["entity", "source_server"]
    span = log.groupBy(*keys).agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = span.select(*keys, F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return days.join(log.distinct(), [*keys, "day"], "left_anti")


def run_duration_per_run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per pipeline run: extraction start, last reported load and the minutes in between."""
    log = read_table(spark, sf_dir, "run_log").groupBy("PIPELINE_RUN_ID").agg(
        F.min("entity").alias("entity"), F.min("created_at").alias("started_at"))
    loads = read_table(spark, sf_dir, "load_results").groupBy("PIPELINE_RUN_ID").agg(
        F.max("loaded_at").alias("last_loaded_at"), F.countDistinct("JOB_RUN_ID").alias("loads"))
    j = log.join(loads, "PIPELINE_RUN_ID", "left")
    return j.select("PIPELINE_RUN_ID", "entity", "started_at", "last_loaded_at",
                    whole_minutes(F.col("started_at"), F.col("last_loaded_at")).alias("minutes"),
                    F.coalesce("loads", F.lit(0)).cast("bigint").alias("loads"))


# Reference SQL (DuckDB) stating what each report returns.

RUN_LOG_EXPANDED_SQL = """
SELECT PIPELINE_RUN_ID, JOB_RUN_ID, entity, source_server, created_at,
       nullif(json_extract_string(data, '$.CONFIG_PARAMETER_01'), '') AS CONFIG_PARAMETER_01,
       nullif(json_extract_string(data, '$.CONFIG_PARAMETER_02'), '') AS CONFIG_PARAMETER_02,
       nullif(json_extract_string(data, '$.CONFIG_PARAMETER_03'), '') AS CONFIG_PARAMETER_03,
       nullif(json_extract_string(data, '$.CONFIG_PARAMETER_04'), '') AS CONFIG_PARAMETER_04,
       nullif(json_extract_string(data, '$.CONFIG_PARAMETER_05'), '') AS CONFIG_PARAMETER_05,
       json_extract_string(data, '$.system') AS system,
       json_extract_string(data, '$.source_database') AS source_database,
       json_extract_string(data, '$.source_schema') AS source_schema,
       list_sort(list_filter(json_keys(data), lambda k: k NOT IN ('CONFIG_PARAMETER_01', 'CONFIG_PARAMETER_02',
           'CONFIG_PARAMETER_03', 'CONFIG_PARAMETER_04', 'CONFIG_PARAMETER_05', 'system', 'source_server',
           'source_database', 'source_schema', 'entity'))) AS extra_keys,
       coalesce(json_extract_string(data, '$.entity') = entity
                AND json_extract_string(data, '$.source_server') = source_server, false) AS identity_matches
FROM run_log
"""

RUN_LOG_PARAM_CHANGES_SQL = """
WITH d AS (SELECT DISTINCT * FROM run_log),
p AS (SELECT entity, source_server, PIPELINE_RUN_ID, JOB_RUN_ID, created_at, data,
             nullif(json_extract_string(data, '$.CONFIG_PARAMETER_01'), '') AS p1,
             nullif(json_extract_string(data, '$.CONFIG_PARAMETER_02'), '') AS p2,
             nullif(json_extract_string(data, '$.CONFIG_PARAMETER_03'), '') AS p3,
             nullif(json_extract_string(data, '$.CONFIG_PARAMETER_04'), '') AS p4,
             nullif(json_extract_string(data, '$.CONFIG_PARAMETER_05'), '') AS p5 FROM d),
l AS (SELECT *, row_number() OVER w AS rn,
             lag(p1) OVER w AS q1, lag(p2) OVER w AS q2, lag(p3) OVER w AS q3, lag(p4) OVER w AS q4,
             lag(p5) OVER w AS q5
      FROM p WINDOW w AS (PARTITION BY entity, source_server ORDER BY created_at, PIPELINE_RUN_ID, JOB_RUN_ID, data)),
c AS (SELECT entity, source_server, PIPELINE_RUN_ID, created_at,
             list_filter(['CONFIG_PARAMETER_01', 'CONFIG_PARAMETER_02', 'CONFIG_PARAMETER_03', 'CONFIG_PARAMETER_04',
                          'CONFIG_PARAMETER_05'],
                         lambda x, i: [p1 IS DISTINCT FROM q1, p2 IS DISTINCT FROM q2, p3 IS DISTINCT FROM q3,
                                    p4 IS DISTINCT FROM q4, p5 IS DISTINCT FROM q5][i]) AS changed
      FROM l WHERE rn > 1)
SELECT * FROM c WHERE len(changed) > 0
"""

MISSED_RUN_DAYS_SQL = """
WITH d AS (SELECT DISTINCT entity, source_server, created_at::DATE AS day FROM run_log),
s AS (SELECT entity, source_server, min(day) AS f, max(day) AS l FROM d GROUP BY 1, 2),
g AS (SELECT entity, source_server, unnest(generate_series(f::TIMESTAMP, l::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT g.* FROM g
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.entity = g.entity AND d.source_server = g.source_server AND d.day = g.day)
"""

RUN_DURATION_PER_RUN_SQL = """
WITH l AS (SELECT PIPELINE_RUN_ID, min(entity) AS entity, min(created_at) AS started_at FROM run_log GROUP BY 1),
r AS (SELECT PIPELINE_RUN_ID, max(loaded_at) AS last_loaded_at, count(DISTINCT JOB_RUN_ID) AS loads
      FROM load_results GROUP BY 1)
SELECT l.PIPELINE_RUN_ID, l.entity, l.started_at, r.last_loaded_at,
       floor((epoch_us(r.last_loaded_at) - epoch_us(l.started_at)) / 60000000)::BIGINT AS minutes,
       coalesce(r.loads, 0)::BIGINT AS loads
FROM l LEFT JOIN r USING (PIPELINE_RUN_ID)
"""


def runs_without_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extraction runs that started but whose loads never reported, oldest first to chase.

    One row per PIPELINE_RUN_ID of the run log with no load report: its entity and
    server (smallest text if several), first and last log time, and the number of
    distinct jobs logged.
    """
    log = read_table(spark, sf_dir, "run_log")
    reported = read_table(spark, sf_dir, "load_results").select("PIPELINE_RUN_ID").distinct()
    return log.join(reported, "PIPELINE_RUN_ID", "left_anti").groupBy("PIPELINE_RUN_ID").agg(
        F.min("entity").alias("entity"), F.min("source_server").alias("source_server"),
        F.min("created_at").alias("first_logged_at"), F.max("created_at").alias("last_logged_at"),
        F.countDistinct("JOB_RUN_ID").alias("jobs"))


RUNS_WITHOUT_LOADS_SQL = """
SELECT PIPELINE_RUN_ID, min(entity) AS entity, min(source_server) AS source_server,
       min(created_at) AS first_logged_at, max(created_at) AS last_logged_at, count(DISTINCT JOB_RUN_ID) AS jobs
FROM run_log l
WHERE NOT EXISTS (SELECT 1 FROM load_results r WHERE r.PIPELINE_RUN_ID = l.PIPELINE_RUN_ID)
GROUP BY PIPELINE_RUN_ID
"""
