"""Config checks and derived settings, computed over a whole configs table at once.

The configs table holds one row per entity config. Validation, defaulting, chunk
planning and step rendering are column expressions over that table, so the same
code checks one config before a job runs or thousands in a nightly audit.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.timeslice import ntz
from sluice.spec import (
    DEFAULT_BATCH_SIZE,
    DEFAULT_SLICE_MINUTES,
    EXTRACTION_TYPES,
    FILE_TYPES,
    FREE_PARAMETERS,
    IDENTITY_FIELDS,
    WATERMARK_TYPES,
    ConfigError,
    EntitySpec,
    RunContext,
)

STEP_LISTS = ("preparation_steps", "extraction_steps", "load_steps")


def _is_document() -> Column:
    return F.col("date_fields").isNotNull()


def _is_relational_incremental() -> Column:
    return ~_is_document() & (F.col("extraction_type") == "incremental")


def _enabled_steps(name: str) -> Column:
    return F.filter(F.col(name), lambda s: F.coalesce(s["enabled"], F.lit(True)))


def _has_duplicate_priority(name: str) -> Column:
    pr = F.transform(_enabled_steps(name), lambda s: s["priority"])
    return F.coalesce(F.size(F.array_distinct(pr)) < F.size(pr), F.lit(False))


def _normalized(c: Column) -> Column:
    return F.upper(F.regexp_replace(c, " ", ""))


def validation_errors() -> Column:
    """Sorted, distinct error codes of a config row; empty when the config may run."""
    def blank(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    doc, rel_inc = _is_document(), _is_relational_incremental()
    names = F.transform(F.col("target_columns"), lambda c: _normalized(c["name"]))
    start, end = F.col("start_date").try_cast("date"), F.col("end_date").try_cast("date")
    checks: list[tuple[str, Column]] = [
        ("missing_identity", reduce(lambda a, b: a | b, [blank(c) for c in IDENTITY_FIELDS])),
        ("bad_extraction_type", ~F.coalesce(F.col("extraction_type").isin(*EXTRACTION_TYPES), F.lit(False))),
        (
            "bad_output_file_type",
            F.when(doc, ~F.coalesce(F.col("output_file_type") == "json", F.lit(False))).otherwise(
                ~F.coalesce(F.col("output_file_type").isin(*FILE_TYPES), F.lit(False))
            ),
        ),
        ("bad_watermark_type", rel_inc & ~F.coalesce(F.col("watermark_type").isin(*WATERMARK_TYPES), F.lit(False))),
        (
            "missing_watermark",
            rel_inc
            & reduce(
                lambda a, b: a | b,
                [F.col(c).isNull() for c in ("watermark_statement", "watermark_type", "chunk_size", "max_source_watermark_offset")],
            ),
        ),
        ("bad_chunk_size", F.col("chunk_size") <= 0),
        ("duplicate_priority", reduce(lambda a, b: a | b, [_has_duplicate_priority(n) for n in STEP_LISTS])),
        ("not_incremental", doc & ~F.coalesce(F.col("incremental"), F.lit(False))),
        ("bad_lookback", (F.col("previous_x_days") == 0) | (F.col("previous_x_days") < -1)),
        ("bad_window", (end <= start) | (F.col("start_date").isNotNull() & start.isNull())
         | (F.col("end_date").isNotNull() & end.isNull())),  # also dates that are none
        ("no_date_field", doc & (F.size("date_fields") == 0)),
        ("column_collision", F.coalesce(F.size(F.array_distinct(names)) < F.size(names), F.lit(False))),
    ]
    codes = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks])
    return F.array_sort(F.array_distinct(F.array_compact(codes)))


def validate_configs(configs: DataFrame) -> DataFrame:
    """One row per config: ``config_key``, ``valid`` and the sorted ``errors`` list."""
    return configs.select(
        "config_key",
        F.size(validation_errors()).__eq__(0).alias("valid"),
        validation_errors().alias("errors"),
    )


def valid_configs(configs: DataFrame) -> DataFrame:
    return configs.filter(F.size(validation_errors()) == 0)


def load_spec(configs: DataFrame, config_key: str) -> EntitySpec:
    """Fetch one config row, check it, and return its spec; invalid configs raise."""
    rows = configs.filter(F.col("config_key") == config_key).withColumn("_errors", validation_errors()).collect()
    if not rows:
        raise ConfigError(config_key, ["config_not_found"])
    row = rows[0].asDict(recursive=True)
    errors = row.pop("_errors")
    if errors:
        raise ConfigError(config_key, errors)
    return EntitySpec.from_row(row)


def effective_configs(configs: DataFrame, today: dt.date) -> DataFrame:
    """Defaults and derived settings that a run of each valid config will use."""
    doc = _is_document()
    t = F.lit(today)
    lookback = F.col("previous_x_days") >= 1
    window_start = F.when(
        doc, F.when(lookback, F.date_sub(t, F.col("previous_x_days") - 1)).otherwise(F.col("start_date").try_cast("date"))
    )
    window_end = F.when(
        doc, F.when(lookback, F.date_add(t, 1)).otherwise(F.coalesce(F.col("end_date").try_cast("date"), F.date_add(t, 1)))
    )
    def count(c: Column) -> Column:
        return F.coalesce(F.size(c), F.lit(0)).cast("int")

    return valid_configs(configs).select(
        "config_key",
        F.when(
            doc,
            F.coalesce(F.col("hours_interval") * 60, F.col("minutes_interval"), F.lit(DEFAULT_SLICE_MINUTES)),
        ).cast("int").alias("slice_minutes"),
        F.when(doc, F.coalesce(F.col("batch_size"), F.lit(DEFAULT_BATCH_SIZE))).cast("int").alias("batch_size"),
        window_start.alias("window_start"),
        window_end.alias("window_end"),
        F.coalesce(F.col("autocommit"), F.lit(False)).alias("autocommit"),
        count(_enabled_steps("extraction_steps")).alias("extract_steps"),
        count(_enabled_steps("load_steps")).alias("load_steps"),
        count(F.filter(_enabled_steps("extraction_steps"), lambda s: F.coalesce(s["persist"], F.lit(False)))).alias(
            "persist_steps"
        ),
    )


def render_template(sql: Column, variables: dict[str, Column]) -> Column:
    """Fill ``{name}`` placeholders; a null value leaves its placeholder as written."""
    for name, value in variables.items():
        token = F.lit("{" + name + "}")
        sql = F.replace(sql, token, F.coalesce(value, token))
    return sql


def step_plan(configs: DataFrame, ctx: RunContext) -> DataFrame:
    """Ordered, enabled, rendered SQL steps of every valid relational config."""
    rel = valid_configs(configs).filter(~_is_document())
    kinds = [("preparation", "preparation_steps", "persist"), ("extraction", "extraction_steps", "persist"),
             ("load", "load_steps", "check_rows_loaded")]
    parts = []
    for kind, name, flag in kinds:
        steps = F.transform(_enabled_steps(name), _step_struct(flag))
        # priorities are unique among enabled steps of a valid config, so sorting by
        # the leading struct field orders the list
        ordered = F.array_sort(steps)
        parts.append(
            rel.select(
                "config_key", *[F.col(c) for c in _TEMPLATE_FIELDS], F.lit(kind).alias("kind"),
                F.posexplode(ordered).alias("pos", "step"),
            )
        )
    df = reduce(DataFrame.unionByName, parts)
    variables = {c: F.col(c) for c in _TEMPLATE_FIELDS}
    variables.update({p: F.lit(ctx.parameter(p)) for p in FREE_PARAMETERS})
    variables.update(PIPELINE_RUN_ID=F.lit(ctx.pipeline_run_id), JOB_RUN_ID=F.lit(ctx.job_run_id))
    return df.select(
        "config_key",
        "kind",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("step.priority").cast("int").alias("priority"),
        F.col("step.flag").alias("flag"),
        render_template(F.col("step.sql"), variables).alias("sql"),
    )


def _step_struct(flag: str):
    def make(s: Column) -> Column:
        return F.struct(
            s["priority"].alias("priority"),
            F.coalesce(s[flag], F.lit(False)).alias("flag"),
            F.array_join(s["statement"], "").alias("sql"),
        )

    return make


_TEMPLATE_FIELDS = (
    "system", "source_server", "source_database", "source_schema", "entity",
    "target_schema", "target_table", "row_count_table", "output_file_type",
)


def chunk_plan(configs: DataFrame, clock: dt.datetime) -> DataFrame:
    """Chunk bounds every valid incremental relational config reads from its default watermark.

    Integer chunks are ``(S + i*N, S + (i+1)*N]`` while ``S + i*N < S + O`` and are
    never clipped. Datetime chunks (N and O in days) stop at the ceiling
    ``H = S + O days``, or ``clock + 1 day`` once that lies after the clock, and the
    last one is clipped to H.
    """
    inc = valid_configs(configs).filter(_is_relational_incremental())
    is_int = F.col("watermark_type") == "integer"
    n, o = F.col("chunk_size"), F.col("max_source_watermark_offset")
    start_int = F.col("watermark_default").try_cast("bigint")
    start_ts = F.try_to_timestamp(F.col("watermark_default"), _spark_pattern(F.col("watermark_strptime_format")))
    start_ts = start_ts.cast("timestamp_ntz")
    reach = F.timestamp_add("DAY", o, start_ts)
    ceiling = F.when(reach > ntz(clock), F.timestamp_add("DAY", F.lit(1), ntz(clock))).otherwise(reach)
    micros = F.timestamp_diff("MICROSECOND", start_ts, ceiling)
    day = F.lit(86_400_000_000)
    count = F.when(is_int, F.ceil(o / n)).otherwise(F.ceil(micros / (n * day))).cast("int")
    idx = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    df = inc.select(
        "config_key", is_int.alias("is_int"), n.alias("n"), start_int.alias("s_int"),
        start_ts.alias("s_ts"), ceiling.alias("h"), F.explode(idx).alias("iteration"),
    )
    i = F.col("iteration")
    lower_ts = F.timestamp_add("DAY", i * F.col("n"), F.col("s_ts"))
    upper_ts = F.least(F.timestamp_add("DAY", (i + 1) * F.col("n"), F.col("s_ts")), F.col("h"))
    return df.select(
        "config_key",
        i.cast("int").alias("iteration"),
        F.when(F.col("is_int"), F.col("s_int") + i * F.col("n")).alias("lower_int"),
        F.when(F.col("is_int"), F.col("s_int") + (i + 1) * F.col("n")).alias("upper_int"),
        F.when(~F.col("is_int"), lower_ts).alias("lower_ts"),
        F.when(~F.col("is_int"), upper_ts).alias("upper_ts"),
    )


def _spark_pattern(fmt: Column) -> Column:
    """Column-wise strptime-to-Spark pattern translation for the common directives."""
    # strptime directive -> Spark pattern letters
    pairs = [("%Y", "yyyy"), ("%m", "MM"), ("%d", "dd"), ("%H", "HH"), ("%M", "mm"), ("%S", "ss"), ("%f", "SSSSSS")]
    literal_letters = "((?<=%[A-Za-z])[A-Za-z]+|(?<![%A-Za-z])[A-Za-z]+)"
    out = F.regexp_replace(F.coalesce(fmt, F.lit("%Y-%m-%d %H:%M:%S")), literal_letters, "'$1'")
    for a, b in pairs:
        out = F.replace(out, F.lit(a), F.lit(b))
    return out
