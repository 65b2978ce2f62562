"""Source-to-target reconciliation of the ledger at the key and value level.

The target is the keyed table the upsert load builds from the landed runs. Keys are
compared with a full outer join, values column by column after putting the source
through the landing rules, and day totals with two pre-aggregated sides, so the
joins move one row per key or per day rather than whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions import reference_sql as R
from sluice.functions.codec import NULL_SENTINEL, normalize_name
from sluice.plans.ledger import ledger_spec
from sluice.plans.load import upsert_latest
from sluice.session import read_table

KEY = "TXNID"


def upsert_target(spark: SparkSession, sf_dir: str) -> DataFrame:
    spec = ledger_spec(spark, sf_dir)
    return upsert_latest(spark, read_table(spark, sf_dir, "ledger_landed"), spec, None)


def source_as_landed_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Source rows under normalised names, with NaN and sentinel text turned into null."""
    src = read_table(spark, sf_dir, "ledger_rows")
    cols = []
    for f in src.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        elif isinstance(f.dataType, T.StringType):
            c = F.when(c != NULL_SENTINEL, c)
        cols.append(c.alias(normalize_name(f.name)))
    return src.select(*cols)


def source_target_key_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keys present on exactly one side: never loaded, or no longer in the source."""
    src = read_table(spark, sf_dir, "ledger_rows").select(F.col("TxnId").alias(KEY), F.lit(True).alias("s"))
    tgt = upsert_target(spark, sf_dir).select(KEY, F.lit(True).alias("t"))
    j = src.join(tgt, KEY, "full_outer")
    return j.filter(F.col("s").isNull() | F.col("t").isNull()).select(
        KEY, F.when(F.col("t").isNull(), "source_only").otherwise("target_only").alias("side"))


def _text(c: Column, dtype: T.DataType) -> Column:
    """Landing text of a value, keeping null as null."""
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def value_differences(src: DataFrame, tgt: DataFrame, columns: list[str]) -> DataFrame:
    """One row per key on both sides and column whose values differ (null-safe, exact)."""
    s = src.select(KEY, *[F.col(c).alias(f"s_{c}") for c in columns])
    t = tgt.select(KEY, *[F.col(c).alias(f"t_{c}") for c in columns])
    j = s.join(t, KEY, "inner")
    types = {f.name: f.dataType for f in tgt.schema.fields}
    checks = []
    for c in columns:
        sv, tv = F.col(f"s_{c}"), F.col(f"t_{c}")
        checks.append(F.when(~sv.eqNullSafe(tv), F.struct(
            F.lit(c).alias("column"), _text(sv, types[c]).alias("source_value"),
            _text(tv, types[c]).alias("target_value"))))
    return j.select(KEY, F.explode(F.array_compact(F.array(*checks))).alias("d")).select(KEY, "d.*")


def _comparable(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    tgt = upsert_target(spark, sf_dir)
    src = source_as_landed_values(spark, sf_dir)
    columns = [c for c in ledger_spec(spark, sf_dir).declared_names if c != KEY]
    types = {f.name: f.dataType for f in tgt.schema.fields}
    src = src.select(KEY, *[F.col(c).cast(types[c]).alias(c) for c in columns])
    return src, tgt, columns


def source_target_value_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    src, tgt, columns = _comparable(spark, sf_dir)
    return value_differences(src, tgt, columns)


def daily_checksum_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Row count and amount total per change day on both sides, to localise lost or changed rows."""
    src = read_table(spark, sf_dir, "ledger_rows").filter(F.col("ModifiedAt").isNotNull()).groupBy(
        F.to_date("ModifiedAt").alias("day")).agg(F.count("*").alias("src_rows"), F.sum("Amount").alias("src_amount"))
    tgt = upsert_target(spark, sf_dir).filter(F.col("MODIFIEDAT").isNotNull()).groupBy(
        F.to_date("MODIFIEDAT").alias("day")).agg(F.count("*").alias("tgt_rows"), F.sum("AMOUNT").alias("tgt_amount"))
    j = src.join(tgt, "day", "full_outer")
    zero = F.lit(0).cast("decimal(38,2)")
    out = j.select(
        "day",
        F.coalesce("src_rows", F.lit(0)).cast("bigint").alias("src_rows"),
        F.coalesce("tgt_rows", F.lit(0)).cast("bigint").alias("tgt_rows"),
        F.coalesce(F.col("src_amount").cast("decimal(38,2)"), zero).alias("src_amount"),
        F.coalesce(F.col("tgt_amount").cast("decimal(38,2)"), zero).alias("tgt_amount"),
    )
    return out.withColumn("match", (F.col("src_rows") == F.col("tgt_rows")) & (F.col("src_amount") == F.col("tgt_amount")))


def sampled(key: Column, p: float, seed: int) -> Column:
    """Independent, reproducible Bernoulli(p) choice per key, from a hash of the key."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1_000_000))
    return bucket < F.lit(int(round(p * 1_000_000)))


def sampled_value_spot_check(spark: SparkSession, sf_dir: str, p: float = 0.01, seed: int = 17) -> DataFrame:
    """Compare a 1% sample of the keys on both sides and estimate the share of keys that differ.

    The exact number of shared keys comes from a key-only join; only sampled keys
    are joined with all their columns, and the sample filter is applied to both sides
    before that join so the wide shuffle carries 1% of the rows.
    """
    src, tgt, columns = _comparable(spark, sf_dir)
    keys_both = src.select(KEY).join(tgt.select(KEY), KEY, "inner").count()
    s = src.filter(sampled(F.col(KEY), p, seed))
    t = tgt.filter(sampled(F.col(KEY), p, seed))
    n_sampled = s.select(KEY).join(t.select(KEY), KEY, "inner").count()
    differing = value_differences(s, t, columns).select(KEY).distinct().count()
    share = differing / n_sampled if n_sampled else None
    return spark.createDataFrame([(keys_both, n_sampled, differing, share)],
                                 "keys_both bigint, sampled bigint, differing_sampled bigint, estimated_share double")


# Reference SQL (DuckDB) stating what each reconciliation returns.

_SOURCE_AS_LANDED = R.SOURCE_AS_LOADED

SOURCE_TARGET_KEY_RECONCILE_SQL = f"""
WITH t AS (SELECT TXNID FROM ({R.UPSERT_TARGET}))
SELECT coalesce(s.TxnId, t.TXNID) AS TXNID,
       CASE WHEN t.TXNID IS NULL THEN 'source_only' ELSE 'target_only' END AS side
FROM (SELECT TxnId FROM ledger_rows) s FULL OUTER JOIN t ON s.TxnId = t.TXNID
WHERE s.TxnId IS NULL OR t.TXNID IS NULL
"""

_DIFF_COLUMNS = [c for c in R.LEDGER_COLUMNS if c != "TXNID"]

SOURCE_TARGET_VALUE_DIFF_SQL = (
    f"WITH s AS ({_SOURCE_AS_LANDED}), t AS ({R.UPSERT_TARGET}), "
    "j AS (SELECT s.TXNID, " + ", ".join(f"s.{c} AS s_{c}, t.{c} AS t_{c}" for c in _DIFF_COLUMNS)
    + " FROM s JOIN t ON s.TXNID = t.TXNID) "
    + " UNION ALL ".join(
        f"SELECT TXNID, '{c}' AS \"column\", CAST(s_{c} AS VARCHAR) AS source_value, "
        f"CAST(t_{c} AS VARCHAR) AS target_value FROM j WHERE s_{c} IS DISTINCT FROM t_{c}" for c in _DIFF_COLUMNS)
)

DAILY_CHECKSUM_RECONCILE_SQL = f"""
WITH s AS (SELECT ModifiedAt::DATE AS day, count(*) AS src_rows, sum(Amount) AS src_amount
           FROM ledger_rows WHERE ModifiedAt IS NOT NULL GROUP BY 1),
t AS (SELECT MODIFIEDAT::DATE AS day, count(*) AS tgt_rows, sum(AMOUNT) AS tgt_amount
      FROM ({R.UPSERT_TARGET}) WHERE MODIFIEDAT IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(s.day, t.day) AS day, coalesce(src_rows, 0)::BIGINT AS src_rows,
             coalesce(tgt_rows, 0)::BIGINT AS tgt_rows, coalesce(src_amount, 0)::DECIMAL(38,2) AS src_amount,
             coalesce(tgt_amount, 0)::DECIMAL(38,2) AS tgt_amount
      FROM s FULL OUTER JOIN t ON s.day = t.day)
SELECT *, src_rows = tgt_rows AND src_amount = tgt_amount AS match FROM j
"""
