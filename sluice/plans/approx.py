"""Cheap estimates for sizing and plausibility: distinct keys, amount quantiles, heavy accounts.

Each uses a mergeable aggregate (HyperLogLog++ sketches, quantile summaries, partial
counts), so the work is one pass with map-side combining however the rows are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import read_table


def approx_distinct_keys_per_run(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    landed = read_table(spark, sf_dir, "ledger_landed")
    return landed.groupBy("PIPELINE_RUN_ID").agg(
        F.count("*").alias("rows"), F.approx_count_distinct("TXNID", rsd).alias("approx_keys"))


def approx_amount_quantiles_by_type(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    ledger = read_table(spark, sf_dir, "ledger_rows").filter(F.col("Amount").isNotNull())
    q = F.percentile_approx("Amount", [0.01, 0.5, 0.99], accuracy)
    return ledger.groupBy("TxnType").agg(F.count("*").alias("n"), q.alias("q")).select(
        "TxnType", "n", *[F.col("q")[i].cast("decimal(18,2)").alias(a) for i, a in enumerate(("p01", "p50", "p99"))])


def approx_top_accounts(spark: SparkSession, sf_dir: str, share: float = 0.0075) -> DataFrame:
    """Accounts holding an outsized share of the transactions.

    Counts per account are partial-aggregated in every task before the shuffle, so a
    hot account costs one row per task; the reported counts are exact. Accounts at or
    above `share` of the rows are reported (between the 0.5% floor and the 1% mark).
    """
    ledger = read_table(spark, sf_dir, "ledger_rows").filter(F.col("AccountId").isNotNull())
    per_account = ledger.groupBy("AccountId").agg(F.count("*").alias("approx_rows"))
    total = ledger.count()
    return per_account.filter(F.col("approx_rows") >= F.lit(share * total))
