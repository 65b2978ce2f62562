"""sluice: config-driven batch ingestion and source-to-target reconciliation on Spark.

Entities are extracted in full or incrementally from a watermark, conformed to a
declared column contract, landed as CSV, JSON or Parquet with run lineage, loaded
back into typed tables and reconciled against their sources with health checks.
Every operator is a DataFrame-to-DataFrame function on the public Spark API.
"""

__version__ = "0.1.0"
