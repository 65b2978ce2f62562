"""Statement runners: where configured SQL steps execute.

Jobs hand rendered statements to a runner. ``query`` returns the rows of a statement
whose result is landed; ``execute`` runs a statement for its effect on the session
(temporary tables, session options). Two runners exist:

* :class:`JdbcRunner` sends statements to an external database over JDBC. Setup
  statements are replayed on every connection with ``sessionInitStatement``, and a
  landed statement is read as a subquery, split into parallel partitions by
  predicates.
* :class:`SparkSqlRunner` runs statements with Spark SQL over tables bound by their
  qualified names, for sources that already live in the lakehouse.
"""

from __future__ import annotations

import re
import uuid
from typing import Mapping, Protocol, Sequence

from pyspark.sql import DataFrame, SparkSession


class StatementRunner(Protocol):
    def query(self, sql: str, predicates: Sequence[str] | None = None) -> DataFrame: ...

    def execute(self, sql: str) -> None: ...


class SparkSqlRunner:
    """Runs statements with Spark SQL; names like ``FINANCE.DBO.LEDGER`` are bound to DataFrames.

    Reads are split by the files under the bound tables, so range predicates are not
    needed for parallelism (``parallel_ranges`` is false).

    Each bound DataFrame is registered as a temporary view and every whole-word,
    case-insensitive occurrence of its qualified name in a statement is pointed at
    that view. With ``run_setup=False``, setup statements written for the source
    database's own session (``SET NOCOUNT ON`` and the like) are recorded in
    :attr:`log` but not run, since a Spark-side source has no such session.
    """

    parallel_ranges = False

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame], run_setup: bool = True):
        self.spark = spark
        self.run_setup = run_setup
        self.log: list[tuple[str, str]] = []
        self._names: list[tuple[re.Pattern[str], str]] = []
        for name, df in sorted(tables.items(), key=lambda kv: -len(kv[0])):
            view = f"sluice_src_{uuid.uuid4().hex[:10]}"
            df.createOrReplaceTempView(view)
            pattern = re.compile(r"(?<![\w.`])" + r"\.".join(re.escape(p) for p in name.split(".")) + r"(?![\w`])",
                                 re.IGNORECASE)
            self._names.append((pattern, view))

    def bind(self, sql: str) -> str:
        for pattern, view in self._names:
            sql = pattern.sub(view, sql)
        return sql

    def query(self, sql: str, predicates: Sequence[str] | None = None) -> DataFrame:
        self.log.append(("query", sql))
        df = self.spark.sql(self.bind(sql))
        if predicates:
            df = df.filter(" OR ".join(f"({p})" for p in predicates))
        return df

    def execute(self, sql: str) -> None:
        self.log.append(("execute", sql))
        if self.run_setup:
            self.spark.sql(self.bind(sql)).collect()


class JdbcRunner:
    """Runs statements on an external database over JDBC.

    Setup statements accumulate and run at the start of every connection, so the
    temporary state they create exists in each parallel reader. Landed statements
    are read as ``(sql) q``; one predicate per chunk gives one partition per chunk.
    """

    parallel_ranges = True

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                 fetchsize: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})
        self.properties.setdefault("fetchsize", str(fetchsize))
        self.setup: list[str] = []
        self.log: list[tuple[str, str]] = []

    def connection_properties(self) -> dict[str, str]:
        props = dict(self.properties)
        if self.setup:
            props["sessionInitStatement"] = "\n".join(self.setup)
        return props

    def query(self, sql: str, predicates: Sequence[str] | None = None) -> DataFrame:
        self.log.append(("query", sql))
        table = f"({sql}) q"
        props = self.connection_properties()
        if predicates:
            return self.spark.read.jdbc(self.url, table, predicates=list(predicates), properties=props)
        return self.spark.read.jdbc(self.url, table, properties=props)

    def execute(self, sql: str) -> None:
        self.log.append(("execute", sql))
        self.setup.append(sql)
