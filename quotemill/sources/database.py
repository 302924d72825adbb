"""Bulk transfer of warehouse tables to and from a relational database over JDBC."""

import re
from collections.abc import Mapping
from contextlib import closing, suppress
from dataclasses import dataclass, field
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from quotemill.plans.scratch import new_scratch_folder
from quotemill.sources.tables import Table
from quotemill.sources.warehouse import WriteMode, save_mode

URL_SETTING = "spark.quotemill.jdbcUrl"


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    ``connections`` is the maximum number of concurrent connections per table. ``slice_rows`` is the
    number of rows per export chunk, split across those connections.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_rows: int = 10_000
    slice_rows: int = 10_000_000

    def write(self, table: Table, rows: DataFrame, mode: WriteMode = "append") -> None:
        """Insert ``rows`` in batches, matching columns by name and creating the table if it does not exist."""
        writer = table.conform(rows).repartition(self.connections).write.format("jdbc")
        writer.options(**self._options(table), batchsize=self.batch_rows).mode(
            save_mode(mode)
        ).save()

    def read(
        self,
        spark: SparkSession,
        table: Table,
        key_range: tuple[int, int] | None = None,
    ) -> DataFrame:
        """Read a table, in parallel partitions if ``key_range`` gives approximate bounds for its leading key."""
        reader = spark.read.format("jdbc").options(
            **self._options(table), fetchsize=self.batch_rows, preferTimestampNTZ=True
        )
        if key_range is not None:
            reader = reader.options(
                partitionColumn=table.order[0],
                lowerBound=key_range[0],
                upperBound=key_range[1],
                numPartitions=self.connections,
            )
        return table.conform(reader.load())

    def insert_from(self, spark: SparkSession, source: Table, target: Table) -> None:
        """Insert all rows of ``source`` into ``target`` in a single transaction, matching columns by name."""
        source_cols, target_cols = (
            ", ".join(self._quoted(spark, t, source.schema.names))
            for t in (source, target)
        )
        self.execute(
            spark,
            f"INSERT INTO {target.name} ({target_cols}) SELECT {source_cols} FROM {source.name}",
        )

    def delete(
        self,
        spark: SparkSession,
        table: Table,
        start: date | None = None,
        stop: date | None = None,
    ) -> None:
        """Delete rows dated from ``start`` (inclusive) to ``stop`` (exclusive), or all rows if neither is given."""
        predicates = [
            f"{self._quoted(spark, table, [table.time])[0]} {comparison} {{ts '{day.isoformat()} 00:00:00'}}"
            for comparison, day in ((">=", start), ("<", stop))
            if day is not None
        ]
        self.execute(
            spark,
            f"DELETE FROM {table.name} WHERE {' AND '.join(predicates) or '1 = 1'}",
        )

    def execute(self, spark: SparkSession, statement: str) -> None:
        """Execute a single SQL statement directly on the database."""
        with self._connect(spark) as connection:
            connection.createStatement().execute(statement)

    def _quoted(
        self, spark: SparkSession, table: Table, columns: list[str]
    ) -> list[str]:
        """Return the column names as quoted identifiers, using the database's casing."""
        with self._connect(spark) as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        db_columns = (
            spark.read.format("jdbc").options(**self._options(table)).load().columns
        )
        column_lookup = {name.lower(): name for name in db_columns}
        return [f"{quote}{column_lookup[name]}{quote}" for name in columns]

    def _connect(self, spark: SparkSession) -> closing:
        properties = spark._jvm.java.util.Properties()
        for key, value in self.options.items():
            properties.setProperty(key, str(value))
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _options(self, table: Table) -> dict[str, str]:
        return {**self.options, "url": self.url, "dbtable": table.name}


def configured_database(spark: SparkSession) -> Database:
    """Return the database configured by the session's `URL_SETTING`.

    If unset, a local session falls back to a new embedded Derby database. Embedded Derby is limited to
    a single process, so it cannot be used on a cluster.
    """
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url)
    folder = new_scratch_folder(spark, "database")
    if not (
        re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        and folder.startswith("file:")
    ):
        raise RuntimeError(
            f"set {URL_SETTING} to a database that all executors can reach"
        )
    return _embedded_database(spark, folder.removeprefix("file:"))


def _embedded_database(spark: SparkSession, path: str) -> Database:
    url = f"jdbc:derby:{path}"
    # Row-level locking makes concurrent bulk loads very slow, so writers wait for a table-level lock instead.
    for name, value in (
        ("derby.storage.rowLocking", "false"),
        ("derby.locks.waitTimeout", "-1"),
    ):
        statement = f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
        Database(f"{url};create=true").execute(spark, statement)
    # The locking mode takes effect after a restart. Derby signals a successful shutdown by raising an exception.
    with suppress(Py4JJavaError):
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};shutdown=true")
    return Database(url)
