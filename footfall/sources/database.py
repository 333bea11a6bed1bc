"""Idempotent writes to a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from footfall.sources.files import empty_table

MAX_TEXT_LENGTH = 255

_TEXT_TYPE = f"VARCHAR({MAX_TEXT_LENGTH})"
_LONG_TEXT_COLUMNS = ("url", "payload")


class Database:
    """JDBC client for a database that all executors can reach.

    A plain JDBC append commits per task: a failed job leaves a partial write, and a task retried after
    executor loss inserts duplicates. To avoid this, executors write to a staging table, and the database
    copies the deduplicated rows to the target table in one transaction.

    Args:
        url: The JDBC URL.
        options: Additional options for Spark's JDBC source, such as ``user`` and ``password``.
        max_connections: Maximum number of concurrent connections per write.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self._url = url
        self._options = dict(options or {})
        self._connections = max_connections

    def read(self, table: str) -> DataFrame:
        """Read a table without time zone conversion. Filters are pushed down to the database."""
        return self.spark.read.jdbc(
            self._url, table, properties={"preferTimestampNTZ": "true", **self._options}
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Insert ``df`` in batches, one transaction per task, creating the table if needed."""
        self._write(df, table, "append")

    def overwrite(self, df: DataFrame, table: str) -> None:
        """Overwrite a table with ``df``."""
        self._write(df, table, "overwrite")

    def ensure_table(
        self,
        table: str,
        schema: StructType,
        primary_key: Sequence[str] = (),
        indexes: Sequence[Sequence[str]] = (),
    ) -> None:
        """Create a table if it does not exist. An existing table may have extra columns, such as a generated ID.

        Args:
            primary_key: Primary key columns. If given, every column in the table is non-nullable.
            indexes: The columns of each secondary index.
        """
        if self._exists(table):
            return
        table_schema = StructType(
            [
                StructField(field.name, field.dataType, nullable=not primary_key)
                for field in schema
            ]
        )
        self._write(
            self.spark.createDataFrame([], table_schema).limit(0),
            table,
            "errorifexists",
        )
        statements = [
            f"CREATE INDEX {table}_{n} ON {table} ({self.quoted(*index)})"
            for n, index in enumerate(indexes)
        ]
        if primary_key:
            statements.append(
                f"ALTER TABLE {table} ADD PRIMARY KEY ({self.quoted(*primary_key)})"
            )
        self.run_transaction(statements)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to a staging table, yield its name, and drop it on exit. Task retries may duplicate rows."""
        table = f"footfall_stage_{uuid.uuid4().hex}"
        self._write(empty_table(self.spark, df.schema), table, "errorifexists")
        try:
            self.append(df, table)
            yield table
        finally:
            self.run_transaction([f"DROP TABLE {table}"])

    def run_transaction(self, statements: Sequence[str]) -> None:
        """Run the statements in one transaction, rolling back and re-raising on failure."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                jdbc_statement = connection.createStatement()
                for sql in statements:
                    jdbc_statement.executeUpdate(sql)
                connection.commit()
            except Exception:
                connection.rollback()
                raise

    def quoted(self, *columns: str) -> str:
        """Return comma-separated column names, quoted as Spark does when creating a table."""
        return ", ".join(f"{self._quote}{column}{self._quote}" for column in columns)

    def _exists(self, table: str) -> bool:
        with self._connection() as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 1 = 0"
                ).close()
            except Py4JJavaError:
                return False
        return True

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        # Spark maps strings to a large-object type by default, which many databases cannot compare or index.
        varchar_cols = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, StringType) and f.name not in _LONG_TEXT_COLUMNS
        ]
        type_options = (
            {
                "createTableColumnTypes": ", ".join(
                    f"`{c}` {_TEXT_TYPE}" for c in varchar_cols
                )
            }
            if varchar_cols
            else {}
        )
        df.repartition(self._connections).write.jdbc(
            self._url, table, mode, {**type_options, **self._options}
        )

    @contextmanager
    def _connection(self):
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()
