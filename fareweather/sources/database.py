"""Atomic exports to a relational database over JDBC.

Spark commits each task's inserts separately, so a plain JDBC write leaves a partial load on
failure and duplicates rows on task retry. Instead, tasks write to a staging table, which is copied
to the target in a single transaction. The target is never dropped, which preserves dependent views.
"""

from __future__ import annotations

import logging
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    timestamp_add,
    unix_micros,
    when,
)

from fareweather.errors import DataCheckError, EmptyLoadError, MissingConfigError
from fareweather.operators.joins import anti_join_null_safe
from fareweather.session import materialize, local_temp_folder, is_local_session

log = logging.getLogger(__name__)

# Prefix of the session settings for the connection: url, and JDBC properties such as user.
SETTINGS_PREFIX = "spark.fareweather.jdbc."

# Control table of the units (e.g. monthly files) exported, so targets need no tracking column.
EXPORTED_UNITS = "exported_units"
_UNIT_COLUMNS = "table_name VARCHAR(200), unit VARCHAR(1000)"

# Databases known to support standard identity columns and transactional TRUNCATE.
_ANSI_COMPLIANT_DATABASES = ("PostgreSQL", "Apache Derby")

_UNIT, _ROW_NUMBER = "_unit", "row_number"


@dataclass(frozen=True)
class ExportReport:
    rows_added: int
    rows_in_table: int
    values_nulled: int = 0


@dataclass(frozen=True)
class Database:
    """A JDBC URL with the caller's credentials. Table names must be valid unquoted identifiers.

    Missing tables are created with unbounded text columns and, where supported, an auto-increment
    ``id``. An existing table may have more columns than the exported DataFrame.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @staticmethod
    def is_named_by(spark: SparkSession) -> bool:
        return bool(spark.conf.get(f"{SETTINGS_PREFIX}url", None))

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured in the session's JDBC settings."""
        if not cls.is_named_by(spark):
            raise MissingConfigError(
                f"set {SETTINGS_PREFIX}url to a database all executors can reach"
            )
        properties = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(properties.pop("url"), properties)

    @classmethod
    def throwaway(cls, spark: SparkSession) -> Database:
        """Return an embedded Derby database for dry runs. Opens no port; deleted on process exit."""
        if not is_local_session(spark):
            raise MissingConfigError(
                f"executors cannot see a trial database; set {SETTINGS_PREFIX}url"
            )
        log.warning("using a throwaway database in this process; nothing is published")
        java_system = getattr(spark._jvm, "java.lang.System")
        java_system.setProperty(
            "derby.stream.error.file", f"{local_temp_folder()}/derby.log"
        )
        return cls(
            f"jdbc:derby:{local_temp_folder()}/database-{uuid.uuid4().hex};create=true"
        )

    def refill(
        self, table: str, df: DataFrame, unit: str | None = None
    ) -> ExportReport:
        """Overwrite the table with ``df`` in one transaction. Raises if ``df`` is empty.

        The ``unit`` column is not exported; its values are recorded in the control table for
        :meth:`append_units`.
        """
        df, row_counts, values_nulled = self._prepared(table, df, unit)
        if not row_counts:
            raise EmptyLoadError(f"no row for {table}; it is left as it was")

        def reset_target(connection: Connection) -> None:
            connection.empty(table)
            if unit:
                connection.forget_units(table)
                connection.list_units(table, row_counts)

        self._publish(table, df.drop(_UNIT), sum(row_counts.values()), reset_target)
        return self._report(df.sparkSession, table, row_counts, values_nulled)

    def append_units(self, table: str, df: DataFrame, unit: str) -> ExportReport:
        """Append the rows for each ``unit`` value not yet exported, in ascending order.

        Each unit is committed in its own transaction, together with its control table entry.
        """
        self._create_unit_list(df.sparkSession)
        exported_units_df = self.read(df.sparkSession, EXPORTED_UNITS).filter(
            col("table_name") == table
        )
        new_df = df.filter(
            ~col(unit).isin([row.unit for row in exported_units_df.collect()])
        )
        new_df, row_counts, values_nulled = self._prepared(table, new_df, unit)
        for unit_name in sorted(row_counts):
            unit_df = new_df.filter(col(_UNIT) == unit_name).drop(_UNIT)
            record_unit = partial(Connection.list_units, table=table, units=[unit_name])
            self._publish(table, unit_df, row_counts[unit_name], record_unit)
        return self._report(df.sparkSession, table, row_counts, values_nulled)

    def append_missing(self, table: str, df: DataFrame, key: str) -> ExportReport:
        """Append the rows whose ``key`` is not yet in the table, using null-safe equality."""
        df = _to_timestamp_ntz(df)
        self._create(table, df)
        existing_keys_df = materialize(
            self.read(df.sparkSession, table).select(key), "exported-keys"
        )
        new_df, row_counts, values_nulled = self._prepared(
            table, anti_join_null_safe(df, existing_keys_df, [key]), None
        )
        if row_counts:
            self._publish(
                table,
                new_df.drop(_UNIT),
                sum(row_counts.values()),
                lambda connection: None,
            )
        return self._report(df.sparkSession, table, row_counts, values_nulled)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.read.option("preferTimestampNTZ", True)
        return reader.jdbc(self.url, table, properties=dict(self.properties))

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[Connection]:
        """Open a transaction that commits at the end of the block or rolls back on error."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        properties.putAll(dict(self.properties))
        jdbc = getattr(spark._jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            jdbc.setAutoCommit(False)
            yield Connection(jdbc)
            jdbc.commit()
        finally:
            jdbc.rollback()
            jdbc.close()

    def _prepared(
        self, table: str, df: DataFrame, unit: str | None
    ) -> tuple[DataFrame, dict[str, int], int]:
        """Return the DataFrame to export, the row count per unit and the number of nulled values.

        Rows are materialized with unique IDs, so duplicates from task retries can be distinguished
        from duplicates in the data. NaN and infinity become null, as many databases reject them.
        """
        df = _to_timestamp_ntz(df)
        df = (
            df.withColumnRenamed(unit, _UNIT) if unit else df.withColumn(_UNIT, lit(""))
        )
        self._create(table, df.drop(_UNIT))
        if unit:
            self._create_unit_list(df.sparkSession)
        df = materialize(
            df.withColumn(_ROW_NUMBER, monotonically_increasing_id()), "export"
        )
        finite_checks = {
            name: F.abs(name) < math.inf
            for name, dtype in df.dtypes
            if dtype == "double"
        }
        non_finite_count = sum(
            (count_if(~is_finite) for is_finite in finite_checks.values()), lit(0)
        )
        unit_stats = df.groupBy(_UNIT).agg(F.count("*"), non_finite_count).collect()
        df = df.withColumns(
            {
                name: when(is_finite, col(name))
                for name, is_finite in finite_checks.items()
            }
        )
        return (
            df,
            {name: count for name, count, _ in unit_stats},
            sum(nulled for *_, nulled in unit_stats),
        )

    def _publish(
        self,
        table: str,
        df: DataFrame,
        row_count: int,
        before_insert: Callable[[Connection], None],
    ) -> None:
        """Stage ``df`` in parallel, then run ``before_insert`` and the insert in one transaction."""
        spark = df.sparkSession
        token = uuid.uuid4().hex[:16]
        staging_table = f"{table}_{token}"
        # Use the token as a null sentinel: Spark cannot bind null to a VARCHAR in every dialect.
        staging_df = df.fillna(token)
        self._write(
            staging_df.limit(0),
            staging_table,
            "errorifexists",
            _varchar_column_types(staging_df),
        )
        try:
            self._write(staging_df, staging_table, "append")
            with self.connect(spark) as connection:
                needs_dedup = connection.count(staging_table) != row_count
                source = (
                    f"(SELECT DISTINCT * FROM {staging_table}) once"
                    if needs_dedup
                    else staging_table
                )
                before_insert(connection)
                rows_added = connection.copy(
                    source, table, df.drop(_ROW_NUMBER).dtypes, token
                )
                if rows_added != row_count:
                    raise DataCheckError(
                        f"sent {row_count} rows for {table}, but {rows_added} arrived"
                    )
        finally:
            with self.connect(spark) as connection:
                connection.execute(f"DROP TABLE {staging_table}")

    def _report(
        self,
        spark: SparkSession,
        table: str,
        row_counts: Mapping[str, int],
        values_nulled: int,
    ) -> ExportReport:
        with self.connect(spark) as connection:
            return ExportReport(
                sum(row_counts.values()), connection.count(table), values_nulled
            )

    def _create(self, table: str, df: DataFrame) -> None:
        with self.connect(df.sparkSession) as connection:
            if connection.has_table(table):
                return
        self._write(df.limit(0), table, "errorifexists")
        with self.connect(df.sparkSession) as connection:
            connection.add_serial_id(table)

    def _create_unit_list(self, spark: SparkSession) -> None:
        empty_df = spark.range(0).selectExpr("'' AS table_name", "'' AS unit")
        self._write(empty_df, EXPORTED_UNITS, "ignore", _UNIT_COLUMNS)

    def _write(
        self, df: DataFrame, table: str, mode: str, column_types: str = ""
    ) -> None:
        writer = df.write.options(numPartitions=self.max_connections, batchsize=10_000)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.jdbc(self.url, table, mode, dict(self.properties))


class Connection:
    """A JDBC connection wrapper for statements that Spark's JDBC data source cannot run."""

    def __init__(self, jdbc) -> None:
        self._jdbc = jdbc
        self._statement = jdbc.createStatement()
        self._is_standard = (
            jdbc.getMetaData().getDatabaseProductName() in _ANSI_COMPLIANT_DATABASES
        )
        self._quote_mark = jdbc.getMetaData().getIdentifierQuoteString()

    def quote(self, column: str) -> str:
        return f"{self._quote_mark}{column}{self._quote_mark}"

    def execute(self, statement: str, *params: str) -> int:
        """Execute a statement with ``params`` as bind values and return the affected row count."""
        prepared = self._jdbc.prepareStatement(statement)
        for index, param in enumerate(params, start=1):
            prepared.setString(index, param)
        return prepared.executeLargeUpdate()

    def has_table(self, table: str) -> bool:
        metadata = self._jdbc.getMetaData()
        name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        return metadata.getTables(
            self._jdbc.getCatalog(), self._jdbc.getSchema(), name, None
        ).next()

    def add_serial_id(self, table: str) -> None:
        if self._is_standard:
            column = (
                f"{self.quote('id')} BIGINT NOT NULL GENERATED BY DEFAULT AS IDENTITY"
            )
            self.execute(f"ALTER TABLE {table} ADD COLUMN {column} PRIMARY KEY")

    def empty(self, table: str) -> None:
        self.execute(
            f"TRUNCATE TABLE {table}" if self._is_standard else f"DELETE FROM {table}"
        )

    def list_units(self, table: str, units: Iterable[str]) -> None:
        for unit in units:
            self.execute(f"INSERT INTO {EXPORTED_UNITS} VALUES (?, ?)", table, unit)

    def forget_units(self, table: str) -> None:
        self.execute(
            f"DELETE FROM {EXPORTED_UNITS} WHERE {self.quote('table_name')} = ?", table
        )

    def copy(
        self,
        source: str,
        target: str,
        dtypes: list[tuple[str, str]],
        null_sentinel: str,
    ) -> int:
        """Insert the source rows into the target, converting ``null_sentinel`` back to null."""
        columns = {self.quote(name): dtype for name, dtype in dtypes}
        select_exprs = [
            f"NULLIF({column}, '{null_sentinel}')" if dtype == "string" else column
            for column, dtype in columns.items()
        ]
        return self.execute(
            f"INSERT INTO {target} ({', '.join(columns)}) SELECT {', '.join(select_exprs)} FROM {source}"
        )

    def count(self, table: str) -> int:
        result = self._statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
        result.next()
        return result.getLong(1)


def _varchar_column_types(df: DataFrame) -> str:
    """Size a VARCHAR to fit each string column; some databases cannot compare larger text types."""
    length_exprs = [
        F.max(octet_length(name)).alias(name)
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    max_lengths = df.agg(*length_exprs).first().asDict() if length_exprs else {}
    return ", ".join(
        f"{name} VARCHAR({length or 1})" for name, length in max_lengths.items()
    )


def _to_timestamp_ntz(df: DataFrame) -> DataFrame:
    """Convert timestamps to TIMESTAMP_NTZ in UTC, regardless of session or database time zone."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {
            name: timestamp_add("microsecond", unix_micros(name), epoch)
            for name in timestamp_columns
        }
    )
