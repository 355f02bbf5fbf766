"""A JDBC sink for a keyed warehouse table in a relational database."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, replace
from datetime import date

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from daybook.operators.constraints import MAX_LENGTHS
from daybook.operators.newest import newest
from daybook.runtime.session import is_local
from daybook.sinks.batches import StreamBatch

# Column metadata key for the width of a string column, in characters.
WIDTH = "width"

_CLOB_AS_TEXT = "CAST({} AS VARCHAR(32672))"
_DISCARD_LOG = "java.io.OutputStream.nullOutputStream"
_LENGTH_SUFFIX = "__length"
_STANDARD_TYPES = {
    BooleanType: "BOOLEAN",
    ShortType: "SMALLINT",
    IntegerType: "INTEGER",
    DoubleType: "DOUBLE PRECISION",
    DateType: "DATE",
    TimestampNTZType: "TIMESTAMP",
}


@dataclass(frozen=True)
class SqlDialect:
    """Database-specific differences from standard SQL.

    Attributes:
        text: The SQL string type, with a placeholder for its length.
        text_length: The default width for string columns that do not declare one.
        widest_text: The maximum length of the string type, if any.
        long: The SQL type for 64-bit integers.
        loose_text: Whether the database ignores trailing spaces in comparisons and measures strings in UTF-16 code
            units. If so, string keys are stored with their length to keep key comparisons and length limits exact.
        update_where: Whether ``MERGE`` takes its update condition in a trailing ``WHERE``, not ``WHEN MATCHED AND``.
        sends_clobs: Whether Spark's JDBC writer sends strings as CLOBs, which must be cast before comparison.
    """

    text: str = "VARCHAR({})"
    text_length: int = 4000
    widest_text: int | None = None
    long: str = "BIGINT"
    loose_text: bool = False
    update_where: bool = False
    sends_clobs: bool = False


DIALECTS = {
    "derby": SqlDialect(widest_text=32_672, loose_text=True, sends_clobs=True),
    "oracle": SqlDialect(
        text="VARCHAR2({} CHAR)", long="NUMBER(19)", update_where=True
    ),
}


class DatabaseTable:
    """A JDBC table loaded by parallel inserts into a staging table, followed by a single ``MERGE``.

    The target table is updated in one transaction, and no rows pass through the Spark driver.

    Args:
        spark: The Spark session.
        url: The JDBC URL.
        name: The table name.
        properties: JDBC connection properties, such as the user.
        max_connections: The maximum number of tasks that may read or write concurrently.
        dialect: The SQL dialect. Inferred from the URL by default, falling back to standard SQL.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
        dialect: SqlDialect | None = None,
    ) -> None:
        self.name = name
        self.dialect = dialect or DIALECTS.get(url.split(":")[1], SqlDialect())
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._connections = max_connections
        self._batches = f"{name}_batches"

    def exists(self) -> bool:
        """Return whether the table exists."""
        return bool(self._stored_columns(self.name))

    def has_applied(self, batch: StreamBatch) -> bool:
        """Return whether this batch has already been committed."""
        if not self._stored_columns(self._batches):
            return False
        where_clause = (
            f"""WHERE "STREAM" = '{batch.stream}' AND "BATCH" >= {batch.number}"""
        )
        with (
            self._connect() as connection,
            closing(connection.createStatement()) as statement,
        ):
            return statement.executeQuery(
                f"SELECT 1 FROM {_quote_identifier(self._batches)} {where_clause}"
            ).next()

    def upsert(
        self,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        touched: DataFrame | None = None,
        batch: StreamBatch | None = None,
    ) -> None:
        """Insert new keys, and update existing rows when the incoming row is newer by ``order``.

        Creates the table and adds missing columns as needed. A streaming ``batch`` is recorded in the table
        ``<name>_batches`` in the same transaction. ``touched`` is ignored, since the index locates matching rows.
        """
        latest_df, key = self._with_exact_key(newest(df, key, order), key)
        with self._staged(latest_df, key) as staging_table:
            merge_sql = merge_statement(
                self.name, staging_table, latest_df.columns, key, order, self.dialect
            )
            self._execute(merge_sql, *(self._recording(batch) if batch else ()))

    def rebuild(
        self,
        banking_date: date,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
    ) -> None:
        """Replace all rows for a banking date with the latest row per key from ``df``, in one transaction."""
        latest_df, key = self._with_exact_key(newest(df, key, order), key)
        table = _quote_identifier(self.name)
        columns = ", ".join(map(_quote_identifier, latest_df.columns))
        with self._staged(latest_df, key) as staging_table:
            self._execute(
                f"DELETE FROM {table} WHERE {_quote_identifier('banking_date')} = {{d '{banking_date:%Y-%m-%d}'}}",
                f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {_quote_identifier(staging_table)}",
            )

    def read(self, partition_column: str = "commit_scn") -> DataFrame:
        """Read the table in parallel over ranges of the numeric ``partition_column``."""
        table = _quote_identifier(self.name)
        column = _quote_identifier(partition_column)
        with (
            self._connect() as connection,
            closing(connection.createStatement()) as statement,
        ):
            bounds = statement.executeQuery(
                f"SELECT MIN({column}), MAX({column}) FROM {table}"
            )
            bounds.next()
            lower_bound = bounds.getLong(1)
            upper_bound = bounds.getLong(2)
        reader = self._spark.read.option("preferTimestampNTZ", "true")
        df = reader.jdbc(
            self._url,
            table,
            column,
            lower_bound,
            upper_bound,
            self._connections,
            properties=self._properties,
        )
        column_names = [
            name for name in df.columns if not name.lower().endswith(_LENGTH_SUFFIX)
        ]
        return df.select(
            *[
                col(f"`{name}`").alias(name.lower(), metadata={})
                for name in column_names
            ]
        )

    def _recording(self, batch: StreamBatch) -> list[str]:
        if not self._stored_columns(self._batches):
            schema = StructType.fromDDL("stream string, batch long")
            self._execute(create_statement(self._batches, schema, self.dialect))
        return [
            f"""DELETE FROM {_quote_identifier(self._batches)} WHERE "STREAM" = '{batch.stream}'""",
            f"INSERT INTO {_quote_identifier(self._batches)} VALUES ('{batch.stream}', {batch.number})",
        ]

    def _stored_columns(self, table: str) -> set[str]:
        column_names = set()
        with self._connect() as connection:
            result_set = connection.getMetaData().getColumns(
                None, connection.getSchema(), table.upper(), None
            )
            while result_set.next():
                if result_set.getString("TABLE_NAME") == table.upper():
                    column_names.add(result_set.getString("COLUMN_NAME"))
        return column_names

    def _create_or_widen(self, schema: StructType, key: Sequence[str]) -> None:
        existing_columns = self._stored_columns(self.name)
        if not existing_columns:
            self._execute(create_statement(self.name, schema, self.dialect, key))
            return
        for field in schema:
            if field.name.upper() not in existing_columns:
                column_ddl = f"{_quote_identifier(field.name)} {_column_type(field, self.dialect)}"
                self._execute(
                    f"ALTER TABLE {_quote_identifier(self.name)} ADD {column_ddl}"
                )

    def _with_exact_key(
        self, df: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, list[str]]:
        string_keys = [
            name
            for name, dtype in df.select(*key).dtypes
            if dtype == "string" and self.dialect.loose_text
        ]
        length_columns = {name + _LENGTH_SUFFIX: F.length(name) for name in string_keys}
        return df.withColumns(length_columns), [*key, *length_columns]

    @contextmanager
    def _staged(self, df: DataFrame, key: Sequence[str]) -> Iterator[str]:
        """Load ``df`` into a staging table and yield its name. Deduplicates rows, since task retries reinsert them."""
        self._create_or_widen(df.schema, key)
        clob_columns = [
            name
            for name, dtype in df.dtypes
            if dtype == "string" and self.dialect.sends_clobs
        ]
        raw_dialect = (
            replace(self.dialect, text="CLOB") if clob_columns else self.dialect
        )
        with (
            self._scratch(df.schema, raw_dialect) as raw_table,
            self._scratch(df.schema, self.dialect) as staging_table,
        ):
            writer = df.toDF(*map(str.upper, df.columns)).write.option(
                "numPartitions", self._connections
            )
            writer.jdbc(
                self._url, _quote_identifier(raw_table), "append", self._properties
            )
            select_exprs = [
                (
                    _CLOB_AS_TEXT.format(_quote_identifier(name))
                    if name in clob_columns
                    else _quote_identifier(name)
                )
                for name in df.columns
            ]
            self._execute(
                f"INSERT INTO {_quote_identifier(staging_table)} SELECT DISTINCT {', '.join(select_exprs)} FROM {_quote_identifier(raw_table)}"
            )
            yield staging_table

    @contextmanager
    def _scratch(self, schema: StructType, dialect: SqlDialect) -> Iterator[str]:
        name = f"stage_{uuid.uuid4().hex[:20]}"
        self._execute(create_statement(name, schema, dialect))
        try:
            yield name
        finally:
            self._execute(f"DROP TABLE {_quote_identifier(name)}")

    def _execute(self, *sql_statements: str) -> None:
        """Execute SQL statements in a single transaction."""
        with (
            self._connect() as connection,
            closing(connection.createStatement()) as statement,
        ):
            connection.setAutoCommit(False)
            try:
                for sql in sql_statements:
                    statement.executeUpdate(sql)
                connection.commit()
            finally:
                connection.rollback()

    def _connect(self) -> closing[JavaObject]:
        jvm = self._spark._jvm
        if "driver" in self._properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self._properties["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(self._properties)
        return closing(jvm.java.sql.DriverManager.getConnection(self._url, properties))


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[str]:
    """Yield the JDBC URL of a new in-memory Derby database for test loads. It needs no server and is dropped on exit."""
    if not is_local(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database; give the JDBC URL of a shared one"
        )
    spark._jvm.java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.method", _DISCARD_LOG
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    try:
        yield f"{url};create=true"
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")


def create_statement(
    name: str, schema: StructType, dialect: SqlDialect, key: Sequence[str] = ()
) -> str:
    """Build a ``CREATE TABLE`` statement, with not-null, length and primary key constraints for ``key`` if given."""
    definitions = [
        f"{_quote_identifier(f.name)} {_column_type(f, dialect)}{' NOT NULL' if f.name in key else ''}"
        for f in schema
    ]
    for column, max_length in MAX_LENGTHS.items():
        if column + _LENGTH_SUFFIX in key:
            definitions.append(
                f"CHECK ({_quote_identifier(column + _LENGTH_SUFFIX)} <= {max_length})"
            )
    if key:
        definitions.append(
            f"CONSTRAINT {_quote_identifier(name + '_pk')} PRIMARY KEY ({', '.join(map(_quote_identifier, key))})"
        )
    return f"CREATE TABLE {_quote_identifier(name)} ({', '.join(definitions)})"


def merge_statement(
    target: str,
    source: str,
    columns: Sequence[str],
    key: Sequence[str],
    order: Sequence[str],
    dialect: SqlDialect,
) -> str:
    """Build a ``MERGE`` that inserts new keys and updates a target row only if the source row is newer by ``order``."""
    quoted_columns = [_quote_identifier(name) for name in columns]
    join_condition = " AND ".join(
        f"t.{name} = s.{name}" for name in map(_quote_identifier, key)
    )
    update_clause = "UPDATE SET " + ", ".join(
        f"{name} = s.{name}"
        for name in quoted_columns
        if name not in map(_quote_identifier, key)
    )
    is_newer = _is_newer_predicate([_quote_identifier(name) for name in order])
    matched_clause = (
        f"THEN {update_clause} WHERE {is_newer}"
        if dialect.update_where
        else f"AND {is_newer} THEN {update_clause}"
    )
    return (
        f"MERGE INTO {_quote_identifier(target)} t USING {_quote_identifier(source)} s ON ({join_condition}) WHEN MATCHED {matched_clause} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(quoted_columns)}) VALUES ({', '.join(f's.{name}' for name in quoted_columns)})"
    )


def _is_newer_predicate(order: Sequence[str]) -> str:
    """Build a SQL predicate that is true when the source row sorts after the target row by ``order``, nulls first."""
    source_col = f"s.{order[0]}"
    target_col = f"t.{order[0]}"
    is_greater = f"{source_col} > {target_col} OR ({source_col} IS NOT NULL AND {target_col} IS NULL)"
    if len(order) == 1:
        return f"({is_greater})"
    return f"({is_greater} OR (({source_col} = {target_col} OR ({source_col} IS NULL AND {target_col} IS NULL)) AND {_is_newer_predicate(order[1:])}))"


def _column_type(field: StructField, dialect: SqlDialect) -> str:
    match field.dataType:
        case StringType():
            length = MAX_LENGTHS.get(field.name) or field.metadata.get(
                WIDTH, dialect.text_length
            )
            code_units = 2 * length if dialect.loose_text else length
            return dialect.text.format(
                max(length, min(code_units, dialect.widest_text or code_units))
            )
        case LongType():
            return dialect.long
        case DecimalType(precision=precision, scale=scale):
            return f"DECIMAL({precision}, {scale})"
        case dtype if type(dtype) in _STANDARD_TYPES:
            return _STANDARD_TYPES[type(dtype)]
    raise ValueError(
        f"column {field.name}: a database table cannot hold {field.dataType.simpleString()}"
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.upper().replace('"', '""') + '"'
