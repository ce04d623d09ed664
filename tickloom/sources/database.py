"""JDBC storage for candles, used by SQL dashboards."""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple
from urllib.parse import urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.numbers import all_finite, floor_div
from tickloom.schemas import (
    CANDLE_SCHEMA,
    CANDLE_DOUBLE_COLUMNS,
    DOUBLE,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tickloom.session import is_local_mode, materialize_as_parquet

BATCH_ROWS = 500
MAX_CONNECTIONS = 8
URL_CONFIG_KEY = "spark.tickloom.database.url"
TABLE_CONFIG_KEY = "spark.tickloom.database.table"

# Standard SQL ignores trailing spaces in string comparisons. Including the length in the
# primary key distinguishes symbols that differ only by trailing spaces.
_TABLE_SCHEMA = build_schema(
    CANDLE_SCHEMA, symbol_length=LONG, log_offset=LONG, non_finite=STRING
)
_PRIMARY_KEY = ("symbol", "window_start", "symbol_length")
_STAGING_SCHEMA = build_schema(_TABLE_SCHEMA, commit_no=LONG)
_KEY_RANGE_SCHEMA = build_schema(
    symbol=STRING, symbol_length=LONG, range_from=TIMESTAMP, range_to=TIMESTAMP
)


class _Dialect(NamedTuple):
    text: str
    instant: str
    has_nan: bool
    key_hint: str = ""


# Dialects without NaN or infinity store 0 instead and keep the original values in ``non_finite``.
_DIALECTS = {
    "postgresql": _Dialect("TEXT", "TIMESTAMP WITH TIME ZONE", has_nan=True),
    "derby": _Dialect(
        "VARCHAR(32672)",
        "TIMESTAMP",
        has_nan=False,
        key_hint="--DERBY-PROPERTIES constraint={}, joinStrategy=NESTEDLOOP\n",
    ),
}


def build_embedded_url(spark: SparkSession, path: str) -> str:
    """Return the JDBC URL of an embedded Derby database at ``path``, for local use only."""
    parsed_url = urlsplit(path)
    if not is_local_mode(spark) or parsed_url.scheme not in ("", "file"):
        raise ValueError(
            "an embedded database needs a local session and folder; give a JDBC URL"
        )
    spark._jvm.System.setProperty("derby.stream.error.field", "java.lang.System.err")
    return f"jdbc:derby:{parsed_url.path};create=true"


class CandleDatabase:
    """A candle table with a primary key, stored in PostgreSQL 15+ or Derby.

    Executors load rows into a staging table in parallel. The rows are then merged in transactions
    of at most ``batch_rows``, which keeps locks short for the dashboards that read the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "candles",
        properties: Mapping[str, str] | None = None,
        batch_rows: int = BATCH_ROWS,
        connections: int = MAX_CONNECTIONS,
    ):
        dialect_name = url.removeprefix("jdbc:").split(":")[0]
        if dialect_name not in _DIALECTS:
            raise ValueError(
                f"no support for {dialect_name}; use one of {sorted(_DIALECTS)}"
            )
        self.spark = spark
        self.url = url
        self.table = table
        self.properties = dict(properties or {})
        self.batch_rows = batch_rows
        self.connections = connections
        self._dialect = _DIALECTS[dialect_name]

    def create(self) -> None:
        """Create the table if it does not exist."""
        with self._connection() as connection:
            with closing(
                connection.getMetaData().getTables(None, None, self.table, None)
            ) as result_set:
                if result_set.next():
                    return
        self._create(_quote_identifier(self.table), _TABLE_SCHEMA, _PRIMARY_KEY)

    def upsert(self, candles: DataFrame) -> int:
        """Upsert ``candles``, which must have unique keys, and return the input row count.

        Matched rows are replaced in full. A candle with a ``log_offset`` never overwrites one
        with a higher offset, so the whole input is safe to retry after a failure.
        """
        commit_no = floor_div(F.monotonically_increasing_id(), self.batch_rows)
        encoded_df = self._as_stored(candles).coalesce(self.connections)
        with self._scratch(
            _STAGING_SCHEMA, _PRIMARY_KEY
        ) as staging_table, self._scratch(_STAGING_SCHEMA) as batch_table:
            self._load(
                encoded_df.withColumn("commit_no", commit_no),
                staging_table,
                _STAGING_SCHEMA,
            )
            self._execute(
                f'CREATE INDEX {_new_scratch_table_name()} ON {staging_table} ("commit_no")'
            )
            with self._connection() as connection:
                connection.setAutoCommit(False)
                try:
                    return sum(self._commits(connection, staging_table, batch_table))
                finally:
                    connection.rollback()

    def read(self, symbol: str | None = None) -> DataFrame:
        """Read candles, optionally for one symbol. Further filters are also pushed down."""
        stored_df = self._scan(_quote_identifier(self.table))
        if symbol is not None:
            stored_df = stored_df.where(
                (F.col("symbol") == symbol) & (F.col("symbol_length") == len(symbol))
            )
        return _decode_stored_candles(stored_df)

    def read_spans(self, key_ranges: DataFrame) -> DataFrame:
        """Return a snapshot of the candles in any (``symbol``, ``range_from``, ``range_to``) range.

        The ranges are uploaded to a scratch table, so only matching candles are transferred.
        """
        key_ranges = key_ranges.distinct().withColumn(
            "symbol_length", F.length("symbol")
        )
        with self._scratch(_KEY_RANGE_SCHEMA, _KEY_RANGE_SCHEMA.names) as range_table:
            self._load(key_ranges, range_table, _KEY_RANGE_SCHEMA)
            query = f"""(
                SELECT * FROM {_quote_identifier(self.table)} stored WHERE EXISTS (
                    SELECT 1 FROM {range_table} span
                    WHERE span."symbol" = stored."symbol"
                      AND span."symbol_length" = stored."symbol_length"
                      AND stored."window_start" BETWEEN span."range_from" AND span."range_to")
            ) requested"""
            return materialize_as_parquet(_decode_stored_candles(self._scan(query)))

    def _scan(self, source: str) -> DataFrame:
        """Read a candle table or subquery in parallel, partitioned on ``window_start``."""
        table = _quote_identifier(self.table)
        bounds_query = (
            f'(SELECT MIN("window_start") a, MAX("window_start") b FROM {table}) extent'
        )
        bounds_df = self.spark.read.jdbc(
            self.url, bounds_query, properties=self.properties
        )
        lower_bound, upper_bound = bounds_df.select(
            *(F.col(name).cast("string") for name in "ab")
        ).first()
        reader = self.spark.read
        if lower_bound is not None:
            reader = reader.options(
                partitionColumn="window_start",
                lowerBound=lower_bound,
                upperBound=upper_bound,
                numPartitions=self.connections,
            )
        return reader.jdbc(self.url, source, properties=self.properties)

    def _as_stored(self, candles: DataFrame) -> DataFrame:
        offset = F.col("log_offset") if "log_offset" in candles.columns else F.lit(None)
        is_storable = (
            F.lit(True) if self._dialect.has_nan else all_finite(*CANDLE_DOUBLE_COLUMNS)
        )
        return candles.withColumns(
            {
                "symbol_length": F.length("symbol"),
                "log_offset": offset.cast("long"),
                "non_finite": F.when(
                    ~is_storable, F.to_json(F.struct(*CANDLE_DOUBLE_COLUMNS))
                ).otherwise(""),
                **{
                    n: F.when(~is_storable & ~all_finite(n), 0.0).otherwise(F.col(n))
                    for n in CANDLE_DOUBLE_COLUMNS
                },
            }
        )

    def _commits(
        self, connection: JavaObject, staging_table: str, batch_table: str
    ) -> Iterator[int]:
        """Merge the staged rows in one transaction per ``commit_no``, yielding each row count."""
        next_batch_stmt, insert_stmt, merge_stmt, delete_stmt = map(
            connection.prepareStatement,
            (
                f'SELECT COALESCE(MIN("commit_no"), -1) FROM {staging_table} WHERE "commit_no" > ?',
                f'INSERT INTO {batch_table} SELECT * FROM {staging_table} WHERE "commit_no" = ?',
                self._merge_from(batch_table, self._key_hint(connection)),
                f"DELETE FROM {batch_table}",
            ),
        )
        commit_no = -1
        while True:
            next_batch_stmt.setLong(1, commit_no)
            with closing(next_batch_stmt.executeQuery()) as result_set:
                result_set.next()
                commit_no = result_set.getLong(1)
            if commit_no < 0:
                return
            insert_stmt.setLong(1, commit_no)
            row_count = insert_stmt.executeUpdate()
            merge_stmt.executeUpdate()
            delete_stmt.executeUpdate()
            connection.commit()
            yield row_count

    def _key_hint(self, connection: JavaObject) -> str:
        """Return an optimizer hint that forces a primary key lookup, if the dialect needs one.

        Derby plans a merge into a small table as a full scan per row, and reuses that plan as
        the table grows.
        """
        primary_keys = connection.getMetaData().getPrimaryKeys(
            None, connection.getSchema(), self.table
        )
        with closing(primary_keys):
            if not primary_keys.next():
                return ""
            return self._dialect.key_hint.format(
                _quote_identifier(primary_keys.getString("PK_NAME"))
            )

    def _merge_from(self, batch_table: str, hint: str) -> str:
        columns = [_quote_identifier(name) for name in _TABLE_SCHEMA.names]
        key_cols = [_quote_identifier(name) for name in _PRIMARY_KEY]
        join_condition = " AND ".join(
            f"stored.{name} = batch.{name}" for name in key_cols
        )
        assignments = ", ".join(
            f"{name} = batch.{name}" for name in columns if name not in key_cols
        )
        values = ", ".join(f"batch.{name}" for name in columns)
        return f"""
            MERGE INTO {_quote_identifier(self.table)} stored {hint} USING {batch_table} batch ON {join_condition}
            WHEN MATCHED AND (stored."log_offset" IS NULL OR batch."log_offset" IS NULL
                              OR stored."log_offset" <= batch."log_offset")
                THEN UPDATE SET {assignments}
            WHEN NOT MATCHED THEN INSERT ({", ".join(columns)}) VALUES ({values})
        """

    def _create(
        self, table: str, schema: StructType, primary_key: Sequence[str]
    ) -> None:
        sql_types = {
            STRING: self._dialect.text,
            TIMESTAMP: self._dialect.instant,
            DOUBLE: "DOUBLE PRECISION",
            LONG: "BIGINT",
        }
        definitions = [
            f"{_quote_identifier(c.name)} {sql_types[c.dataType]}"
            + " NOT NULL" * (c.name != "log_offset")
            for c in schema
        ]
        if primary_key:
            definitions.append(
                f"PRIMARY KEY ({', '.join(map(_quote_identifier, primary_key))})"
            )
        self._execute(f"CREATE TABLE {table} ({', '.join(definitions)})")

    @contextmanager
    def _scratch(
        self, schema: StructType, primary_key: Sequence[str] = ()
    ) -> Iterator[str]:
        """Create a scratch table, yield its name and drop it on exit."""
        table = _new_scratch_table_name()
        self._create(table, schema, primary_key)
        try:
            yield table
        finally:
            self._execute(f"DROP TABLE {table}")

    def _load(self, df: DataFrame, table: str, schema: StructType) -> None:
        writer = df.select(*schema.names).write
        writer = writer.options(
            batchsize=self.batch_rows, numPartitions=self.connections
        )
        writer.jdbc(self.url, table, "append", self.properties)

    def _execute(self, sql: str) -> int:
        """Execute a statement in its own transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as statement:
            return statement.executeUpdate(sql)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        jdbc_properties = java.util.Properties()
        for name, value in self.properties.items():
            jdbc_properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, jdbc_properties)
        ) as connection:
            yield connection


def open_job_database(
    spark: SparkSession, output_dir: str, batch_rows: int = BATCH_ROWS
) -> CandleDatabase:
    """Open the database table for the job that writes to ``output_dir``, creating it if needed.

    ``spark.tickloom.database.url`` sets the database. If unset, a local session uses an embedded
    one in ``output_dir``, visible only to its own process. ``spark.tickloom.database.table`` sets
    the table name; the default is unique per ``output_dir``, so a new run starts empty.
    """
    url = spark.conf.get(URL_CONFIG_KEY, None) or build_embedded_url(
        spark, f"{output_dir}/database"
    )
    table = spark.conf.get(
        TABLE_CONFIG_KEY, f"candles_{uuid.uuid5(uuid.NAMESPACE_URL, output_dir).hex}"
    )
    database = CandleDatabase(spark, url, table, batch_rows=batch_rows)
    database.create()
    return database


def _decode_stored_candles(stored_df: DataFrame) -> DataFrame:
    original_values = F.from_json(
        "non_finite", build_schema(**dict.fromkeys(CANDLE_DOUBLE_COLUMNS, DOUBLE))
    )
    restored_cols = {
        name: F.coalesce(original_values[name], name) for name in CANDLE_DOUBLE_COLUMNS
    }
    return stored_df.withColumns(restored_cols).select(*CANDLE_SCHEMA.names)


def _new_scratch_table_name() -> str:
    return _quote_identifier(f"scratch_{uuid.uuid4().hex}")


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
