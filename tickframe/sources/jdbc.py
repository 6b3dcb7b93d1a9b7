"""JDBC reads and writes for serving tables in a relational or OLAP database."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.selection import ALL_TIME, Period, Symbols, filter_by_symbols
from tickframe.schemas import (
    SERVING_TABLES,
    TableSpec,
    conform_to_schema,
    create_empty_df,
)
from tickframe.sources.serving import ServingTables

SETTINGS_PREFIX = "spark.tickframe.jdbc."

_NUMERIC_SETTINGS = ("batch_size", "stream_batch_size", "connections")
_ROW_KEY, _ROW_KEY_TYPE = "row_key", "CHAR(80)"
_STAGING_ATTEMPTS = 3


def _with_row_key(spec: TableSpec) -> TableSpec:
    return replace(spec, columns={**spec.columns, _ROW_KEY: "string"})


def _staging(spec: TableSpec) -> TableSpec:
    return replace(_with_row_key(spec), name=f"{spec.name}_staging")


def _row_key(spec: TableSpec) -> Column:
    """Build a collation-independent hex row key. The timestamp comes first to give new rows index locality."""
    non_time_key_json = F.to_json(
        F.struct(*(name for name in spec.key if name != spec.time))
    )
    return F.concat(
        F.lpad(F.hex(F.unix_micros(spec.time)), 16, "0"), F.sha2(non_time_key_json, 256)
    )


@dataclass(frozen=True)
class Database:
    """A JDBC database with its connection settings, batch sizes and connection limit.

    ``table_options`` is appended to ``CREATE TABLE``, with ``{key}`` replaced by the table's key columns.
    Set ``replaces_rows`` if the table engine replaces rows by key itself, so that upserts can be plain appends.
    """

    url: str
    driver_class: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    batch_size: int = 10_000
    connections: int = 2
    table_options: str = ""
    replaces_rows: bool = False
    stream_batch_size: int = 5_000

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """The database that the session's ``spark.tickframe.jdbc.*`` settings name, if any."""

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTINGS_PREFIX + name, None)

        if not get_setting("url"):
            return None
        numeric_settings = {
            name: int(get_setting(name))
            for name in _NUMERIC_SETTINGS
            if get_setting(name)
        }
        connection_args = map(get_setting, ("url", "driver_class", "user", "password"))
        replaces_rows = (get_setting("replaces_rows") or "").lower() == "true"
        return cls(
            *connection_args,
            **numeric_settings,
            table_options=get_setting("table_options") or "",
            replaces_rows=replaces_rows,
        )

    def for_stream(self) -> "Database":
        """Return a copy that uses the smaller streaming batch size."""
        return replace(self, batch_size=self.stream_batch_size)

    def _connection(self) -> dict[str, str]:
        options = {
            "url": self.url,
            "driver": self.driver_class,
            "user": self.user,
            "password": self.password,
        }
        return {name: value for name, value in options.items() if value is not None}

    def writer_options(self, spec: TableSpec) -> dict[str, object]:
        """Return the JDBC writer options for a table."""
        create_table_options = self.table_options.replace(
            "{key}", ", ".join(f'"{name}"' for name in spec.key)
        )
        options = {
            "dbtable": spec.name,
            "batchsize": self.batch_size,
            "createTableOptions": create_table_options,
        }
        if _ROW_KEY in spec.columns:
            options["createTableColumnTypes"] = f"{_ROW_KEY} {_ROW_KEY_TYPE}"
        return options | self._connection()

    def append(self, spec: TableSpec, rows: DataFrame) -> None:
        """Conform rows to the table schema and insert them, creating the table if it is missing.

        A task retried after its commit inserts duplicates; use ``upsert`` for idempotent writes.
        """
        # Repartition explicitly: Spark would only coalesce to the connection count, limiting upstream parallelism.
        repartitioned_df = conform_to_schema(rows, spec.columns).repartition(
            self.connections, *spec.key
        )
        repartitioned_df.write.format("jdbc").options(**self.writer_options(spec)).mode(
            "append"
        ).save()

    def has_row_key(self, spark: SparkSession, spec: TableSpec) -> bool:
        """Return whether the table exists and has the ``row_key`` column required for upserts."""
        reader = spark.read.format("jdbc").options(
            dbtable=spec.name, **self._connection()
        )
        return self._exists(spark, spec) and _ROW_KEY in reader.load().columns

    def prepare_upserts(self, spark: SparkSession) -> None:
        """Create any missing serving tables, with a unique index on ``row_key``, and their staging tables.

        An existing table without ``row_key`` is rejected, since its readers would count every version of a bar.
        """
        if self.replaces_rows:
            return
        for spec in SERVING_TABLES:
            for table, index_type in (
                (_with_row_key(spec), "UNIQUE INDEX"),
                (_staging(spec), "INDEX"),
            ):
                if not self._exists(spark, table):
                    self.append(table, create_empty_df(spark, table.columns))
                    key = self._quoted(spark, _ROW_KEY)
                    self._execute(
                        spark,
                        table,
                        f"CREATE {index_type} {table.name}_key ON {table.name} ({key})",
                    )
                elif not self.has_row_key(spark, table):
                    raise ValueError(
                        f"{table.name} has no {_ROW_KEY}, and {SETTINGS_PREFIX}replaces_rows is not set"
                    )

    def upsert(self, spec: TableSpec, rows: DataFrame) -> None:
        """Idempotently upsert rows into a table set up by ``prepare_upserts``. Input keys must be unique.

        Executors load the staging table, then a single SQL transaction deletes and inserts the target rows, so
        readers never see a partial write. Assumes one writer per table at a time.
        """
        if self.replaces_rows:
            self.append(spec, rows)
            return
        spark, staging = rows.sparkSession, _staging(spec)
        self._stage(
            staging,
            conform_to_schema(rows, spec.columns).withColumn(_ROW_KEY, _row_key(spec)),
        )
        key = self._quoted(spark, _ROW_KEY)
        columns = self._quoted(spark, *staging.columns)
        self._execute(
            spark,
            spec,
            f"DELETE FROM {spec.name} WHERE {key} IN (SELECT {key} FROM {staging.name})",
            f"INSERT INTO {spec.name} ({columns}) SELECT {columns} FROM {staging.name}",
        )

    def _stage(self, staging: TableSpec, rows: DataFrame) -> None:
        """Overwrite the staging table with ``rows``, reloading it if a retried task inserted duplicates."""
        spark = rows.sparkSession
        duplicate_count_sql = f"SELECT count(*) - count(DISTINCT {self._quoted(spark, _ROW_KEY)}) FROM {staging.name}"
        for _ in range(_STAGING_ATTEMPTS):
            self._execute(spark, staging, f"DELETE FROM {staging.name}")
            self.append(staging, rows)
            with self._connected(spark, staging) as connection, closing(
                connection.createStatement()
            ) as statement:
                result = statement.executeQuery(duplicate_count_sql)
                if result.next() and result.getLong(1) == 0:
                    return
        raise ValueError(f"keys repeat among the rows for {staging.name}")

    def _dialect(self, spark: SparkSession) -> JavaObject:
        return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
            self.url
        )

    def _quoted(self, spark: SparkSession, *names: str) -> str:
        return ", ".join(map(self._dialect(spark).quoteIdentifier, names))

    def _java_options(self, spark: SparkSession, spec: TableSpec) -> JavaObject:
        scala_options = spark._jvm.PythonUtils.toScalaMap(
            {"dbtable": spec.name, **self._connection()}
        )
        return getattr(
            spark._jvm,
            "org.apache.spark.sql.execution.datasources.jdbc.JdbcOptionsInWrite",
        )(scala_options)

    @contextmanager
    def _connected(self, spark: SparkSession, spec: TableSpec) -> Iterator[JavaObject]:
        """Open a connection through Spark's connection factory, so that it resolves the same JDBC driver classes."""
        connection_factory = self._dialect(spark).createConnectionFactory(
            self._java_options(spark, spec)
        )
        with closing(connection_factory.apply(-1)) as connection:
            yield connection

    def _exists(self, spark: SparkSession, spec: TableSpec) -> bool:
        jdbc_utils = getattr(
            spark._jvm, "org.apache.spark.sql.execution.datasources.jdbc.JdbcUtils"
        )
        with self._connected(spark, spec) as connection:
            return jdbc_utils.tableExists(connection, self._java_options(spark, spec))

    def _execute(
        self, spark: SparkSession, spec: TableSpec, *sql_statements: str
    ) -> None:
        """Execute SQL statements in a single transaction."""
        with self._connected(spark, spec) as connection, closing(
            connection.createStatement()
        ) as statement:
            connection.setAutoCommit(False)
            try:
                for sql in sql_statements:
                    statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """Read a full table with one time-range partition per connection. The database computes the bounds."""

        def load(**options: object) -> DataFrame:
            return spark.read.load(
                format="jdbc",
                fetchsize=self.batch_size,
                **self._connection(),
                **options,
            )

        if self.connections == 1:
            return conform_to_schema(load(dbtable=spec.name), spec.columns)
        time_col = self._quoted(spark, spec.time)
        bounds_df = load(
            query=f"SELECT min({time_col}) AS earliest, max({time_col}) AS latest FROM {spec.name}"
        )
        lower, upper = bounds_df.select(
            *(F.col(name).cast("string") for name in bounds_df.columns)
        ).first()
        partition_options = (
            {"partitionColumn": spec.time, "lowerBound": lower, "upperBound": upper}
            if lower != upper
            else {}
        )
        return conform_to_schema(
            load(
                dbtable=spec.name, numPartitions=self.connections, **partition_options
            ),
            spec.columns,
        )


@dataclass(frozen=True)
class DatabaseTables(ServingTables):
    """JDBC-backed serving tables for dashboard queries."""

    spark: SparkSession
    database: Database

    def read(
        self, spec: TableSpec, period: Period = ALL_TIME, symbols: Symbols = None
    ) -> DataFrame:
        """Read a table, filtered by period and symbols."""
        df = self.database.read(self.spark, spec).filter(period.covers(spec.time))
        # The casts prevent predicate pushdown, since a database may ignore case and trailing spaces.
        return filter_by_symbols(
            df.withColumn("symbol", F.col("symbol").cast("binary").cast("string")),
            symbols,
        )
