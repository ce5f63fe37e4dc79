"""JDBC access to the sensor and prediction tables in a relational database."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from levelcast.columns import PREDICTION_SCHEMA, SENSOR_SCHEMAS
from levelcast.operators.sensors import Fleet, filter_since, type_match_sql
from levelcast.session import is_local
from levelcast.settings import LEVEL_SENSOR_PATTERN

_FETCH_ROWS = "10000"

_STAGING_COLUMN_TYPES = "risk_level VARCHAR(32), meta_json VARCHAR(8000)"


@dataclass(frozen=True)
class SensorDatabase:
    """A database at a JDBC ``url``, read with up to ``connections`` parallel connections per table.

    ``properties``, such as ``user`` and ``password``, are passed to JDBC unchanged.
    """

    spark: SparkSession
    url: str | None = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __post_init__(self) -> None:
        if not self.url:
            raise ValueError("the database address is not set")

    def table(self, name: str, schema: str, **options: Any) -> DataFrame:
        """Read the columns in ``schema``, casting them from their database types."""
        reader = self.spark.read.format("jdbc").options(
            url=self.url, dbtable=name, fetchsize=_FETCH_ROWS
        )
        return _cast_to_schema(
            reader.options(**self.properties, **options).load(), schema
        )

    def sliced_table(self, name: str, schema: str, id_column: str) -> DataFrame:
        """Read a table that grows with the fleet in parallel, range-partitioned on an integer column."""
        # Load the table first so that Spark registers the JDBC driver.
        unpartitioned_df = self.table(name, schema)
        with self.connect() as connection:
            quoted_id = _quote_identifier(connection, id_column)
            bounds = connection.createStatement().executeQuery(
                f"SELECT MIN({quoted_id}), MAX({quoted_id}) FROM {name}"
            )
            bounds.next()
            min_id = bounds.getLong(1)
            max_id = bounds.getLong(2)
        return (
            self.table(name, schema, **self._slices(id_column, min_id, max_id))
            if min_id < max_id
            else unpartitioned_df
        )

    def fleet(self) -> Fleet:
        return Fleet(
            self.sliced_table("sensor", SENSOR_SCHEMAS["sensor"], "sensor_id"),
            self.table("sensor_type", SENSOR_SCHEMAS["sensor_type"]),
            self.sliced_table("sensor_node", SENSOR_SCHEMAS["sensor_node"], "node_id"),
        )

    def readings(
        self, start: datetime, now: datetime, type_pattern: str = LEVEL_SENSOR_PATTERN
    ) -> DataFrame:
        """Read level sensor readings since ``start``, partitioned by time with filters pushed down to the database."""
        # Safe to collect: sensor_type is a small lookup table that does not grow with the fleet.
        types_df = (
            self.table("sensor_type", SENSOR_SCHEMAS["sensor_type"])
            .filter(type_match_sql(type_pattern))
            .dropna()
        )
        type_ids = ", ".join(str(row.sensor_type_id) for row in types_df.collect())
        with self.connect() as connection:
            join_key, type_column = (
                _quote_identifier(connection, name)
                for name in ("sensor_id", "sensor_type_id")
            )
        type_filter = f"s.{type_column} IN ({type_ids})" if type_ids else "1 = 0"
        subquery = f"(SELECT r.* FROM sensor_reading r JOIN sensor s ON r.{join_key} = s.{join_key} WHERE {type_filter}) levels"
        partition_options = self._slices(
            "time_stamp", start.isoformat(), now.isoformat()
        )
        return filter_since(
            self.table(subquery, SENSOR_SCHEMAS["sensor_reading"], **partition_options),
            start,
        )

    def predictions(self) -> "DatabasePredictions":
        return DatabasePredictions(self)

    @contextmanager
    def connect(self) -> Iterator[Any]:
        """Open a JDBC connection in autocommit mode."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def _slices(
        self, column: str, lower: int | str, upper: int | str
    ) -> dict[str, Any]:
        """Build JDBC partition options. The bounds only set the stride; the first and last partitions are open-ended."""
        return {
            "partitionColumn": column,
            "lowerBound": lower,
            "upperBound": upper,
            "numPartitions": self.connections,
        }


@dataclass(frozen=True)
class DatabasePredictions:
    """The ``prediction`` table of a sensor database."""

    database: SensorDatabase

    def read(self) -> DataFrame:
        """Read predictions, partitioned by ``location_id`` modulo the number of connections.

        This avoids a bounds query, so a read filtered by time runs only the filtered queries.
        """
        database = self.database
        num_partitions = self.database.connections
        unpartitioned_df = database.table("prediction", PREDICTION_SCHEMA)
        with database.connect() as connection:
            partition_expr = f"ABS(MOD(COALESCE({_quote_identifier(connection, 'location_id')}, 0), {num_partitions}))"
        predicates = [
            f"{partition_expr} = {partition_id}"
            for partition_id in range(num_partitions)
        ]
        properties = {"fetchsize": _FETCH_ROWS, **database.properties}
        partitioned_df = database.spark.read.jdbc(
            database.url, "prediction", predicates=predicates, properties=properties
        )
        return (
            _cast_to_schema(partitioned_df, PREDICTION_SCHEMA)
            if num_partitions > 1
            else unpartitioned_df
        )

    def append(self, df: DataFrame) -> None:
        """Insert the rows atomically.

        Spark commits each task separately, so tasks write to a staging table and a single statement
        copies it into the target. A task retried after committing stages its rows twice. A run never
        produces identical rows, so the insert can safely deduplicate them.
        """
        database = self.database
        staging_table = f"prediction_staging_{uuid4().hex[:12]}"
        options = {**database.properties, "numPartitions": str(database.connections)}
        df.limit(0).write.jdbc(
            database.url,
            staging_table,
            "error",
            {**options, "createTableColumnTypes": _STAGING_COLUMN_TYPES},
        )
        try:
            df.write.jdbc(database.url, staging_table, "append", options)
            with database.connect() as connection:
                quoted_columns = {
                    name: _quote_identifier(connection, name) for name in df.columns
                }
                connection.createStatement().executeUpdate(
                    self.insert_statement(quoted_columns, staging_table)
                )
        finally:
            with database.connect() as connection:
                connection.createStatement().executeUpdate(
                    f"DROP TABLE {staging_table}"
                )

    def insert_statement(
        self, quoted_columns: Mapping[str, str], staging_table: str
    ) -> str:
        """Build the INSERT for the staged rows, given a mapping of column names to quoted identifiers."""
        select_exprs = dict(quoted_columns)
        if self.database.url.startswith("jdbc:postgresql:"):
            select_exprs["meta_json"] = f"CAST({quoted_columns['meta_json']} AS jsonb)"
        select_sql = (
            f"SELECT DISTINCT {', '.join(select_exprs.values())} FROM {staging_table}"
        )
        return f"INSERT INTO prediction ({', '.join(quoted_columns.values())}) {select_sql}"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[SensorDatabase]:
    """Create an empty in-memory Derby database for running the jobs without a database server.

    The database is visible only to this JVM, so it requires a local master. It is dropped on exit.
    """
    if not is_local(spark):
        raise ValueError(
            "an embedded database cannot be reached by the executors of a cluster"
        )
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:sensors_{uuid4().hex}"
    with SensorDatabase(spark, f"{url};create=true").connect():
        database = SensorDatabase(spark, url)
    try:
        yield database
    finally:
        # Derby reports a successful drop as an exception.
        with suppress(Py4JJavaError), SensorDatabase(
            spark, f"{url};drop=true"
        ).connect():
            pass


def _cast_to_schema(df: DataFrame, schema: str) -> DataFrame:
    return df.select(
        *(
            df[column.name].try_cast(column.dataType)
            for column in StructType.fromDDL(schema)
        )
    )


def _quote_identifier(connection: Any, name: str) -> str:
    quote = connection.getMetaData().getIdentifierQuoteString()
    return f"{quote}{name}{quote}"
