"""Keyed tables for incremental loads, backed by day-partitioned Parquet or a SQL database."""

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from barflow.operators.cleaning import validate_constraints
from barflow.sources.day_table import (
    BAR_KEY,
    DayTable,
    repartition_by_day,
    collect_distinct_days,
)
from barflow.sources.tables import empty_dataframe

JDBC_CONFIG_PREFIX = "spark.barflow.jdbc."
MAX_CONNECTIONS = (
    8  # concurrent JDBC connections; overridden by the numPartitions property
)


@dataclass(frozen=True)
class JdbcTable:
    """An existing database table with the columns of `schema`, as defined in `plans.definitions`."""

    spark: SparkSession
    url: str
    name: str
    schema: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)

    def days_touched_by(self, df: DataFrame) -> list[date]:
        return collect_distinct_days(df)

    def read(self, days: list[date]) -> DataFrame:
        """Read the rows for `days`, distributing the days round-robin across connections."""
        day_filters = [f"day = {{d '{day}'}}" for day in days]
        num_connections = int(self._properties["numPartitions"])
        predicates = [
            " OR ".join(day_filters[offset::num_connections])
            for offset in range(min(num_connections, len(day_filters)))
        ]
        if not predicates:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.jdbc(
            self.url, self.name, predicates=predicates, properties=self._properties
        )

    def append(self, df: DataFrame) -> None:
        columns = StructType.fromDDL(self.schema).names
        df.select(columns).write.jdbc(
            self.url, self.name, mode="append", properties=self._properties
        )

    @property
    def _properties(self) -> dict[str, str]:
        defaults = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "numPartitions": str(MAX_CONNECTIONS),
        }
        return {"preferTimestampNTZ": "true", **defaults, **self.properties}


KeyedTable = DayTable | JdbcTable


def open_keyed_table(spark: SparkSession, location: str, schema: str) -> KeyedTable:
    """Open a directory, or `<JDBC URL>#<table>` with connection properties from the spark.barflow.jdbc.* config."""
    if not location.startswith("jdbc:"):
        return DayTable(spark, location, schema)
    url, _, table_name = location.rpartition("#")
    if not url or not table_name:
        raise ValueError("A database location has the form <JDBC URL>#<table>.")
    settings = spark.conf.getAll.items()
    properties = {
        key.removeprefix(JDBC_CONFIG_PREFIX): value
        for key, value in settings
        if key.startswith(JDBC_CONFIG_PREFIX)
    }
    return JdbcTable(spark, url, table_name, schema, properties)


def filter_new_rows(table: KeyedTable, df: DataFrame) -> DataFrame:
    """Return rows whose key is not in `table`, reading only affected days' keys. Expects `repartition_by_day` output."""
    days = table.days_touched_by(df)
    return (
        repartition_by_day(
            df.join(table.read(days).select(BAR_KEY), BAR_KEY, "left_anti")
        )
        if days
        else df
    )


def load_new_rows(table: KeyedTable, df: DataFrame) -> None:
    """Validate constraints and append rows with new keys. Existing rows never change, so the load is idempotent."""
    validate_constraints(df, BAR_KEY, nullable=("seq",))
    table.append(filter_new_rows(table, df))
