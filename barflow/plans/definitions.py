"""MySQL 8 DDL generation for the raw and feature tables. No database connection is made."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barflow import schemas
from barflow.sources import paths
from barflow.sources.tables import read_parquet

TABLE_SCHEMAS = {"raw": schemas.RAW_ROW_SCHEMA, "features": schemas.FEATURE_ROW_SCHEMA}
SQL_TYPES = {
    "string": "VARCHAR",
    "timestamp_ntz": "DATETIME",
    "date": "DATE",
    "double": "DOUBLE",
    "bigint": "BIGINT",
}
KEY_COLUMNS = ("symbol", "ts")
NULLABLE_COLUMNS = ("moving_avg", "seq")
METADATA_COLUMNS = ("day", "seq")
MIN_SYMBOL_WIDTH = 32  # Leaves room for longer symbols listed in the future
# Compares code points and, unlike utf8mb4_bin, does not pad with spaces.
BINARY_COLLATION = "CHARACTER SET utf8mb4 COLLATE utf8mb4_0900_bin"

TABLE_DESCRIPTION_SCHEMA = (
    "table_name string, column_no int, column_name string, sql_type string, nullable boolean, key_no int, "
    "min_width int, definition string"
)


def define_tables(spark: SparkSession, bars: Sequence[str], script: str) -> DataFrame:
    """Write CREATE TABLE IF NOT EXISTS statements for the target tables to `script` and return their column details.

    The symbol key column is sized to fit every symbol in the Parquet tables `bars`. Load metadata columns are included
    in the DDL but omitted from the result.
    """
    symbols = reduce(
        DataFrame.union, (read_parquet(spark, path, "symbol string") for path in bars)
    )
    width = symbols.agg(F.max(F.length("symbol"))).first()[0] or 1
    statements, rows = [], []
    for table, schema in TABLE_SCHEMAS.items():
        types = {
            field.name: SQL_TYPES[field.dataType.simpleString()]
            for field in StructType.fromDDL(schema)
        }
        statements.append(_create_table_ddl(table, types, max(width, MIN_SYMBOL_WIDTH)))
        for column_no, name in enumerate(
            (name for name in types if name not in METADATA_COLUMNS), 1
        ):
            key_no = KEY_COLUMNS.index(name) + 1 if name in KEY_COLUMNS else None
            min_width = width if name == "symbol" else None
            rows.append(
                (
                    table,
                    column_no,
                    name,
                    types[name],
                    name in NULLABLE_COLUMNS,
                    key_no,
                    min_width,
                    statements[-1],
                )
            )
    paths.write_marker(
        spark, script, "\n".join(f"{statement};\n" for statement in statements)
    )
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), StructType.fromDDL(TABLE_DESCRIPTION_SCHEMA).names),
        TABLE_DESCRIPTION_SCHEMA,
    )


def _create_table_ddl(table: str, types: dict[str, str], symbol_width: int) -> str:
    ddl_types = types | {"symbol": f"VARCHAR({symbol_width}) {BINARY_COLLATION}"}
    names = sorted(types, key=lambda name: name in METADATA_COLUMNS)
    columns = [
        f"{name} {ddl_types[name]}{'' if name in NULLABLE_COLUMNS else ' NOT NULL'}"
        for name in names
    ]
    body = ",\n    ".join(
        [*columns, f"PRIMARY KEY ({', '.join(KEY_COLUMNS)})", "INDEX (day)"]
    )
    return f"CREATE TABLE IF NOT EXISTS {table} (\n    {body}\n)"
