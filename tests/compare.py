"""Helpers for comparing tables regardless of row order."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.queries.plain_sql import expand_includes
from barflow.sources.tables import INPUT_SCHEMAS, table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def sql_to_pandas(sql: str, data_dir: str) -> pd.DataFrame:
    return run_sql(expand_includes(sql), data_dir).to_pandas()


def data_file_mtimes(data_dir: Path) -> dict[str, int]:
    """Map the relative path of each data file under `data_dir` to its modification time."""
    all_files = (
        path.relative_to(data_dir) for path in data_dir.rglob("*") if path.is_file()
    )
    data_files = (
        path
        for path in all_files
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (data_dir / path).stat().st_mtime_ns for path in data_files}


def assert_quantile(estimate: float, values: pd.Series, quantile: float) -> None:
    """Assert that the estimate's rank in `values` is within 0.1% plus one row of the target quantile."""
    tolerance = 1e-9 * abs(estimate) + 1e-15
    assert (values < estimate - tolerance).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate + tolerance).sum() >= (quantile - 0.001) * len(
        values
    ) - 1
    assert values.min() - tolerance <= estimate <= values.max() + tolerance


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, exact: bool = False
) -> None:
    """Assert that columns, types and rows match. Unless `exact`, allow floating-point error from summation order."""
    actual, expected = (_sorted(table) for table in (actual, expected))
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            tolerances = (
                {"rtol": 0, "atol": 0} if exact else {"rtol": 1e-9, "atol": 1e-11}
            )
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                err_msg=name,
                **tolerances
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            mismatch_index = next(
                i for i, (left, right) in enumerate(pairs) if left != right
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def _sorted(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
