"""Helpers for building, querying and comparing small test tables."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from trajmill.plans.catalog import sql_statement
from trajmill.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(minutes: float) -> datetime:
    """Return the UTC timestamp ``minutes`` after the start of the synthetic campaign."""
    return datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=minutes)


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_spark_table(spark: SparkSession, name: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder: Path, **rows: list[tuple]) -> Path:
    """Write every campaign table as Parquet. Tables not given in ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return [tuple(row) for row in df.select(*columns).sort(*columns).collect()]


class SqlResults:
    """Run reference SQL queries in DuckDB against a folder of campaign tables and cache the results."""

    def __init__(self, folder: Path, **definitions: str):
        self._folder = folder
        self._definitions = definitions
        self._connection = duckdb.connect()
        self._results: dict[str, pa.Table] = {}
        self._connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = folder / f"{name}.parquet"
            source_sql = (
                f"FROM read_parquet('{path / '*.parquet' if path.is_dir() else path}')"
            )
            view_sql = definitions.get(name, "FROM source")
            self._connection.sql(
                f"CREATE VIEW {name} AS WITH source AS ({source_sql}) {view_sql}"
            )

    def redefined(self, **definitions: str) -> "SqlResults":
        """Return a new instance with the named SQL files or tables overridden by the given statements.

        A table override can read the table's original rows from ``source``.
        """
        return SqlResults(self._folder, **definitions)

    def arrow(self, name: str) -> pa.Table:
        """Return the named table, or the result of the SQL file with that name, as an Arrow table."""
        if name not in self._results:
            statement = f"FROM {name}" if name in SCHEMAS else sql_statement(name)
            for cte_name, cte_sql in self._definitions.items():
                statement = statement.replace(
                    f"{cte_name} AS MATERIALIZED",
                    f"{cte_name} AS ({cte_sql}), old_{cte_name} AS",
                )
            self._results[name] = self._connection.sql(statement).to_arrow_table()
        return self._results[name]

    def __getitem__(self, name: str) -> pd.DataFrame:
        return self.arrow(name).to_pandas()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order. Null and NaN are treated as distinct."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    expected = expected.cast(actual.schema)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_cols.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-14, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(actual[name], expected[name], err_msg=name)
