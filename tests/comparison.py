"""Compare a Spark result with what DuckDB computes from the same files."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from landfall import duckdb_sql, schemas

RAW_TABLES = (
    schemas.RAW_IMMIGRATION,
    schemas.RAW_IMMIGRATION_UPDATES,
    schemas.RAW_DEMOGRAPHIC,
    schemas.RAW_AIRPORT,
    schemas.RAW_TEMPERATURE,
    schemas.LABEL_SHEETS,
    schemas.LINE_ARCHIVE,
)

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def run_sql(data_dir: str, statement: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL on the raw tables and return the schema (as Spark types) and the rows."""
    with duckdb.connect() as connection:
        for table in RAW_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM read_parquet('{files}')"
            )
        result = connection.sql(statement)
        types = [_SPARK_TYPES.get(str(dtype), str(dtype)) for dtype in result.types]
        return list(zip(result.columns, types, strict=True)), result.fetchall()


def fetch_rows(data_dir: str, dependencies: str, query: str) -> list[tuple]:
    """Return the rows of a query over the raw tables and the library SQL in `dependencies`."""
    return run_sql(
        data_dir, duckdb_sql.inline_dependencies(f"-- uses: {dependencies}\n{query}\n")
    )[1]


def assert_matches_sql(actual_df: DataFrame, data_dir: str, statement: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, statement)
    assert actual_df.dtypes == expected_dtypes
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and allowing for float rounding."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    exact_keys = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_keys, [
        f"{round(value, 8) + 0.0:.8e}" for value in row if isinstance(value, float)
    ]
