"""Input validation checks that fail a job early on unusable data."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from landfall.errors import ColumnError, EmptySourceError


def require_columns(
    df: DataFrame, columns: Iterable[str], label: str = "the table"
) -> DataFrame:
    """Raise ColumnError if any column is missing (case-sensitive). Does not trigger a Spark job."""
    available = df.columns
    missing = [name for name in columns if name not in available]
    if missing:
        raise ColumnError(
            f"No column {', '.join(missing)} in {label}, only {', '.join(available)}"
        )
    return df


def require_non_empty(df: DataFrame, label: str = "The table") -> DataFrame:
    """Raise EmptySourceError if the DataFrame is empty. Stops reading at the first row."""
    if df.isEmpty():
        raise EmptySourceError(f"{label} has no rows")
    return df
