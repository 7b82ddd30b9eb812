"""Clean city demographics."""

from pyspark.sql import DataFrame

from landfall.functions.text import capitalize_words
from landfall.operators.checks import require_columns
from landfall.operators.columns import (
    replace_blanks_with_null,
    rename_columns,
    replace_columns,
)
from landfall.schemas import RAW_DEMOGRAPHIC

COLUMN_RENAMES = {"number_of_veterans": "number_veterans"}


def clean_demographics(raw_df: DataFrame) -> DataFrame:
    """Normalize the case of city, state and state code for use as join keys. Keeps all rows."""
    require_columns(raw_df, RAW_DEMOGRAPHIC.required, "the demographics")
    return replace_columns(
        replace_blanks_with_null(rename_columns(raw_df, COLUMN_RENAMES)),
        {
            "city": capitalize_words("city"),
            "state": capitalize_words("state"),
            "state_code": "upper(state_code)",
        },
    )
