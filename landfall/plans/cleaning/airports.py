"""Clean airport listings."""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame

from landfall.functions.text import region_suffix
from landfall.operators.checks import require_columns
from landfall.operators.columns import (
    replace_blanks_with_null,
    drop_columns,
    filter_equals,
    rename_columns,
    replace_columns,
)
from landfall.schemas import RAW_AIRPORT

DEFAULT_AIRPORT_FILTERS = MappingProxyType({"iso_country": "US"})

# Raw columns to rename or drop to match the warehouse schema.
COLUMN_RENAMES = {
    "ident": "identifier",
    "type": "ship_type",
    "iso_country": "country",
    "iso_region": "state",
}
UNUSED_COLUMNS = ("continent", "iata_code")


def clean_airports(
    raw_df: DataFrame, filters: Mapping[str, object] = DEFAULT_AIRPORT_FILTERS
) -> DataFrame:
    """Keep airports whose raw columns match all `filters` and extract the state from the region."""
    require_columns(raw_df, RAW_AIRPORT.required, "the airports")
    filtered_df = replace_blanks_with_null(
        drop_columns(filter_equals(raw_df, filters), UNUSED_COLUMNS)
    )
    renamed_df = rename_columns(filtered_df, COLUMN_RENAMES)
    return replace_columns(renamed_df, {"state": region_suffix("state")})
