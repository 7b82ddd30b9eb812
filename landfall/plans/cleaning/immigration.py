"""Clean arrival records."""

from pyspark.sql import DataFrame

from landfall.functions.dates import coalesce_unknown_date, try_parse_date, try_sas_date
from landfall.functions.numbers import fits_integer, to_integer
from landfall.operators.checks import require_columns
from landfall.schemas import IMMIGRATION, RAW_IMMIGRATION

# Mapping from raw to warehouse column names, in source order.
COLUMN_RENAMES = {
    "i94yr": "arrival_year",
    "i94mon": "arrival_month",
    "i94cit": "citizenship_code",
    "i94res": "residence_code",
    "i94port": "port_code",
    "arrdate": "arrival_date",
    "i94mode": "arrival_mode",
    "i94addr": "addr_code",
    "depdate": "departure_date",
    "i94bir": "age",
    "i94visa": "visa_type",
    "dtadfile": "log_date",
    "entdepa": "arrival_flag",
    "entdepd": "departure_flag",
    "matflag": "match_flag",
    "biryear": "birth_year",
    "dtaddto": "date_allowed_stay",
    "admnum": "admision_num",
    "fltno": "flight_num",
}

# Formats of the dates that arrive as strings. The other two dates are SAS day numbers.
DATE_PATTERNS = {"log_date": "yyyyMMdd", "date_allowed_stay": "MMddyyyy"}

RAW_COLUMN_NAMES = {
    COLUMN_RENAMES.get(name, name): name for name in RAW_IMMIGRATION.columns
}
UNUSED_COLUMNS = [
    raw_name
    for name, raw_name in RAW_COLUMN_NAMES.items()
    if name not in IMMIGRATION.columns
]
HAS_VALID_ID = fits_integer("cicid", "bigint")


def parsed_value_expr(column: str) -> str:
    """Build a SQL expression that parses a fact column from a raw record, or null if invalid."""
    source_col = RAW_COLUMN_NAMES[column]
    sql_type = IMMIGRATION.columns[column]
    if column in DATE_PATTERNS:
        return try_parse_date(source_col, DATE_PATTERNS[column])
    if sql_type == "date":
        return try_sas_date(source_col)
    if sql_type in ("int", "bigint"):
        return to_integer(source_col, sql_type)
    return f"CAST({source_col} AS {sql_type})"


def filled_value_expr(column: str) -> str:
    """Like `parsed_value_expr`, but fill null dates and non-key integers with defaults.

    Dates default to the unknown-date sentinel and integers to 0.
    """
    parsed_expr = parsed_value_expr(column)
    sql_type = IMMIGRATION.columns[column]
    if sql_type == "date":
        return coalesce_unknown_date(parsed_expr)
    if sql_type in ("int", "bigint") and column != IMMIGRATION.key:
        return f"coalesce({parsed_expr}, 0)"
    return parsed_expr


def fact_column_exprs(*names: str) -> list[str]:
    """Build select expressions that derive the named fact columns from a raw record."""
    return [f"{filled_value_expr(name)} AS {name}" for name in names]


def clean_immigration(raw_df: DataFrame) -> DataFrame:
    """Return one arrival per raw record with a valid ID, keeping duplicates and all versions."""
    require_columns(raw_df, RAW_IMMIGRATION.required, "the arrival records")
    return raw_df.filter(HAS_VALID_ID).selectExpr(
        *fact_column_exprs(*IMMIGRATION.columns)
    )
