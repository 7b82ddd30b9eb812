"""Clean the sheets of the code-to-label workbook and build lookup tables from them.

All labels share one DataFrame of table_name, row_no, code and label, with codes stored as strings.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame

from landfall.errors import EmptySourceError, MissingSourceError
from landfall.functions.sqltext import exprs, literal, literal_list
from landfall.operators.checks import require_columns
from landfall.schemas import ADDRESS_CODE, LABEL_SHEETS, LABEL_TABLES, LabelTable

# Mapping from workbook sheet names to target tables.
SHEET_TO_TABLE = MappingProxyType(
    {
        "I94CIT & I94RES": "country_residence_code",
        "I94ADDR": "address_code",
        "I94PORT": "port_code",
        "I94MODE": "flight_mode",
        "I94VISA": "visatype",
        "Flags Meaning": "flag_meaning",
    }
)

# Fallback address code for states not listed in the workbook.
OTHER_STATE_CODE = "99"


def read_labels(
    sheets: DataFrame, sheet_to_table: Mapping[str, str] = SHEET_TO_TABLE
) -> DataFrame:
    """Add table_name, clean_code and label to every sheet row.

    table_name is null for unmapped sheets, and clean_code is null for rejected rows.
    """
    require_columns(sheets, LABEL_SHEETS.required, "the label sheets")
    unknown_tables = set(sheet_to_table.values()) - {
        table.name for table in LABEL_TABLES
    }
    if unknown_tables or not sheet_to_table:
        raise ValueError(
            f"Sheets must be mapped to label tables, not to {sorted(unknown_tables)}"
        )
    when_clauses = " ".join(
        f"WHEN {literal(s)} THEN {literal(t)}" for s, t in sheet_to_table.items()
    )
    int_code_tables = literal_list(
        table.name for table in LABEL_TABLES if table.code_type == "int"
    )
    return sheets.selectExpr(
        "*", f"CASE sheet {when_clauses} END AS table_name"
    ).selectExpr(
        "*",
        f"""CASE WHEN table_name NOT IN ({int_code_tables}) THEN nullif(trim(code), '')
                 WHEN trim(code) RLIKE r'^[0-9]{{1,9}}\\z' THEN string(int(trim(code)))
            END AS clean_code""",
        "nullif(trim(caption), '') AS label",
    )


def require_sheets(
    sheets: DataFrame, sheet_to_table: Mapping[str, str] = SHEET_TO_TABLE
) -> DataFrame:
    """Raise an error naming the first mapped sheet that is missing or has no valid code."""
    mapped_df = read_labels(sheets, sheet_to_table).filter("table_name IS NOT NULL")
    code_counts = dict(
        mapped_df.groupBy("sheet")
        .agg(*exprs("count(clean_code)"))
        .take(len(sheet_to_table))
    )
    for sheet in sheet_to_table:
        if sheet not in code_counts:
            raise MissingSourceError(f"The workbook has no sheet {sheet!r}")
        if not code_counts[sheet]:
            raise EmptySourceError(f"Sheet {sheet!r} has no usable row")
    return sheets


def clean_labels(
    sheets: DataFrame, sheet_to_table: Mapping[str, str] = SHEET_TO_TABLE
) -> DataFrame:
    """Return trimmed rows with a valid code from the mapped sheets, keeping duplicate codes."""
    return (
        read_labels(sheets, sheet_to_table)
        .filter("table_name IS NOT NULL AND clean_code IS NOT NULL")
        .selectExpr("table_name", "row_no", "clean_code AS code", "label")
    )


def labels_in_force(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by table_name and code, keeping the label with the lowest row_no."""
    first_label_expr = "min(struct(row_no, label)).label AS label"
    return labels.groupBy("table_name", "code").agg(*exprs(first_label_expr))


def select_label_codes(
    labels: DataFrame, table: LabelTable, code_col: str, label_col: str = "label"
) -> DataFrame:
    """Select one table's codes, cast to its code type, and labels under the given column names."""
    return labels.filter(f"table_name = {literal(table.name)}").selectExpr(
        f"try_cast(code AS {table.code_type}) AS {code_col}", f"label AS {label_col}"
    )


def build_label_lookup(
    labels: DataFrame, table: LabelTable, code_col: str, label_col: str = "label"
) -> DataFrame:
    """Like `select_label_codes`, but deduplicated by code so that joins never fan out."""
    return select_label_codes(labels_in_force(labels), table, code_col, label_col)


def with_state_code(df: DataFrame, deduped_labels: DataFrame) -> DataFrame:
    """Add state_code, set to addr_code if it is listed or null, and `OTHER_STATE_CODE` if not."""
    known_codes = select_label_codes(
        deduped_labels, ADDRESS_CODE, "addr_code"
    ).selectExpr("addr_code", "true AS listed")
    state_code_expr = (
        f"IF(listed OR addr_code IS NULL, addr_code, {literal(OTHER_STATE_CODE)})"
    )
    joined_df = df.join(known_codes, "addr_code", "left")
    return joined_df.selectExpr("* EXCEPT (listed)", f"{state_code_expr} AS state_code")
