"""Date conversions. The warehouse stores invalid dates as the `UNKNOWN_DATE` sentinel, never null."""

import datetime
import re

from landfall.functions.sqltext import literal

UNKNOWN_DATE = datetime.date(1000, 1, 1)

# SAS dates are day offsets from this epoch. Values outside the range are treated as corrupt.
SAS_EPOCH = datetime.date(1960, 1, 1)
MIN_SAS_DAY = -103098
MAX_SAS_DAY = 106751

_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}


def is_known_date(date: str) -> str:
    """Check that a warehouse date is not the `UNKNOWN_DATE` sentinel."""
    return f"({date} <> {literal(UNKNOWN_DATE)})"


def coalesce_unknown_date(date: str) -> str:
    """Replace a null date with `UNKNOWN_DATE`."""
    return f"coalesce({date}, {literal(UNKNOWN_DATE)})"


def try_sas_date(days: str) -> str:
    """Convert a SAS day offset to a date, truncating toward zero; null if missing or out of range."""
    in_range = f"{days} > {MIN_SAS_DAY - 1} AND {days} < {MAX_SAS_DAY + 1}"
    return f"IF({in_range}, date_add({literal(SAS_EPOCH)}, CAST({days} AS int)), NULL)"


def sas_date(days: str) -> str:
    """Convert a SAS day offset to a date, falling back to `UNKNOWN_DATE`."""
    return coalesce_unknown_date(try_sas_date(days))


def try_parse_date(text: str, pattern: str) -> str:
    """Parse a string with a Spark datetime pattern; null unless the whole string is a valid date.

    Patterns made only of `yyyy`, `MM`, `dd` and separators are parsed by position. This is faster
    and stricter than the general parser: it rejects stray spaces, signs, unpadded fields and year 0.
    """
    tokens = re.findall(r"yyyy|MM|dd|.", pattern)
    if sorted(token for token in tokens if token not in "-/. ") != sorted(
        _DATE_FIELD_PATTERNS
    ):
        return f"try_to_date({text}, {literal(pattern)})"
    regex = (
        "^"
        + "".join(_DATE_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
        + r"\z"
    )
    fields = (
        f"substr({text}, {pattern.index(name) + 1}, {len(name)})"
        for name in _DATE_FIELD_PATTERNS
    )
    iso_text = text if pattern == "yyyy-MM-dd" else " || '-' || ".join(fields)
    return f"IF({text} RLIKE {literal(regex)}, try_cast({iso_text} AS date), NULL)"


def parse_date(text: str, pattern: str) -> str:
    """Parse a string with a Spark datetime pattern, falling back to `UNKNOWN_DATE`."""
    return coalesce_unknown_date(try_parse_date(text, pattern))


def month_index(date: str) -> str:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return f"(year({date}) * 12 + month({date}) - 1)"


def format_month_index(index: str) -> str:
    """Format a `month_index` value as yyyy-MM."""
    return f"concat(lpad({index} DIV 12, 4, '0'), '-', lpad({index} % 12 + 1, 2, '0'))"
