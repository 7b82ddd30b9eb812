"""String normalisation and parsing of delimited lines."""

import re

from landfall.functions.sqltext import literal


def capitalize_words(text: str) -> str:
    """Capitalize each space-separated word; hyphens and apostrophes are not word boundaries."""
    return f"initcap({text})"


def region_suffix(region: str) -> str:
    """Return the second hyphen-separated part in upper case, or the input if it has no hyphen."""
    return f"coalesce(upper(get(split({region}, '-'), 1)), {region})"


def percent_decode(text: str) -> str:
    """Decode %XX escapes as UTF-8, leaving plus signs and unescaped percent signs unchanged."""
    bare_percent_regex = literal("%(?![0-9A-Fa-f]{2})")
    escaped_text = (
        f"replace(regexp_replace({text}, {bare_percent_regex}, '%25'), '+', '%2B')"
    )
    return f"IF(contains({text}, '%'), url_decode({escaped_text}), {text})"


def split_fields(line: str, separator: str) -> str:
    """Split a line into fields. Double-quoted fields may contain separators and doubled quotes."""
    escaped_sep = re.escape(separator)
    field_regex = literal(
        rf'{escaped_sep}("(?:[^"]++|"")*+"(?={escaped_sep}|\z)|[^{escaped_sep}]*)'
    )
    return f"""IF(
        contains({line}, '"'),
        transform(
            regexp_extract_all({literal(separator)} || {line}, {field_regex}, 1),
            raw -> IF(raw LIKE '"%"', replace(substr(raw, 2, length(raw) - 2), '""', '"'), raw)),
        split({line}, {literal(escaped_sep)}))"""
