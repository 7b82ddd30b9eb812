import datetime
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from landfall.functions import dates, geo, numbers, text
from landfall.functions.sqltext import literal, sql
from tests.builders import frame, haversine_km

UNKNOWN_DATE = "1000-01-01"


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Assert that an expression over `value` maps each input to its expected output."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_expression(expression, sql_type, cases):
        df = frame(spark, {"value": sql_type}, [(value,) for value in cases])
        assert [row[0] for row in df.selectExpr(expression).collect()] == list(
            cases.values()
        )

    return assert_expression


def test_capitalize_words(check):
    cases = {
        "new YORK": "New York",
        "winston-salem": "Winston-salem",
        " 1ST  ave ": " 1st  Ave ",
        "o'BRIEN åSÉ": "O'brien Åsé",
        None: None,
    }
    check(text.capitalize_words("value"), "string", cases)


def test_region_suffix(check):
    cases = {"US-pa": "PA", "US-U-A": "U", "us": "us", "US-": "", None: None}
    check(text.region_suffix("value"), "string", cases)


def test_sas_date(check):
    cases = {
        0.0: "1960-01-01",
        20574.9: "2016-04-30",
        -1.5: "1959-12-31",
        -103098.9: "1677-09-22",
        106751.9: "2252-04-10",
        **dict.fromkeys(
            [-103099.0, 106752.0, 9e12, math.nan, -math.inf, None], UNKNOWN_DATE
        ),
    }
    check(f"string({dates.sas_date('value')})", "double", cases)


@pytest.mark.parametrize(
    ("pattern", "good", "bad"),
    [
        (
            "MMddyyyy",
            {"10292016": "2016-10-29"},
            ["D/S", "02302016", "1292016", "01010000"],
        ),
        (
            "yyyyMMdd",
            {"00010101": "0001-01-01"},
            ["20160430 ", "20160430\n", "20150229", None],
        ),
        (
            "yyyy-MM-dd",
            {"1582-10-10": "1582-10-10"},
            ["2009-7-1", "2004/07/01", "2016-04-30T00"],
        ),
        ("d MMM yyyy", {"3 Feb 2001": "2001-02-03"}, ["30 Feb 2001", ""]),
    ],
)
def test_parse_date(check, pattern, good, bad):
    cases = good | dict.fromkeys(bad, UNKNOWN_DATE)
    check(f"string({dates.parse_date('value', pattern)})", "string", cases)


def test_month_index_round_trip(check):
    expression = dates.format_month_index(dates.month_index("date(value)"))
    check(
        expression,
        "string",
        {"0001-01-31": "0001-01", "9999-12-31": "9999-12", None: None},
    )


def test_to_integer_boundary_values(check):
    valid_cases = {2**31 - 0.5: 2**31 - 1, -(2**31) - 0.5: -(2**31), -7.9: -7}
    invalid_cases = dict.fromkeys([2.0**31, -(2.0**31) - 1, math.nan, math.inf, None])
    check(numbers.to_integer("value", "int"), "double", valid_cases | invalid_cases)
    check(
        numbers.to_integer("value", "bigint"),
        "double",
        {-(2.0**63): -(2**63), 2.0**63: None},
    )


def test_parse_number_accepts_only_decimal_strings(check):
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "5d", "0x10", "1,5", "", "-", "1e999", "\t1", None]
    )
    check(
        numbers.parse_number("value"),
        "string",
        {" +1.5e1 ": 15.0, ".5": 0.5} | invalid_cases,
    )
    check(
        numbers.parse_number("value", "int"),
        "string",
        {"-7.9": -7, "3e9": None} | invalid_cases,
    )


def test_percent_decode(check):
    cases = {
        "D%27Or%2FSud": "D'Or/Sud",
        "C%C3%B4te": "Côte",
        "1+1 is 100%": "1+1 is 100%",
    }
    check(text.percent_decode("value"), "string", cases)


def test_split_fields(check):
    cases = {
        'a;"b;c";"say ""hi""";;""': ["a", "b;c", 'say "hi"', "", ""],
        'back\\;"slash\\"; x ': ["back\\", "slash\\", " x "],
        ";": ["", ""],
        '"' + "long;" * 20_000 + '"': ["long;" * 20_000],
    }
    check(text.split_fields("value", ";"), "string", cases)


def test_parse_latitude_and_longitude(check):
    invalid_cases = dict.fromkeys(
        ["90.01N", "41.62E", "41.N", "41.62n", " 1N", "", None]
    )
    check(
        geo.parse_latitude("value"),
        "string",
        {"41.62N": 41.62, "90S": -90.0} | invalid_cases,
    )
    check(geo.parse_longitude("value"), "string", {"97.27W": -97.27, "180.5E": None})


def test_distance_matches_haversine_formula(check):
    origin = geo.point("10D", "179.9D")
    distance = geo.chord_to_great_circle_km(
        geo.chord(origin, geo.parse_coordinates("value"))
    )
    cases = {
        f"{lon}, {lat}": pytest.approx(haversine_km((10, 179.9), (lat, lon)), abs=1e-7)
        for lon, lat in [(179.9, 10), (-179.9, 10.2), (0, 90), (12, -45)]
    }
    check(
        distance,
        "string",
        cases | dict.fromkeys(["181, 0", "0, 91", "1e1, 5", "5", None]),
    )


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.text("a'\"\\{}$%_\n é😀")
    | st.integers(-(2**62), 2**62)
    | st.floats(-1e300, 1e300)
)
def test_literal_round_trip(spark, value):
    assert (
        sql(f"SELECT {literal(value)} FROM {{one}}", one=spark.range(1)).first()[0]
        == value
    )


def test_literals_are_safe_from_variable_substitution(spark):
    values = ["${system:user.name}", datetime.date(1000, 1, 1)]
    assert (
        list(spark.sql(f"SELECT {', '.join(map(literal, values))}").first()) == values
    )
