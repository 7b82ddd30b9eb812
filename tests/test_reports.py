"""Test reports on small inputs against hand-computed expected values."""

import datetime

import pytest

from landfall import schemas
from landfall.errors import EmptySourceError
from landfall.plans.cleaning import queries as cleaning
from landfall.plans.cleaning.labels import SHEET_TO_TABLE
from landfall.plans.climate.seasons import arrivals_and_climate
from landfall.plans.quality import contradictions
from landfall.plans.quality import queries as quality
from landfall.plans.travel.stays import compute_departure_curves
from tests.builders import (
    arrivals,
    frame,
    write_parquet_source,
    make_raw_immigration_df,
    record,
    collect_sorted_rows,
    to_sas_date,
)
from tests.comparison import assert_same_rows


def test_constant_temperature_has_null_correlation_regardless_of_reading_count(spark):
    monthly_df = spark.range(1, 13).selectExpr(
        "make_date(2016, id, 1) AS date", "explode(sequence(1, 7 * id))"
    )
    temperatures_df = monthly_df.selectExpr("date", "'Town' AS city", "10.1D AS avg")
    arrivals_df = monthly_df.selectExpr("date AS arrival_date", "'NA' AS addr_code")
    cities_df = spark.sql("SELECT 'NA' AS state_code, 'Town' AS city")
    result = arrivals_and_climate(arrivals_df, cities_df, temperatures_df)
    assert collect_sorted_rows(result, "correlation") == [(None,)] * 12


def test_undated_arrivals_and_infants_are_validated_by_applicable_rules(spark):
    raw_df = make_raw_immigration_df(
        spark,
        record(1, arrdate=None, depdate=None),
        record(2, i94bir=0, biryear=2016),
        record(3, i94bir=0, biryear=1986),
        record(4, i94bir=None),
    )
    assert collect_sorted_rows(
        contradictions.count_arrival_rule_violations(raw_df), "rule", "tested", "failed"
    ) == [
        ("age_contradicts_birth_year", 2, 1),
        ("matched_without_departure", 4, 1),
    ]


def test_short_series_are_checked_for_outliers_or_marked_untestable(spark):
    def make_series(city, calendar_month, values):
        return [
            (city, 12 * (2000 + n) + calendar_month, value)
            for n, value in enumerate(values)
        ]

    readings = [
        *make_series("Ten", 0, [1, 2, 3, 1, 2, 3, 1, 2, 3, 95]),
        *make_series("Three", 0, [1, 3, 8]),
        *make_series("Three", 1, [4, 5, 6]),
        *make_series("One", 0, [95]),
    ]
    monthly_df = frame(
        spark, {"city": "string", "month_no": "int", "temperature": "double"}, readings
    )
    with_location_df = monthly_df.selectExpr(
        "*", "'Peru' AS country", "'1S' AS latitude", "'2W' AS longitude"
    )
    actual = collect_sorted_rows(
        contradictions.find_temperature_outliers(with_location_df),
        "city",
        "month",
        "status",
        "score",
    )
    assert actual == [
        ("One", "2000-01", "untestable", None),
        ("Ten", "2009-01", "outlier", pytest.approx(93 / (6 / 8) ** 0.5)),
        ("Three", "2002-01", "outlier", pytest.approx(6 / ((2 + 8 * 1) / 9) ** 0.5)),
    ]


def test_open_stays_are_right_censored_at_observed_duration(spark):
    def make_stay(cicid, arrival_date, departure_date):
        return record(
            cicid,
            arrdate=to_sas_date(arrival_date),
            depdate=departure_date and to_sas_date(departure_date),
        )

    stays_df = arrivals(
        spark,
        make_stay(1, "2016-04-01", "2016-04-01"),
        make_stay(2, "2016-04-28", None),
        make_stay(3, "2016-04-01", "2016-04-06"),
        make_stay(4, "2016-04-25", "2016-05-09"),
        make_stay(5, "2016-04-01", "2016-04-21"),
        make_stay(6, "2016-04-09", "2016-04-08"),
        make_stay(7, "2016-05-01", None),
    )
    curve_df = compute_departure_curves(stays_df, datetime.date(2016, 4, 30)).drop(
        "visatype"
    )
    assert_same_rows(
        curve_df.collect(), [(0, 5, 1, 0.8), (5, 3, 1, 0.8 * 2 / 3), (20, 1, 1, 0.0)]
    )


def test_numeric_codes_are_cast_to_string(spark, tmp_path):
    rows = [record(1, i94cit=101.0, i94res=None)]
    write_parquet_source(
        tmp_path / "raw_immigration.parquet", schemas.RAW_IMMIGRATION, rows
    )
    codes_df = cleaning.cast_strings(spark, str(tmp_path))
    assert collect_sorted_rows(codes_df, "i94cit", "i94res", "fltno") == [
        ("101", None, "00012")
    ]


def test_empty_label_sheet_raises_error_with_sheet_name(spark, tmp_path):
    rows = [
        (sheet, 1, " " if sheet == "I94MODE" else "1", "One")
        for sheet in SHEET_TO_TABLE
    ]
    write_parquet_source(tmp_path / "label_sheets.parquet", schemas.LABEL_SHEETS, rows)
    with pytest.raises(EmptySourceError, match="I94MODE"):
        quality.scan_label_tables(spark, str(tmp_path))
