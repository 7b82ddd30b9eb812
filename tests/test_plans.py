"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from landfall import catalog
from tests.builders import plan_of

QUERIES = catalog.get_all_queries()


def get_scanned_columns(plan: str) -> list[set[str]]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    ["clean_immigration", "clean_demographics", "clean_airports", "clean_temperature"],
)
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, sample_dir, name):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert count_shuffles(plan) == 0
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("clean_airports", "EqualTo(iso_country,US)"),
        ("clean_temperature", "EqualTo(country,United States)"),
        ("check_delivered_files", "StringStartsWith(file_path,airport/)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, name, pushed):
    assert pushed in plan_of(QUERIES[name](spark, sample_dir))


@pytest.mark.parametrize(
    ("name", "needed"),
    [
        ("arrivals_by_state_and_visa", "i94addr i94visa arrdate depdate"),
        ("daily_port_traffic", "i94port arrdate"),
        ("arrivals_cube", "i94yr i94addr i94visa i94mode admnum"),
        ("code_mix_drift", "arrdate i94port i94addr i94res visatype airline"),
        (
            "orphan_keys",
            "i94addr i94port i94cit i94res i94mode i94visa entdepa entdepd matflag",
        ),
    ],
)
def test_reports_scan_arrivals_once_with_column_pruning(
    spark, sample_dir, name, needed
):
    scans = get_scanned_columns(plan_of(QUERIES[name](spark, sample_dir)))
    assert [scan for scan in scans if "cicid" in scan] == [{"cicid", *needed.split()}]


def test_star_model_does_not_shuffle_arrivals(spark, sample_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert count_shuffles(plan_of(QUERIES["star_model"](spark, sample_dir))) == 0
