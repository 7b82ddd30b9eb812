"""Test that the cube counts each admission once per group, even if it spans several cells."""

import itertools
import random
import re

import pytest

from landfall.plans.travel.traffic import arrivals_cube
from tests.builders import frame, plan_of, collect_sorted_rows

DIMENSION_COLUMNS = {
    "arrival_year": "int",
    "addr_code": "string",
    "visa_type": "int",
    "arrival_mode": "int",
}
DIMENSION_COMBINATIONS = list(
    itertools.product([None, 0, 2016], [None, "", "NA", "na"], [0, 1, 2], [None, 1, 9])
)


@pytest.fixture
def visits(spark):
    """Build synthetic admissions, including duplicates and null or invalid admission numbers.

    Most admissions appear in a few cube cells; one valid admission appears in every cell.
    """
    rng = random.Random(1)
    rows = [
        (*cell, n)
        for n in range(2, 400)
        for cell in rng.choices(DIMENSION_COMBINATIONS, k=1 + n % 6)
    ]
    rows += [
        (*cell, admission_num)
        for cell in DIMENSION_COMBINATIONS
        for admission_num in (None, -5, 0, 1)
    ]
    return frame(
        spark, {**DIMENSION_COLUMNS, "admision_num": "bigint"}, rows + rows[::3]
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("kept", ["true", "admision_num <= 0", "false"])
def test_cube_matches_sql_count_distinct(spark, visits, kept):
    filtered_df = visits.filter(kept)
    columns = ", ".join(DIMENSION_COLUMNS)
    expected_df = spark.sql(
        f"""SELECT grouping_id(), {columns}, count(*),
                   count(DISTINCT IF(admision_num > 0, admision_num, NULL))
            FROM {{rows}} GROUP BY CUBE ({columns})""",
        rows=filtered_df,
    )
    assert collect_sorted_rows(arrivals_cube(filtered_df)) == collect_sorted_rows(
        expected_df
    )


def test_admission_numbers_are_not_expanded_across_grouping_sets(visits):
    [expand_input] = re.findall(
        r"^\(\d+\) Expand\n(.*)", plan_of(arrivals_cube(visits)), re.MULTILINE
    )
    assert not re.search(r"(number|admision_num)#", expand_input)
