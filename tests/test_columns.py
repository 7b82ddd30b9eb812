import math

import pytest

from landfall.errors import ColumnError, EmptySourceError
from landfall.operators import checks, columns, profile
from tests.builders import frame, collect_sorted_rows


@pytest.fixture
def rows(spark):
    return frame(
        spark,
        {"State Code": "string", "a.b": "double", "n": "int"},
        [("US", 1.9, 1), ("us", math.nan, 2), ("", None, 3), (None, None, 4)],
    )


def test_require_columns_is_case_sensitive(rows):
    with pytest.raises(ColumnError, match="state code"):
        checks.require_columns(rows, ["n", "state code"])


def test_require_non_empty_rejects_empty_dataframe(rows):
    assert checks.require_non_empty(rows) is rows
    with pytest.raises(EmptySourceError, match="Nothing has no rows"):
        checks.require_non_empty(rows.filter("n > 4"), "Nothing")


def test_drop_columns_raises_on_missing_column(rows):
    assert columns.drop_columns(rows, ["State Code"]).columns == ["a.b", "n"]
    with pytest.raises(ColumnError):
        columns.drop_columns(rows, ["absent"])


def test_rename_columns_supports_swaps_and_ignores_missing_columns(rows):
    renamed_df = columns.rename_columns(rows, {"a.b": "n", "n": "a.b", "absent": "x"})
    assert renamed_df.columns == ["State Code", "n", "a.b"]


def test_filter_equals_requires_exact_match_on_all_conditions(rows):
    assert collect_sorted_rows(
        columns.filter_equals(rows, {"State Code": "US"}), "n"
    ) == [(1,)]
    assert columns.filter_equals(rows, {"State Code": "US", "n": 2}).count() == 0
    assert columns.filter_equals(rows, {}).count() == 4
    with pytest.raises(ColumnError):
        columns.filter_equals(rows, {"absent": 1})


def test_nan_counts_as_missing_but_empty_string_does_not(rows):
    assert collect_sorted_rows(columns.filter_missing(rows, "a.b"), "n") == [
        (2,),
        (3,),
        (4,),
    ]
    assert collect_sorted_rows(columns.drop_null_keys(rows, ["a.b"]), "n") == [(1,)]
    assert collect_sorted_rows(columns.drop_sparse_rows(rows, 2), "n") == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(columns.fill_nulls(rows, ["a.b"]), "`a.b`") == [
        (0,),
        (0,),
        (0,),
        (1.9,),
    ]
    counts = collect_sorted_rows(profile.count_non_nulls(rows))
    assert counts == [("State Code", 4, 3), ("a.b", 4, 1), ("n", 4, 4)]


def test_casts_preserve_nulls(rows):
    integer_df = columns.cast_to_integer(rows, {"a.b": "int"})
    assert collect_sorted_rows(
        columns.cast_to_string(integer_df, ["a.b"]), "`a.b`"
    ) == [(None,)] * 3 + [("1",)]


def test_preview_sorts_nulls_last(rows):
    preview_df = profile.preview(rows, ["State Code"], limit=3)
    assert collect_sorted_rows(preview_df, "position", "n") == [(1, 3), (2, 1), (3, 2)]
