"""Test JDBC appends against an embedded Derby database in the test JVM."""

import datetime
import math

import pytest

from landfall.errors import ColumnError, SettingError
from landfall.plans.loading import queries
from landfall.sources import database
from tests.builders import frame, collect_sorted_rows


@pytest.fixture
def target(spark):
    return database.get_configured_database(spark, or_trial=True)


def list_user_tables(spark, target):
    tables_df = spark.read.jdbc(target.url, "SYS.SYSTABLES").filter("TABLETYPE = 'T'")
    return [name for (name,) in collect_sorted_rows(tables_df, "TABLENAME")]


def test_values_round_trip_and_ids_stay_unique_across_appends(spark, target):
    values = [("pad  ", 2**62, math.nan), ("", None, 0.1), (None, -1, None)]
    df = frame(spark, {"text": "string", "big": "bigint", "count": "double"}, values)
    df = df.selectExpr("*", "DATE'1000-01-01' AS day")
    assert database.append_rows(df, target, "things", batch_size=2) == 3
    database.append_rows(df.select(*reversed(df.columns)), target, "things")

    stored_df = database.read_rows(spark, target, "things")
    day = datetime.date(1000, 1, 1)
    expected_per_append = [
        (None, -1, None, day),
        ("", None, 0.1, day),
        ("pad  ", 2**62, None, day),
    ]
    assert collect_sorted_rows(stored_df.drop("id")) == [
        row for row in expected_per_append for _ in range(2)
    ]
    assert len(set(collect_sorted_rows(stored_df, "id"))) == 6
    assert list_user_tables(spark, target) == ["THINGS"]


@pytest.mark.parametrize(
    "id_column", ["id INT GENERATED ALWAYS AS IDENTITY,", "id INT,", ""]
)
def test_append_preserves_existing_schema_and_id_generation(spark, target, id_column):
    with database._connect(spark, target) as connection:
        connection.execute(
            f"CREATE TABLE things ({id_column} note VARCHAR(4), spare INT)"
        )
    df = spark.range(40).selectExpr("nullif(string(id), '0') AS note", "id AS row_no")
    for _ in range(2):
        database.append_rows(df, target, "things", batch_size=10, optional=["row_no"])
    with pytest.raises(ColumnError, match="row_no"):
        database.append_rows(df, target, "things")
    with pytest.raises(Exception, match="truncation"):
        database.append_rows(spark.sql("SELECT 'too long' AS note"), target, "things")

    stored_df = spark.read.jdbc(target.url, "things")
    assert collect_sorted_rows(
        stored_df, "count(*)", "count(note)", "count(spare)"
    ) == [(80, 78, 0)]
    if id_column:
        assert collect_sorted_rows(
            stored_df, "count(DISTINCT id)", "max(id) < 160"
        ) == [(80, True)]


def test_trial_queries_write_to_separate_tables(spark, target, configure, awkward_dir):
    configure("spark.landfall.jdbc.url", target.url)
    first_count, second_count = (
        queries.append_jdbc(spark, awkward_dir).count() for _ in range(2)
    )
    assert first_count == second_count
    assert [name[:6] for name in list_user_tables(spark, target)] == ["TRIAL_"] * 2


def test_failed_insert_leaves_table_unchanged(spark, target):
    database.append_rows(frame(spark, {"v": "double"}, [(1.0,)]), target, "things")
    out_of_range_df = frame(
        spark, {"v": "double"}, [(float(n),) for n in range(99)] + [(math.inf,)]
    )
    with pytest.raises(Exception, match="outside the range"):
        database.append_rows(out_of_range_df, target, "things")
    assert collect_sorted_rows(database.read_rows(spark, target, "things"), "v") == [
        (1.0,)
    ]


def test_task_retry_does_not_duplicate_rows_in_target_table(spark, target, monkeypatch):
    original_insert, retries = database._insert, []

    def insert_with_simulated_retry(df, *args):
        original_insert(df, *args)
        if not retries and not df.isEmpty():
            retries.append(original_insert(df.limit(1), *args))

    monkeypatch.setattr(database, "_insert", insert_with_simulated_retry)
    database.append_rows(spark.range(3).selectExpr("id AS n"), target, "things")
    assert retries
    assert collect_sorted_rows(database.read_rows(spark, target, "things"), "n") == [
        (0,),
        (1,),
        (2,),
    ]


def test_credentials_come_from_session_config_and_are_hidden_from_repr(
    spark, configure
):
    with pytest.raises(SettingError):
        database.get_configured_database(spark)
    # The URL and password are dummy test values.
    configure("spark.landfall.jdbc.url", "jdbc:example://db.invalid/arrivals")
    configure("spark.landfall.jdbc.password", "made-up")
    configured_db = database.get_configured_database(spark)
    assert configured_db.properties == {"password": "made-up"}
    assert "made-up" not in repr(configured_db) and "invalid" not in repr(configured_db)


def test_rejects_sql_injection_in_table_name(spark, target):
    with pytest.raises(ValueError, match="plain table name"):
        database.append_rows(spark.range(1), target, "things; DROP TABLE others")
