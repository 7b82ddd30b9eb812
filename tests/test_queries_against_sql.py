"""Test that every query with a reference SQL statement matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall import catalog, duckdb_sql
from tests.comparison import assert_matches_sql, assert_same_rows, fetch_rows

QUERIES = catalog.get_all_queries()
# The edge-case ("awkward") arrivals contain an infinite count, which the test database rejects.
REJECTED_CASES = [("append_to_database", "awkward")]
CASES = [
    (name, dataset)
    for dataset in ("sample", "awkward")
    for name in QUERIES
    if name in duckdb_sql.statement_files() and (name, dataset) not in REJECTED_CASES
]


def compare(spark, name, data_dir):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, duckdb_sql.statement(name)
    )


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Run the selected cases in a thread pool, since a single case leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, dataset): pool.submit(compare, spark, name, data_dirs[dataset])
        for name, dataset in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


def test_compaction_leaves_one_file_per_month_and_preserves_rows(spark, sample_dir):
    monthly_sql = "SELECT arrival_year, arrival_month, count(*), count(*), 0, 1 FROM delivered_arrivals"
    report_df = QUERIES["compact_fact_table"](spark, sample_dir)
    expected = fetch_rows(
        sample_dir, "delivered_arrivals", f"{monthly_sql} GROUP BY 1, 2"
    )
    assert_same_rows(report_df.drop("files_before", "bytes_before").collect(), expected)
    assert not report_df.filter("files_before > 1").isEmpty()


def test_append_fails_when_database_rejects_infinite_counts(spark, awkward_dir):
    with pytest.raises(Exception, match="outside the range for the data type DOUBLE"):
        QUERIES["append_to_database"](spark, awkward_dir)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "read_airport_files",
        "star_model",
        "upsert_immigration",
        "describe_numeric",
        "nearest_temperature_site",
    ],
)
def test_query_matches_reference_sql_with_many_partitions_and_no_broadcast(
    spark, awkward_dir, name
):
    compare(spark, name, awkward_dir)
