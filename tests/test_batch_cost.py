"""Use Spark's event log to check that job I/O scales with batch size, not table size."""

import json
from collections import Counter
from contextlib import contextmanager

import pytest

from landfall import catalog, duckdb_sql
from landfall.operators import partitioning
from landfall.plans.records import merge
from landfall.schemas import (
    IMMIGRATION,
    KEY_BUCKET_BITS,
    RAW_IMMIGRATION,
    RAW_IMMIGRATION_UPDATES,
)
from landfall.streaming.landing import Landing
from landfall.streaming.loads import stream_arrivals
from tests.builders import arrivals, write_parquet_source, record, collect_sorted_rows
from tests.comparison import assert_matches_sql

BUCKETS, BUCKET_ROWS = 20, 1024
ID_STEP = 2**KEY_BUCKET_BITS // BUCKET_ROWS
NEXT_ID = BUCKETS * BUCKET_ROWS * ID_STEP


@pytest.fixture
def logged_events(spark, tmp_path_factory):
    """Return a context manager that captures the Spark events logged within its block."""

    @contextmanager
    def capture_events():
        log_dir = tmp_path_factory.mktemp("events")
        events = []
        context = spark.sparkContext._jsc.sc()
        jvm = spark._jvm
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            context.applicationAttemptId(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        listener.start()
        context.addSparkListener(listener)
        try:
            yield events
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events += map(json.loads, (log_dir / "log").read_bytes().splitlines())

    return capture_events


@pytest.fixture
def scanned_rows(logged_events):
    """Return a context manager that counts file scan output rows by scan location."""

    @contextmanager
    def count_scanned_rows():
        counts = Counter()
        with logged_events() as events:
            yield counts
        counts.update(count_rows_by_scan(events))

    return count_scanned_rows


def get_shuffle_read_rows(events):
    """Return the number of shuffle records read by each task."""
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    return [
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    ]


def count_rows_by_scan(events):
    counts, location_by_accumulator = Counter(), {}
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        for metric in node["metrics"]:
            if (
                "Location" in node["metadata"]
                and metric["name"] == "number of output rows"
            ):
                location_by_accumulator[metric["accumulatorId"]] = node["metadata"][
                    "Location"
                ]
    for event in events:
        if event["Event"] == "SparkListenerTaskEnd":
            for update in event["Task Info"]["Accumulables"]:
                if update["ID"] in location_by_accumulator:
                    counts[location_by_accumulator[update["ID"]]] += int(
                        update["Update"]
                    )
    return counts


def sum_scanned_rows(counts, path_fragment):
    return sum(
        row_count for location, row_count in counts.items() if path_fragment in location
    )


@pytest.fixture
def many_records(spark):
    id_expr = f"explode(sequence(0, {NEXT_ID - 1}, {ID_STEP})) AS cicid"
    return arrivals(spark, record(0)).selectExpr(id_expr, "* EXCEPT (cicid)")


@pytest.mark.parametrize("copies", [1, 5 * BUCKET_ROWS])
def test_initial_load_shuffles_each_record_once_without_skew(
    spark, warehouse, many_records, logged_events, monkeypatch, copies
):
    monkeypatch.setattr(partitioning, "MIN_RANGE_ROWS", BUCKET_ROWS)
    duplicates_df = arrivals(spark, record(0)).selectExpr(
        f"explode(array_repeat({NEXT_ID // 2}, {copies})) AS cicid", "* EXCEPT (cicid)"
    )
    with logged_events() as events:
        load = merge.insert_new_records(warehouse, many_records.union(duplicates_df))
    assert load.rows == BUCKETS * BUCKET_ROWS
    assert sum(get_shuffle_read_rows(events)) < 1.01 * load.rows
    assert max(get_shuffle_read_rows(events)) < 2 * BUCKET_ROWS
    assert warehouse.files(merge.CURRENT_RECORDS).count() < 2 * BUCKETS


@pytest.mark.usefixtures("like_a_cluster")
def test_upsert_with_one_old_id_rewrites_one_bucket(
    spark, warehouse, many_records, scanned_rows
):
    merge.insert_new_records(warehouse, many_records)
    updates_df = arrivals(spark, record(0, dtadfile="20170101"), record(NEXT_ID))
    with scanned_rows() as counts:
        assert merge.upsert_delivery(warehouse, updates_df).rows == 2
    assert 0 < sum_scanned_rows(counts, "/current_immigration") <= 2 * BUCKET_ROWS
    assert warehouse.latest_load(merge.CURRENT_RECORDS).rows == BUCKET_ROWS + 1


@pytest.mark.usefixtures("like_a_cluster")
def test_upsert_shuffles_only_changed_records_to_compute_actions(
    spark, logged_events, tmp_path
):
    corrected = record(1, dtadfile="20170101", i94addr=None)
    updates = [
        corrected,
        corrected,
        record(2, dtadfile=None),
        record(None),
        record(100),
    ]
    existing = [*map(record, range(100))]
    for table, records in (
        (RAW_IMMIGRATION, existing),
        (RAW_IMMIGRATION_UPDATES, updates),
    ):
        write_parquet_source(tmp_path / f"{table.name}.parquet", table, records)
    merged_df = catalog.get_all_queries()["upsert_immigration"](spark, str(tmp_path))
    with logged_events() as events:
        actions = collect_sorted_rows(merged_df, "cicid", "action")
    assert actions == [
        (n, {1: "updated", 100: "inserted"}.get(n, "kept")) for n in range(101)
    ]
    assert sum(get_shuffle_read_rows(events)) <= 4


@pytest.mark.usefixtures("like_a_cluster")
def test_micro_batch_with_one_old_id_scans_one_bucket(
    spark, warehouse, many_records, scanned_rows, tmp_path
):
    warehouse.write(IMMIGRATION, many_records)
    write_parquet_source(
        tmp_path / "in" / "a.parquet", RAW_IMMIGRATION, [record(0), record(NEXT_ID)]
    )
    with scanned_rows() as counts:
        stream_arrivals(warehouse, Landing(str(tmp_path / "in"))).awaitTermination()
    assert 0 < sum_scanned_rows(counts, "/immigration") <= BUCKET_ROWS
    assert warehouse.latest_load(IMMIGRATION).rows == 1


@pytest.mark.parametrize(
    ("query", "source"),
    [
        ("link_traveller_records", "raw_immigration.parquet"),
        ("quarantine_arrivals", "raw_immigration.parquet"),
        ("load_temperatures", "raw_temperature.parquet"),
    ],
)
def test_source_is_fully_scanned_only_once(
    spark, sample_dir, scanned_rows, query, source
):
    with scanned_rows() as counts:
        catalog.get_all_queries()[query](spark, sample_dir).write.format("noop").mode(
            "append"
        ).save()
    # The non-empty check on the source reads one extra batch of rows.
    batch_size = int(spark.conf.get("spark.sql.parquet.columnarReaderBatchSize"))
    row_count = spark.read.parquet(f"{sample_dir}/{source}").count()
    assert row_count <= sum_scanned_rows(counts, source) <= row_count + batch_size


def test_configured_load_counts_each_table_once_per_run(
    spark, awkward_dir, scanned_rows
):
    with scanned_rows() as counts:
        metrics_df = catalog.get_all_queries()["run_configured_load"](
            spark, awkward_dir
        )
    assert_matches_sql(
        metrics_df, awkward_dir, duckdb_sql.statement("run_configured_load")
    )
    for table in ("immigration", "airport_code", "global_temperature"):
        [(total_rows,)] = collect_sorted_rows(
            metrics_df.filter(f"table_name = '{table}'"), "sum(row_count)"
        )
        # Each run scans a table once for the star schema and once for the row count.
        assert sum_scanned_rows(counts, f"/{table}") == 2 * total_rows
