"""Test streaming jobs by failing each after its first batch is stored, so the restart replays it."""

import datetime
import os
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from landfall.plans.records.merge import CURRENT_RECORDS
from landfall.plans.records.summaries import open_stays
from landfall.schemas import GLOBAL_TEMPERATURE, IMMIGRATION, RAW_IMMIGRATION
from landfall.streaming import loads, monitors
from landfall.streaming.landing import Landing
from tests.builders import (
    LABEL_COLUMNS,
    simulate_restart,
    frame,
    write_parquet_source,
    record,
    collect_sorted_rows,
    to_sas_date,
    write_text_file,
)
from tests.faults import inject_failure_after_commit


@pytest.fixture
def landing(tmp_path):
    return Landing(str(tmp_path / "landing"), files_per_batch=1)


@pytest.fixture
def land(tmp_path):
    """Return a writer for raw landing zone files; a lower file number gives an older mtime."""

    def write_file(file_number, *records):
        path = tmp_path / "landing" / f"{file_number}.parquet"
        write_parquet_source(path, RAW_IMMIGRATION, records)
        os.utime(path, (file_number * 10**7, file_number * 10**7))

    return write_file


@pytest.fixture
def labels(spark):
    return frame(
        spark,
        LABEL_COLUMNS,
        [("port_code", 2, "AAA", "B"), ("port_code", 1, "AAA", "A")],
    )


def run_with_crash_and_restart(job, warehouse, landing, table):
    inject_failure_after_commit(warehouse, table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(warehouse, landing).awaitTermination()
    restarted = simulate_restart(warehouse)
    job(restarted, landing).awaitTermination()
    return restarted


def test_arrivals_are_deduplicated_including_late_files(warehouse, landing, land):
    duplicate = record(1, count=float("nan"), gender=None)
    land(2, duplicate, duplicate, record(2))
    land(3, duplicate, record(2, i94addr="BW"))
    restarted = run_with_crash_and_restart(
        loads.stream_arrivals, warehouse, landing, IMMIGRATION
    )
    land(1, duplicate, record(3))
    loads.stream_arrivals(restarted, landing).awaitTermination()

    stored_df = restarted.read(IMMIGRATION)
    assert collect_sorted_rows(stored_df, "cicid", "addr_code") == [
        (1, "NA"),
        (2, "BW"),
        (2, "NA"),
        (3, "NA"),
    ]
    assert len(set(collect_sorted_rows(stored_df, "id"))) == 4


def test_corrections_update_open_stays_summary(warehouse, landing, land):
    make_correction = partial(record, dtadfile="20160501")
    land(1, record(1, depdate=None), record(2, depdate=None), record(3))
    land(2, make_correction(1), make_correction(2, depdate=None, i94addr=None))
    land(3, record(1, depdate=None), make_correction(3, depdate=None, dtaddto="D/S"))
    summary = open_stays(datetime.date(2017, 6, 30))
    job = partial(loads.stream_current_records, summaries=[summary])
    restarted = run_with_crash_and_restart(job, warehouse, landing, CURRENT_RECORDS)

    assert (
        collect_sorted_rows(restarted.read(CURRENT_RECORDS), "month(log_date)")
        == [(5,)] * 3
    )
    assert collect_sorted_rows(restarted.read(summary.table)) == [
        (None, 1, 1),
        ("NA", 1, 0),
    ]


def test_daily_counts_include_late_rows_exactly_once(warehouse, landing, land, labels):
    land(
        1,
        record(1),
        record(2, i94port=None),
        record(3, arrdate=to_sas_date("2200-01-01")),
    )
    land(
        2,
        record(4, dtadfile="20170101"),
        record(5, i94port=None),
        record(6, arrdate=None),
    )
    job = partial(monitors.stream_daily_port_counts, labels=labels)
    restarted = run_with_crash_and_restart(
        job, warehouse, landing, monitors.DAILY_PORT_COUNTS
    )

    stored_df = restarted.read(monitors.DAILY_PORT_COUNTS)
    assert collect_sorted_rows(
        stored_df, "port", "year(arrival_date)", "arrivals", "filed_late"
    ) == [
        (None, 2016, 2, 0),
        ("A", 2016, 2, 1),
        ("A", 2200, 1, 0),
    ]


def test_orphan_codes_are_counted_exactly_once(warehouse, landing, land, labels):
    land(1, record(1), record(2, i94port="aaa"), record(3, i94port="", dtadfile=None))
    land(2, record(4, i94port="aaa", dtadfile="20150101"), record(5, i94port=None))
    job = partial(monitors.stream_orphan_codes, labels=labels)
    restarted = run_with_crash_and_restart(
        job, warehouse, landing, monitors.ORPHAN_CODES
    )

    orphan_ports_df = restarted.read(monitors.ORPHAN_CODES).filter(
        "column_name = 'port_code'"
    )
    assert collect_sorted_rows(
        orphan_ports_df, "code", "row_count", "year(first_filed)", "year(last_filed)"
    ) == [
        ("", 1, None, None),
        ("aaa", 2, 2015, 2016),
    ]


def test_temperature_files_for_country_are_loaded_exactly_once(
    warehouse, landing, tmp_path
):
    line = "2014-01-01,1.5,0.1,oLD town,1N,2W"
    write_text_file(
        tmp_path / "landing" / "Country=Cap D%27Or" / "a.csv",
        line,
        line,
        ",1,1,No date",
    )
    write_text_file(tmp_path / "landing" / "Country=Cap D%27Or" / "b.csv", line)
    write_text_file(tmp_path / "landing" / "Country=Peru" / "a.csv", line)
    job = partial(loads.stream_temperatures, country="Cap D'Or")
    restarted = run_with_crash_and_restart(job, warehouse, landing, GLOBAL_TEMPERATURE)

    stored_df = restarted.read(GLOBAL_TEMPERATURE)
    assert (
        collect_sorted_rows(stored_df, "avg", "city", "country")
        == [(1.5, "Old Town", "Cap D'Or")] * 3
    )


def test_quoted_carriage_return_does_not_split_streamed_csv_row(
    warehouse, landing, tmp_path
):
    write_text_file(
        tmp_path / "landing" / "Country=Peru" / "a.csv", '2014-01-01,1,2,"X\ry",1S,2W\r'
    )
    loads.stream_temperatures(warehouse, landing, "Peru").awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(GLOBAL_TEMPERATURE), "city", "longitude"
    ) == [("X\ry", "2W")]
