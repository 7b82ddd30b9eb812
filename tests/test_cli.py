import csv

import pytest

from landfall import catalog
from landfall.cli import main
from landfall.plans.records.merge import CURRENT_RECORDS
from landfall.schemas import DEMOGRAPHIC, RAW_IMMIGRATION
from landfall.sources.warehouse import Warehouse
from tests.builders import (
    write_parquet_source,
    record,
    collect_sorted_rows,
    write_text_file,
)


def build_source_args(data_dir):
    sources = {
        "immigration": "raw_immigration",
        "demographics": "raw_demographic",
        "airports": "raw_airport",
        "temperatures": "raw_temperature",
        "labels": "label_sheets",
    }
    return [f"--{name}={data_dir}/{table}.parquet" for name, table in sources.items()]


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command, assert that it succeeds, and return its stdout with spaces removed."""

    def run_command(*args):
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_list_shows_every_query(run):
    output = run("list")
    assert all(f"\n{name}" in output for name in catalog.get_all_queries())


def test_query_writes_result_to_output_path(spark, run, sample_dir, tmp_path):
    run("query", "row_count", sample_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_warehouse_lifecycle_from_load_to_reset(
    spark, run, configure, awkward_dir, tmp_path
):
    root = tmp_path / "warehouse"
    source_args = build_source_args(awkward_dir)
    load_output = run(
        "load",
        root,
        "--mode=overwrite",
        *source_args,
        "--sql=SELECT mode FROM flight_mode",
    )
    assert "flight_mode2\n" in load_output and "|Sea|" in load_output
    assert "|port_code|port_code|" in run("check-keys", root)

    run("export", root, "flight_mode", tmp_path / "modes", "--separator", ";")
    (part_file,) = (tmp_path / "modes").glob("part-*")
    rows = csv.DictReader(part_file.read_text().splitlines(), delimiter=";")
    assert sorted(row["mode"] for row in rows) == ["Air", "Sea"]

    url = "jdbc:derby:memory:pushed;create=true"
    configure("spark.landfall.jdbc.url", url)
    run("push", root, "--table=flight_mode", "--table=port_code", "--table=demographic")
    assert spark.read.jdbc(url, "flight_mode").count() == 2
    assert spark.read.jdbc(url, "port_code").columns == [
        "id",
        "code_id",
        "port",
        "row_no",
    ]
    warehouse_df = Warehouse(spark, str(root)).read(DEMOGRAPHIC)
    jdbc_df = spark.read.jdbc(url, "demographic")
    assert collect_sorted_rows(jdbc_df, "id", "city") == collect_sorted_rows(
        warehouse_df, "id", "city"
    )

    append_output = run(
        "load", root, "--mode=append", source_args[-1], "--sheet=I94MODE=flight_mode"
    )
    assert append_output.startswith("flight_mode2\narrival_star")
    run("compact", root, "flight_mode")
    assert "flight_mode/load_id=000001-" in run("unused", root, "flight_mode")

    run("reset", root)
    assert "|0|" in run(
        "sql", root, "--database=cli", "SELECT count(*) FROM immigration"
    )


def test_merge_and_stream_start_from_previously_loaded_records(
    spark, run, sample_dir, tmp_path
):
    merge_root = tmp_path / "merged"
    stream_root = tmp_path / "streamed"
    updates_path = f"{sample_dir}/raw_immigration_updates.parquet"
    for root in (merge_root, stream_root):
        run("load", root, "--mode=overwrite", build_source_args(sample_dir)[0])
    merge_output = run("merge", merge_root, updates_path)
    assert "|inserted|597|" in merge_output and "|updated|614|" in merge_output
    spark.read.parquet(updates_path).repartition(2).write.parquet(
        str(tmp_path / "landing")
    )
    run(
        "stream",
        stream_root,
        "current-records",
        tmp_path / "landing",
        "--files-per-batch=1",
    )

    merged_df, streamed_df = (
        Warehouse(spark, str(root)).read(CURRENT_RECORDS, with_id=False)
        for root in (merge_root, stream_root)
    )
    assert merged_df.count() == streamed_df.count() == 19_899
    assert merged_df.exceptAll(streamed_df).isEmpty()


def test_merge_and_stream_write_to_same_table(run, tmp_path):
    root = tmp_path / "warehouse"
    initial_source = write_parquet_source(
        tmp_path / "first", RAW_IMMIGRATION, [record(1), record(2)]
    )
    write_parquet_source(
        tmp_path / "landing" / "a.parquet", RAW_IMMIGRATION, [record(2), record(3)]
    )
    assert "|inserted|2|" in run("merge", root, initial_source.path)
    run("stream", root, "current-records", tmp_path / "landing")
    assert "|2016-04|3|" in run(
        "sql", root, "SELECT month, records FROM monthly_summary"
    )


def test_split_and_inspect_temperatures(run, tmp_path, caplog):
    source = write_text_file(
        tmp_path / "a.csv", "dt,City,Country", "1743-11-01,oLD town,Peru"
    )
    run("split-temperatures", f"csv={source}", tmp_path / "countries")
    output = run("inspect-temperatures", tmp_path / "countries", "--country", "Peru")
    assert "|1|1743-11-01|NULL|NULL|OldTown|Peru|" in output
    assert "Peru, avg: 0 of 1 rows are filled" in caplog.text


def test_check_files_reports_missing_columns_and_types(run, tmp_path):
    write_text_file(tmp_path / "a.csv", "City;State;Count", "a;b;3")
    output = run("check-files", "demographic", tmp_path)
    assert "|missing_columns|StateCode|" in output and "|Count|bigint|" in output


def test_invalid_input_prints_error_and_exits_nonzero(spark, capsys, tmp_path):
    assert main(["inspect-temperatures", str(tmp_path), "--country", "Atlantis"]) == 1
    assert "no folder for Atlantis" in capsys.readouterr().err
