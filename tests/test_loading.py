from dataclasses import replace

import pytest

from landfall import schemas
from landfall.errors import (
    ColumnError,
    EmptySourceError,
    LoadError,
    MissingSourceError,
    UnsafeTargetError,
)
from landfall.plans.cleaning.labels import build_label_lookup
from landfall.plans.dataset import Dataset
from landfall.plans.loading import loads, run, star
from landfall.plans.loading.queries import build_sources
from landfall.plans.quality.placeholders import complete_label_tables
from landfall.plans.quality.quarantine import QUARANTINE, load_with_quarantine
from landfall.sources.readers import Source
from tests.builders import (
    LABEL_COLUMNS,
    simulate_restart,
    arrivals,
    get_data_file_mtimes,
    frame,
    write_parquet_source,
    make_raw_immigration_df,
    record,
    collect_sorted_rows,
    to_sas_date,
    write_text_file,
)
from tests.faults import Stopped, inject_failure_before_commit


@pytest.fixture
def sources(spark, awkward_dir):
    return build_sources(Dataset(spark, awkward_dir))


def test_load_immigration_stores_date_and_bigint_values(warehouse, tmp_path):
    rows = [
        record(2**33, admnum=55_000_000_001, dtadfile="20160430", gender=None),
        record(None),
    ]
    source = write_parquet_source(tmp_path / "raw", schemas.RAW_IMMIGRATION, rows)
    assert loads.load_immigration(warehouse, source).rows == 1
    stored_row = warehouse.read(schemas.IMMIGRATION).first()
    assert (stored_row.cicid, stored_row.admision_num, stored_row.gender) == (
        2**33,
        55_000_000_001,
        None,
    )
    assert stored_row.log_date.isoformat() == "2016-04-30"


def test_overwrite_with_no_valid_rows_raises_and_preserves_table(warehouse, tmp_path):
    valid_source = write_parquet_source(
        tmp_path / "good", schemas.RAW_IMMIGRATION, [record(1)]
    )
    invalid_source = write_parquet_source(
        tmp_path / "bad", schemas.RAW_IMMIGRATION, [record(None)]
    )
    loads.load_immigration(warehouse, valid_source)
    with pytest.raises(EmptySourceError, match="immigration"):
        loads.load_immigration(warehouse, invalid_source, "overwrite")
    assert warehouse.read(schemas.IMMIGRATION).count() == 1


def test_malformed_delivery_lines_are_written_to_rejects_table(warehouse, tmp_path):
    write_text_file(
        tmp_path / "in" / "a.csv", "City;State;State Code", "oLD town;x;na", "a;b;c;d"
    )
    loads.load_demographics(warehouse, Source(str(tmp_path / "in"), "delivery"))
    stored_df = warehouse.read(schemas.DEMOGRAPHIC)
    assert collect_sorted_rows(stored_df, "city", "state_code") == [("Old Town", "NA")]
    rejected_df = warehouse.sql(
        "SELECT reason, line_text FROM rejected_demographic_lines"
    )
    assert collect_sorted_rows(rejected_df) == [("too_many_fields", "a;b;c;d")]


def test_load_airports_applies_all_filters(warehouse, tmp_path):
    header = "ident,type,name,continent,iso_country,iso_region,iata_code"
    lines = [
        '001,heliport,"two\nlines",NA,NA,NA-b,',
        "002,major,,NA,NA,,",
        "003,heliport,,NA,US,,",
    ]
    source = Source(write_text_file(tmp_path / "a.csv", header, *lines), "csv")
    assert loads.load_airports(warehouse, source, {}).rows == 3
    loads.load_airports(
        warehouse, source, {"iso_country": "NA", "type": "heliport"}, "overwrite"
    )
    stored_rows = collect_sorted_rows(
        warehouse.read(schemas.AIRPORT_CODE), "identifier", "name", "state"
    )
    assert stored_rows == [("001", "two\nlines", "B")]
    with pytest.raises(ColumnError, match="runway"):
        loads.load_airports(warehouse, source, {"runway": "long"})


@pytest.mark.parametrize("file_format", ["folders", "delivery"])
def test_load_temperatures_reads_existing_country_partition(
    warehouse, tmp_path, file_format
):
    write_text_file(
        tmp_path / "in" / "Country=Peru" / "a.csv",
        "1743-11-01,6.068,bad,oLD town,1S,2W",
    )
    write_text_file(
        tmp_path / "in" / "Country=Chile" / "a.csv", "1743-11-01,1,1,Other,1S,2W"
    )
    loads.load_temperatures(
        warehouse, Source(str(tmp_path / "in"), file_format), "Peru"
    )
    stored_df = warehouse.read(schemas.GLOBAL_TEMPERATURE)
    assert collect_sorted_rows(
        stored_df, "string(date)", "avg", "avg_uncertainty", "city", "country"
    ) == [("1743-11-01", 6.068, None, "Old Town", "Peru")]


def test_load_labels_uses_sheet_mapping_and_reports_errors(warehouse, tmp_path):
    rows = [
        ("Modes", 1, " 01 ", " Air "),
        ("Modes", 2, "two", "Sea"),
        ("Blank", 1, " ", None),
    ]
    source = write_parquet_source(tmp_path / "sheets", schemas.LABEL_SHEETS, rows)
    loads.load_labels(warehouse, source, {"Modes": "flight_mode"})
    assert collect_sorted_rows(warehouse.read(schemas.FLIGHT_MODE), "id", "mode") == [
        (1, "Air")
    ]
    assert collect_sorted_rows(warehouse.read(loads.REJECTED_LABELS)) == [rows[1]]
    with pytest.raises(MissingSourceError, match="Ports"):
        loads.load_labels(warehouse, source, {"Ports": "port_code"})
    with pytest.raises(EmptySourceError, match="Blank"):
        loads.load_labels(warehouse, source, {"Blank": "port_code"})


def test_overwrite_is_idempotent_and_append_doubles_row_counts(warehouse, sources):
    report = run.load_warehouse(warehouse, sources, "overwrite")
    initial_counts = collect_sorted_rows(run.count_table_rows(warehouse))
    assert all(
        report.rows_stored[name] == row_count for name, row_count, _ in initial_counts
    )
    run.load_warehouse(warehouse, sources, "overwrite")
    assert collect_sorted_rows(run.count_table_rows(warehouse)) == initial_counts
    run.load_warehouse(warehouse, sources, "append")
    doubled_counts = [
        (name, 2 * row_count, id_count and 2 * id_count)
        for name, row_count, id_count in initial_counts
    ]
    assert collect_sorted_rows(run.count_table_rows(warehouse)) == doubled_counts
    assert (
        warehouse.read(star.ARRIVAL_STAR).count()
        == 2 * report.rows_stored["immigration"]
    )


def test_failed_run_resumes_without_rewriting_completed_tables(
    warehouse, sources, tmp_path
):
    missing = Source(str(tmp_path / "gone"))
    with pytest.raises(MissingSourceError):
        run.load_warehouse(
            warehouse, replace(sources, temperatures=missing), "append", run_id="may"
        )
    assert not warehouse.exists(star.ARRIVAL_STAR)
    with pytest.raises(LoadError, match="global_temperature"):
        star.build_star_model(warehouse)
    mtimes_before = get_data_file_mtimes(warehouse.root)

    restarted = simulate_restart(warehouse)
    only_temperatures = run.Sources(
        missing, missing, missing, sources.temperatures, missing
    )
    report = run.load_warehouse(restarted, only_temperatures, "append", run_id="may")
    new_files = get_data_file_mtimes(warehouse.root).items() - mtimes_before.items()
    written_tables = {name.split("/")[0] for name, _ in new_files}
    assert written_tables == {"global_temperature", "arrival_star", "city_star"}
    counts = collect_sorted_rows(run.count_table_rows(restarted))
    assert all(
        0 < row_count == report.rows_stored[name] for name, row_count, _ in counts
    )


def test_incremental_star_schema_load_matches_full_rebuild(
    warehouse, sources, tmp_path
):
    run.load_warehouse(warehouse, sources, "overwrite")
    mtimes_before = get_data_file_mtimes(warehouse.root)
    new_source = write_parquet_source(
        tmp_path / "more", schemas.RAW_IMMIGRATION, [record(1), record(2)]
    )
    report = run.load_warehouse(
        simulate_restart(warehouse), run.Sources(immigration=new_source), "append"
    )

    assert report.rows_stored == {"immigration": 2, "arrival_star": 2}
    assert mtimes_before.items() < get_data_file_mtimes(warehouse.root).items()
    assert warehouse.unused_folders(star.ARRIVAL_STAR) == []
    incremental_rows = collect_sorted_rows(
        warehouse.read(star.ARRIVAL_STAR), "to_json(struct(*))"
    )
    warehouse.drop(star.ARRIVAL_STAR)
    star.build_star_model(warehouse)
    assert (
        collect_sorted_rows(warehouse.read(star.ARRIVAL_STAR), "to_json(struct(*))")
        == incremental_rows
    )


def test_failed_load_with_country_split_is_retryable_unless_source_changes(
    warehouse, tmp_path
):
    reading = ("2001-01-01", 1.5, 0.1, "Town", "1N", "2E", "Peru")
    source = write_parquet_source(tmp_path / "raw", schemas.RAW_TEMPERATURE, [reading])
    inject_failure_before_commit(warehouse, schemas.GLOBAL_TEMPERATURE)
    with pytest.raises(Stopped):
        loads.load_temperatures(warehouse, source, "Peru", str(tmp_path / "split"))
    restarted = simulate_restart(warehouse)
    assert (
        loads.load_temperatures(restarted, source, "Peru", str(tmp_path / "split")).rows
        == 1
    )

    write_parquet_source(tmp_path / "raw", schemas.RAW_TEMPERATURE, [reading, reading])
    with pytest.raises(UnsafeTargetError, match="as it is now"):
        loads.load_temperatures(restarted, source, "Peru", str(tmp_path / "split"))


def test_run_statements_stops_at_first_error(warehouse):
    statements = [
        " ",
        "SELECT 1 / id FROM range(2)",
        "CREATE TABLE later (n int) USING parquet",
    ]
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        run.run_statements(warehouse, statements)
    assert warehouse.sql("SHOW TABLES LIKE 'later'").count() == 0


def test_quarantine_stores_raw_values_and_all_rejection_reasons(spark, warehouse):
    labels_df = frame(
        spark, LABEL_COLUMNS, [("port_code", row, "AAA", "Twice") for row in (1, 2)]
    )
    raw_df = make_raw_immigration_df(
        spark,
        record(1),
        record(2, depdate=to_sas_date("2016-01-01") + 0.5),
        record(None, arrdate=9e12, i94port="aaa", depdate=None),
    )
    for _ in range(2):
        load_with_quarantine(warehouse, raw_df, labels_df, key="april")
    assert collect_sorted_rows(warehouse.read(schemas.IMMIGRATION), "cicid") == [(1,)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE), "depdate", "reasons") == [
        (None, "no_id,no_arrival_date,unknown_port"),
        (to_sas_date("2016-01-01") + 0.5, "departure_before_arrival"),
    ]


def test_placeholders_are_inserted_once_and_superseded_by_real_labels(
    spark, warehouse, tmp_path
):
    arrivals_df = arrivals(spark, record(1, i94port="NEW"), record(2, i94port="NEW"))
    first_result = collect_sorted_rows(complete_label_tables(warehouse, arrivals_df))
    mtimes_before = get_data_file_mtimes(warehouse.root)
    assert ("port_code", "NEW", "Unknown", True, 2) in first_result
    assert (
        collect_sorted_rows(complete_label_tables(warehouse, arrivals_df))
        == first_result
    )
    assert get_data_file_mtimes(warehouse.root) == mtimes_before

    write_text_file(
        tmp_path / "sheets" / "sheet=Ports" / "a.csv",
        "row_no,code,caption",
        "9,NEW,Newport",
    )
    loads.load_labels(
        warehouse, Source(str(tmp_path / "sheets"), "csv"), {"Ports": "port_code"}
    )
    ports_df = build_label_lookup(
        loads.read_stored_labels(warehouse), schemas.PORT_CODE, "code"
    )
    assert collect_sorted_rows(ports_df) == [("NEW", "Newport")]
