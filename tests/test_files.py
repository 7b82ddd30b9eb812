"""Tests for file readers and writers. Test data is synthetic and includes malformed rows."""

import csv
import itertools
import math

import pytest

from landfall.errors import (
    ColumnError,
    EmptySourceError,
    MissingSourceError,
    UnsafeTargetError,
)
from landfall.plans.deliveries import queries
from landfall.plans.deliveries.inspection import check_files
from landfall.schemas import LINE_ARCHIVE, RAW_AIRPORT, RAW_DEMOGRAPHIC, RAW_TEMPERATURE
from landfall.sources import country_folders, csv_files, line_archive
from landfall.sources.deliveries import read_delivery
from landfall.sources.readers import Source, read_source
from tests.builders import (
    get_data_file_mtimes,
    frame,
    write_parquet_source,
    collect_sorted_rows,
    write_text_file,
)


def make_temperature_row(country, temperature=1.5):
    return ("2001-01-01", temperature, 0.1, "Town", "1N", "2E", country)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_missing_or_empty_source_raises(spark, tmp_path, file_format):
    with pytest.raises(MissingSourceError, match="absent"):
        read_source(spark, Source(str(tmp_path / "absent"), file_format), RAW_AIRPORT)
    with pytest.raises(EmptySourceError):
        read_source(spark, Source(str(tmp_path), file_format), RAW_AIRPORT)


def test_csv_source_maps_columns_by_header_name(spark, tmp_path):
    path = write_text_file(
        tmp_path / "a.csv", "Count;State Code;x;State;City", '7.0;NA;;"a;b"; c '
    )
    df = read_source(spark, Source(path, "csv"), RAW_DEMOGRAPHIC)
    assert df.dtypes == list(RAW_DEMOGRAPHIC.columns.items())
    assert collect_sorted_rows(df, "city", "state", "state_code", "count", "race") == [
        (" c ", "a;b", "NA", 7, None)
    ]


def test_source_missing_required_columns_raises(spark, tmp_path):
    path = write_text_file(tmp_path / "a.csv", "City;State", "a;b")
    with pytest.raises(ColumnError, match="state_code"):
        read_source(spark, Source(path, "csv"), RAW_DEMOGRAPHIC)


@pytest.mark.parametrize("separator", [",", ";"])
def test_csv_export_round_trips_special_characters_in_spark_and_python(
    spark, tmp_path, separator
):
    tokens = ['"', "\\", ",", ";", "\n", "\r", " ", "\t", "\0", "#", "NA", "空"]
    texts = [
        "".join(text)
        for size in (1, 2, 3)
        for text in itertools.product(tokens, repeat=size)
    ]
    rows = sorted((text, text) for text in texts)
    columns = {"a": "string", "b": "string"}
    target = tmp_path / "export"
    for _ in range(2):
        df = frame(spark, columns, rows).repartition(3)
        csv_files.write_csv(df, str(target), "overwrite", separator)

    actual_df = csv_files.read_written_csv(
        spark, str(target), columns, separator, header=True
    )
    assert collect_sorted_rows(actual_df) == rows
    python_rows = []
    for path in target.glob("part-*"):
        with path.open(newline="", encoding="utf-8") as file:
            python_rows += [
                (row["a"], row["b"])
                for row in csv.DictReader(file, delimiter=separator)
            ]
    assert sorted(python_rows) == rows


def test_csv_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    write_text_file(unrelated_file, "keep me")
    for target in (tmp_path, unrelated_file):
        with pytest.raises(UnsafeTargetError, match=r"notes\.txt"):
            csv_files.write_csv(spark.range(1), str(target), "overwrite")
    assert unrelated_file.exists()


def test_csv_export_does_not_overwrite_its_input(spark, tmp_path):
    target = str(tmp_path / "an export")
    csv_files.write_csv(spark.range(1), target)
    with pytest.raises(UnsafeTargetError, match="being read"):
        csv_files.write_csv(csv_files.read_csv(spark, target), target, "overwrite")


@pytest.mark.parametrize("target", ["", "input", "input/below", "other/../input"])
def test_split_by_country_rejects_output_path_overlapping_input(
    spark, tmp_path, target
):
    write_parquet_source(
        tmp_path / "input" / "part-0.parquet",
        RAW_TEMPERATURE,
        [make_temperature_row("Peru")],
    )
    source = Source(str(tmp_path / "input"))
    with pytest.raises(UnsafeTargetError):
        country_folders.split_by_country(
            spark, source, f"file://{tmp_path}/{target}", "overwrite"
        )


def test_split_by_country_requires_country_column(spark, tmp_path):
    source = Source(
        write_text_file(tmp_path / "a.csv", "dt,City", "2001-01-01,Town"), "csv"
    )
    with pytest.raises(ColumnError, match="country"):
        country_folders.split_by_country(spark, source, str(tmp_path / "out"))


def test_split_by_country_preserves_raw_csv_values(spark, tmp_path):
    lines = [
        "Country,City,dt,AverageTemperature",
        "Peru, oLD ,1743-13,06.500",
        "Peru,b,,n/a",
    ]
    source = Source(write_text_file(tmp_path / "a.csv", *lines), "csv")
    country_folders.split_by_country(spark, source, str(tmp_path / "out"))
    part_files = (tmp_path / "out" / "Country=Peru").glob("part-*")
    written_lines = sorted(
        line for path in part_files for line in path.read_text().splitlines()
    )
    assert written_lines == [",n/a,,b,,", "1743-13,06.500,, oLD ,,"]


def test_country_partitions_support_overwrite_append_and_pruning(spark, tmp_path):
    countries = ["Peru", "peru", "007", "A/B, {C} [D] 5%"]
    rows = [make_temperature_row(country, -math.inf) for country in [*countries, None]]
    source = write_parquet_source(tmp_path / "in", RAW_TEMPERATURE, rows)
    root = str(tmp_path / "in2")
    for _ in range(2):
        country_folders.split_by_country(spark, source, root, "overwrite")
    mtimes_before = get_data_file_mtimes(root)
    append_df = frame(spark, RAW_TEMPERATURE.columns, [make_temperature_row("Chile")])
    country_folders.write_country_folders(append_df, root, "append")

    assert mtimes_before.items() < get_data_file_mtimes(root).items()
    assert country_folders.read_country_folders(spark, root).count() == 6
    for country in countries:
        country_df = country_folders.read_country_folders(spark, root, country)
        assert collect_sorted_rows(country_df) == [
            make_temperature_row(country, -math.inf)
        ]
        assert len(country_df.inputFiles()) == 1
    with pytest.raises(MissingSourceError, match="Atlantis"):
        country_folders.read_country_folders(spark, root, "Atlantis")


@pytest.mark.usefixtures("like_a_cluster")
def test_skewed_country_partition_is_written_by_multiple_tasks(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    rows = [make_temperature_row("Peru", n / 7) for n in range(20_000)] + [
        make_temperature_row("Chile")
    ]
    df = frame(spark, RAW_TEMPERATURE.columns, rows).repartition(8)
    country_folders.write_country_folders(df, str(tmp_path), "append")
    partition_dirs = [name.split("/")[0] for name in get_data_file_mtimes(tmp_path)]
    assert partition_dirs.count("Country=Peru") > 2
    assert partition_dirs.count("Country=Chile") == 1


def test_unclosed_quote_in_temperature_delivery_drops_no_rows(spark, tmp_path):
    lines = ['2014-01-01,1,2,"Open\r', "2014-02-01,x,3\r"]
    write_text_file(tmp_path / "Country=C%C3%B4te" / "a.csv", *lines)
    df = country_folders.read_delivered_folders(spark, str(tmp_path))
    assert collect_sorted_rows(df.drop("city", "latitude", "longitude")) == [
        ("2014-01-01", 1, 2, "Côte"),
        ("2014-02-01", None, 3, "Côte"),
    ]


def test_unclosed_quote_in_archived_file_drops_no_rows(spark, tmp_path):
    lines = [f"2014-01-01,{n},0.1,Town,1N,2E" for n in range(100)]
    lines[52] = '2014-01-01,52,0.1,"Town,1N,2E'
    archive_rows = [
        ("temperature/Country=United States/a.csv", *line)
        for line in enumerate(lines, 1)
    ]
    write_parquet_source(tmp_path / "csv_lines.parquet", LINE_ARCHIVE, archive_rows)
    df = queries.scan_csv_schema(spark, str(tmp_path))
    assert collect_sorted_rows(df, "average_temperature") == [(n,) for n in range(100)]


def test_carriage_return_in_quoted_field_is_preserved(spark, tmp_path):
    write_text_file(
        tmp_path / "cities" / "a.csv", "City;State;State Code\r", '"x\ry";S;NA\r'
    )
    cities_df = read_delivery(spark, str(tmp_path / "cities"), RAW_DEMOGRAPHIC).rows()
    assert collect_sorted_rows(cities_df, "city", "state_code") == [("x\ry", "NA")]
    write_text_file(
        tmp_path / "sites" / "Country=Peru" / "a.csv", '2014-01-01,1,2,"x\ry",1S,2W\r'
    )
    sites_df = country_folders.read_delivered_folders(spark, str(tmp_path / "sites"))
    assert collect_sorted_rows(sites_df, "city", "longitude") == [("x\ry", "2W")]


def test_hidden_and_empty_files_are_reported(spark, tmp_path):
    for name in ("a b.csv", "_b.csv", "deep/.c.csv"):
        write_text_file(tmp_path / name, "City;State;State Code", "A;S;NA")
    for name in ("d d.csv", "_SUCCESS"):
        write_text_file(tmp_path / name)
    delivery = read_delivery(spark, str(tmp_path), RAW_DEMOGRAPHIC)

    name = "url_decode(substring_index(file_path, '/', -1))"
    skipped = [
        (".c.csv", "hidden_name"),
        ("_b.csv", "hidden_name"),
        ("d d.csv", "empty_file"),
    ]
    assert collect_sorted_rows(delivery.rejects(), name, "reason") == skipped
    assert collect_sorted_rows(check_files(delivery), name, "status") == sorted(
        [*skipped, ("a b.csv", "ok")]
    )


def test_delivery_parses_each_file_with_its_own_header(spark, tmp_path):
    header_with_bom = "\ufeffCity;State;State Code;Count"
    write_text_file(tmp_path / "a.csv", header_with_bom, "A;S;NA;1", "", "B", "C;;;;x")
    write_text_file(
        tmp_path / "b.csv", ';"State Code";Count;City;State\r', "0;007;many;D;S\r"
    )
    write_text_file(tmp_path / "c.csv", "City;Count", "E;5")
    write_text_file(tmp_path / "d.csv", "City;State;State Code")
    delivery = read_delivery(spark, str(tmp_path), RAW_DEMOGRAPHIC)

    assert collect_sorted_rows(delivery.rows(), "city", "state_code", "count") == [
        ("A", "NA", 1),
        ("B", None, None),
        ("D", "007", None),
    ]
    assert collect_sorted_rows(
        delivery.rejects(), "right(file_path, 5)", "reason", "line_text"
    ) == [
        ("a.csv", "too_many_fields", "C;;;;x"),
        ("c.csv", "missing_columns: State,State Code", "City;Count"),
    ]
    assert collect_sorted_rows(
        check_files(delivery), "right(file_path, 5)", "* EXCEPT (file_path)"
    ) == [
        ("a.csv", "ok", "", 3, 1, 1),
        ("b.csv", "ok", "", 1, 0, 0),
        ("c.csv", "missing_columns", "State,State Code", 1, 0, 0),
        ("d.csv", "empty", "", 0, 0, 0),
    ]


def test_delivery_applies_header_across_input_partitions(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    lines = [f"{n};Salt Lake City;S;NA" for n in range(1000)]
    write_text_file(tmp_path / "a.csv", "Count;City;State;State Code", *lines)
    df = read_delivery(spark, str(tmp_path), RAW_DEMOGRAPHIC).rows()
    assert df.rdd.getNumPartitions() > 8
    assert collect_sorted_rows(df, "count") == [(n,) for n in range(1000)]


def test_unpack_delivery_splits_large_file_into_chunks_with_headers(spark, tmp_path):
    lines = ["City;State;State Code", *(f"{n};S;NA" for n in range(25))]
    archive_rows = [("demographic/a.csv", n, line) for n, line in enumerate(lines, 1)]
    archive_df = frame(spark, LINE_ARCHIVE.columns, archive_rows[::-1]).repartition(4)
    line_archive.unpack_delivery(
        archive_df, RAW_DEMOGRAPHIC, str(tmp_path / "out"), lines_per_file=10
    )
    chunks = [
        path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*"))
    ]
    assert [chunk[0] for chunk in chunks] == [lines[0]] * 3
    assert [line for chunk in chunks for line in chunk[1:]] == lines[1:]
