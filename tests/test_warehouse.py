import pytest

from landfall.errors import ColumnError, LoadError, UnsafeTargetError
from landfall.schemas import Table
from landfall.sources.compaction import compact
from landfall.sources.load_log import LoadLog
from landfall.sources.warehouse import Warehouse, create_scratch_warehouse
from tests.builders import simulate_restart, get_data_file_mtimes, collect_sorted_rows
from tests.faults import Stopped, inject_failure_before_commit, inject_task_failures

THINGS = Table("things", {"n": "int", "note": "string"}, generated_id=True)
YEAR_PARTITIONED_TABLE = Table(
    "by_year", {"year": "int", "n": "int"}, generated_id=True, partitioned_by=("year",)
)


@pytest.fixture
def numbers(spark):
    return lambda *values: spark.sql(
        f"SELECT explode(array({', '.join(map(str, values))})) AS n"
    )


def test_new_table_is_empty_with_declared_schema(warehouse):
    assert not warehouse.exists(THINGS)
    df = warehouse.read(THINGS)
    assert df.dtypes == [("id", "bigint"), ("n", "int"), ("note", "string")]
    assert df.count() == 0


def test_append_resolves_columns_by_name_preserves_files_and_keeps_ids_unique(
    warehouse, numbers
):
    assert warehouse.write(THINGS, numbers(1, 1, 1, 1).repartition(3)).rows == 4
    rows_before = collect_sorted_rows(warehouse.read(THINGS))
    files_before = get_data_file_mtimes(warehouse.root)
    warehouse.write(THINGS, numbers(2, 2).selectExpr("'x' AS note", "n").repartition(2))

    rows = collect_sorted_rows(warehouse.read(THINGS))
    assert rows[:4] == rows_before
    assert [row[1:] for row in rows] == [(1, None)] * 4 + [(2, "x")] * 2
    assert len({row[0] for row in rows}) == 6
    assert files_before.items() <= get_data_file_mtimes(warehouse.root).items()


@pytest.mark.parametrize("column", ["surplus", "id"])
def test_write_rejects_unexpected_column(warehouse, numbers, column):
    with pytest.raises(ColumnError, match=column):
        warehouse.write(THINGS, numbers(1).selectExpr("n", f"1 AS {column}"))


def test_write_with_committed_idempotency_key_is_skipped(warehouse, numbers):
    first_load = warehouse.write(THINGS, numbers(1), key="monday")
    assert (
        simulate_restart(warehouse).write(THINGS, numbers(2), key="monday")
        == first_load
    )
    assert collect_sorted_rows(simulate_restart(warehouse).read(THINGS), "n") == [(1,)]


def test_uncommitted_load_is_never_visible(warehouse, numbers):
    warehouse.stage(THINGS, numbers(1), key="monday")
    assert get_data_file_mtimes(warehouse.root)
    assert warehouse.read(THINGS).count() == 0
    restarted = simulate_restart(warehouse)
    restarted.write(THINGS, numbers(2), key="monday")
    assert collect_sorted_rows(restarted.read(THINGS), "n") == [(2,)]


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, warehouse):
    load = warehouse.write(
        THINGS, inject_task_failures(spark.range(0, 60_000, 1, 2).toDF("n"))
    )
    stored_df = warehouse.read(THINGS)
    assert collect_sorted_rows(stored_df, "count(*)", "count(DISTINCT id)") == [
        (60_000, 60_000)
    ]
    assert load.rows == 60_000


def test_failed_overwrite_preserves_existing_rows(spark, warehouse, numbers):
    warehouse.write(THINGS, numbers(1))
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "IF(id = 7, raise_error('lost task'), id) AS n"
    )
    with pytest.raises(Exception, match="lost task"):
        warehouse.write(THINGS, failing_df, "overwrite")
    assert collect_sorted_rows(warehouse.read(THINGS), "n") == [(1,)]
    warehouse.write(THINGS, numbers(2), "overwrite")
    assert collect_sorted_rows(simulate_restart(warehouse).read(THINGS), "n") == [(2,)]


def test_next_job_recovers_from_crash_between_log_commit_and_catalog_update(
    spark, warehouse, numbers
):
    warehouse.write(THINGS, numbers(1))
    staged_load = warehouse.stage(THINGS, numbers(2), "overwrite")
    LoadLog(spark, f"{warehouse.folder(THINGS)}/_loads").record(staged_load)
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read(THINGS), "n") == [
        (2,)
    ]


@pytest.mark.parametrize(("steps_done", "seen"), [(0, 1), (1, 1), (2, 1), (3, 2)])
def test_interrupted_publish_is_atomic_for_sql_readers(
    spark, warehouse, numbers, monkeypatch, steps_done, seen
):
    warehouse.write(THINGS, numbers(1))
    original_sql, alter_statements = spark.sql, []

    def failing_sql(statement):
        if statement.startswith("ALTER"):
            if len(alter_statements) == steps_done:
                raise Stopped
            alter_statements.append(statement)
        return original_sql(statement)

    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(spark, "sql", failing_sql)
        warehouse.write(THINGS, numbers(2), "overwrite")
    assert collect_sorted_rows(warehouse.sql("SELECT n FROM things")) == [(seen,)]
    assert collect_sorted_rows(warehouse.read(THINGS), "n") == [(2,)]
    assert collect_sorted_rows(warehouse.sql("SELECT n FROM things")) == [(2,)]


def test_concurrent_write_conflict_rejects_later_commit(warehouse, numbers):
    staged_load = warehouse.stage(THINGS, numbers(1))
    simulate_restart(warehouse).write(THINGS, numbers(2))
    with pytest.raises(LoadError, match="another load"):
        warehouse.publish(staged_load)
    warehouse.write(THINGS, numbers(1))
    assert collect_sorted_rows(warehouse.read(THINGS), "id", "n") == [(1, 2), (2, 1)]


def test_reader_sees_later_commits_from_other_writers(warehouse, numbers):
    assert warehouse.read(THINGS).count() == 0
    writer = simulate_restart(warehouse)
    for value, mode in [(1, "append"), (2, "overwrite"), (3, "append")]:
        writer.write(THINGS, numbers(value), mode)
    assert collect_sorted_rows(warehouse.read(THINGS), "n") == [(2,), (3,)]


def test_partition_rewrite_preserves_ids_and_other_partitions(warehouse, numbers):
    warehouse.write(
        YEAR_PARTITIONED_TABLE, numbers(-1, 2, 3).selectExpr("n", "n AS year")
    )
    ids = dict(collect_sorted_rows(warehouse.read(YEAR_PARTITIONED_TABLE), "n", "id"))
    untouched_files = get_data_file_mtimes(
        f"{warehouse.folder(YEAR_PARTITIONED_TABLE)}/year=3"
    )
    updated_df = (
        warehouse.read(YEAR_PARTITIONED_TABLE)
        .filter("year < 3")
        .selectExpr("id", "n", "2 AS year")
    )
    warehouse.publish(
        warehouse.stage_rewrite(YEAR_PARTITIONED_TABLE, updated_df, [(-1,), (2,)])
    )
    expected = sorted([(ids[-1], 2, -1), (ids[2], 2, 2), (ids[3], 3, 3)])
    assert collect_sorted_rows(warehouse.read(YEAR_PARTITIONED_TABLE)) == expected
    assert (
        collect_sorted_rows(simulate_restart(warehouse).read(YEAR_PARTITIONED_TABLE))
        == expected
    )
    assert (
        get_data_file_mtimes(f"{warehouse.folder(YEAR_PARTITIONED_TABLE)}/year=3")
        == untouched_files
    )


def test_compaction_preserves_rows_ids_and_idempotency_keys(warehouse, numbers):
    for value in range(3):
        warehouse.write(THINGS, numbers(value), key=f"batch {value}")
    rows_before = collect_sorted_rows(warehouse.read(THINGS))
    compact(warehouse, THINGS)
    warehouse.write(THINGS, numbers(2), key="batch 2")
    assert collect_sorted_rows(warehouse.read(THINGS)) == rows_before
    assert len(get_data_file_mtimes(warehouse.root)) == 1


def test_compaction_targets_file_size_skips_compact_partitions_and_is_retryable(
    spark, warehouse
):
    for year_expr in ("1 + id % 2", *["1"] * 7):
        df = spark.range(5000).selectExpr(
            f"int({year_expr}) AS year", "hash(id, rand()) AS n"
        )
        warehouse.write(YEAR_PARTITIONED_TABLE, df)
    rows_before = collect_sorted_rows(warehouse.read(YEAR_PARTITIONED_TABLE))
    untouched_files = get_data_file_mtimes(f"{warehouse.root}/by_year/year=2")
    ((partition_bytes,),) = collect_sorted_rows(
        warehouse.files(YEAR_PARTITIONED_TABLE).filter("year = 1"), "sum(file_size)"
    )

    failing_warehouse = simulate_restart(warehouse)
    inject_failure_before_commit(failing_warehouse, YEAR_PARTITIONED_TABLE)
    with pytest.raises(Stopped):
        compact(failing_warehouse, YEAR_PARTITIONED_TABLE, partition_bytes // 2 + 1)
    assert (
        compact(warehouse, YEAR_PARTITIONED_TABLE, partition_bytes // 2 + 1).rows
        == 37_500
    )
    assert collect_sorted_rows(warehouse.read(YEAR_PARTITIONED_TABLE)) == rows_before
    assert collect_sorted_rows(warehouse.files(YEAR_PARTITIONED_TABLE), "year") == [
        (1,),
        (1,),
        (2,),
    ]
    assert get_data_file_mtimes(f"{warehouse.root}/by_year/year=2") == untouched_files
    assert compact(warehouse, YEAR_PARTITIONED_TABLE, partition_bytes // 2 + 1) is None


def test_rejects_existing_database_with_different_location(spark, tmp_path, numbers):
    Warehouse(spark, str(tmp_path / "first one"), "shared").write(THINGS, numbers(1))
    assert (
        Warehouse(spark, str(tmp_path / "first one"), "shared").read(THINGS).count()
        == 1
    )
    with pytest.raises(UnsafeTargetError, match="first one"):
        Warehouse(spark, str(tmp_path / "second"), "shared")


def test_drop_deletes_table_files_and_preserves_other_tables(warehouse, numbers):
    warehouse.write(THINGS, numbers(1))
    warehouse.write(YEAR_PARTITIONED_TABLE, numbers(1).selectExpr("n AS year"))
    warehouse.drop(THINGS)
    warehouse.drop(THINGS)
    assert not warehouse.exists(THINGS)
    assert not get_data_file_mtimes(warehouse.folder(THINGS))
    assert (
        warehouse.read(THINGS).count(),
        warehouse.read(YEAR_PARTITIONED_TABLE).count(),
    ) == (0, 1)


def test_drop_retains_files_from_earlier_runs_and_lists_them_as_unused(
    warehouse, numbers
):
    earlier_load = warehouse.write(THINGS, numbers(1))
    restarted = simulate_restart(warehouse)
    restarted.write(THINGS, numbers(2))
    restarted.drop(THINGS)
    orphaned_dir = f"{warehouse.folder(THINGS)}/load_id={earlier_load.load_id}"
    assert restarted.unused_folders(THINGS) == [orphaned_dir]


def test_writer_detects_table_dropped_by_another_instance(spark, numbers):
    warehouse = create_scratch_warehouse(spark)
    warehouse.write(THINGS, numbers(1))
    Warehouse(spark, warehouse.root).drop(THINGS)
    warehouse.write(THINGS, numbers(2))
    assert collect_sorted_rows(simulate_restart(warehouse).read(THINGS), "n") == [(2,)]


def test_dropped_rows_do_not_reappear_after_restart(warehouse, numbers):
    warehouse.write(THINGS, numbers(1), key="monday")
    for _ in range(2):
        warehouse.drop(THINGS)
    assert not warehouse.exists(THINGS)
    restarted = simulate_restart(warehouse)
    assert restarted.read(THINGS).count() == 0
    assert restarted.completed(THINGS, "monday") is None


def test_unreferenced_files_are_retained_and_listed_as_unused(warehouse, numbers):
    df = numbers(1).selectExpr("n AS year")
    failed_load = warehouse.stage(YEAR_PARTITIONED_TABLE, df)
    overwritten_load = warehouse.write(YEAR_PARTITIONED_TABLE, df)
    warehouse.write(YEAR_PARTITIONED_TABLE, df, "overwrite")
    warehouse.stage(YEAR_PARTITIONED_TABLE, df)
    assert len(get_data_file_mtimes(warehouse.root)) == 4
    assert set(warehouse.unused_folders(YEAR_PARTITIONED_TABLE)) == {
        f"{warehouse.folder(YEAR_PARTITIONED_TABLE)}/year=1/load_id={load.load_id}"
        for load in (failed_load, overwritten_load)
    }


def test_manually_added_partitions_are_preserved(spark, warehouse, numbers):
    warehouse.write(THINGS, numbers(1))
    warehouse.sql("INSERT INTO things_partitions VALUES (0, 2, NULL, 'by hand')")
    reopened = Warehouse(spark, warehouse.root)
    assert collect_sorted_rows(reopened.read(THINGS), "n") == [(1,), (2,)]
    assert reopened.unused_folders(THINGS) == []


def test_sql_resolves_table_names_and_preserves_current_database(
    spark, warehouse, numbers
):
    warehouse.write(THINGS, numbers(4, 5))
    restarted = simulate_restart(warehouse)
    restarted.attach([THINGS, YEAR_PARTITIONED_TABLE])
    assert collect_sorted_rows(restarted.sql("SELECT sum(n) FROM things")) == [(9,)]
    assert not restarted.exists(YEAR_PARTITIONED_TABLE)
    assert spark.catalog.currentDatabase() == "default"
