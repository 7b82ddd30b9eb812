import math

import pytest

from landfall.operators import partitioning
from landfall.plans.records import merge
from landfall.plans.records.merge import CURRENT_RECORDS
from landfall.plans.records.queries import upsert_immigration
from landfall.plans.records.summaries import MONTHLY_SUMMARY
from landfall.plans.records.versions import (
    current_records,
    deduplicate_by_id_range,
    build_record_history,
)
from landfall.schemas import IMMIGRATION, RAW_IMMIGRATION, RAW_IMMIGRATION_UPDATES
from tests.builders import (
    simulate_restart,
    arrivals,
    get_data_file_mtimes,
    write_parquet_source,
    record,
    collect_sorted_rows,
    to_sas_date,
)
from tests.faults import Stopped, inject_failure_before_commit

MAY_ARRIVAL = {"i94mon": 5, "arrdate": to_sas_date("2016-05-02")}
JUNE_ARRIVAL = {"i94mon": 6, "arrdate": to_sas_date("2016-06-02")}


@pytest.fixture
def stocked(spark, warehouse):
    initial_df = arrivals(
        spark, record(1), record(2, **MAY_ARRIVAL), record(2, **MAY_ARRIVAL)
    )
    merge.insert_new_records(warehouse, initial_df)
    return warehouse


@pytest.fixture
def delivery(spark):
    """Return a batch with record 1 reopened in June, a stale record 2 and a new May record 3."""
    return arrivals(
        spark,
        record(1, dtadfile="20160701", depdate=None, i94addr=None, **JUNE_ARRIVAL),
        record(2, dtadfile="20160101", **JUNE_ARRIVAL),
        record(3, **MAY_ARRIVAL),
    )


def get_may_partition_files(warehouse):
    return get_data_file_mtimes(
        f"{warehouse.folder(CURRENT_RECORDS)}/arrival_year=2016/arrival_month=5"
    )


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"dtadfile": "20160412", "depdate": None}, {"dtadfile": "20160411"}),
        ({"dtadfile": "unknown"}, {"dtadfile": "09990101"}),
        ({"depdate": to_sas_date("2016-04-21"), "i94yr": 1}, {}),
        ({"i94port": ""}, {"i94port": None}),
        ({"i94port": "a"}, {"i94port": "Z"}),
        ({"count": math.nan}, {"count": math.inf}),
    ],
)
def test_record_version_precedence(spark, winner, loser):
    versions_df = arrivals(
        spark, record(1, visatype="A", **winner), record(1, visatype="Z", **loser)
    )
    assert collect_sorted_rows(current_records(versions_df), "visatype") == [("A",)]


@pytest.mark.parametrize("kept", ["true", "cicid IS NULL", "cicid = 7", "false"])
def test_deduplicate_by_id_range_matches_current_records(spark, monkeypatch, kept):
    monkeypatch.setattr(partitioning, "MIN_RANGE_ROWS", 1)
    versions_df = arrivals(
        spark,
        record(0),
        record(0, dtadfile="20160701", i94addr=None, **JUNE_ARRIVAL),
        record(0, dtadfile=None, i94yr=None, count=math.nan),
    )
    ids = ["NULL", 1 - 2**63, -1, 0, *[7] * 20, 8, 2**60, 2**60 + 1, 2**63 - 1]
    explode_ids_expr = f"explode(array({', '.join(map(str, ids))})) AS cicid"
    df = versions_df.selectExpr(explode_ids_expr, "* EXCEPT (cicid)").filter(kept)
    assert collect_sorted_rows(deduplicate_by_id_range(df)) == collect_sorted_rows(
        current_records(df)
    )


def test_empty_initial_batch_inserts_nothing(spark, warehouse):
    assert merge.insert_new_records(warehouse, arrivals(spark, record(None))).rows == 0
    assert warehouse.is_empty(CURRENT_RECORDS)


def test_reverting_to_earlier_values_creates_new_version(spark):
    filings = [
        ("20160411", "NA"),
        ("20160412", "NA"),
        ("20160413", None),
        ("20160414", "NA"),
    ]
    df = arrivals(
        spark, *(record(1, dtadfile=day, i94addr=state) for day, state in filings)
    )
    history_df = build_record_history(df)
    assert collect_sorted_rows(
        history_df, "version", "addr_code", "day(valid_from)", "day(valid_to)"
    ) == [
        (1, "NA", 11, 13),
        (2, None, 13, 14),
        (3, "NA", 14, None),
    ]


def test_upsert_preserves_ids_and_rewrites_only_partitions_with_updates(
    stocked, delivery
):
    ids = dict(collect_sorted_rows(stocked.read(CURRENT_RECORDS), "cicid", "id"))
    may_files_before = get_may_partition_files(stocked)
    changes = merge.upsert_delivery(stocked, delivery)

    assert collect_sorted_rows(changes.frame, "cicid", "action") == [
        (1, "updated"),
        (3, "inserted"),
    ]
    stored_rows = collect_sorted_rows(
        stocked.read(CURRENT_RECORDS), "cicid", "arrival_month", "addr_code", "id"
    )
    assert stored_rows[:2] == [(1, 6, None, ids[1]), (2, 5, "NA", ids[2])]
    assert len(stored_rows) == 3 and stored_rows[2][3] not in ids.values()
    assert (
        may_files_before
        and may_files_before.items() < get_may_partition_files(stocked).items()
    )

    files_before_rerun = get_data_file_mtimes(stocked.root)
    assert merge.upsert_delivery(stocked, delivery).rows == 0
    assert get_data_file_mtimes(stocked.root) == files_before_rerun


def test_upsert_of_empty_batch_is_noop(spark, stocked):
    assert merge.upsert_delivery(stocked, arrivals(spark, record(None))).rows == 0
    assert stocked.read(CURRENT_RECORDS).count() == 2


@pytest.mark.parametrize(
    ("stored", "sent", "action"), [(1, None, "kept"), (None, 1, "inserted")]
)
def test_upsert_handles_empty_source_or_target(spark, tmp_path, stored, sent, action):
    for table, cicid in ((RAW_IMMIGRATION, stored), (RAW_IMMIGRATION_UPDATES, sent)):
        write_parquet_source(tmp_path / f"{table.name}.parquet", table, [record(cicid)])
    assert collect_sorted_rows(
        upsert_immigration(spark, str(tmp_path)), "cicid", "action"
    ) == [(1, action)]


@pytest.mark.parametrize(
    "table", [CURRENT_RECORDS, MONTHLY_SUMMARY.table], ids=lambda t: t.name
)
def test_interrupted_upsert_can_be_retried(stocked, delivery, table):
    merge.refresh_summary(stocked, MONTHLY_SUMMARY)
    inject_failure_before_commit(stocked, table)
    with pytest.raises(Stopped):
        merge.upsert_delivery(stocked, delivery, [MONTHLY_SUMMARY])

    for _ in range(2):
        restarted = simulate_restart(stocked)
        merge.upsert_delivery(restarted, delivery, [MONTHLY_SUMMARY])
        assert collect_sorted_rows(restarted.read(CURRENT_RECORDS), "cicid") == [
            (1,),
            (2,),
            (3,),
        ]
        assert collect_sorted_rows(restarted.read(MONTHLY_SUMMARY.table)) == [
            ("2016-05", "NA", 2, 2),
            ("2016-06", None, 1, 0),
        ]


def test_insert_skips_records_present_in_any_partition(stocked, delivery):
    files_before = get_data_file_mtimes(stocked.root)
    assert merge.insert_new_records(stocked, delivery).rows == 1
    assert merge.insert_new_records(stocked, delivery).rows == 0
    stored_rows = collect_sorted_rows(
        stocked.read(CURRENT_RECORDS), "cicid", "arrival_month"
    )
    assert stored_rows == [(1, 4), (2, 5), (3, 5)]
    new_files = get_data_file_mtimes(stocked.root).items() - files_before.items()
    assert ["arrival_month=5" in name for name, _ in new_files] == [True]


def test_upsert_merges_pending_immigration_loads_first(spark, warehouse, delivery):
    warehouse.write(
        IMMIGRATION, arrivals(spark, record(1), record(2, **MAY_ARRIVAL), record(4))
    )
    changes = merge.upsert_delivery(warehouse, delivery, [MONTHLY_SUMMARY])
    assert collect_sorted_rows(changes.frame, "cicid", "action") == [
        (1, "updated"),
        (3, "inserted"),
    ]

    for batch in (
        [record(4, dtadfile="20160801", **JUNE_ARRIVAL), record(5)],
        [record(5)],
    ):
        warehouse.write(IMMIGRATION, arrivals(spark, *batch))
        assert (
            merge.upsert_delivery(
                simulate_restart(warehouse), delivery, [MONTHLY_SUMMARY]
            ).rows
            == 0
        )
    stored_rows = collect_sorted_rows(
        warehouse.read(CURRENT_RECORDS), "cicid", "arrival_month"
    )
    assert stored_rows == [(1, 6), (2, 5), (3, 5), (4, 6), (5, 4)]
    assert collect_sorted_rows(
        warehouse.read(MONTHLY_SUMMARY.table), "sum(records)"
    ) == [(5,)]
