import pytest

from landfall.sources import load_log
from landfall.sources.load_log import Load, LoadLog
from landfall.sources.paths import Notes
from tests.faults import Stopped


@pytest.fixture(autouse=True)
def short_volumes(monkeypatch):
    monkeypatch.setattr(load_log, "ENTRIES_PER_VOLUME", 10)


def batch(number):
    """Build a load that adds one partition. Even batches also replace the previous partition."""
    added = ((str(number),),)
    replaced = () if number % 2 else ((str(number - 1),),)
    return Load(
        "things",
        number,
        str(number),
        1,
        number + 1,
        f"batch\n{number}",
        added,
        replaced,
    )


def assert_log_has_batches(log, num_batches):
    assert log.partitions == {(str(number),) for number in range(2, num_batches + 1, 2)}
    assert all(log.find(batch(n).key) == batch(n) for n in range(1, num_batches + 1))
    assert log.latest == batch(num_batches) and log.is_intact()


def test_restart_reads_compacted_volumes_instead_of_every_entry(
    spark, tmp_path, monkeypatch
):
    for batch_numbers in (range(1, 16), range(16, 43)):
        writer = LoadLog(spark, str(tmp_path))
        for number in batch_numbers:
            writer.record(batch(number))

    read_calls, original_read = [], Notes.read
    monkeypatch.setattr(
        Notes,
        "read",
        lambda self, name: read_calls.append(name) or original_read(self, name),
    )
    restarted_log = LoadLog(spark, str(tmp_path))
    # Five volumes at two reads each (first entry and volume lookup), then entry 42 and a probe for 43.
    assert len(read_calls) == 5 * 2 + 2
    assert_log_has_batches(restarted_log, 42)


def test_failure_before_volume_write_loses_no_entries(spark, tmp_path, monkeypatch):
    def raise_stopped(_):
        raise Stopped

    writer = LoadLog(spark, str(tmp_path))
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(load_log, "_volume_name", raise_stopped)
        for number in range(1, 11):
            writer.record(batch(number))

    writer = LoadLog(spark, str(tmp_path))
    for number in range(11, 23):
        writer.record(batch(number))
    assert_log_has_batches(LoadLog(spark, str(tmp_path)), 22)
