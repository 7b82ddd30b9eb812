"""Durable commit log of the completed loads for a warehouse table."""

import json
from collections import deque
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from landfall.errors import LoadError
from landfall.sources.paths import Notes

ENTRIES_PER_VOLUME = 256

# The table's partition column values, followed by the id of the load that wrote the partition.
Partition = tuple[str, ...]


@dataclass(frozen=True)
class Load:
    """A single write to a table, with the partitions that it adds and replaces.

    `key` is a caller-supplied idempotency key, such as a run or micro-batch id. A restarted job
    uses it to check whether that work is already committed. `built_from` holds the upstream table
    versions that a derived table reflects as of this load.
    """

    table: str
    number: int
    load_id: str
    rows: int
    next_id: int
    key: str | None = None
    added: tuple[Partition, ...] = ()
    replaced: tuple[Partition, ...] = ()
    drops_table: bool = False
    built_from: Mapping[str, int] = field(default_factory=dict)


class LoadLog:
    """Commit log stored in the table's folder, with one numbered file per completed load.

    Streaming adds an entry per micro-batch. To avoid opening every file on restart, each block of
    `ENTRIES_PER_VOLUME` entries is also compacted into one volume file. The original entries are
    kept, so a missing volume only slows down log replay.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Notes(spark, folder)
        self._by_key: dict[str, Load] = {}
        self._recent: deque[Load] = deque(maxlen=ENTRIES_PER_VOLUME)
        self.partitions: set[Partition] = set()
        self.replaced: set[Partition] = set()
        self.latest: Load | None = None
        self.last_replacing = 0
        self.built_from: Mapping[str, int] = {}
        self.refresh()

    def refresh(self) -> bool:
        """Apply the entries added since the last refresh; return False if there are none."""
        previous_latest = self.latest
        while loads := self._read(_format_file_name(self.next_number)):
            if self.next_number % ENTRIES_PER_VOLUME == 1:
                loads = self._read(_volume_name(self.next_number)) or loads
            for load in loads:
                self._apply(load)
        return self.latest is not previous_latest

    def is_intact(self) -> bool:
        """Check that the latest cached entry matches storage, to detect a deleted table folder."""
        return self.latest is None or self._read(
            _format_file_name(self.latest.number)
        ) == [self.latest]

    @property
    def next_number(self) -> int:
        return self.latest.number + 1 if self.latest else 1

    @property
    def next_id(self) -> int:
        """The next surrogate key, greater than every id the table has generated so far."""
        return self.latest.next_id if self.latest else 1

    def find(self, key: str | None) -> Load | None:
        return self._by_key.get(key)

    def record(self, load: Load) -> None:
        """Commit a load; raise `LoadError` if a concurrent load has committed since it started."""
        if not self._folder.create(
            _format_file_name(load.number), _serialize_loads([load])
        ):
            raise LoadError(
                f"Table {load.table} was changed by another load; run this one again"
            )
        self._apply(load)
        if load.number % ENTRIES_PER_VOLUME == 0:
            self._folder.create(
                _volume_name(self._recent[0].number), _serialize_loads(self._recent)
            )

    def _read(self, name: str) -> list[Load]:
        return [*map(_deserialize_load, (self._folder.read(name) or "").splitlines())]

    def _apply(self, load: Load) -> None:
        self.latest = load
        self._recent.append(load)
        self.partitions.difference_update(load.replaced)
        self.partitions.update(load.added)
        self.replaced.update(load.replaced)
        if load.replaced:
            self.last_replacing = load.number
        if load.built_from or load.drops_table:
            self.built_from = load.built_from
        if load.drops_table:
            self._by_key.clear()
        if load.key is not None:
            self._by_key[load.key] = load


def _format_file_name(load_number: int) -> str:
    return f"{load_number:010d}.json"


def _volume_name(first_load_number: int) -> str:
    return f"volume-{first_load_number:010d}.jsonl"


def _serialize_loads(loads: Iterable[Load]) -> str:
    return "\n".join(json.dumps(asdict(load)) for load in loads)


def _deserialize_load(line: str) -> Load:
    entry = json.loads(line)
    for name in ("added", "replaced"):
        entry[name] = tuple(map(tuple, entry[name]))
    return Load(**entry)
