"""Read captures from WARC files. Each task streams whole files, one record at a time."""

from collections.abc import Iterable, Iterator
from datetime import datetime
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.llm.groups import get_shuffle_partitions
from landfall.llm.storage import open_file
from landfall.llm.warc.records import (
    WarcRecord,
    read_records,
    sha1_digest,
    parse_message,
)
from landfall.llm.warc.urls import url_key
from landfall.llm.warc.writing import MANIFEST_DIR
from landfall.sources import paths

_BATCH_BYTES = 8 * 2**20
_BATCH_ROWS = 10_000


class Capture(NamedTuple):
    """A response or revisit record. The first four fields form a unique sort key."""

    url_key: str
    captured_at: datetime
    path: str
    offset: int
    length: int
    url: str
    record_id: str | None
    record_type: str
    page_id: int | None
    refers_to: int | None
    payload_bytes: int | None
    payload_digest: str | None


CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def read_archive_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Return the `path`, `records` and `bytes` of each file `write_archives` wrote to a directory."""
    return spark.read.parquet(paths.escape_glob(f"{directory}/{MANIFEST_DIR}"))


def read_archives(archives_df: DataFrame) -> DataFrame:
    """Read the files listed in `path` into one row per `Capture`, with its stored `payload`.

    A revisit has the size and digest of the full payload, but its `payload` is null. Other record
    types are skipped. A corrupt file fails the job with an error giving the path and byte offset.
    """
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches):
        rows, buffered_bytes = [], 0
        for capture, payload in iter_captures(batches):
            rows.append((*capture, payload))
            buffered_bytes += len(payload or b"")
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield to_record_batch(rows, schema)
                rows, buffered_bytes = [], 0
        yield to_record_batch(rows, schema)

    return distribute_paths(archives_df).mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def distribute_paths(archives_df: DataFrame) -> DataFrame:
    """Deduplicate the non-null paths and distribute them evenly across partitions."""
    paths_df = archives_df.select("path").dropna().distinct()
    return paths_df.repartition(get_shuffle_partitions(archives_df))


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def iter_captures(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[Capture, bytes | None]]:
    """Yield each capture and its stored payload from the files in the batches' `path` column."""
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_file(path) as file, pa.BufferedInputStream(
            file, _BATCH_BYTES
        ) as stream:
            try:
                for record in read_records(stream):
                    if record.fields.get("warc-type") in ("response", "revisit"):
                        yield _parse_capture(path, record)
            except ValueError as error:
                raise ValueError(f"{path}: {error}") from error


def _parse_capture(path: str, record: WarcRecord) -> tuple[Capture, bytes | None]:
    warc_headers = record.fields
    http_headers = {}
    payload = record.block
    if warc_headers.get("content-type", "").startswith("application/http"):
        _, http_headers, payload = parse_message(record.block)
    if warc_headers["warc-type"] == "response":
        payload_size = len(payload)
        digest = sha1_digest(payload)
    else:
        payload = None
        payload_size = _try_parse_int(http_headers.get("content-length"))
        digest = (
            warc_headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    url = warc_headers.get("warc-target-uri", "")
    capture = Capture(
        url_key=url_key(url),
        captured_at=datetime.fromisoformat(warc_headers.get("warc-date", "")),
        path=path,
        offset=record.offset,
        length=record.length,
        url=url,
        record_id=warc_headers.get("warc-record-id"),
        record_type=warc_headers["warc-type"],
        page_id=_try_parse_int(warc_headers.get("page-id")),
        refers_to=_try_parse_int(warc_headers.get("refers-to-page-id")),
        payload_bytes=payload_size,
        payload_digest=digest,
    )
    return capture, payload


def _try_parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
