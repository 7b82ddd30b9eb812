"""Write pages as WARC files with deduplicated payloads."""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime, timedelta
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from landfall.errors import UnsafeTargetError
from landfall.functions.sqltext import quoted
from landfall.llm.corpus import configure_arrow_batch_size, sanitize_text
from landfall.llm.groups import with_group_aggregates
from landfall.llm.storage import new_file
from landfall.llm.texts import split_batches
from landfall.llm.warc.records import (
    build_compressed_record,
    build_message,
    sha1_digest,
)
from landfall.llm.warc.urls import escape_target_uri
from landfall.operators.snapshots import checkpoint, lookup_side
from landfall.sources import paths

TARGET_FILE_BYTES = 256 * 2**20
MANIFEST_DIR = "manifest"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    *,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write one WARC record per row of `pages_df` (page_id, url, html) to a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest ID is
    written as a response, and its duplicates as revisits that keep only their HTTP headers. Tasks
    write `.warc.gz` files of about `file_bytes`. Spark then commits a manifest of the files from
    successful tasks, so files from failed or duplicate task attempts are never read.

    Null html becomes an empty payload, a missing URL becomes `about:blank`, a missing capture time
    defaults to the Unix epoch, and a null ID sorts lowest. Identical rows produce identical
    records. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages_df.sparkSession
    output_dir = paths.qualify_path(spark, output_dir)
    if paths.list_names(spark, output_dir):
        raise UnsafeTargetError(f"{output_dir} is not empty")

    def write_partition(batches):
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in split_batches(batches)
        )
        for manifest_entry in _write_files(
            map(_serialize_record, rows), output_dir, file_bytes
        ):
            yield pa.RecordBatch.from_pylist([manifest_entry])

    configure_arrow_batch_size(spark)
    time_expr = (
        f"unix_micros(timestamp({quoted(time_column)}))" if time_column else "NULL"
    )
    captures_df = pages_df.selectExpr(
        f"struct(bigint(page_id) AS page_id, url, coalesce({time_expr}, 0L) AS micros) AS capture",
        f"{sanitize_text('html')} AS text",
    )
    manifest_df = _with_originals(captures_df, min_revisit_bytes).mapInArrow(
        write_partition, "path string, records long, bytes long"
    )
    manifest_df.write.parquet(f"{output_dir}/{MANIFEST_DIR}")


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add the `original` capture each revisit refers to, grouping hashes rather than payloads."""
    hashed_df = captures.selectExpr("*", "unhex(sha2(text, 256)) AS payload_hash")
    candidates_df = checkpoint(
        hashed_df.filter(f"octet_length(text) >= {min_bytes}").drop("text")
    )
    duplicates_df = with_group_aggregates(
        candidates_df,
        ["payload_hash"],
        "max(capture) AS original",
        having="group_size > 1",
        spread_by="capture",
    )
    revisits_df = (
        duplicates_df.filter("capture <> original").drop("group_size").distinct()
    )
    joined_df = hashed_df.join(
        lookup_side(revisits_df), ["capture", "payload_hash"], "left"
    )
    return joined_df.drop("payload_hash")


def _serialize_record(row: dict) -> bytes:
    payload = row["text"].encode()
    original = row["original"]
    record_id, uri, date = _get_record_identity(row["capture"])
    warc_headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Target-URI": uri,
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{sha1_digest(payload)}",
        "Page-ID": row["capture"]["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        header_names = (
            "WARC-Refers-To",
            "WARC-Refers-To-Target-URI",
            "WARC-Refers-To-Date",
        )
        warc_headers.update(
            zip(header_names, _get_record_identity(original), strict=True)
        )
        warc_headers |= {
            "Refers-To-Page-ID": original["page_id"],
            "WARC-Profile": REVISIT_PROFILE,
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return build_compressed_record(
        warc_headers,
        build_message("HTTP/1.1 200 OK", http_headers, b"" if original else payload),
    )


def _get_record_identity(capture: dict) -> tuple[str, str, str]:
    """Return a capture's record ID, URI and date, which are deterministic across tasks."""
    uri = escape_target_uri(capture["url"])
    date = (
        (_EPOCH + timedelta(microseconds=capture["micros"]))
        .isoformat()
        .replace("+00:00", "Z")
    )
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{uri} {date} {capture['page_id']}")
    return f"<{record_id.urn}>", uri, date


def _write_files(
    records: Iterator[bytes], output_dir: str, file_bytes: int
) -> Iterator[dict]:
    for first_record in records:
        manifest_entry = {
            "path": f"{output_dir}/{uuid.uuid4().hex}.warc.gz",
            "records": 0,
            "bytes": 0,
        }
        with new_file(manifest_entry["path"]) as stream:
            for record in chain([first_record], records):
                manifest_entry["records"] += 1
                manifest_entry["bytes"] += stream.write(record)
                if manifest_entry["bytes"] >= file_bytes:
                    break
        yield manifest_entry
