"""Tests for WARC writing, reading and indexing. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from landfall.errors import UnsafeTargetError
from landfall.llm import queries
from landfall.llm.warc import writing
from landfall.llm.warc.index import build_capture_index
from landfall.llm.warc.loser_tree import merge_runs
from landfall.llm.warc.reading import read_archives, read_archive_manifest
from landfall.llm.warc.urls import url_key
from tests.builders import frame, collect_sorted_rows
from tests.faults import inject_task_failures
from tests.llm.corpora import (
    get_edge_case_texts,
    read_parquet_rows,
    add_conflicting_columns,
)

PAGE_COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "fetched": "string",
}


def write_and_read_archives(spark, output_dir, pages, **options):
    pages_df = frame(
        spark, PAGE_COLUMNS, [(*page, None)[:4] for page in pages]
    ).repartition(3)
    writing.write_archives(
        add_conflicting_columns(pages_df), str(output_dir), **options
    )
    return read_archive_manifest(spark, str(output_dir))


def get_payload_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_query_round_trips_every_page(spark, sample_dir):
    pages = read_parquet_rows(sample_dir, "pages")
    captures_df = queries.archived_captures(spark, sample_dir)
    expected = sorted(
        (page["page_id"], *get_payload_size_and_digest(page["html"])) for page in pages
    )
    assert (
        collect_sorted_rows(captures_df, "page_id", "payload_bytes", "payload_digest")
        == expected
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_edge_case_payloads_round_trip_and_are_deduplicated(spark, tmp_path):
    texts = [
        *get_edge_case_texts(),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ] * 2
    last_id_by_text = {text or "": n for n, text in enumerate(texts)}
    pages = [(n, f"http://example.com/{n}", text) for n, text in enumerate(texts)]
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    rows = collect_sorted_rows(
        read_archives(write_and_read_archives(spark, tmp_path / "a [b]", pages)),
        *columns,
    )
    for n, (text, row) in enumerate(
        zip((text or "" for text in texts), rows, strict=True)
    ):
        response = ("response", None, text.encode())
        revisit = ("revisit", last_id_by_text[text], None)
        assert row == (
            n,
            *get_payload_size_and_digest(text),
            *(response if last_id_by_text[text] == n else revisit),
        )


def test_handles_edge_case_ids_urls_and_payloads_below_revisit_threshold(
    spark, tmp_path
):
    injection_url = "http://a.example/ \r\nPage-ID: 9"
    pages = [
        (None, None, "long"),
        (2, injection_url, "long"),
        (2, injection_url, "long"),
        (3, "", "x"),
    ]
    manifest_df = write_and_read_archives(
        spark, tmp_path, [*pages, (4, "", "x")], min_revisit_bytes=2
    )
    assert collect_sorted_rows(
        build_capture_index(manifest_df), "page_id", "url", "record_type", "refers_to"
    ) == [
        (None, "about:blank", "revisit", 2),
        (2, "http://a.example/%20%0D%0APage-ID:%209", "response", None),
        (2, "http://a.example/%20%0D%0APage-ID:%209", "response", None),
        (3, "about:blank", "response", None),
        (4, "about:blank", "response", None),
    ]


def test_output_is_standard_gzipped_warc(spark, tmp_path):
    page = (1, "http://example.com/", "é", "2020-02-03 04:05:06")
    write_and_read_archives(spark, tmp_path, [page], time_column="fetched")
    (file,) = tmp_path.glob("*.warc.gz")
    header, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2020-02-03T04:05:06Z\r\n" in header
    assert header.endswith(b"Content-Length: %d" % (len(block) - 4))
    assert block.endswith("Content-Length: 2\r\n\r\né\r\n\r\n".encode())


@pytest.mark.usefixtures("like_a_cluster")
def test_capture_index_is_sorted_across_runs_and_ranges_with_skewed_url(
    spark, tmp_path
):
    randrange = random.Random(1).randrange
    hosts = [
        "WWW.hot" if n % 3 == 0 else f"{'aéz'[randrange(3)]}{randrange(20)}"
        for n in range(900)
    ]
    pages = [
        (n, f"http://{host}.example/", str(n % 50), f"2020-01-{randrange(1, 29):02d}")
        for n, host in enumerate(hosts)
    ]
    manifest_df = write_and_read_archives(
        spark, tmp_path, pages, time_column="fetched", file_bytes=30_000
    )
    index_df = build_capture_index(
        manifest_df.union(manifest_df), run_captures=70, range_captures=60
    )
    rows = collect_sorted_rows(
        index_df, "rank", "url_key", "captured_at", "path", "offset", "visit", "page_id"
    )

    assert manifest_df.count() > 8
    assert (
        [row[0] for row in rows] == sorted(row[-1] for row in rows) == list(range(900))
    )
    assert [row[1:5] for row in rows] == sorted(row[1:5] for row in rows)
    visit_counts = Counter()
    for _, key, *_, visit, _ in rows:
        visit_counts[key] += 1
        assert visit == visit_counts[key]
    assert visit_counts["example,hot)/"] == 300


def test_ignores_files_from_failed_task_attempts(
    spark, tmp_path, configure, monkeypatch
):
    unpatched_fn = writing._with_originals
    monkeypatch.setattr(
        writing,
        "_with_originals",
        lambda *args: inject_task_failures(unpatched_fn(*args)),
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    pages = [(n, None, f"{n} " * 9000) for n in range(90)]
    manifest_df = write_and_read_archives(spark, tmp_path, pages, file_bytes=1)
    assert collect_sorted_rows(read_archives(manifest_df), "page_id") == [
        (n,) for n in range(90)
    ]


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    manifest_df = write_and_read_archives(spark, tmp_path, [])
    assert (
        read_archives(manifest_df).count()
        == build_capture_index(manifest_df).count()
        == 0
    )
    with pytest.raises(UnsafeTargetError):
        write_and_read_archives(spark, tmp_path, [])


def test_reading_truncated_file_raises(spark, tmp_path):
    manifest_df = write_and_read_archives(spark, tmp_path, [(1, None, "text")])
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(file.read_bytes()[:-9])
    with pytest.raises(
        Exception, match=f"{file.name}: The record at byte 0 is cut short"
    ):
        read_archives(manifest_df).collect()


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://user@WWW.Example.com:443/A?b=2&a=1#top", "com,example)/a?a=1&b=2"),
        ("http://m.example.org:8080", "org,example,m:8080)/"),
        ("http://example.com:port/", "http://example.com:port/"),
        ("about:blank", "about:blank"),
    ],
)
def test_url_key_canonicalization(url, key):
    assert url_key(url) == key


@given(st.lists(st.lists(st.integers(0, 20)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_runs(runs)) == sorted(item for run in runs for item in run)


def test_loser_tree_uses_logarithmic_comparisons_per_item():
    comparisons = []

    class CountingInt(int):
        def __lt__(self, other):
            comparisons.append(self)
            return int(self) < int(other)

    merged = list(
        merge_runs(map(CountingInt, range(run, 3700, 37)) for run in range(37))
    )
    assert len(comparisons) <= len(merged) * math.ceil(math.log2(37))
