"""Tests for WARC round trips, the on-disk format, and records embedded in payloads."""

import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelfwright.llm.warc.reader import list_archives, read_warc, resolve_revisits
from shelfwright.llm.warc.writer import write_warc
from tests.comparison import get_published_path, rows
from tests.llm.corpus import generate_text, with_clashing_columns

FETCHED_AT = datetime(2025, 3, 31, 6)


def record(block: bytes, version: bytes = b"1.0") -> bytes:
    return b"WARC/%s\r\nWARC-Type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        version,
        len(block),
        block,
    )


def make_pages_df(spark, pages):
    return spark.createDataFrame(
        pages, "page_id bigint, url string, html string"
    ).coalesce(2)


def read_payloads(spark, folder: Path, **options) -> list[bytes]:
    records_df = read_warc(list_archives(spark, str(folder)), **options)
    return [
        bytes(payload) for *_, payload in rows(records_df, "path", "offset", "payload")
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_exactly(spark, output, as_if_large, compress):
    # Synthetic pages, some of which embed well-formed WARC records.
    htmls = [
        generate_text(i, i * 9) + record(b"quoted").decode() * (i % 4)
        for i in range(40)
    ] + ["copied"] * 20
    pages = [(i, f"https://site.example/{i}", html) for i, html in enumerate(htmls)]
    manifest_df = write_warc(
        make_pages_df(spark, pages),
        output,
        FETCHED_AT,
        compress=compress,
        file_bytes=12_000,
    )
    assert (
        manifest_df.count() > 2
        and manifest_df.groupBy().sum("records").first()[0] == 60
    )
    records = resolve_revisits(
        read_warc(manifest_df, range_bytes=1500).cache(), "page_id", "payload"
    ).collect()
    assert (
        sorted((row.page_id, row.url, row.original.payload.decode()) for row in records)
        == pages
    )
    revisits = {
        row.page_id: row.original.page_id
        for row in records
        if row.record_type == "revisit"
    }
    assert revisits == dict.fromkeys(range(40, 59), 59)


def test_parallel_read_matches_sequential_parser(spark, output):
    pages = [
        (i, None, generate_text(i, i * 9) + record(b"quoted").decode() * (i % 4))
        for i in range(40)
    ]
    manifest_df = write_warc(
        make_pages_df(spark, pages), output, FETCHED_AT, compress=False
    )
    expected = []
    for file in get_published_path(output, "archives").iterdir():
        content, offset = file.read_bytes(), 0
        while offset < len(content):
            header, _, rest = content[offset:].partition(b"\r\n\r\n")
            length = int(
                dict(line.split(b": ", 1) for line in header.splitlines()[1:])[
                    b"Content-Length"
                ]
            )
            expected.append(
                (file.name, offset, rest[:length].partition(b"\r\n\r\n")[2])
            )
            offset += len(header) + length + 8
    actual = rows(read_warc(manifest_df, range_bytes=3000), "path", "offset", "payload")
    assert [
        (Path(path).name, offset, payload) for path, offset, payload in actual
    ] == sorted(expected)


def test_writes_standard_warc_records(spark, output):
    write_warc(
        make_pages_df(spark, [(7, "http://a.example/", "é")]), output, FETCHED_AT
    )
    (file,) = get_published_path(output, "archives").iterdir()
    header, _, block = gzip.decompress(file.read_bytes()).partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    assert file.name.endswith(".warc.gz") and version == "WARC/1.1"
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        "\r\n\r\né\r\n\r\n".encode()
    )
    assert (
        int(fields["Content-Length"]) == len(block) - 4
        and fields["WARC-Date"] == "2025-03-31T06:00:00Z"
    )
    assert (
        fields["WARC-Payload-Digest"]
        == "sha1:" + base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    )


@pytest.mark.parametrize("range_bytes", [97, 10**6])
def test_ignores_embedded_records_even_when_aligned_with_record_boundaries(
    spark, tmp_path, range_bytes
):
    embedded = record(b"quoted")
    # The last embedded record in the second block ends at the same offset as its enclosing record.
    blocks = [
        embedded * 5,
        embedded * 3 + embedded[:-4],
        b"",
        b"WARC/1.1\r\n" * 9,
        gzip.compress(embedded) * 3,
        b"last",
    ]
    (tmp_path / "a b%20.warc").write_bytes(b"".join(map(record, blocks)))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(gzip.compress(record(block, b"1.1"), 0) for block in blocks)
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b"".join(map(record, blocks))))
    (tmp_path / "d.warc").touch()
    # Records in the same gzip member share an offset, so they end up sorted by payload.
    assert read_payloads(
        spark, tmp_path, range_bytes=range_bytes
    ) == blocks * 2 + sorted(blocks)


def test_partition_count_depends_on_bytes_not_range_count(spark, tmp_path):
    blocks = [
        b"%04d" % i * 20 for i in range(20 * spark.sparkContext.defaultParallelism)
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(map(record, blocks)))
    record_size = len(record(blocks[0]))
    records_df = read_warc(
        list_archives(spark, str(tmp_path)),
        range_bytes=record_size,
        task_bytes=5 * record_size,
    )
    assert records_df.rdd.getNumPartitions() == len(blocks) // 5
    assert [bytes(payload) for (payload,) in rows(records_df, "payload")] == blocks


def test_corruption_raises_in_strict_mode_and_otherwise_stops_reading(spark, tmp_path):
    # Deliberately corrupted: one file has garbage bytes between records and the other is truncated.
    (tmp_path / "a.warc").write_bytes(
        record(b"one") + b"stray" + record(b"unreachable")
    )
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record(b"two")) + gzip.compress(record(b"cut"))[:-3]
    )
    assert read_payloads(spark, tmp_path, range_bytes=60, strict=False) == [
        b"one",
        b"two",
    ]
    with pytest.raises(PythonException, match="no whole record at offset"):
        read_payloads(spark, tmp_path)


def test_handles_edge_case_rows(spark, output):
    long_url = "http://a.example/" + "x" * 70_000
    long_html = generate_text(1, 300_000)
    pages = [
        (1, None, None),
        (2, "", ""),
        (3, "a b\r\nWARC-Type: x", "same"),
        (4, "u", "same"),
        (4, "u", "same"),
    ]
    pages += [(None, "v", "same"), (5, long_url, long_html)]
    manifest_df = write_warc(
        with_clashing_columns(make_pages_df(spark, pages)),
        output,
        FETCHED_AT,
        min_revisit_bytes=1,
    )
    assert rows(
        read_warc(manifest_df.union(manifest_df)),
        "page_id",
        "url",
        "record_type",
        "payload",
    ) == [
        (None, "v", "revisit", None),
        (1, "about:blank", "response", b""),
        (2, "about:blank", "response", b""),
        (3, "a%20b%0D%0AWARC-Type:%20x", "revisit", None),
        (4, "u", "response", b"same"),
        (4, "u", "response", b"same"),
        (5, long_url, "response", long_html.encode()),
    ]
