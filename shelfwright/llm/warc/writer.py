"""Write pages to WARC files, deduplicating payloads with revisit records."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.llm.arrays import iter_text_slices
from shelfwright.llm.frames import column, digest, text_or_empty
from shelfwright.llm.warc.records import encode, sha1_base32
from shelfwright.llm.warc.storage import create_whole
from shelfwright.llm.workers import prepare_workers
from shelfwright.operators.joins import lookup_join
from shelfwright.sinks.filesystem import get_fs_and_path
from shelfwright.sinks.formats import write_table
from shelfwright.sinks.scratch import Scratch
from shelfwright.sinks.versions import VersionedFolder

# The standard WARC profile for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    fetched_at: datetime,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Publish one record per page under `archives` and return the `manifest` (`path`, `length`, `records`).

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest (ID, URL) becomes
    the response and the rest become revisits. Output rolls over to a new file on reaching `file_bytes`.
    Task retries are idempotent (same bytes, same paths), and partially written files are never visible.

    Null HTML becomes an empty payload. A null or empty URL becomes `about:blank`, and spaces and control
    characters in URLs are percent-encoded. A null ID is omitted from its record and sorts lowest.
    Duplicate rows produce identical records. A page is never split, even if it exceeds `file_bytes`.
    Other columns are ignored, and empty input produces no archive files.
    """
    prepare_workers()
    page = F.struct(
        column(id_col).cast("bigint").alias("id"), text_or_empty(url_col).alias("url")
    )
    payload = text_or_empty(html_col).cast("binary")
    hashed_df = pages_df.select(
        page.alias("page"), payload.alias("payload"), digest(payload).alias("content")
    )
    by_digest = hashed_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals_df = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    date = (
        fetched_at.replace(tzinfo=fetched_at.tzinfo or UTC)
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    spark = pages_df.sparkSession
    with Scratch(spark, "warc") as scratch, VersionedFolder(
        spark, output_dir
    ).publish() as version_dir:
        fs, path = get_fs_and_path(spark, f"{version_dir}/archives")
        archive_dir = fs.makeQualified(path).toString()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[text_slice]
                for batch in batches
                for text_slice in iter_text_slices(batch["payload"])
            )
            records = (
                _encode_record(row, date, compress)
                for chunk in chunks
                for row in chunk.to_pylist()
            )
            path_prefix = f"{archive_dir}/part-{TaskContext.get().partitionId():05d}"
            return _write_files(
                records, path_prefix, ".warc.gz" if compress else ".warc", file_bytes
            )

        joined_df = lookup_join(
            hashed_df,
            scratch.save(originals_df, "originals"),
            "content",
            spread_by="page",
        )
        manifest_df = joined_df.sortWithinPartitions(
            "page.id", "page.url", "content"
        ).mapInArrow(write_partition, "path string, length bigint, records bigint")
        return write_table(manifest_df, f"{version_dir}/manifest")


def _encode_record(row: dict, date: str, compress: bool) -> bytes:
    page, payload = row["page"], row["payload"]
    original = row["original"] or page
    sha1 = sha1_base32(payload)
    fields = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": _record_id(page, sha1, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "WARC-Page-ID": page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page == original:
        return encode(fields, HTTP_HEADER_TEMPLATE % len(payload) + payload, compress)
    revisit_fields = {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(original, sha1, date),
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode(
        fields | revisit_fields, HTTP_HEADER_TEMPLATE % len(payload), compress
    )


def _record_id(page: dict, sha1: str, date: str) -> str:
    name = f"{date} {sha1} {page['id']} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _target_uri(page: dict) -> str:
    return (
        _UNSAFE_IN_URI.sub(lambda match: quote(match[0]), page["url"]) or "about:blank"
    )


def _write_files(
    records: Iterator[bytes], path_prefix: str, extension: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file_index, first_record in enumerate(records):
        path = f"{path_prefix}-{file_index:03d}{extension}"
        record_count = 1
        with create_whole(path) as file:
            bytes_written = file.write(first_record)
            while bytes_written < file_bytes and (record := next(records, None)):
                bytes_written += file.write(record)
                record_count += 1
        yield pa.record_batch(
            {"path": [path], "length": [bytes_written], "records": [record_count]}
        )
