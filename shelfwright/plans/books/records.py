"""Enrich books with their subject, publisher, archive version and asset path.

Each lookup table is deduplicated on its join key first, so duplicate rows cannot fan out the joins.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.ids import DIGITS_PATTERN, is_set, parse_id
from shelfwright.functions.naming import AssetLayout, asset_path, missing_path_inputs
from shelfwright.operators.joins import lookup_join
from shelfwright.operators.keys import deduplicate_by_key
from shelfwright.sources import Tables

# Book record columns, in report order, mapped to their headers in reports and exports.
RECORD_HEADERS = {
    "book_id": "Kitap ID",
    "subject_id": "Ders ID",
    "book_name": "Kitap Adı",
    "subject_name": "Ders Adı",
    "level_id": "Seviye",
    "path": "Path",
    "domain": "Domain",
    "corporate_name": "Kurumsal Ad",
    "zip_version": "Zip Versiyon",
}
RECORD_COLUMNS = tuple(RECORD_HEADERS)
RECORD_TYPES = {
    name: "bigint" if name.endswith("_id") else "string" for name in RECORD_COLUMNS
}
RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in RECORD_TYPES.items()
)
REPORT_SCHEMA = ", ".join(
    f"`{RECORD_HEADERS[name]}` {data_type}" for name, data_type in RECORD_TYPES.items()
)


def with_subject(books: DataFrame, subjects: DataFrame) -> DataFrame:
    """Add the subject's level and name, and drop books without a subject. The name is null for subject 0."""
    subject_name = F.when(is_set("subject_id"), F.col("subject_name"))
    subject_lookup = deduplicate_by_key(subjects, "subject_id").withColumn(
        "subject_name", subject_name
    )
    return lookup_join(
        books, subject_lookup, "subject_id", "inner", spread_by="book_id"
    )


def with_publisher(books: DataFrame, publishers: DataFrame) -> DataFrame:
    """Add the publisher's corporate name and domain, which are null for publisher 0."""
    valid_publishers = deduplicate_by_key(publishers, "publisher_id").where(
        is_set("publisher_id")
    )
    publisher_lookup = valid_publishers.select(
        "publisher_id", "corporate_name", "domain"
    )
    return lookup_join(books, publisher_lookup, "publisher_id", spread_by="book_id")


def with_zip_version(books: DataFrame, ebook_settings: DataFrame) -> DataFrame:
    """Add the archive version, using the lexicographic maximum per book so the result is deterministic."""
    versions = ebook_settings.groupBy("book_id").agg(
        F.max("zip_version").alias("zip_version")
    )
    return books.join(versions, "book_id", "left")


def enrich_books(
    tables: Tables,
    layout: AssetLayout = AssetLayout(),
    only: Sequence[int] | None = None,
) -> DataFrame:
    """Return the record and `publisher_id` of each book with a subject, limited to `only` if given."""
    if only is not None:
        tables = tables.only_books(only)
    enriched_books = with_publisher(
        with_subject(tables.books, tables.subjects), tables.publishers
    )
    return (
        with_zip_version(enriched_books, tables.ebook_settings)
        .withColumn("path", asset_path(layout))
        .select(*RECORD_COLUMNS, "publisher_id")
    )


def look_up_books(
    tables: Tables, book_ids: Sequence[int], layout: AssetLayout = AssetLayout()
) -> DataFrame:
    """Return each distinct ID with its status (`unknown`, `no_details` or `ok`) and, if `ok`, its record.

    Only the requested books are read from the catalog source.
    """
    filtered_tables = tables.only_books(book_ids)
    ids_df = tables.spark.createDataFrame(
        pa.table({"book_id": pa.array(sorted(set(book_ids)), pa.int64())})
    )
    status = F.when(F.col("found").isNull(), "unknown").when(
        F.col("subject_id").isNull(), "no_details"
    )
    return (
        ids_df.join(
            filtered_tables.books.select("book_id", F.lit(True).alias("found")),
            "book_id",
            "left",
        )
        .join(enrich_books(filtered_tables, layout), "book_id", "left")
        .select("book_id", status.otherwise("ok").alias("status"), *RECORD_COLUMNS[1:])
    )


def find_books_without_path(records: DataFrame) -> DataFrame:
    """Return books with a null asset path, along with their `missing` path inputs."""
    without_path = records.where(F.col("path").isNull())
    return without_path.select(
        "book_id", "publisher_id", missing_path_inputs().alias("missing")
    )


def find_outdated_paths(
    records: DataFrame, ebook_settings: DataFrame, layout: AssetLayout = AssetLayout()
) -> DataFrame:
    """Return books whose path points to an older archive because versions sort as strings ("9" > "10")."""
    version_number = parse_id(F.col("zip_version"), DIGITS_PATTERN)
    latest_versions = ebook_settings.groupBy("book_id").agg(
        F.max(F.struct(version_number.alias("number"), "zip_version")).alias("newest")
    )
    return (
        records.where(F.col("path").isNotNull())
        .join(latest_versions, "book_id")
        .where(version_number < F.col("newest.number"))
        .select(
            "book_id",
            "domain",
            "path",
            F.col("zip_version").alias("used"),
            "newest.zip_version",
        )
        .select(
            "book_id",
            F.col("used").alias("zip_version"),
            F.col("zip_version").alias("newest_version"),
            "path",
            asset_path(layout).alias("newest_path"),
        )
    )


def with_headers(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the available record columns, aliased to their report headers, followed by `extra_columns`."""
    record_columns = [name for name in RECORD_COLUMNS if name in records.columns]
    return records.select(
        *(F.col(name).alias(RECORD_HEADERS[name]) for name in record_columns),
        *extra_columns,
    )


def headed_record(record: Column) -> Column:
    """Rename the fields of a record struct to their report headers."""
    return F.struct(
        *(record[name].alias(header) for name, header in RECORD_HEADERS.items())
    )
