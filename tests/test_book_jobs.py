"""Tests for the output of the book jobs."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from shelfwright.plans.books import jobs
from shelfwright.plans.books.records import (
    REPORT_SCHEMA,
    enrich_books,
    look_up_books,
    with_headers,
)
from shelfwright.plans.books.requests import build_book_requests
from shelfwright.sinks.formats import read_report
from shelfwright.sinks.versions import VersionedFolder
from shelfwright.sources import FileSource
from tests.comparison import read_csv_lines, read_json_lines, get_published_path, rows
from tests.tables import EDGE_CASE_TEXTS, make_eligible_catalog, make_request_row

HEADERS = [
    "Kitap ID",
    "Ders ID",
    "Kitap Adı",
    "Ders Adı",
    "Seviye",
    "Path",
    "Domain",
    "Kurumsal Ad",
    "Zip Versiyon",
]
ASSET_PATH = r"\\files.example\sites\ada.example\httpdocs\assets\zip\1-2"
FIRST_BOOK = (
    1,
    1,
    "Kitap 1",
    "Fizik",
    4,
    ASSET_PATH,
    "www.ada.example",
    "Ada A.Ş.",
    "2",
)
BOOK_WITH_NULLS = (3, 1, None, "Fizik", 4, None, None, None, None)
NOON = datetime(2025, 3, 31, 12, 0, 5)


@pytest.fixture
def catalog() -> dict:
    """Build a catalog: books 1 and 2 are complete, 3 is deleted with only a subject, and 4 has only an ID."""
    tables = make_eligible_catalog(1, 2)
    tables["books"] += [
        {"book_id": 3, "subject_id": 1, "is_deleted": True},
        {"book_id": 4},
    ]
    return tables


def test_validation_counts_duplicates_only_in_total(make_tables, catalog, output):
    requests = [
        make_request_row(1, "validate", body='{"kitap_ids": [9, 4, "04", 9]}')
    ] * 2
    responses_df = jobs.validate_requests(
        make_tables(**catalog, api_requests=requests), output
    )
    assert rows(responses_df) == [(1, "ok", 4, 1, 1, [4], [9])]


@pytest.mark.parametrize(
    "job", [jobs.validate_requests, jobs.export_books, jobs.diagnose_books]
)
def test_unreadable_catalog_fails_job_instead_of_marking_ids_invalid(
    make_tables, output, job
):
    with pytest.raises(AnalysisException):
        job(make_tables().replace(books=FileSource(f"{output}/nowhere")), output)


def test_exports_are_nested_json_with_null_fields(make_tables, catalog, output):
    ids_by_request = {1: "[3, 1, 4, 9, 1]", 2: "[4]", 3: "[9]", 4: "[1, null]"}
    requests = [
        make_request_row(request_id, "export", body=f'{{"kitap_ids": {ids}}}')
        for request_id, ids in ids_by_request.items()
    ]
    tables = make_tables(**catalog, api_requests=requests)
    jobs.export_books(tables, output)
    statuses = rows(jobs.export_books(tables, output), "request_id", "status")
    assert statuses == [
        (1, "ok"),
        (2, "no_details"),
        (3, "not_found"),
        (4, "bad_request"),
    ]
    totals = {"total_requested": 5, "total_valid": 3, "total_invalid": 1}
    assert read_json_lines(get_published_path(output, "exports")) == [
        {
            "request_id": 1,
            "books": [
                dict(zip(HEADERS, book)) for book in (FIRST_BOOK, BOOK_WITH_NULLS)
            ],
            "summary": {**totals, "valid_ids": [1, 3, 4], "invalid_ids": [9]},
        }
    ]


def test_info_report_can_be_read_by_name(spark, make_tables, catalog, output):
    requests_df = build_book_requests(spark, "info", [1, 1, 2, 4], NOON)
    jobs.describe_books(
        make_tables(**catalog).replace(api_requests=requests_df), output
    )
    report_df = jobs.read_book_report(spark, output, "kitap_1_20250331_120005")
    assert report_df.columns == HEADERS
    assert rows(report_df) == [FIRST_BOOK]
    assert rows(jobs.read_book_report(spark, output, "kitap_4_20250331_120005")) == []
    header, *lines = read_csv_lines(get_published_path(output, "reports/sheet=0"))
    assert header == HEADERS and sorted(line[0] for line in lines) == ["1", "2"]


def test_diagnostics_include_books_dropped_by_enrichment(
    spark, make_tables, catalog, output
):
    tables = make_tables(**catalog).replace(
        api_requests=build_book_requests(spark, "debug", [1, 4, 9])
    )
    columns = (
        "book_id",
        "book_exists",
        "record_count",
        "raw_book.book_level",
        "record.level_id",
    )
    assert rows(jobs.diagnose_books(tables, output), *columns) == [
        (1, True, 1, "A", 4),
        (4, True, 0, None, None),
        (9, False, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("name", "file"),
    [
        (None, "kitap_bilgileri_20250331_120005.csv"),
        ("özet", "özet.csv"),
        ("list.csv", "list.csv"),
    ],
)
def test_book_report_uses_expected_filename_and_filters_by_id(
    make_tables, catalog, output, name, file
):
    jobs.report_books(
        make_tables(**catalog), output, book_ids=[1, 9], name=name, run_time=NOON
    )
    assert read_csv_lines(get_published_path(output, file)) == [
        HEADERS,
        [str(value) for value in FIRST_BOOK],
    ]


def test_empty_report_raises_and_is_not_published(spark, make_tables, catalog, output):
    tables = make_tables(**catalog)
    assert rows(enrich_books(tables, only=[])) == rows(look_up_books(tables, [])) == []
    with pytest.raises(jobs.EmptyReportError):
        jobs.report_books(tables, output, book_ids=[])
    with pytest.raises(jobs.EmptyReportError):
        jobs.report_listed_books(tables, [4, 9], output)
    assert VersionedFolder(spark, output).versions() == []


def test_listed_ids_are_deduplicated_and_only_ok_books_are_reported(
    make_tables, catalog, output
):
    catalog["ebook_settings"].append((9, "1", True, "v1"))
    responses_df = jobs.report_listed_books(
        make_tables(**catalog), [9, 1, 4, 3, 1], output, name="list"
    )
    assert rows(responses_df) == [
        (1, "ok", *FIRST_BOOK[1:]),
        (3, "ok", *BOOK_WITH_NULLS[1:]),
        (4, "no_details", *[None] * 8),
        (9, "unknown", *[None] * 8),
    ]
    lines = read_csv_lines(get_published_path(output, "list.csv"))
    assert lines[0] == HEADERS and sorted(
        line[0] for line in lines if line != HEADERS
    ) == ["1", "3"]


def test_writes_one_report_per_publisher(make_tables, catalog, output):
    jobs.report_by_publisher(make_tables(**catalog), output, NOON)
    folder = get_published_path(output, "reports")
    reports = {
        str(path.relative_to(folder)): read_csv_lines(path)
        for path in folder.glob("*/*.csv")
    }
    assert {name: (lines[0], len(lines) - 1) for name, lines in reports.items()} == {
        "publisher=1/kitaplar_2_adet_20250331_120005.csv": (HEADERS, 2),
        "publisher=none/kitap_3_20250331_120005.csv": (HEADERS, 1),
    }


def test_large_report_splits_into_part_files_and_round_trips_text(
    spark, make_tables, output, monkeypatch
):
    monkeypatch.setattr(jobs, "BOOKS_PER_SHEET", 5)
    books = [
        (book_id, name, 1, 1, None, None, False)
        for book_id, name in enumerate(EDGE_CASE_TEXTS)
    ]
    jobs.report_by_publisher(
        make_tables(subjects=[(1, "", 1)], books=books), f"{output} ş%20", NOON
    )
    (report_dir,) = get_published_path(f"{output} ş%20", "reports").glob("*/*")
    assert report_dir.name == f"kitaplar_{len(books)}_adet_20250331_120005.csv"
    assert sorted(part.name for part in report_dir.iterdir()) == [
        f"part-0000{i}.csv" for i in range(4)
    ]
    report_df = read_report(spark, str(report_dir), REPORT_SCHEMA)
    assert rows(report_df, "Kitap ID", "Kitap Adı") == list(enumerate(EDGE_CASE_TEXTS))


def test_headers_preserve_order_and_skip_missing_columns(spark):
    partial_df = spark.createDataFrame(
        [], "path string, publisher_id bigint, book_id bigint"
    )
    assert with_headers(partial_df).columns == ["Kitap ID", "Path"]
