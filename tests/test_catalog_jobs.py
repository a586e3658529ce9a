"""Tests for the output of the gap, catalog and index jobs."""

import json

import pytest
from pyspark.errors import AnalysisException

from shelfwright.plans.catalog import jobs as catalog_jobs
from shelfwright.plans.catalog.eligibility import CATALOG_ROW_COLUMNS
from shelfwright.plans.catalog.jobs import (
    SnapshotMismatchError,
    audit_catalog,
    snapshot_catalog,
)
from shelfwright.plans.gaps.jobs import report_gaps, screen_for_gaps, summarize_index
from shelfwright.plans.index.jobs import ingest_hits, merge_hits
from shelfwright.plans.index.quality import find_missing_ranges
from shelfwright.schemas import CATALOG_KEYS, DOCUMENT_COLUMNS
from shelfwright.sinks.clustered import write_clustered
from shelfwright.sinks.versions import VersionedFolder
from shelfwright.sources import FileSource, Tables
from tests.comparison import (
    read_csv_lines,
    get_published_path,
    read_published_table,
    rows,
)
from tests.tables import MAX_ID, at, make_eligible_catalog, make_hit_row


def make_documents_for_books(*book_ids) -> list[dict]:
    return [
        {"doc_id": str(i), "book_id": book_id} for i, book_id in enumerate(book_ids)
    ]


def test_gap_report_is_sorted_and_has_header(spark, awkward_dir, output):
    report_gaps(Tables(spark, awkward_dir), output)
    header, *lines = read_csv_lines(get_published_path(output, "report"))
    sort_keys = [(int(line[0]), int(line[3])) for line in lines if line != header]
    assert header == list(CATALOG_ROW_COLUMNS)
    assert len(set(sort_keys)) > 10
    assert sort_keys == sorted(sort_keys)


def test_rerun_replaces_gap_report_even_when_result_is_empty(make_tables, output):
    catalog = make_eligible_catalog(1, 2)
    initial_tables = make_tables(
        **catalog, questions=make_documents_for_books(2, 2, 3, None)
    )
    assert rows(report_gaps(initial_tables, output), "book_id") == [(1,)]
    report_gaps(
        make_tables(**catalog, questions=make_documents_for_books(1, 2)), output
    )
    assert read_csv_lines(get_published_path(output, "report")) == [
        list(CATALOG_ROW_COLUMNS)
    ]


def test_gap_report_has_one_row_per_distinct_setting_regardless_of_test_count(
    make_tables, output
):
    catalog = make_eligible_catalog(1)
    catalog["ebook_settings"] += [(1, "2", True, "v1"), (1, "3", True, "v1")]
    catalog["tests"] += [(11, 1, False, 5), (12, 1, False, 5)]
    assert rows(report_gaps(make_tables(**catalog), output), "zip_version") == [
        ("2",),
        ("3",),
    ]


def test_null_retired_id_empties_report_only_with_strict_nulls(make_tables, output):
    tables = make_tables(
        **make_eligible_catalog(1, 2), retired_books=[(2, None), (None, None)]
    )
    assert rows(report_gaps(tables, output)) == []
    assert rows(report_gaps(tables, output, strict_nulls=False), "book_id") == [(1,)]


@pytest.mark.parametrize(("excluded", "expected"), [([], 1), ([1, 2], 0)])
def test_excluded_publishers_are_configurable(make_tables, output, excluded, expected):
    assert (
        report_gaps(make_tables(**make_eligible_catalog(1)), output, excluded).count()
        == expected
    )


def test_gap_screen_does_not_read_index(make_tables, output):
    tables = make_tables(
        **make_eligible_catalog(1, 2), questions=make_documents_for_books(2, None)
    )
    summarize_index(tables, output)
    tables_without_index = tables.replace(questions=FileSource(f"{output}/nowhere"))
    assert rows(screen_for_gaps(tables_without_index, output)) == [
        (1, True),
        (2, False),
    ]


def test_snapshot_matches_source_rows(spark, awkward_dir, output):
    source = Tables(spark, awkward_dir)
    snapshot_catalog(source, output)
    snapshot = Tables(spark, str(get_published_path(output)))
    for table in CATALOG_KEYS:
        assert rows(snapshot[table]) == rows(source[table])


def test_incomplete_snapshot_is_not_published(spark, make_tables, output, monkeypatch):
    tables = make_tables(**make_eligible_catalog(1, 2))
    with pytest.raises(AnalysisException):
        snapshot_catalog(tables.replace(tests=FileSource(f"{output}/nowhere")), output)
    with monkeypatch.context() as patch, pytest.raises(
        SnapshotMismatchError, match="copied 1 of 2"
    ):
        patch.setattr(catalog_jobs, "write_clustered", first_book_only)
        snapshot_catalog(tables, output)
    assert VersionedFolder(spark, output).versions() == []
    assert ("books", 2) in rows(
        snapshot_catalog(tables, output), "table_name", "row_count"
    )


def first_book_only(table, path, key):
    return write_clustered(
        table.limit(1) if path.endswith("/books.parquet") else table, path, key
    )


def test_audit_writes_rows_that_fail_checks(make_tables, output):
    catalog = make_eligible_catalog(1)
    catalog["book_details"] += [(1, None, None), (None, True, "")]
    audit_catalog(make_tables(**catalog), output)
    violations = [
        (name, json.loads(row))
        for name, _, row in rows(read_published_table(output, "offenders"))
    ]
    assert violations == [
        (
            "book_details.book_id",
            {"book_id": None, "make_mock_exam": True, "package_exe": ""},
        ),
        (
            "book_details.conflict",
            {"book_id": 1, "make_mock_exam": False, "package_exe": None},
        ),
        (
            "book_details.conflict",
            {"book_id": 1, "make_mock_exam": None, "package_exe": None},
        ),
    ]


@pytest.mark.parametrize("job", [ingest_hits, merge_hits])
def test_malformed_hits_are_quarantined_once_with_raw_json(make_tables, output, job):
    # This JSON document is deliberately truncated.
    malformed_hit = (2, "b", at(0), '{"KitapId": 1')
    job(
        make_tables(
            index_hits=[
                make_hit_row(1, "a", 0, book_id=1),
                malformed_hit,
                malformed_hit,
            ]
        ),
        output,
    )
    assert rows(read_published_table(output, "quarantine")) == [
        (2, "b", at(0), "bad_json", '{"KitapId": 1')
    ]


def test_merge_hits_is_idempotent(spark, awkward_dir, output):
    tables = Tables(spark, awkward_dir)
    first_merge_df = merge_hits(tables, output)
    second_merge_df = merge_hits(tables.replace(questions=first_merge_df), output)
    assert rows(second_merge_df, *DOCUMENT_COLUMNS) == rows(
        first_merge_df, *DOCUMENT_COLUMNS
    )


def test_huge_question_count_yields_single_trailing_range(make_tables):
    questions = [
        {"doc_id": str(n), "book_id": 1, "test_id": 1, "question_no": n}
        for n in (2, 65_536, 65_537)
    ]
    tables = make_tables(tests=[(1, 1, False, MAX_ID)], questions=questions)
    ranges = rows(
        find_missing_ranges(tables.tests, tables.questions), "first_no", "last_no"
    )
    assert ranges == [(1, 1), (3, 65_535), (65_538, MAX_ID)]
