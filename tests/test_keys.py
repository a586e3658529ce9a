"""Tests that duplicate keys in lookup tables do not fan out book rows in joins."""

import pytest

from shelfwright.operators.keys import find_duplicate_keys, deduplicate_by_key
from shelfwright.plans.books.records import enrich_books
from shelfwright.plans.catalog.changes import compute_book_actions, get_next_snapshot
from shelfwright.plans.catalog.eligibility import eligible_books
from shelfwright.plans.catalog.jobs import KeyConflictError, snapshot_catalog
from shelfwright.plans.catalog.sql import BOOK_ACTIONS
from shelfwright.plans.labels.coverage import build_coverage_rollup
from shelfwright.schemas import NEXT_CATALOG_ROWS_TABLE, TABLES, get_ddl
from shelfwright.sinks.versions import VersionedFolder
from shelfwright.sources import Tables
from tests.comparison import assert_matches_sql, rows
from tests.tables import EdgeCaseTables, make_eligible_catalog, write_tables

SUBJECTS = [
    *[(1, "Fizik", 4)] * 3,
    *[
        (2, "Zooloji", None),
        (2, "Kimya", 3),
        (2, "Kimya", 2),
        (2, "Biyoloji", 9),
        (2, "Biyoloji", 9),
    ],
    *[
        (3, None, None),
        (3, None, None),
        (4, "", None),
        (4, None, None),
        (5, "Tarih", 1),
    ],
    *[(None, "Adsız", 1), (None, "Adsız", 2)],
]


@pytest.mark.parametrize("order", [1, -1])
def test_deduplicate_keeps_most_complete_then_greatest_row(spark, order):
    deduplicated = deduplicate_by_key(
        spark.createDataFrame(SUBJECTS[::order], get_ddl("subjects")), "subject_id"
    )
    assert rows(deduplicated) == [
        (1, "Fizik", 4),
        (2, "Kimya", 3),
        (3, None, None),
        (4, "", None),
        (5, "Tarih", 1),
    ]


def test_find_duplicate_keys_reports_conflicting_columns(spark):
    assert rows(
        find_duplicate_keys(
            spark.createDataFrame(SUBJECTS, get_ddl("subjects")), "subject_id"
        )
    ) == [
        (1, 3, 1, []),
        (2, 5, 4, ["subject_name", "level_id"]),
        (3, 2, 1, []),
        (4, 2, 2, ["subject_name"]),
    ]


def test_duplicate_lookup_keys_do_not_fan_out_joins(make_tables):
    catalog = make_eligible_catalog(1, 2, 3, 4) | {"subjects": SUBJECTS}
    catalog["books"] = [
        (book, "", book % 4 or None, 1, None, None, False) for book in (1, 2, 3, 4)
    ]
    catalog["publishers"] += [
        *catalog["publishers"],
        (1, "Zirve", None, "zirve.example", True),
    ]
    tables = make_tables(**catalog, questions=[{"doc_id": "a", "subject_id": 2}])
    assert rows(
        enrich_books(tables), "book_id", "subject_name", "level_id", "domain"
    ) == [
        (1, "Fizik", 4, "www.ada.example"),
        (2, "Kimya", 3, "www.ada.example"),
        (3, None, None, "www.ada.example"),
    ]
    assert rows(eligible_books(tables)) == [(book, 1, "Ada") for book in (1, 2, 3, 4)]
    coverage = build_coverage_rollup(
        tables.questions, tables.subjects, tables.label_history
    )
    assert rows(coverage, "scope", "doc_count") == [
        ("level", 1),
        ("subject", 1),
        ("total", 1),
    ]


def test_duplicate_subjects_in_next_snapshot_yield_one_action_per_book(spark, tmp_path):
    tables = EdgeCaseTables(seed=1).rows()
    tables[NEXT_CATALOG_ROWS_TABLE] *= 2
    tables[NEXT_CATALOG_ROWS_TABLE] += [
        dict(zip(TABLES["subjects"], row), table_name="subjects") for row in SUBJECTS
    ]
    earlier = Tables(spark, write_tables(tmp_path, **tables))
    actions = compute_book_actions(earlier, get_next_snapshot(earlier))
    assert (
        assert_matches_sql(actions, BOOK_ACTIONS, str(tmp_path))
        == len(set(rows(actions, "book_id")))
        > 0
    )


def test_strict_snapshot_allows_exact_duplicates_but_rejects_conflicts(
    spark, make_tables, output
):
    snapshot_catalog(make_tables(subjects=SUBJECTS[:4]), output, strict_keys=True)
    with pytest.raises(
        KeyConflictError,
        match="subjects: the rows of key 2 disagree in subject_name, level_id",
    ):
        snapshot_catalog(make_tables(subjects=SUBJECTS[:5]), output, strict_keys=True)
    assert len(VersionedFolder(spark, output).versions()) == 1
