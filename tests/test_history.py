"""Tests for index version history and gap periods, using hand-computed cases and a sequential replay."""

import json
from collections import defaultdict
from datetime import datetime
from random import Random

import pytest

from shelfwright.cli import main
from shelfwright.plans.gaps.jobs import report_gap_periods
from shelfwright.plans.index.history import get_index_as_of
from shelfwright.plans.index.jobs import replay_history
from shelfwright.session import configured
from tests.comparison import read_published_table, rows
from tests.tables import at, make_eligible_catalog, make_hit_row, write_tables

DELETIONS_SCHEMA = "doc_id string, book_id bigint, deleted_at timestamp_ntz"
VERSION_COLUMNS = ("doc_id", "version_no", "book_id", "valid_from", "valid_to", "state")


def reference_version_history(
    snapshot: dict, writes: list, deletions: list
) -> list[tuple]:
    events = [(time, 0, hit_id, doc, book) for hit_id, doc, time, book in set(writes)]
    for doc, book, time in deletions:
        is_earliest = book is not None and time == min(
            ts for _, book_id, ts in deletions if book_id == book
        )
        deleted_docs = [
            doc,
            *(
                doc_id
                for doc_id in snapshot
                if is_earliest and snapshot[doc_id] == book
            ),
        ]
        events += [(time, 1, 0, doc_id, None) for doc_id in deleted_docs if doc_id]
    versions = defaultdict(list)
    versions.update(
        {doc: [[doc, 1, book, None, None, "current"]] for doc, book in snapshot.items()}
    )
    for time, is_delete, _, doc, book in sorted(events):
        if versions[doc] and versions[doc][-1][-1] == "current":
            versions[doc][-1][-2:] = time, "deleted" if is_delete else "replaced"
        if not is_delete:
            versions[doc].append(
                [doc, len(versions[doc]) + 1, book, time, None, "current"]
            )
    return sorted(
        tuple(version) for doc_versions in versions.values() for version in doc_versions
    )


def reference_book_gaps(book: int, versions: list[tuple]) -> list[tuple]:
    """Compute a book's gap periods by checking the index state at every version boundary."""
    validity = (version[3:] for version in versions if version[2] == book)
    intervals = [
        (start or datetime.min, end or datetime.max, state)
        for start, end, state in validity
    ]
    gaps = []
    for time in sorted(
        {datetime.min, *(ts for interval in intervals for ts in interval[:2])}
        - {datetime.max}
    ):
        is_indexed = any(start <= time < end for start, end, _ in intervals)
        in_gap = gaps and gaps[-1][3] is None
        if is_indexed and in_gap:
            gaps[-1][3] = time
        elif not is_indexed and not in_gap:
            cause = (
                "deleted"
                if (time, "deleted") in [interval[1:] for interval in intervals]
                else "moved"
            )
            gap_start, cause = (
                (None, "initial") if time == datetime.min else (time, cause)
            )
            gaps.append([book, len(gaps) + 1, gap_start, None, cause])
    return list(map(tuple, gaps))


@pytest.fixture(scope="module")
def story(spark, tmp_path_factory) -> list[str]:
    """Write a small event history and return the CLI arguments that point to it.

    Document a moves from book 1 to 2, moves back and is deleted at the same timestamp, and is later
    reindexed. Book 3 is deleted.
    """
    folder = tmp_path_factory.mktemp("story")
    hits = [
        make_hit_row(7, "a", 10, book_id=2),
        make_hit_row(5, "a", 20, book_id=1),
        make_hit_row(6, "a", 70, book_id=1),
    ]
    # This document's JSON is intentionally truncated.
    hits.append((8, "a", at(99), "{"))
    questions = [{"doc_id": "a", "book_id": 1}, {"doc_id": "b", "book_id": 3}]
    write_tables(
        folder,
        **make_eligible_catalog(1, 2, 3, 4),
        questions=questions,
        index_hits=hits * 2,
    )
    deletions = [
        ("a", None, at(20)),
        ("a", None, at(30)),
        ("A", 3, at(40)),
        (None, 3, at(50)),
    ]
    spark.createDataFrame([*deletions, ("b", 1, None)], DELETIONS_SCHEMA).write.parquet(
        f"{folder}/deletions"
    )
    return ["--data", str(folder), "--deletions", f"{folder}/deletions"]


def test_history_matches_expected_versions(story, output):
    assert (
        main(["history", *story, "--output", output, "--as-of", at(10).isoformat()])
        == 0
    )
    history = read_published_table(output, "history")
    assert rows(history, *VERSION_COLUMNS) == [
        ("a", 1, 1, None, at(10), "replaced"),
        ("a", 2, 2, at(10), at(20), "replaced"),
        ("a", 3, 1, at(20), at(20), "deleted"),
        ("a", 4, 1, at(70), None, "current"),
        ("b", 1, 3, None, at(40), "deleted"),
    ]
    assert rows(read_published_table(output, "index"), "doc_id", "book_id") == [
        ("a", 2),
        ("b", 3),
    ]
    assert rows(
        read_published_table(output, "quarantine"), "hit_id", "source_json"
    ) == [(8, "{")]
    snapshots = [
        rows(get_index_as_of(history, time), "book_id")
        for time in (at(9), at(20), at(69), at(70), None)
    ]
    assert snapshots == [[(1,), (3,)], [(3,)], [], [(1,)], [(1,)]]


def test_gap_report_matches_expected_periods(story, output):
    assert main(["gap-periods", *story, "--output", output]) == 0
    assert rows(read_published_table(output, "periods")) == [
        (1, 1, at(10), at(70), "moved"),
        (2, 1, None, at(10), "initial"),
        (2, 2, at(20), None, "moved"),
        (3, 1, at(40), None, "deleted"),
        (4, 1, None, None, "initial"),
    ]


def test_matches_reference_with_timestamp_ties_and_hot_key(
    spark, make_tables, as_if_large, output
):
    choice, books = Random(5).choice, range(12)
    docs = [*"abcdefghijklmnop", *["hot"] * 8]
    times = [at(5 * step) for step in range(40)]
    snapshot = {doc: choice([None, *books]) for doc in docs[6:]}
    writes = [
        (hit_id, choice(docs), choice(times), choice([None, 99, *books]))
        for hit_id in range(300)
    ] * 2
    deletions = [
        (choice([None, *docs]), choice([None] * 30 + [*books]), choice(times))
        for _ in range(150)
    ]
    tables = make_tables(
        **make_eligible_catalog(*books),
        questions=[{"doc_id": doc, "book_id": book} for doc, book in snapshot.items()],
        index_hits=[(*write, json.dumps({"KitapId": book})) for *write, book in writes],
    )
    deletions_df = spark.createDataFrame(deletions, DELETIONS_SCHEMA)
    versions = reference_version_history(snapshot, writes, deletions)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            rows(replay_history(tables, deletions_df, output), *VERSION_COLUMNS)
            == versions
        )
        periods = rows(report_gap_periods(tables, deletions_df, output))
    assert periods == [
        gap for book in books for gap in reference_book_gaps(book, versions)
    ]


def test_empty_tables_have_no_history(spark, make_tables, output):
    empty_deletions = spark.createDataFrame([], DELETIONS_SCHEMA)
    assert replay_history(make_tables(), empty_deletions, output).isEmpty()
    periods = report_gap_periods(
        make_tables(**make_eligible_catalog(0)), empty_deletions, output
    )
    assert rows(periods) == [(0, 1, None, None, "initial")]
