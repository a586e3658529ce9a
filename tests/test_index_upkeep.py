"""Tests for label restoration, index refresh and pruning, and catalog diffs, using hand-computed cases."""

from contextlib import suppress

import pytest
from pyspark.errors import AnalysisException

from shelfwright.operators.remote import CallPolicy, RunPaused
from shelfwright.plans.catalog.jobs import compare_snapshots
from shelfwright.plans.index import upkeep
from shelfwright.plans.labels.models import RemoteModel
from shelfwright.services.offline import offline_model
from shelfwright.sinks.versions import VersionedFolder
from shelfwright.sources import FileSource
from tests.comparison import read_published_table, rows
from tests.tables import at, make_eligible_catalog, make_hit_row

SAME = {"book_id": 1, "test_id": 0, "question_no": 0}
QUESTIONS = [
    (doc_id, 1, 0, 0, 3, "old", 5)
    for doc_id in ("wiped", "moved", "keyless", "relabeled", "twice", "kept")
]
HITS = [
    make_hit_row(1, "wiped", 1, **SAME, subject_id=3, question_text="new"),
    make_hit_row(
        2,
        "moved",
        1,
        **SAME | {"test_id": 9},
        subject_id=3,
        question_text="abc",
        label_id=0,
    ),
    make_hit_row(3, "keyless", 1, book_id=0, test_id=0, question_no=0),
    make_hit_row(4, "relabeled", 1, **SAME),
    make_hit_row(5, "relabeled", 2, **SAME, label_id=6),
    make_hit_row(7, "twice", 1, **SAME | {"book_id": 2}, label_id=7),
    make_hit_row(6, "twice", 2, **SAME),
    make_hit_row(
        8, "new", 1, **SAME | {"book_id": 4}, subject_id=3, question_text="superseded"
    ),
    make_hit_row(
        9, "new", 1, **SAME | {"book_id": 4}, subject_id=3, question_text="abcd"
    ),
    (10, "kept", at(3), "{cut off for the test"),
]


def path(book: int, version: str = "2") -> str:
    return rf"\\files.example\sites\ada.example\httpdocs\assets\zip\{book}-{version}"


def test_restores_label_only_when_question_key_matches(make_tables, output):
    outcomes = upkeep.restore_labels(
        make_tables(questions=QUESTIONS, index_hits=HITS * 2), output
    )
    assert rows(outcomes) == [
        ("keyless", 5, "missing_key", None),
        ("moved", 5, "other_question", 0),
        ("twice", 7, "other_question", None),
        ("wiped", 5, "restored", 5),
    ]
    assert rows(
        read_published_table(output, "index").where("label_id > 0"),
        "doc_id",
        "question_text",
        "label_id",
    ) == [
        ("kept", "old", 5),
        ("relabeled", "", 6),
        ("wiped", "new", 5),
    ]


def test_resumed_refresh_calls_model_once_per_input_and_publishes_once(
    spark, make_tables, output, calls
):
    tables = make_tables(
        questions=QUESTIONS, index_hits=HITS, label_history=[(1, 0, 0, 8, None)]
    )
    model = RemoteModel(
        calls.watching(offline_model), CallPolicy(chunks=1000, pause_after=1)
    )
    version_counts = []
    for _ in range(3):
        with suppress(RunPaused):
            upkeep.refresh_index(tables, model, output, "nightly")
        version_counts.append(len(VersionedFolder(spark, output).versions()))
    assert version_counts == [0, 1, 1] and sorted(calls.made()) == [
        (3, "abc"),
        (3, "abcd"),
    ]
    assert rows(
        read_published_table(output, "index"), "doc_id", "route", "label_id"
    ) == [
        ("kept", "already_labeled", 5),
        ("keyless", "skip_missing_key", None),
        ("moved", "model", 3003),
        ("new", "model", 3004),
        ("relabeled", "already_labeled", 6),
        ("twice", "history", 8),
        ("wiped", "restored", 5),
    ]
    assert dict(rows(read_published_table(output, "route_counts")))["model"] == 2
    assert rows(read_published_table(output, "quarantine"), "source_json") == [
        ("{cut off for the test",)
    ]


def test_compare_snapshots_classifies_each_change_type(make_tables, output):
    earlier = make_eligible_catalog(1, 2, 3, 4, 5, 6)
    later = make_eligible_catalog(2, 3, 4, 5, 6, 7)
    later["books"][0] = (2, "Kitap 2", 99, 1, 502, "A", False)
    later["ebook_settings"] += [(3, "3", True, "v1"), (6, "2", False, "v1")]
    earlier["tests"].append((41, 4, False, 6))
    later["tests"][2:3] = [(40, 4, False, 6), (41, 4, False, 5)]
    earlier["label_history"] = [(5, 1, 1, 8, None), (6, 1, 1, 8, None)]
    later["label_history"] = [
        *earlier["label_history"],
        (5, 1, 1, 7, None),
        (6, 1, 1, 9, at(1)),
    ]
    assert rows(
        compare_snapshots(make_tables(**earlier), make_tables(**later), output)
    ) == [
        (1, "remove", [], path(1), None),
        (2, "reindex", ["subject", "path"], path(2), None),
        (3, "reindex", ["path", "versions"], path(3), path(3, "3")),
        (4, "reindex", ["tests"], path(4), path(4)),
        (5, "reindex", ["labels"], path(5), path(5)),
        (7, "index", [], None, path(7)),
    ]


def test_prune_index_is_idempotent(make_tables, output):
    keys_by_doc = {
        "gone": (1, 99),
        "old test": (2, 20),
        "new test": (2, 21),
        "stray": (3, 20),
        "none": (0, 0),
    }
    earlier = make_tables(
        **make_eligible_catalog(0, 1, 2),
        questions=[(doc_id, *key, 1, 1, "t", 5) for doc_id, key in keys_by_doc.items()],
    )
    later = make_tables(
        **make_eligible_catalog(2) | {"tests": [(20, 3, False, 5), (21, 2, False, 5)]}
    )
    upkeep.prune_index(earlier.questions, earlier, later, output)
    for index in (earlier.questions, read_published_table(output, "index")):
        archive = upkeep.prune_index(index, earlier, later, output)
        assert rows(archive, "doc_id", "reason") == [
            ("gone", "book_removed"),
            ("old test", "test_removed"),
        ]
        assert rows(read_published_table(output, "index"), "doc_id") == [
            ("new test",),
            ("none",),
            ("stray",),
        ]


def test_unreadable_snapshot_fails_without_publishing(spark, make_tables, output):
    earlier = make_tables(**make_eligible_catalog(1))
    later = earlier.replace(tests=FileSource(f"{output}/nowhere"))
    with pytest.raises(AnalysisException):
        upkeep.prune_index(earlier.questions, earlier, later, output)
    with pytest.raises(AnalysisException):
        compare_snapshots(earlier, later, output)
    assert VersionedFolder(spark, output).versions() == []
