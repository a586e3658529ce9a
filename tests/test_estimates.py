"""Tests that approximate queries match the exact results within their documented error bounds."""

import math

import pytest

from shelfwright.plans.catalog.sql import ELIGIBLE_BOOKS
from shelfwright.plans.gaps.queries import approx_gap_screen
from shelfwright.plans.gaps.sql import GAP_BOOKS
from shelfwright.plans.index.queries import approx_index_cardinality
from shelfwright.plans.index.sql import EXACT_CARDINALITY
from shelfwright.plans.monitoring.queries import (
    approx_frequent_model_labels,
    approx_reply_latency,
)
from shelfwright.plans.monitoring.sql import EXACT_LABEL_COUNTS, SORTED_LATENCIES
from tests.comparison import rows, query_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root, awkward_dir, empty_dir) -> str:
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_cardinalities_are_within_five_percent(spark, folder):
    estimates = {
        row.subject_id: row for row in approx_index_cardinality(spark, folder).collect()
    }
    for exact in query_rows(EXACT_CARDINALITY, folder):
        estimate = estimates.pop(exact["subject_id"])
        assert estimate.doc_count == exact["doc_count"]
        for name in ("books", "tests", "texts"):
            assert estimate[f"approx_{name}"] == pytest.approx(exact[name], rel=0.05)
    assert not estimates


def test_gap_screen_has_high_recall_and_no_false_positives(spark, folder):
    results = rows(approx_gap_screen(spark, folder))
    flagged_ids = {
        book_id for book_id, definitely_missing in results if definitely_missing
    }
    gap_ids = {row["book_id"] for row in query_rows(GAP_BOOKS, folder)}
    eligible_ids = sorted(row["book_id"] for row in query_rows(ELIGIBLE_BOOKS, folder))
    assert [book_id for book_id, _ in results] == eligible_ids
    assert flagged_ids <= gap_ids
    assert len(flagged_ids) >= 0.99 * len(gap_ids)


def test_latency_quantiles_are_within_rank_error_bound(spark, folder):
    estimates = {
        (row.service, row.day): row
        for row in approx_reply_latency(spark, folder).collect()
    }
    for exact in query_rows(SORTED_LATENCIES, folder):
        estimate = estimates.pop((exact["service"], exact["day"]))
        latencies = exact["latencies"]
        assert estimate.calls == len(latencies)
        for name, quantile in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
            min_rank = max(1, math.floor((quantile - 0.005) * len(latencies)))
            assert (
                estimate[name]
                in latencies[
                    min_rank - 1 : math.ceil((quantile + 0.005) * len(latencies))
                ]
            )
    assert not estimates


def test_frequent_labels_include_heavy_hitters_and_exclude_rare_labels(spark, folder):
    exact_counts = {
        row["label_id"]: row["calls"] for row in query_rows(EXACT_LABEL_COUNTS, folder)
    }
    total = sum(exact_counts.values())
    results = rows(approx_frequent_model_labels(spark, folder))
    assert {row[0] for row in results} >= {
        label for label in exact_counts if exact_counts[label] >= 0.01 * total
    }
    for label, estimate, reported_total in results:
        assert reported_total == total
        assert exact_counts[label] >= 0.005 * total
        assert estimate == pytest.approx(exact_counts[label], abs=0.005 * total)
