"""Tests that bucketing avoids index shuffles and clustering enables data skipping for snapshot key lookups."""

import re
from itertools import takewhile
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwright.plans.catalog.jobs import snapshot_catalog
from shelfwright.plans.index import upkeep
from shelfwright.plans.index.jobs import bucket_index, merge_hits, open_index
from shelfwright.plans.labels.jobs import backfill, repeat_backfill, update_labels
from shelfwright.plans.labels.models import LookupModel, get_latest_logged_labels
from shelfwright.plans.labels.queries import OFFLINE_MODEL
from shelfwright.session import configured
from shelfwright.sinks.buckets import Buckets, open_table
from shelfwright.sinks.clustered import write_clustered
from shelfwright.sources import Tables
from shelfwright.sources.files import key_ranges
from tests.comparison import get_published_path, rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def apply_answers(tables, output):
    return update_labels(
        tables.questions, get_latest_logged_labels(tables.service_replies), output
    )


INDEX_JOBS = {
    "update": apply_answers,
    "backfill": lambda tables, output: backfill(tables, OFFLINE_MODEL, output),
    "merge": merge_hits,
    "restore": upkeep.restore_labels,
    "refresh": lambda tables, output: upkeep.refresh_index(
        tables, OFFLINE_MODEL, output
    ),
}


def capture_executed_plans(spark, action) -> list[str]:
    """Return the final physical plan tree, after adaptive execution, of each query run by `action`.

    Routing plans are excluded: they join unlabeled documents to the label history on a different key.
    """
    store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    previous_id = store.executionsList().last().executionId()
    action()
    listener_bus.waitUntilEmpty()
    executions = map(
        store.execution,
        range(previous_id + 1, store.executionsList().last().executionId() + 1),
    )
    plans = (
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    )
    return [
        re.split("== Initial Plan ==|\n\n", plan)[0]
        for plan in plans
        if "label_history" not in plan
    ]


def get_pre_aggregation_operators(plans: list[str], leaf: str) -> list[list[str]]:
    """Return the operator path from each node matching `leaf` up to, but excluding, the first aggregation."""
    paths, stack = [], []
    for line in "\n".join(plans).splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        stack = [*(node for node in stack if node[0] < depth), (depth, line[depth:])]
        if leaf in line:
            paths.append(
                list(
                    takewhile(
                        lambda name: "Aggregate" not in name,
                        reversed(dict(stack).values()),
                    )
                )
            )
    return paths


def count_scanned_rows(df) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def count_shuffled_rows(spark, job_group: str) -> int:
    sc = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


@pytest.fixture(scope="module")
def bucketed(spark, awkward_dir, tmp_path_factory) -> str:
    output = str(tmp_path_factory.mktemp("bucketed") / "it's ş%20")
    bucket_index(Tables(spark, awkward_dir), output, 3)
    return output


@pytest.mark.parametrize("job", INDEX_JOBS)
def test_jobs_do_not_shuffle_bucketed_index(
    spark, awkward_dir, bucketed, as_if_large, output, job
):
    unbucketed = Tables(spark, awkward_dir)
    tables = unbucketed.replace(questions=open_index(spark, bucketed))
    plans = capture_executed_plans(spark, lambda: INDEX_JOBS[job](tables, output))
    paths = get_pre_aggregation_operators(plans, "Scan parquet spark_catalog")
    assert paths and not [
        operator for path in paths for operator in path if "Exchange" in operator
    ]
    assert Buckets.of(open_index(spark, output)) == Buckets("doc_id", 3)
    assert len(list(get_published_path(output, "index").glob("part-*"))) <= (
        3 if job == "update" else 12
    )
    INDEX_JOBS[job](unbucketed, f"{output}-plain")
    assert rows(open_index(spark, output)) == rows(open_index(spark, f"{output}-plain"))


def test_additional_backfill_pass_does_not_shuffle_documents(
    spark, make_tables, as_if_large, output
):
    tables = make_tables(
        questions=[(str(n), 1, 1, n, 3, "abc", None) for n in range(200)]
    )
    sc = spark.sparkContext
    doc_ids_by_pass = {1: range(100), 2: [100], 3: [101], 4: []}

    def make_model(pass_no):
        sc.setLocalProperty("spark.jobGroup.id", f"{output}-{pass_no}")
        predictions = [(str(n), 5) for n in doc_ids_by_pass[pass_no]]
        return LookupModel(
            spark.createDataFrame(predictions, "doc_id string, predicted_label_id long")
        )

    try:
        result = repeat_backfill(tables, make_model, output)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert rows(result.counts, "run_no", "resolved_count") == [
        (1, 100),
        (2, 1),
        (3, 1),
        (4, 0),
    ]
    # Pass 3 shuffles at most one prediction and one label, not the unresolved documents or earlier labels.
    assert 1 <= count_shuffled_rows(spark, f"{output}-3") <= 2


def test_large_update_buckets_unbucketed_index(spark, awkward_dir, as_if_large, output):
    apply_answers(Tables(spark, awkward_dir), output)
    assert Buckets.of(open_index(spark, output)) == Buckets("doc_id", 8)


def test_bucketed_table_rejects_overwrite_and_needs_no_persistent_catalog_entry(
    spark, awkward_dir, bucketed
):
    path = str(get_published_path(bucketed, "index"))
    with pytest.raises(Exception, match="non-empty"):
        Buckets("id", 2).write(spark.range(3), path)
    assert rows(open_table(spark.newSession(), path)) == rows(
        Tables(spark, awkward_dir).questions
    )
    assert spark.sql("SHOW TABLES LIKE 'shelfwright*'").isEmpty()


@pytest.mark.parametrize(
    ("keys", "limit", "ranges"),
    [
        ([], 3, []),
        ([3, 1, 2, 2], 3, [(1, 3)]),
        ([900, 1, 4, -50, 20], 3, [(-50, -50), (1, 20), (900, 900)]),
    ],
)
def test_key_ranges_splits_at_largest_gaps(keys, limit, ranges):
    assert key_ranges(keys, limit) == ranges


def test_selective_key_filter_skips_most_snapshot_rows(
    spark, make_tables, as_if_large, output
):
    total, tables = 1_000_003, make_tables()
    permuted_ids = spark.range(total).select(
        (F.col("id") * 7919 % total).alias("book_id")
    )
    books = tables.books.unionByName(permuted_ids, allowMissingColumns=True)
    snapshot_catalog(tables.replace(books=books), output)
    book_ids = [*range(5, total, 50_000), *range(777_000, 777_100), -1]
    filtered_books = (
        Tables(spark, str(get_published_path(output))).only_books(book_ids).books
    )
    assert rows(filtered_books, "book_id") == [(book,) for book in sorted(book_ids)[1:]]
    assert count_scanned_rows(filtered_books) < total / 20


def test_clustered_write_splits_skewed_key_across_files(spark, as_if_large, output):
    skewed_df = spark.range(0, 90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 731, id) AS key"
    )
    with configured(spark, NO_COALESCE_CONF):
        assert write_clustered(skewed_df, output, "key").count() == 90_000
    keys_per_file = [
        pq.read_table(file)["key"].to_pylist()
        for file in sorted(Path(output).glob("part-*"))
    ]
    assert max(map(len, keys_per_file)) < 20_000
    assert (keys := sum(keys_per_file, [])) == sorted(keys)
