"""Test the physical plan properties that determine whether a query scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from shelfwright.functions.payloads import with_failure_reason, with_model_answer
from shelfwright.plans.books import queries as books
from shelfwright.plans.books.jobs import (
    describe_books,
    diagnose_books,
    export_books,
    report_listed_books,
    validate_requests,
)
from shelfwright.plans.books.records import enrich_books
from shelfwright.plans.books.requests import build_export_responses
from shelfwright.plans.catalog.eligibility import eligible_rows
from shelfwright.plans.gaps import queries as gaps
from shelfwright.plans.gaps.reconcile import filter_unindexed
from shelfwright.plans.index import queries as index
from shelfwright.plans.index.documents import parse_hits, filter_valid_hits
from shelfwright.plans.labels import queries as labels
from shelfwright.plans.labels.routing import filter_unlabeled
from shelfwright.plans.labels.scopes import Scope
from shelfwright.plans.marking import queries as marking
from shelfwright.plans.monitoring import queries as monitoring
from shelfwright.sources import Tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def tables(spark, sample_dir):
    return Tables(spark, sample_dir)


def find_scan_nodes(plan: str, table_name: str) -> list[str]:
    return [node for node in plan.split("\n\n") if f"/{table_name}.parquet]" in node]


def test_label_corrections_scan_history_once(spark, sample_dir):
    corrections_df = labels.history_label_corrections(spark, sample_dir)
    corrections_df.collect()
    executed_plan = (
        corrections_df._jdf.queryExecution().executedPlan().executedPlan().toString()
    )
    assert executed_plan.count("FileScan") == 1


def test_gap_report_prunes_index_columns_and_uses_only_equi_joins(
    tables, plan_of, as_if_large
):
    plan = plan_of(
        filter_unindexed(eligible_rows(tables, strict_nulls=True), tables.questions)
    )
    assert find_scan_nodes(plan, "questions")
    assert all(
        "ReadSchema: struct<book_id:bigint>" in scan
        for scan in find_scan_nodes(plan, "questions")
    )
    assert all(
        "GreaterThan(question_count,0)" in scan
        for scan in find_scan_nodes(plan, "tests")
    )
    assert not re.search("Cartesian|NestedLoop", plan)


def test_backfill_filters_are_pushed_down(tables, plan_of):
    (scan,) = find_scan_nodes(
        plan_of(Scope(3, 7).select(filter_unlabeled(tables.questions))), "questions"
    )
    assert "Or(IsNull(label_id),EqualTo(label_id,0))" in scan
    assert "EqualTo(subject_id,3)" in scan
    assert "EqualTo(book_id,7)" in scan


def test_json_is_parsed_once_despite_downstream_filters(tables, plan_of):
    hits_df = filter_unlabeled(filter_valid_hits(parse_hits(tables.index_hits)))
    exports_df = build_export_responses(
        tables.api_requests, tables.books, enrich_books(tables)
    )
    assert (
        plan_of(hits_df).count("parseJson")
        == plan_of(exports_df).count("parseJson")
        == 1
    )


def test_documents_are_parsed_in_single_codegen_stage(tables):
    plan = (
        filter_unlabeled(filter_valid_hits(parse_hits(tables.index_hits)))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    *operators, scan = plan.strip().splitlines()
    assert "FileScan" in scan and "lambdafunction" not in plan
    assert all("*(1)" in operator for operator in operators)


@pytest.mark.parametrize(
    "judge, wanted",
    [
        (with_model_answer, "label_id != 0"),
        (with_failure_reason, "reason = 'bad_json'"),
    ],
)
def test_responses_are_parsed_once_in_single_codegen_stage(tables, judge, wanted):
    plan = (
        judge(tables.service_replies)
        .where(wanted)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    *operators, scan = plan.strip().splitlines()
    assert (
        "FileScan" in scan
        and "lambdafunction" not in plan
        and plan.count("parseJson") == 1
    )
    assert all("*(1)" in operator for operator in operators)


@pytest.mark.parametrize(
    "query",
    [
        labels.backfill_dry_run,
        labels.label_from_same_text,
        index.duplicate_question_keys,
    ],
)
def test_text_comparison_does_not_shuffle_question_text(
    spark, sample_dir, plan_of, as_if_large, query
):
    plan = plan_of(query(spark, sample_dir))
    text_columns = {
        name
        for scan in find_scan_nodes(plan, "questions")
        for name in re.findall(r"question_text#\d+", scan)
    }
    shuffles = [
        node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node)
    ]
    assert text_columns
    assert shuffles
    assert not text_columns & set(re.findall(r"question_text#\d+", "".join(shuffles)))


@pytest.mark.parametrize(
    "query",
    [
        books.request_id_elements,
        books.export_status_by_day,
        gaps.gap_exclusion_reasons,
        gaps.index_coverage_by_publisher,
        index.missing_question_ranges,
        index.question_catalog_mismatches,
        labels.history_label_corrections,
        labels.model_request_urls,
        marking.marking_requests,
        marking.marking_retry_queue,
        monitoring.model_history_agreement,
    ],
)
def test_large_inputs_stay_in_jvm_and_are_not_broadcast(
    spark, sample_dir, plan_of, as_if_large, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "job",
    [
        validate_requests,
        export_books,
        describe_books,
        diagnose_books,
        report_listed_books,
    ],
)
def test_book_id_filter_is_pushed_down(tables, plan_of, output, monkeypatch, job):
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(plan_of(writer._df))
        or original_write(writer, path),
    )
    job(tables, output=output, book_ids=[731, 0, 731])
    scans = find_scan_nodes(plans[0], "books") + find_scan_nodes(
        plans[0], "ebook_settings"
    )
    assert scans and all("In(book_id, [0,731])" in scan for scan in scans)
