"""Test reading tables from files, an embedded JDBC database, and a search index."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from shelfwright.plans.gaps.jobs import report_gaps
from shelfwright.plans.index.jobs import publish_inventory
from shelfwright.plans.labels.jobs import backfill_live
from shelfwright.plans.labels.models import RemoteModel
from shelfwright.plans.labels.scopes import Scope
from shelfwright.schemas import SchemaError
from shelfwright.services.http import ConnectionConfig
from shelfwright.services.offline import offline_model
from shelfwright.services.search import SearchClient, SearchError
from shelfwright.sinks.formats import write_records, write_report
from shelfwright.sources import FileSource, JdbcSource, Tables
from shelfwright.sources.search_index import SearchIndex
from tests.comparison import read_published_table, rows
from tests.fakes import FakeSearchCluster
from tests.tables import MAX_ID, make_eligible_catalog

WRITERS = {
    "csv": write_report,
    "json": write_records,
    "orc": lambda df, path: df.write.orc(path),
}


@pytest.mark.parametrize("file_format", WRITERS)
def test_non_parquet_formats_return_same_rows(spark, awkward_dir, output, file_format):
    hits_df = Tables(spark, awkward_dir).index_hits
    source = FileSource(output, file_format)
    WRITERS[file_format](hits_df, source.path("index_hits"))
    assert rows(Tables(spark, source).index_hits) == rows(hits_df)


def test_columns_are_cast_and_ordered_to_match_schema(spark, output):
    source_df = spark.createDataFrame(
        [("x", 2, 1)], "note string, successor_id int, book_id int"
    )
    source_df.write.parquet(FileSource(output).path("retired_books"))
    retired_df = Tables(spark, output).retired_books
    assert retired_df.dtypes == [("book_id", "bigint"), ("successor_id", "bigint")]
    assert rows(retired_df) == [(1, 2)]


def test_missing_column_or_table_raises(spark, output):
    spark.createDataFrame([(1,)], "book_id bigint").write.parquet(
        FileSource(output).path("retired_books")
    )
    with pytest.raises(SchemaError, match="successor_id"):
        Tables(spark, output)["retired_books"]
    with pytest.raises(AnalysisException):
        Tables(spark, output)["books"]


def test_json_source_raises_if_column_is_missing_from_all_records(spark, tmp_path):
    source = FileSource(str(tmp_path), "json")
    file = tmp_path / "retired_books.json"
    file.write_text('{"successor_id": 2}\n' * 20_000)
    with pytest.raises(SchemaError, match="book_id"):
        source.read(spark, "retired_books")
    file.write_text(file.read_text() + '{"book_id": null}\n')
    assert source.read(spark, "retired_books").count() == 20_001


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_stream_raises_on_missing_column(spark, output, file_format):
    source = FileSource(output, file_format)
    spark.range(1).toDF("book_id").write.save(source.path("label_history"), file_format)
    with pytest.raises(SchemaError, match="label_id"):
        source.stream(spark, "label_history")


def test_jdbc_source_balances_partitions_and_pushes_down_filters(
    spark, tmp_path, capsys, monkeypatch
):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = "jdbc:derby:memory:catalog;create=true"
    book_ids = [None, -5, *range(300), *range(5_000_000_000, 5_000_000_100)]
    source_df = spark.createDataFrame(
        [(book_id, 1) for book_id in book_ids], "OLD_ID bigint, SUCCESSOR_ID int"
    )
    source_df.coalesce(1).write.jdbc(url, "OLD_EDITIONS")
    source = JdbcSource(
        url,
        table_names={"retired_books": "OLD_EDITIONS"},
        column_names={"retired_books": {"book_id": "OLD_ID"}},
        connections=6,
    )
    retired_df = Tables(spark, source).retired_books
    assert rows(retired_df) == [(book_id, 1) for book_id in book_ids]
    partition_counts = (
        retired_df.selectExpr("spark_partition_id() AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    assert len(partition_counts) == 6
    assert max(row["count"] for row in partition_counts) < len(book_ids) / 4
    retired_df.where("book_id = 7").explain("formatted")
    assert "*EqualTo(OLD_ID,7)" in capsys.readouterr().out
    monkeypatch.setattr(JdbcSource, "_split_points", None)
    filtered_tables = Tables(spark, source).only_books([-5, -5, *range(298, 2500)])
    assert rows(filtered_tables.retired_books, "book_id") == [(-5,), (298,), (299,)]
    assert rows(Tables(spark, source).only_books([]).retired_books) == []


DOCUMENTS = {
    "reviewed": {"KitapId": 1, "TestId": 1, "SoruNo": 1, "KazanimId": 0},
    "absent text": {"KitapId": 1, "TestId": 1, "SoruNo": 2, "DersId": "3"},
    "null text": {
        "KitapId": 1,
        "TestId": 1,
        "SoruNo": 3,
        "DersId": 3,
        "SoruMetin": None,
    },
    "vanishes": {
        "KitapId": 2,
        "TestId": 1,
        "SoruNo": 1,
        "DersId": 4,
        "SoruMetin": "ş",
        "KazanimId": None,
    },
    "keyless": {"DersId": 3},
    "labeled": {"KitapId": 1, "TestId": 1, "SoruNo": 1, "KazanimId": 8},
}


def search_index(spark, cluster, **options) -> SearchIndex:
    client = SearchClient(
        "https://search.example",
        "questions",
        ConnectionConfig(opener=cluster),
        page_size=2,
    )
    return SearchIndex(spark, client, **{"slices": 2, "writers": 2, **options})


@pytest.mark.parametrize("slices", [1, 3])
def test_search_index_reads_all_pages_and_clears_scroll(spark, calls, slices):
    index = search_index(
        spark, FakeSearchCluster(DOCUMENTS, calls), slices=slices, columns=["book_id"]
    )
    actual = rows(index.read(spark, "questions"), "doc_id", "book_id", "test_id")
    assert actual == sorted(
        (doc_id, source.get("KitapId"), None) for doc_id, source in DOCUMENTS.items()
    )
    assert calls.made() == [("release",)] * slices


def test_shard_failure_fails_scan(spark, calls):
    index = search_index(spark, FakeSearchCluster(DOCUMENTS, calls, failed_shards=1))
    with pytest.raises(Exception, match="not all shards answered"):
        index.read(spark, "questions")
    with pytest.raises(SearchError, match="not all shards answered"):
        index.read_inventory(spark)


@pytest.mark.parametrize("slices", [1, 4])
def test_gap_report_pushes_book_aggregation_down_to_index(
    spark, make_tables, output, calls, slices
):
    book_ids = [None, -3, MAX_ID, *range(12), *[7] * 10]
    cluster = FakeSearchCluster(
        {str(i): {"KitapId": book_id} for i, book_id in enumerate(book_ids)}, calls
    )
    stored_tables = make_tables(
        **make_eligible_catalog(7, 50),
        questions=[
            {"doc_id": str(i), "book_id": book_id} for i, book_id in enumerate(book_ids)
        ],
    )
    live_tables = stored_tables.replace(
        questions=search_index(spark, cluster, slices=slices)
    )
    expected = sorted(Counter(book_ids[1:]).items())
    assert (
        rows(publish_inventory(live_tables, output))
        == rows(publish_inventory(stored_tables, output))
        == expected
    )
    assert rows(report_gaps(live_tables, output), "book_id") == [(50,)]
    assert set(calls.made()) <= {("percentiles", 0), ("composite", 0)}


def test_malformed_document_raises_or_is_quarantined(spark, make_tables, output, calls):
    cluster = FakeSearchCluster({"broken": {"TestId": "one"}, "keyless": {}}, calls)
    expected_quarantine = [("broken", "bad_field", '{"TestId": "one"}')]
    with pytest.raises(SearchError, match="broken"):
        search_index(spark, cluster).read(spark, "questions")
    assert rows(
        search_index(spark, cluster, quarantine=output).read(spark, "questions"),
        "doc_id",
    ) == [("keyless",)]
    assert rows(read_published_table(output, "quarantine")) == expected_quarantine
    model = RemoteModel(offline_model)
    history_df = make_tables().label_history
    assert rows(
        backfill_live(search_index(spark, cluster), history_df, model, output), "doc_id"
    ) == [("keyless",)]
    assert rows(read_published_table(output, "quarantine")) == expected_quarantine


def test_labels_are_written_back_to_search_index(spark, make_tables, output, calls):
    index = search_index(
        spark, FakeSearchCluster(DOCUMENTS, calls, deleted=("vanishes",))
    )
    history_df = make_tables(label_history=[(1, 1, 1, 7, None)]).label_history
    assert rows(
        backfill_live(index, history_df, RemoteModel(offline_model), output)
    ) == [
        ("absent text", "model", 3000, True, None),
        ("keyless", "skip_missing_key", None, False, None),
        ("null text", "no_text", 0, True, None),
        ("reviewed", "history", 7, True, None),
        ("vanishes", "model", 4001, False, "document_missing_exception"),
    ]
    assert rows(read_published_table(output, "counts")) == [(5, 3, 2)]
    sent_updates = {call[1]: call[2] for call in calls.made() if call[0] == "update"}
    expected_labels = {
        "absent text": 3000,
        "null text": 0,
        "reviewed": 7,
        "vanishes": 4001,
    }
    assert sent_updates == {
        doc_id: {"doc": {"KazanimId": label}}
        for doc_id, label in expected_labels.items()
    }


def test_rejected_bulk_request_fails_updates_without_failing_job(
    spark, make_tables, output, calls
):
    index = search_index(spark, FakeSearchCluster(DOCUMENTS, calls, bulk_status=429))
    model = RemoteModel(offline_model)
    history_df = make_tables().label_history
    (result,) = backfill_live(
        index, history_df, model, output, Scope(book_id=2)
    ).collect()
    assert (result.doc_id, result.updated) == ("vanishes", False)
    assert "429" in result.error
