"""Test sinks for lossless round trips and atomic output updates."""

from datetime import datetime

import pytest

from shelfwright.sinks import filesystem, log_table
from shelfwright.sinks.filesystem import exists, scratch_folder
from shelfwright.sinks.formats import write_records, write_report, write_table
from shelfwright.sinks.log_table import AppendTable, UpsertTable
from shelfwright.sinks.scratch import Scratch
from shelfwright.sinks.versions import Run, VersionedFolder, publish_table
from tests.comparison import read_published_table, rows
from tests.tables import EDGE_CASE_TEXTS, MAX_ID

KEY_VALUE_SCHEMA = "key bigint, value string"


@pytest.mark.parametrize("write", [write_table, write_report, write_records])
def test_round_trip_is_lossless(spark, output, write):
    texts = (
        *EDGE_CASE_TEXTS,
        '"',
        '""',
        ",",
        "#comment",
        "\r",
        "\x00",
        "\ufeffmark",
        "\u2028",
    )
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    data = [(text, MAX_ID, True, 0.97, timestamp, text) for text in texts] + [
        (None,) * 6
    ]
    schema = "`Kitap Adı` string, id bigint, flag boolean, share double, time timestamp_ntz, last string"
    df = spark.createDataFrame(data, schema)
    assert rows(write(df, output)) == rows(df)


def test_failed_write_keeps_previous_version_current(spark, output):
    first_version_df = publish_table(spark.range(1), output, "table")
    with pytest.raises(ZeroDivisionError), VersionedFolder(
        spark, output
    ).publish() as version_dir:
        write_table(spark.range(2), f"{version_dir}/table")
        raise ZeroDivisionError
    assert read_published_table(output, "table").count() == 1
    publish_table(spark.range(3), output, "table")
    assert read_published_table(output, "table").count() == 3
    assert first_version_df.count() == 1


def test_current_raises_when_no_version_is_published(spark, output):
    with pytest.raises(FileNotFoundError):
        VersionedFolder(spark, output).current()


def test_stage_is_built_once_per_run(spark, tmp_path):
    output = str(tmp_path / "çıktı 1")
    assert (
        Run(spark, output, "night-1").stage("ids", lambda: spark.range(2)).count() == 2
    )
    assert Run(spark, output, "night-1").stage("ids", pytest.fail).count() == 2
    assert (
        Run(spark, output, "night-2").stage("ids", lambda: spark.range(5)).count() == 5
    )


@pytest.mark.parametrize("run_id", ["../up", "a/b", "_hidden", "all*"])
def test_run_id_must_be_plain_file_name(spark, output, run_id):
    with pytest.raises(ValueError, match="file name"):
        Run(spark, output, run_id)


def test_scratch_folder_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(filesystem, "CHECKPOINT_SETTING", "spark.shelfwright.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch_folder(spark, "test")


@pytest.mark.parametrize("as_json", [False, True])
def test_append_is_idempotent_per_tag(spark, output, as_json):
    table = AppendTable(spark, output, KEY_VALUE_SCHEMA, as_json)
    assert rows(table.read()) == []
    for tag in ("batch-0", "batch-1", "batch-1"):
        table.add(tag, spark.createDataFrame([(1, tag)], KEY_VALUE_SCHEMA))
    assert rows(table.read()) == [(1, "batch-0"), (1, "batch-1")]


def test_compaction_keeps_latest_row_per_key(spark, output):
    table = UpsertTable(spark, output, KEY_VALUE_SCHEMA, ["key"], max_parts=3)
    for batch_id in (0, 1, 2, 3, 4, 5, 2):
        table.add(
            f"batch-{batch_id}",
            spark.createDataFrame(
                [(batch_id % 4, str(9 - batch_id))], KEY_VALUE_SCHEMA
            ),
        )
    assert rows(table.read()) == [(0, "5"), (1, "4"), (2, "7"), (3, "6")]
    assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) < 3


def test_upsert_cost_stays_bounded_as_table_grows(spark, output, monkeypatch):
    exists_calls = []
    compacted_row_counts = []
    original_write = log_table.write_table
    monkeypatch.setattr(
        log_table, "exists", lambda *args: exists_calls.append(args) or exists(*args)
    )

    def spy_write_table(df, path):
        compacted_row_counts.extend([df.count()] if df.inputFiles() else [])
        return original_write(df, path)

    monkeypatch.setattr(log_table, "write_table", spy_write_table)
    for batch_id in range(70):
        exists_calls.clear()
        table = UpsertTable(spark, output, "id bigint", ["id"])
        table.add(
            f"batch-{batch_id}", spark.range(batch_id, batch_id + 1, numPartitions=1)
        )
        assert len(exists_calls) < 40 and len(table.live_parts()) < 20
    assert compacted_row_counts == [16] * 4
    assert rows(table.read()) == [(batch_id,) for batch_id in range(70)]


def test_compaction_skips_full_parts(spark, output, monkeypatch):
    monkeypatch.setattr(log_table, "FULL_PART_BYTES", 1)
    table = AppendTable(spark, output, "id bigint", max_parts=2)
    for batch_id in range(4):
        table.add(f"batch-{batch_id}", spark.range(1))
    assert len(table.live_parts()) == 4


def test_scratch_context_deletes_only_its_own_tables_on_exit(spark):
    with Scratch(spark, "test") as outer:
        outer_df = outer.save(spark.range(2), "kept")
        with pytest.raises(ZeroDivisionError), Scratch(spark, "test") as inner:
            inner_file, *_ = inner.save(spark.range(3), "dropped").inputFiles()
            raise ZeroDivisionError
        assert not exists(spark, inner_file) and outer_df.count() == 2
