"""Tests for config loading and the CLI."""

from pathlib import Path

import pytest

from shelfwright.cli import EXIT_CONFIG_ERROR, EXIT_PAUSED, main
from shelfwright.config import Config, ConfigError
from shelfwright.operators.remote import CallPolicy
from tests.comparison import (
    read_csv_lines,
    get_published_path,
    read_published_table,
    rows,
)
from tests.tables import at, write_rows

EXAMPLE_CONFIG_PATH = str(Path(__file__).parent.parent / "examples" / "site.toml")
SECRETS = (
    "CATALOG_USER",
    "CATALOG_PASSWORD",
    "SEARCH_KEY",
    "MODEL_KEY",
    "MARKING_TOKEN",
)


@pytest.fixture
def run(spark, data_root, output):
    return lambda *args: main(
        [*args, "--data", str(data_root / "sf0.001"), "--output", output]
    )


@pytest.fixture
def settings(tmp_path):
    def write_config(text: str) -> str:
        (tmp_path / "site.toml").write_text(text)
        return str(tmp_path / "site.toml")

    return write_config


def test_example_config_reads_secrets_from_environment(spark, monkeypatch):
    for name in SECRETS:
        # Dummy secret used only in this test.
        monkeypatch.setenv(name, "made-up")
    config = Config.load(EXAMPLE_CONFIG_PATH)
    model = config.label_model(spark)
    marker = config.marker()
    index = config.live_index(spark)
    assert model.service.connection.headers == {"x-api-key": "made-up"}
    assert model.policy == CallPolicy(
        timeout=10,
        max_concurrent=256,
        save_every=120,
        max_per_second=2000,
        outage_after=50,
    )
    assert marker.service.connection.timeout == 300
    assert (index.slices, index.client.index) == (32, "questions")
    assert config.layout().root == r"\\files.example\sites"
    assert "made-up" not in repr((config, model, marker, index))


def test_config_error_names_unset_env_var_or_unknown_key(settings, monkeypatch):
    monkeypatch.delenv("CATALOG_USER", raising=False)
    with pytest.raises(ConfigError, match="CATALOG_USER"):
        Config.load(EXAMPLE_CONFIG_PATH)
    with pytest.raises(ConfigError, match="modle"):
        Config.load(settings("[modle]"))


@pytest.mark.parametrize(
    "arguments", [["backfill"], ["mark"], ["backfill-live", "--offline"]]
)
def test_missing_service_config_does_not_fall_back_to_stubs(run, arguments):
    assert run(*arguments) == EXIT_CONFIG_ERROR


def test_command_prints_published_version_path(run, output, capsys):
    assert run("gap-report") == 0
    assert capsys.readouterr().out.strip() == str(get_published_path(output))
    assert len(read_csv_lines(get_published_path(output, "report"))) > 1


def test_command_returns_paused_exit_code_and_can_resume(run, settings, output):
    config_path = settings("model = { chunks = 2, pause_after = 1 }")
    args = ("--offline", "--run-id", "nightly", "--config", config_path)
    assert run("backfill", *args) == EXIT_PAUSED
    assert run("backfill", *args) == 0
    assert read_published_table(output, "counts").first().resolved_count > 0


def test_listed_books_can_be_marked_without_request_log(run, output):
    assert run("mark", "--offline", "--books", "7", "10") == 0
    assert rows(read_published_table(output, "summary"), "book_id", "status") == [
        (7, "ok"),
        (10, "failed"),
    ]


def test_listed_ids_are_validated_as_one_request(run, output):
    assert run("validate", "--books", "0", "-1", "-1") == 0
    assert rows(read_published_table(output, "answers")) == [
        (1, "ok", 3, 1, 1, [0], [-1])
    ]


def test_job_reads_upstream_index_and_preserves_bucket_count(run, output):
    assert run("bucket-index", "--buckets", "3") == 0
    assert run("apply-answers", "--index", output) == 0
    assert len(list(get_published_path(output, "index").glob("part-*"))) == 3


def test_query_result_is_published_as_table(run, output):
    assert run("query", "missing_book_keys") == 0
    assert read_published_table(output, "result").columns == ["book_id"]


def test_stream_processes_new_files_on_each_start(spark, tmp_path, output):
    for call_id in (1, 2):
        call = {"call_id": call_id, "called_at": at(call_id), "service": "model"}
        write_rows(
            tmp_path / "service_replies.parquet" / f"{call_id}.parquet",
            "service_replies",
            [call],
        )
        assert (
            main(
                [
                    "stream",
                    "reply-health",
                    "--publish",
                    "--data",
                    str(tmp_path),
                    "--output",
                    output,
                ]
            )
            == 0
        )
        assert rows(read_published_table(output, "result"), "calls") == [(call_id,)]
