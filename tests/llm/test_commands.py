"""Test the CLI end to end, from synthetic HTML pages to output shards."""

import os
import subprocess
import sys
from pathlib import Path

from shelfwright.llm import recipe
from shelfwright.llm.__main__ import main
from tests.comparison import get_published_path, read_published_table, rows
from tests.llm.corpus import documents


def test_commands_can_be_chained(spark, tmp_path):
    input_rows = [
        (doc_id, "a", None, "<nav>menu</nav><p>Ask jo@mail.example today")
        for doc_id in (1, 2)
    ]
    input_path = str(tmp_path / "pages")
    spark.createDataFrame(
        input_rows, "doc_id bigint, source string, url string, html string"
    ).write.parquet(input_path)
    mix_command = "mix --weight a 1 --share 2 --max-passes 2"
    tokenizer_commands = [
        f"{step} --tokenizer {recipe.BYTE_TOKENIZER}" for step in ("encode", "decode")
    ]
    for name, *options in map(
        str.split,
        ["extract", "redact", "dedup-texts", *tokenizer_commands, mix_command, "shard"],
    ):
        main([name, input_path, output := str(tmp_path / name), *options])
        input_path = str(get_published_path(output, "result"))
    assert (
        rows(read_published_table(output, "shards"), "doc_id", "text")
        == [(1, "Ask [EMAIL] today")] * 2
    )


def test_alignment_and_clustering_publish_their_tables(spark, tmp_path, output):
    input_path = str(tmp_path / "rows")
    input_rows = [(1, "to be", [0.0]), (2, "to", [1.0])]
    spark.createDataFrame(
        input_rows, "vec_id bigint, text string, embedding array<float>"
    ).write.parquet(input_path)
    main(
        [
            "align",
            input_path,
            output,
            "--count",
            "--tokenizers",
            recipe.BYTE_TOKENIZER,
            recipe.PIECE_TOKENIZER,
        ]
    )
    assert rows(read_published_table(output, "result"), "vec_id", "count_sum") == [
        (1, 3),
        (2, 2),
    ]
    main(["cluster", input_path, output, "--clusters", "1", "--dimensions", "1"])
    assert rows(read_published_table(output, "centroids"), "n_members", "centroid") == [
        (2, [128])
    ]


def test_workers_do_not_require_installed_package(spark, tmp_path, output):
    documents(spark, [(1, "jo@mail.example")]).write.parquet(str(tmp_path / "docs"))
    script = f"""
import sys
sys.path.insert(0, {str(Path(__file__).parents[2])!r})
from pyspark.sql import SparkSession
from shelfwright.llm.__main__ import main
SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
main(["redact", "docs", {output!r}])
"""
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=tmp_path,
        env=environment,
        check=True,
        timeout=300,
    )
    assert rows(read_published_table(output, "result"), "text") == [("[EMAIL]",)]
