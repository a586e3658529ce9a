"""Helpers for reading job output and comparing it exactly with DuckDB results, ignoring row order."""

import csv
import io
import json
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwright.schemas import TABLES
from shelfwright.sinks.versions import VersionedFolder


def query_arrow_table(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the tables in `data_dir` and return an Arrow table."""
    connection = duckdb.connect()
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(query).to_arrow_table()


def query_rows(query: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dictionaries."""
    return query_arrow_table(query, data_dir).to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> int:
    """Assert that column names, types and rows match a DuckDB query's result, and return the row count."""
    expected = query_arrow_table(query, data_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert df.schema.simpleString() == expected_schema.simpleString()
    actual_rows = Counter(
        _to_hashable(row.asDict(recursive=True)) for row in df.collect()
    )
    expected_rows = Counter(map(_to_hashable, expected.to_pylist()))
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:3]}, missing: {missing[:3]}"
    return expected.num_rows


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    if isinstance(value, list):
        return tuple(map(_to_hashable, value))
    return value


def get_published_path(output_dir: str, name: str = "") -> Path:
    """Return the path of `name` within an output's current version."""
    return Path(VersionedFolder(SparkSession.active(), output_dir).current(), name)


def read_published_table(output_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from an output's current version."""
    return SparkSession.active().read.parquet(str(get_published_path(output_dir, name)))


def read_json_lines(folder: Path) -> list[dict]:
    """Read all records from a folder of JSON Lines files without Spark."""
    files = sorted(folder.glob("part-*"))
    return [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]


def read_csv_lines(folder: Path) -> list[list[str]]:
    """Read all rows, including headers, from a folder of CSV files without Spark."""
    texts = (file.read_bytes().decode() for file in sorted(folder.glob("part-*")))
    return [
        line for text in texts for line in csv.reader(io.StringIO(text, newline=""))
    ]
