"""Parallel JDBC reads of catalog tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfwright.schemas import CATALOG_KEYS, TABLES, conform_to_schema
from shelfwright.sources.base import Source, build_key_predicate

# Databases limit the length of an IN list.
KEYS_PER_QUERY = 1000
# Profiling a table's keys takes one query plus up to MAX_REFINEMENTS more,
# each adding about HISTOGRAM_BINS bins.
MAX_REFINEMENTS = 4
HISTOGRAM_BINS = 128


class _KeyRange(NamedTuple):
    rows: int
    low: int
    high: int


@dataclass(frozen=True)
class JdbcSource(Source):
    """Reads catalog tables from a relational database.

    `properties` are JDBC options such as `user` and `password`. `table_names` and `column_names`
    map declared table and column names to their database names where they differ. `connections`
    is the number of parallel reads per table.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    connections: int = 16

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table. Filters and projections on the result are pushed down to the database."""
        key = self._stored_columns(table)[CATALOG_KEYS[table]]
        boundaries = self._split_points(spark, self.table_names.get(table, table), key)
        return self._read_parts(
            spark, table, _build_partition_predicates(key, boundaries)
        )

    def read_keys(
        self, spark: SparkSession, table: str, keys: Sequence[int]
    ) -> DataFrame:
        """Query only the given keys, without profiling the table's key distribution."""
        key = self._stored_columns(table)[CATALOG_KEYS[table]]
        predicates = [
            build_key_predicate(key, chunk)
            for chunk in list(batched(keys, KEYS_PER_QUERY)) or [()]
        ]
        return self._read_parts(spark, table, predicates).coalesce(self.connections)

    def _stored_columns(self, table: str) -> dict[str, str]:
        return {name: name for name in TABLES[table]} | dict(
            self.column_names.get(table, {})
        )

    def _read_parts(
        self, spark: SparkSession, table: str, predicates: list[str]
    ) -> DataFrame:
        df = spark.read.jdbc(
            self.url,
            self.table_names.get(table, table),
            predicates=predicates,
            properties={"fetchsize": "10000", **self.properties},
        )
        renamed_columns = (
            df[old].alias(new) for new, old in self._stored_columns(table).items()
        )
        return conform_to_schema(df.select(*renamed_columns), table)

    def _split_points(self, spark: SparkSession, table: str, key: str) -> list[int]:
        """Compute key boundaries that split a table into one balanced partition per connection.

        IDs are clustered in widely spaced blocks, so equal-width ranges would send all rows to one
        task. Each query computes a full histogram, and the next one subdivides its oversized bins.
        """

        def query_histogram(edges: list[int]) -> list[_KeyRange]:
            bin_sql = f"CASE {' '.join(f'WHEN {key} < {edge} THEN {i}' for i, edge in enumerate(edges))}"
            keys_sql = f"SELECT {key} AS k, {bin_sql} ELSE -1 END AS bar FROM {table} WHERE {key} IS NOT NULL"
            columns = "COUNT(*) AS row_count, MIN(k) AS low_key, MAX(k) AS high_key"
            query = f"(SELECT {columns} FROM ({keys_sql}) barred GROUP BY bar) bars"
            bin_rows = spark.read.jdbc(
                self.url, query, properties=dict(self.properties)
            ).collect()
            return sorted(
                (_KeyRange(*map(int, row)) for row in bin_rows), key=lambda b: b.low
            )

        bins = query_histogram([0])
        rows_per_partition = sum(b.rows for b in bins) / self.connections
        for _ in range(MAX_REFINEMENTS):
            oversized = [
                b for b in bins if b.rows > rows_per_partition / 2 and b.low < b.high
            ]
            if not oversized:
                break
            splits = max(2, HISTOGRAM_BINS // len(oversized))
            new_edges = (
                b.high - (b.high - b.low) * i // splits
                for b in oversized
                for i in range(splits)
            )
            bins = query_histogram(sorted({*new_edges, *(b.low for b in bins)}))
        lower_bounds = {}
        for b, cumulative_rows in zip(bins, accumulate(b.rows for b in bins)):
            lower_bounds.setdefault(
                (cumulative_rows - b.rows / 2) // rows_per_partition, b.low
            )
        return list(lower_bounds.values())[1:]


def _build_partition_predicates(key: str, boundaries: list[int]) -> list[str]:
    """Build partition predicates such that every row matches exactly one, even if its key is null."""
    if not boundaries:
        return ["1 = 1"]
    return [
        f"({key} < {boundaries[0]} OR {key} IS NULL)",
        *(f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(boundaries)),
        f"{key} >= {boundaries[-1]}",
    ]
