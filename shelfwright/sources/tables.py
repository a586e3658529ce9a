"""Unified access to a job's input tables across sources."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfwright.schemas import CATALOG_KEYS, TABLES, conform_to_schema
from shelfwright.sources.base import Source
from shelfwright.sources.files import FileSource


@dataclass(frozen=True)
class _DataFrameSource(Source):
    frame: DataFrame

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return conform_to_schema(self.frame, table)


@dataclass(frozen=True)
class _KeyFilteredSource(Source):
    source: Source
    keys: list[int]

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return self.source.read_keys(spark, table, self.keys)


class Tables:
    """Exposes the declared tables as lazily loaded attributes.

    `source` is a `Source` or a folder of Parquet tables. A keyword argument named after a table
    overrides that table with another source or a DataFrame::

        tables = Tables(spark, "s3a://lake/catalog", questions=yesterdays_index)
        tables.books.join(tables.questions, "book_id")
    """

    def __init__(
        self, spark: SparkSession, source: Source | str, **overrides: Source | DataFrame
    ):
        unknown = overrides.keys() - TABLES.keys()
        if unknown:
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown))}")
        self.spark = spark
        self._source = FileSource(source) if isinstance(source, str) else source
        self._overrides = overrides
        self._opened: dict[str, DataFrame] = {}

    def replace(self, **overrides: Source | DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(
            self.spark, self._source, **(self._overrides | self._opened | overrides)
        )

    def only_books(self, book_ids: Iterable[int]) -> "Tables":
        """Return a copy in which tables keyed by `book_id` read only the given books from their source."""
        keys = sorted(set(book_ids))
        book_tables = (table for table, key in CATALOG_KEYS.items() if key == "book_id")
        return self.replace(
            **{
                name: _KeyFilteredSource(self._source_of(name), keys)
                for name in book_tables
            }
        )

    @cached_property
    def indexed_books(self) -> DataFrame:
        """The `doc_count` per `book_id` in `questions`. No documents are fetched from a live index."""
        return self._source_of("questions").read_inventory(self.spark)

    def _source_of(self, table: str) -> Source:
        source = self._overrides.get(table, self._source)
        return _DataFrameSource(source) if isinstance(source, DataFrame) else source

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._source_of(table).read(self.spark, table)
        return self._opened[table]

    def __getattr__(self, table: str) -> DataFrame:
        if table not in TABLES:
            raise AttributeError(table)
        return self[table]
