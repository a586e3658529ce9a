"""File-based table source."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from shelfwright.schemas import CATALOG_KEYS, conform_to_schema, get_ddl
from shelfwright.sinks.formats import TEXT_READ_OPTIONS
from shelfwright.sources.base import Source

# Maximum number of range predicates generated for a key lookup.
MAX_KEY_RANGES = 64

_PROBED_ROWS = 10_000


@dataclass(frozen=True)
class FileSource(Source):
    """Reads each table from `<folder>/<table>.<format>`, which can be a file or a directory."""

    folder: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.{self.format}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table with its declared schema. A JSON column is missing if no record has its key."""
        if self.format not in TEXT_READ_OPTIONS:
            return conform_to_schema(self._reader(spark).load(self.path(table)), table)
        df = self._reader(spark).schema(get_ddl(table)).load(self.path(table))
        if self.format == "json":
            # Schema inference needs a full scan, so run it only if a column is all null in the sample.
            row_count, *non_null_counts = (
                df.limit(_PROBED_ROWS)
                .agg(F.count("*"), *map(F.count, df.columns))
                .first()
            )
            if row_count and not all(non_null_counts):
                conform_to_schema(self._reader(spark).load(self.path(table)), table)
        return df

    def read_keys(
        self, spark: SparkSession, table: str, keys: Sequence[int]
    ) -> DataFrame:
        """Read the rows matching `keys`. If the table is sorted by key, only matching pages are read.

        Parquet pushdown collapses a long IN list into a single min/max range, so narrower range
        predicates are added alongside it.
        """
        df = super().read_keys(spark, table, keys)
        key = CATALOG_KEYS[table]
        predicate = " OR ".join(
            f"{key} BETWEEN {low:d} AND {high:d}" for low, high in key_ranges(keys)
        )
        return df.where(predicate) if keys else df

    def stream(self, spark: SparkSession, table: str) -> DataFrame:
        """Stream a table's files as they arrive. Existing files are validated as in `read`."""
        if (
            self._reader(spark)
            .schema(get_ddl(table))
            .load(self.path(table))
            .select()
            .take(1)
        ):
            self.read(spark, table)
        # By default, Spark skips files more than a week older than the newest one.
        reader = spark.readStream.format(self.format).option("maxFileAge", "36500d")
        return (
            reader.options(**self._options())
            .schema(get_ddl(table))
            .load(self.path(table))
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format(self.format).options(**self._options())

    def _options(self) -> dict[str, str]:
        return {**TEXT_READ_OPTIONS.get(self.format, {}), **self.options}


def key_ranges(
    keys: Iterable[int], limit: int = MAX_KEY_RANGES
) -> list[tuple[int, int]]:
    """Return at most `limit` inclusive ranges that cover all keys as tightly as possible."""
    sorted_keys = sorted(set(keys))
    gaps = {i: sorted_keys[i] - sorted_keys[i - 1] for i in range(1, len(sorted_keys))}
    splits = sorted(i for i in nlargest(limit - 1, gaps, gaps.get) if gaps[i] > 1)
    return [
        (sorted_keys[i], sorted_keys[j - 1])
        for i, j in pairwise([0, *splits, len(sorted_keys)])
        if j
    ]
