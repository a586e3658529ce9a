"""The common interface for table sources."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.schemas import CATALOG_KEYS


class Source(ABC):
    """Reads tables with their declared schemas. Subclasses push down filters and aggregations where possible."""

    @abstractmethod
    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table, or raise if it is unreadable."""

    def read_keys(
        self, spark: SparkSession, table: str, keys: Sequence[int]
    ) -> DataFrame:
        """Read the rows of a catalog table whose key is in `keys`."""
        return self.read(spark, table).where(
            build_key_predicate(CATALOG_KEYS[table], keys)
        )

    def read_inventory(self, spark: SparkSession) -> DataFrame:
        """Return the number of questions per non-null `book_id` as `doc_count`."""
        questions_df = self.read(spark, "questions").where(F.col("book_id").isNotNull())
        return questions_df.groupBy("book_id").agg(F.count("*").alias("doc_count"))


def build_key_predicate(column: str, keys: Sequence[int]) -> str:
    """Build a SQL IN predicate for integer keys, or an always-false predicate if there are none."""
    return f"{column} IN ({', '.join(f'{key:d}' for key in keys)})" if keys else "1 = 0"
