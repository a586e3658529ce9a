"""Log-structured tables with exactly-once appends whose cost does not grow with table history.

Each commit writes the next numbered manifest of live parts, so no directory listing is needed to find them.
Once `max_parts` parts share a compaction level (merge count), they are compacted into one, until they
reach the target size. Nothing is deleted here, and each table supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwright.operators.sequences import latest_per_key
from shelfwright.sinks.filesystem import create_file, exists, read_file, get_folder_size
from shelfwright.sinks.formats import read_records, write_records, write_table

# Parts that reach this size are not compacted again, which limits how much one batch may rewrite.
FULL_PART_BYTES = 1 << 30
# A stream replays only its last batch, so the manifest needs to retain only recent tags.
MAX_RETAINED_TAGS = 32

_PART_COLUMN = "part_no"


class AppendTable:
    """An append-only table stored as Parquet, or as JSON Lines if `as_json` is set."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        as_json: bool = False,
        max_parts: int = 16,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._as_json = as_json
        self._max_parts = max_parts
        self._number = 0

    def add(self, tag: str, rows: DataFrame) -> None:
        """Append a part unless `tag` was recently committed, which makes batch replays idempotent."""
        tags, parts = self._manifest()
        if tag in tags:
            # A stream commits its state only if the batch is fully consumed.
            rows.write.format("noop").mode("append").save()
            return
        parts = self._merged(parts | self._write(self._stamped(rows), merges=0))
        manifest = {"tags": [*tags, tag][-MAX_RETAINED_TAGS:], "parts": parts}
        create_file(
            self._spark, self._manifest_path(self._number + 1), json.dumps(manifest)
        )

    def read(self) -> DataFrame:
        """Read the table as of its latest commit."""
        return self._folded(self._read(self.live_parts()))

    def live_parts(self) -> list[str]:
        """List the live folders under `parts`. The rest can be deleted once no reader uses them."""
        return list(self._manifest()[1])

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows

    def _folded(self, rows: DataFrame) -> DataFrame:
        """Combine rows across parts. Subclasses override this to deduplicate or aggregate."""
        return rows

    def _merged(self, parts: dict[str, int | None]) -> dict[str, int | None]:
        """Run at most one compaction. Return each part with its merge count, or None if it is full."""
        for merges in sorted(set(parts.values()) - {None}):
            candidates = [
                name for name, part_merges in parts.items() if part_merges == merges
            ]
            if len(candidates) >= self._max_parts:
                remaining = {
                    name: part_merges
                    for name, part_merges in parts.items()
                    if part_merges != merges
                }
                return remaining | self._write(
                    self._folded(self._read(candidates)), merges + 1
                )
        return parts

    def _write(self, rows: DataFrame, merges: int) -> dict[str, int | None]:
        name = f"{self._number + 1:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._folder}/parts/{name}"
        (write_records if self._as_json else write_table)(rows, path)
        return {
            name: (
                merges if get_folder_size(self._spark, path) < FULL_PART_BYTES else None
            )
        }

    def _read(self, part_names: list[str]) -> DataFrame:
        paths = [f"{self._folder}/parts/{name}" for name in part_names]
        if self._as_json:
            return read_records(self._spark, paths, self._schema)
        rows = self._spark.read.schema(self._schema).parquet(*paths)
        # limit(0) lets the optimizer eliminate joins with a table that has no parts yet.
        return rows if part_names else rows.limit(0)

    def _manifest(self) -> tuple[list[str], dict[str, int | None]]:
        """Return the latest tags and parts. Manifest numbers have no gaps, which allows exponential search."""
        step = 1
        while step:
            if exists(self._spark, self._manifest_path(self._number + step)):
                self._number, step = self._number + step, 2 * step
            else:
                step //= 2
        if not self._number:
            return [], {}
        manifest = json.loads(read_file(self._spark, self._manifest_path(self._number)))
        return manifest["tags"], manifest["parts"]

    def _manifest_path(self, number: int) -> str:
        return f"{self._folder}/manifests/{number:08d}.json"


class UpsertTable(AppendTable):
    """A table that keeps the latest row per key, by the `order` columns and then by write order."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str] = (),
        max_parts: int = 16,
    ):
        super().__init__(
            spark, folder, f"{schema}, {_PART_COLUMN} int", max_parts=max_parts
        )
        self._keys = keys
        self._order = (*order, _PART_COLUMN)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return super().read().drop(_PART_COLUMN)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(_PART_COLUMN, F.lit(self._number + 1))

    def _folded(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._keys, self._order)


class AggregateTable(AppendTable):
    """A table aggregated by key across all parts. `totals` maps each column to sum, min or max."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        totals: Mapping[str, Callable[[str], Column]],
    ):
        super().__init__(spark, folder, schema)
        self._keys = keys
        self._totals = totals

    def _folded(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self._keys).agg(
            *(agg_fn(name).alias(name) for name, agg_fn in self._totals.items())
        )
