"""Writers for Parquet tables, CSV reports and JSON records, with readers for lossless round trips.

Writers fail if the path exists and return the data read back from storage. This truncates lineage for
downstream steps, so losing an executor causes a re-read rather than recomputation.
"""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwright.services.storage import write_csv_report
from shelfwright.sinks.filesystem import create_marker, qualify_path

REPORT_EXTENSION = ".csv"

_CSV_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Text formats are untyped, so read them with an explicit schema and fail on malformed rows.
# A random `nullValue` matches no cell, so only blank cells are null and `""` stays an empty string.
TEXT_READ_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "csv": {
        **_CSV_DIALECT,
        "mode": "FAILFAST",
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": uuid.uuid4().hex,
    },
}


def write_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table."""
    frame.write.partitionBy(*partition_by).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_report(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a CSV with a header, even if there are no rows. Nulls are blank cells and empty strings are `""`."""
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    frame.write.partitionBy(*partition_by).options(
        **_CSV_DIALECT, **_TIMESTAMP_OPTIONS, **whitespace_options
    ).csv(path)
    return read_report(frame.sparkSession, path, frame.schema)


def write_report_files(frame: DataFrame, path: str, file_column: str) -> None:
    """Write each row to the CSV file under `path` named by its `file_column` value.

    Spark's writer names partition folders after columns, and renaming them would copy all data on an
    object store. Instead, a single task buffers and writes each file, so the caller must limit the rows
    per file. A retried task rewrites the same file.
    """
    root = qualify_path(frame.sparkSession, path)
    create_marker(frame.sparkSession, f"{root}/_STARTED")

    def write_group(group: pa.Table) -> pa.Table:
        write_csv_report(
            root, group[file_column][0].as_py(), group.drop_columns(file_column)
        )
        return pa.table({"rows": [len(group)]})

    frame.groupBy(file_column).applyInArrow(write_group, "rows bigint").write.format(
        "noop"
    ).mode("append").save()


def read_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV written by `write_report`, validating its header against the schema."""
    return spark.read.schema(schema).options(**TEXT_READ_OPTIONS["csv"]).csv(path)


def write_records(frame: DataFrame, path: str) -> DataFrame:
    """Write UTF-8 JSON Lines, keeping null fields."""
    frame.write.options(**_TIMESTAMP_OPTIONS, ignoreNullFields=False).json(path)
    return read_records(frame.sparkSession, path, frame.schema)


def read_records(
    spark: SparkSession, path: str | list[str], schema: StructType | str
) -> DataFrame:
    """Read JSON Lines written by `write_records`."""
    return spark.read.schema(schema).options(**TEXT_READ_OPTIONS["json"]).json(path)
