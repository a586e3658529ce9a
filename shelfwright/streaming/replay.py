"""Replay archived logs through a streaming job to test it or bootstrap its state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.sinks.filesystem import scratch_folder
from shelfwright.sinks.formats import write_table
from shelfwright.sources import FileSource, Tables
from shelfwright.streaming.base import StreamJob


def replay(
    job: StreamJob, tables: Tables, num_batches: int = 3, partitions: int | None = None
) -> DataFrame:
    """Stream every row of the job's input tables through it, and return its result.

    A single-file archive would produce only one batch, so rows are distributed round-robin across
    new files. Duplicates and late rows then land in different batches, as they do in live traffic.
    `partitions` is passed to `StreamJob.start`, so size it for the traffic expected after the replay.
    """
    staging = FileSource(scratch_folder(tables.spark, "replay"))
    batch_index = F.pmod(F.monotonically_increasing_id(), F.lit(num_batches))
    streams = []
    for table in job.inputs:
        staged_df = write_table(
            tables[table].withColumn("turn", batch_index), staging.path(table), ["turn"]
        )
        files_per_batch = max(1, len(staged_df.inputFiles()) // num_batches)
        options = {
            "maxFilesPerTrigger": str(files_per_batch),
            "recursiveFileLookup": "true",
        }
        streams.append(
            FileSource(staging.folder, options=options).stream(tables.spark, table)
        )
    job.start(*streams, partitions=partitions).awaitTermination()
    return job.result()
