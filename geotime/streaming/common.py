"""Shared pieces of the streaming jobs: file sources and exactly-once batch writes.

Every job runs ``foreachBatch`` and writes each micro-batch as version
``batch_id`` of versioned tables (:mod:`geotime.plans.versioned`). Spark's
checkpoint replays an unfinished batch with the same input files and the same
``batch_id``, and the replay overwrites that version, so output is neither lost
nor doubled across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, *, fmt: str = "parquet",
                glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files arriving under ``path``, or over the one file it names."""
    # As a pattern of one match, the path may be a file; a plain path must be a folder.
    path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.format(fmt).schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run_batches(stream: DataFrame, handler, checkpoint: str, *, available_now: bool = True,
                processing_time: str | None = None) -> StreamingQuery:
    """Start ``stream.writeStream.foreachBatch(handler)`` with a checkpoint.

    ``available_now`` processes everything present and stops; otherwise the
    query keeps running on ``processing_time`` triggers.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
