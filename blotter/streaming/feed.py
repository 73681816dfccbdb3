"""Streaming ingest of export files as they land.

Each micro-batch is parsed once, with the same rules as the batch ingest, into a folder named after
the batch id that holds good rows and quarantined lines apart.  A replayed batch overwrites its own
folder with the same rows, and the checkpoint records which files were consumed, so stops and
restarts neither lose nor repeat a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from blotter.sources import feed


def start_feed_ingest(lines: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse a stream of ``(file_name, line_no, line)`` rows into the prepared incident table."""

    def ingest_batch(batch: DataFrame, epoch_id: int) -> None:
        parsed = feed.parsed_lines(batch.select("file_name", "line_no", "line"))
        parsed.write.mode("overwrite").partitionBy("kind").parquet(f"{out_dir}/epoch={epoch_id}")

    w = lines.writeStream.foreachBatch(ingest_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """The prepared incident table written so far by :func:`start_feed_ingest`."""
    try:
        stored = spark.read.schema(feed.STORED_SCHEMA).parquet(out_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        stored = spark.createDataFrame([], feed.STORED_SCHEMA)
    return feed.good_records(stored)
