"""Live text-line streams: one row per received line, stamped with its receive time.

Batches and windows follow the arrival clock, so a live reader adds ``arrival`` as the time
Spark received the micro-batch.  Replays of stored lines carry their own ``arrival`` instead.

* ``read_line_files`` -- lines of text files dropped into a folder (replayable, exactly-once
  for file sinks, the production choice);
* ``read_socket`` -- lines from a TCP socket (single connection, cannot replay: for demos).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_line_files(spark: SparkSession, path: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of text files under ``path``: ``value`` and ``arrival``."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select("value", F.current_timestamp().alias("arrival"))


def read_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from ``host:port``: ``value`` and ``arrival``."""
    lines = (spark.readStream.format("socket").option("host", host).option("port", port)
             .load())
    return lines.select("value", F.current_timestamp().alias("arrival"))
