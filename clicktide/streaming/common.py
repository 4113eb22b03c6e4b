"""Shared pieces of the streaming jobs: triggers, idempotent batch output, snapshots, change logs.

Exactly-once output with ``foreachBatch``: each micro-batch writes to a folder named by its
batch id with overwrite.  Spark re-runs an unfinished batch with the same id and the same data
after a failure or restart, so a retry replaces its own partial output instead of adding to
it.  Readers see every batch's folder under one partitioned table (column ``batch_id``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# Production cadence of the jobs: a micro-batch every three seconds.
BATCH_TRIGGER = {"processingTime": "3 seconds"}
#: Session setting: how many rows of each written batch are shown on the console; none if unset.
PRINT_ROWS = "spark.clicktide.printRows"
#: Snapshots left in place, so that a reader can finish with one that was just replaced.
KEPT_SNAPSHOTS = 5
#: Batches of changes after which their sum is written as a new base.
BASE_EVERY = 100


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int, sort_cols: Sequence[str] = (),
                result: bool = True) -> None:
    """Write one micro-batch's rows to its own folder, replacing a failed attempt's output.

    With ``sort_cols`` the rows are range-partitioned and sorted, so the batch's files hold
    them in that order from the first file to the last.  If the session sets ``PRINT_ROWS``, that
    many of the rows that were written are shown on the console, unless they are no ``result``.
    """
    out = df.orderBy(*sort_cols) if sort_cols else df
    out.write.mode("overwrite").parquet(batch_path(path, batch_id))
    shown = int(df.sparkSession.conf.get(PRINT_ROWS, "0"))
    if shown and result:
        print(f"batch {batch_id} of {path}")
        df.sparkSession.read.schema(df.schema).parquet(batch_path(path, batch_id)).show(
            shown, truncate=False)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Every batch folder written by ``write_batch`` under ``path``, with ``batch_id``."""
    return spark.read.parquet(path)


def newest_batch(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The last batch (below ``before``) whose folder under ``path`` was written to the end."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    batches = sorted((int(name.split("=")[1]) for name in names if name.startswith("batch_id=")),
                     reverse=True)
    return next((b for b in batches if (before is None or b < before) and files.exists(
        jvm.org.apache.hadoop.fs.Path(f"{batch_path(path, b)}/_SUCCESS"))), None)


class Snapshots:
    """The current state of a job under ``path``: every batch writes all of it to a folder of its
    own.  Only the last few folders of this run are kept."""

    def __init__(self, spark: SparkSession, path: str, result: bool = True):
        self.spark, self.path, self.result = spark, path, result
        self.written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.path, batch_id, result=self.result)
        if batch_id not in self.written:
            self.written.append(batch_id)
        if len(self.written) > KEPT_SNAPSHOTS:
            remove_own_folder(self.spark, batch_path(self.path, self.written.pop(0)))

    def newest(self, before: int | None = None) -> DataFrame | None:
        """The last complete snapshot, or the last one below a batch; None if there is none."""
        found = newest_batch(self.spark, self.path, before)
        return None if found is None else self.spark.read.parquet(batch_path(self.path, found))


class ChangeLog:
    """Values by key that batches change: each batch writes its changes only, and now and then
    all of them are merged into a new base.

    ``merge`` is an aggregate function that gives a key's value from those of its changes, such as
    ``F.sum`` for shares or ``F.max`` for totals that never shrink.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], value: str,
                 merge: Callable[[str], Column]):
        self.spark, self.keys, self.value, self.merge = spark, list(keys), value, merge
        self.changes, self.bases = f"{path.rstrip('/')}/changes", f"{path.rstrip('/')}/base"
        self.written: list[int] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.changes, batch_id)
        self.written.append(batch_id)
        if (batch_id + 1) % BASE_EVERY == 0:
            old = newest_batch(self.spark, self.bases, batch_id)
            self.read(batch_id).write.mode("overwrite").parquet(batch_path(self.bases, batch_id))
            # Readers may still use the base before this one and what came after it.
            for batch in [b for b in self.written if old is not None and b <= old]:
                remove_own_folder(self.spark, batch_path(self.changes, batch))
                self.written.remove(batch)

    def read(self, until: int | None = None) -> DataFrame | None:
        """The value of every key, after batch ``until`` or the last one; None before the first."""
        base = newest_batch(self.spark, self.bases, until)
        if newest_batch(self.spark, self.changes) is None:
            return None
        rows = self.spark.read.parquet(self.changes)
        if base is not None:
            rows = rows.where(F.col("batch_id") > base)
        if until is not None:
            rows = rows.where(F.col("batch_id") <= until)
        rows = rows.select(*self.keys, self.value)
        if base is not None:
            rows = rows.unionByName(self.spark.read.parquet(batch_path(self.bases, base)))
        return rows.groupBy(*self.keys).agg(self.merge(self.value).alias(self.value))


def read_counts(spark: SparkSession, path: str, keys: Sequence[str], count_col: str = "n"
                ) -> DataFrame:
    """Totals per key of the counts that micro-batches appended under ``path``.

    A time bucket or window may be split between micro-batches; each adds its own share.
    """
    return read_batches(spark, path).groupBy(*keys).agg(
        F.sum(count_col).cast("long").alias(count_col))


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint and the given trigger (default: every 3 s)."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or BATCH_TRIGGER))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def drain(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` and re-raise any failure."""
    for query in queries:
        query.awaitTermination()
        failure = query.exception()
        if failure is not None:
            raise RuntimeError(f"streaming query {query.name or query.id} failed: {failure}")


def start_per_batch(stream: DataFrame, transform, sink_path: str, checkpoint: str,
                    sort_cols: Sequence[str] = (), trigger: dict | None = None) -> StreamingQuery:
    """Apply any batch computation to every micro-batch and append its result to the sink.

    ``transform`` maps the micro-batch DataFrame to a result DataFrame (anything a batch job
    can do: joins, sorts, windows); each result is written to its batch's folder, so a retried
    batch replaces its own output.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.transform(transform), sink_path, batch_id, sort_cols)

    return start(stream.writeStream.foreachBatch(per_batch), checkpoint, trigger)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created in the current run (Hadoop file system API)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
