"""Running streams to the end of their input, with sinks that survive replays.

Each micro-batch has a folder named after its batch id, with a folder in it for
each attempt to write it. A batch with a committed attempt (its ``_SUCCESS``
marker) is not written again, so a batch replayed after a restart changes
nothing. Readers take the committed attempt and pass over half-written ones, so
nothing is ever deleted. Checkpoints and outputs live under the shared
checkpoint folder of the session.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

from tillflow.session import make_dir, work_dir

BATCH_COLUMN = "batch_id"
# Batches from this number on are written after a stream has ended; no stream counts this far.
AFTER_STREAM = 1 << 30


@dataclass(frozen=True)
class Run:
    """Where a stream job keeps its state, and how many files it takes at a time.

    Without a ``folder`` every call starts anew; with one, a later call continues where
    the last one stopped. Without ``max_files`` each call takes all new input as one
    micro-batch. ``ended`` says that no more input will follow, so that windows close
    which would else wait for it; by default a job without a folder ends.
    """

    folder: str | None = None
    max_files: int | None = None
    ended: bool | None = None

    @property
    def last(self) -> bool:
        return self.folder is None if self.ended is None else self.ended

    def path(self, spark: SparkSession, name: str) -> str:
        return make_dir(spark, f"{self.folder}/{name}") if self.folder else work_dir(spark, name)

    def read(self, spark: SparkSession, schema, path: str) -> DataFrame:
        """Committed batches as a stream; it takes as many files at a time as a batch of ``max_files`` writes."""
        files = self.max_files and self.max_files * int(spark.conf.get("spark.sql.shuffle.partitions"))
        return stream_batches(spark, schema, path, files)


NEW = Run()


def found(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern, in any store that Spark reads; none where nothing is there."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    matches = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(match.getPath().toString() for match in matches or [])


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write into ``folder`` completed (it left a ``_SUCCESS`` marker)."""
    return bool(found(spark, f"{folder.rstrip('/')}/_SUCCESS"))


def committed_attempts(spark: SparkSession, path: str) -> dict[int, str]:
    """One committed attempt of each batch under ``path``."""
    attempts = {}
    for marker in found(spark, f"{path}/{BATCH_COLUMN}=*/attempt-*/_SUCCESS"):
        folder = marker.rpartition("/")[0]
        batch = folder.rpartition("/")[0].rpartition("=")[2]
        attempts.setdefault(int(batch), folder)
    return attempts


def write_once(df: DataFrame, folder: str, write: Callable[[DataFrame, str], None]) -> None:
    """Run ``write(df, folder)`` unless an earlier attempt already committed ``folder``.

    ``write`` appends; a failed attempt leaves no committed files, only its
    temporary folder, which readers skip.
    """
    if not committed(df.sparkSession, folder):
        write(df, folder)


def write_batch(
    df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", options: dict[str, str] | None = None
) -> None:
    """Write one micro-batch under ``path/batch_id=<id>`` once, each attempt to a folder of its own."""
    folder = f"{path}/{BATCH_COLUMN}={batch_id}"
    if not found(df.sparkSession, f"{folder}/attempt-*/_SUCCESS"):
        df.write.format(fmt).options(**options or {}).save(f"{folder}/attempt-{uuid.uuid4().hex[:12]}")


def batch_folder_sink(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch as its own folder."""

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, path, batch_id, fmt)

    return sink


def read_batches(
    spark: SparkSession,
    path: str,
    schema=None,
    fmt: str = "parquet",
    keep_batch: bool = False,
    chosen: Callable[[int], bool] = lambda batch: True,
) -> DataFrame:
    """The batches written by :func:`write_batch`, without the batch column unless ``keep_batch``.

    With a ``schema``, a folder without any committed batch is an empty table.
    Only batches whose number is ``chosen`` are read.
    """
    folders = [folder for batch, folder in committed_attempts(spark, path).items() if chosen(batch)]
    if not folders and schema is not None:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).option("basePath", path)
    df = (reader if schema is None else reader.schema(schema)).load(folders or path)
    return df if keep_batch or BATCH_COLUMN not in df.columns else df.drop(BATCH_COLUMN)


def stream_batches(spark: SparkSession, schema, path: str, max_files: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The committed batches under ``path`` as a stream, oldest first.

    Attempts that were given up are known when the stream starts, and their rows are
    left out; write and read a folder in turns.
    """
    kept = set(committed_attempts(spark, path).values())
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.load(make_dir(spark, path))
    for attempt in found(spark, f"{path}/{BATCH_COLUMN}=*/attempt-*"):
        if attempt not in kept:
            stream = stream.where(~F.contains(F.col("_metadata.file_path"), F.lit(attempt.rpartition("/")[2])))
    return stream


class _Reports(StreamingQueryListener):
    """Every progress report of the session's queries, and which of them have ended."""

    def __init__(self) -> None:
        self.reports: list = []
        self.ended: dict[str, threading.Event] = {}

    def end_of(self, run_id: str) -> threading.Event:
        return self.ended.setdefault(run_id, threading.Event())

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.reports.append(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.end_of(str(event.runId)).set()


def observed_metrics(spark: SparkSession, reports: list, name: str) -> DataFrame:
    """Per micro-batch values of an ``observe(name, ...)`` on the query's stream.

    One small row per batch, taken from the query's progress reports.
    """
    rows = []
    for progress in reports:
        metrics = (progress.observedMetrics or {}).get(name)
        if metrics:
            rows.append({"batch_id": progress.batchId, **metrics.asDict()})
    if not rows:
        return spark.createDataFrame([], "batch_id long")
    return spark.createDataFrame(rows)


def dropped_by_watermark(spark: SparkSession, reports: list) -> DataFrame:
    """Rows each micro-batch's stateful operators dropped as late: (batch_id, rows_dropped)."""
    rows = [
        (int(report.batchId), int(sum(op.numRowsDroppedByWatermark for op in report.stateOperators)))
        for report in reports
        if report.stateOperators
    ]
    return spark.createDataFrame(rows, "batch_id long, rows_dropped long")


class LateRows(RuntimeError):
    """A stream that must keep every row has dropped some as late."""


def run_to_end(spark: SparkSession, start: Callable, keep_all: bool = True) -> list:
    """Start a query, wait for its end and return all its progress reports.

    With ``keep_all``, rows that a watermark dropped are an error.
    """
    listener = _Reports()
    spark.streams.addListener(listener)
    try:
        query = start()
        query.awaitTermination()
        run_id = str(query.runId)
        listener.end_of(run_id).wait(60)
    finally:
        spark.streams.removeListener(listener)
    reports = [report for report in listener.reports if str(report.runId) == run_id]
    late = sum(op.numRowsDroppedByWatermark for report in reports for op in report.stateOperators)
    if keep_all and late:
        raise LateRows(f"{late} rows came later than the watermark allows; use a longer delay")
    return reports


def run_available(
    stream: DataFrame,
    checkpoint: str,
    sink: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    keep_all: bool = False,
) -> list:
    """Process everything available now, then stop; returns the query's progress reports.

    The checkpoint lets a later run continue where this one stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    return run_to_end(stream.sparkSession, writer.trigger(availableNow=True).start, keep_all)
