"""Start the queries of a streaming job and await their termination."""

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from latecast.errors import LatecastError
from latecast.sources import folders
from latecast.sources.batch_table import BatchTable
from latecast.sources.tables import Location
from latecast.streaming.progress import record_progress

POLL_SECONDS = 1

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# No query here chains stateful operators. With this off, a batch drops late rows using the
# watermark it reports.
_SINGLE_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}

# Per-event state outgrows the heap; RocksDB keeps it on disk and checkpoints a changelog.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_conf_lock = threading.Lock()


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    ``checkpoint`` is the shared directory from which the job resumes. With a trigger ``interval``
    such as '10 seconds' it runs until it fails or ``stop`` is set; without one it processes the
    available data and returns. If ``progress_log`` is set, every batch is logged to that directory.

    ``state_partitions`` cannot change after the first run. It defaults to the session's shuffle
    partitions, regardless of the current executor count. With ``keep_batches``, older output
    batches are compacted as the job runs; downstream streams must lag by fewer batches than that.
    """

    checkpoint: str
    interval: str | None = None
    progress_log: str | None = None
    stop: threading.Event = field(default_factory=threading.Event)
    state_partitions: int | None = None
    keep_batches: int | None = None


@dataclass(frozen=True)
class Stream:
    """A streaming query that is ready to start. ``output`` is the table it writes each batch to.

    ``side_outputs`` are extra output directories. ``after_batch`` is called per committed batch.
    """

    name: str
    writer: DataStreamWriter
    output: Location | None = None
    state_on_disk: bool = False
    side_outputs: Sequence[str] = ()
    after_batch: Callable[[StreamingQueryProgress], None] = lambda progress: None


@contextmanager
def _temporary_conf(
    spark: SparkSession, defaults: Mapping[str, str], fixed: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``fixed``, plus ``defaults`` for unset keys, for a new query to inherit."""
    with _conf_lock:
        original_conf = {
            key: spark.conf.get(key, None) for key in {**defaults, **fixed}
        }
        for key, value in original_conf.items():
            spark.conf.set(key, fixed.get(key) or value or defaults[key])
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _init_output_dir(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Create the output directory for a new checkpoint, raising an error if it is not empty.

    A new checkpoint numbers batches from 0, so they would be mistaken for ones already committed.
    """
    if folders.list_names(spark, output):
        raise LatecastError(
            f"{output} was not written from the checkpoint {checkpoint}."
        )
    folders.make_dir(spark, output)


def _start_query(spark: SparkSession, stream: Stream, run: StreamRun) -> StreamingQuery:
    checkpoint = f"{run.checkpoint}/{stream.name}"
    if isinstance(stream.output, str) and not folders.exists(spark, checkpoint):
        _init_output_dir(spark, stream.output, checkpoint)
    defaults = dict(_ROCKSDB_STATE_CONF) if stream.state_on_disk else {}
    overrides = dict(_SINGLE_WATERMARK_CONF)
    if run.state_partitions is not None:
        overrides[_SHUFFLE_PARTITIONS_KEY] = str(run.state_partitions)
    elif spark.sparkContext.master.partition("[")[0] == "local":
        defaults[_SHUFFLE_PARTITIONS_KEY] = str(spark.sparkContext.defaultParallelism)
    trigger = (
        {"processingTime": run.interval} if run.interval else {"availableNow": True}
    )
    with _temporary_conf(spark, defaults, overrides):
        return (
            stream.writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint)
            .start()
        )


@dataclass
class _RunningQuery:
    """A started query and the id of the last batch whose progress has been handled."""

    stream: Stream
    query: StreamingQuery
    last_batch: int = -1

    def attend(self, spark: SparkSession, run: StreamRun) -> None:
        """Log batches completed since the last call, run their callbacks and compact outputs."""
        last_progress = self.query.lastProgress
        if last_progress is None:
            return
        # An idle query reports the id of the batch that it is waiting for.
        last_completed_id = (
            last_progress.batchId
            if "addBatch" in last_progress.durationMs
            else last_progress.batchId - 1
        )
        if last_completed_id <= self.last_batch:
            return
        batches = [
            progress
            for progress in self.query.recentProgress
            if "addBatch" in progress.durationMs and progress.batchId > self.last_batch
        ]
        if not batches:
            return
        self.last_batch = batches[-1].batchId
        if run.progress_log:
            record_progress(spark, run.progress_log, self.stream.name, batches)
        for progress in batches:
            self.stream.after_batch(progress)
        for table in (self.stream.output, *self.stream.side_outputs, run.progress_log):
            if run.keep_batches is not None and isinstance(table, str):
                BatchTable(spark, table).keep_tidy(run.keep_batches)


def _run_streams_concurrently(
    spark: SparkSession, streams: Sequence[Stream], run: StreamRun
) -> None:
    if run.progress_log:
        folders.make_dir(spark, run.progress_log)
    running_queries: list[_RunningQuery] = []
    try:
        for stream in streams:
            running_queries.append(
                _RunningQuery(stream, _start_query(spark, stream, run))
            )
        while not run.stop.is_set():
            if any(
                running.query.awaitTermination(POLL_SECONDS)
                for running in running_queries
            ):
                break
            for running in running_queries:
                running.attend(spark, run)
    finally:
        for running in running_queries:
            running.query.stop()
        for running in running_queries:
            running.attend(spark, run)


def run_streams(spark: SparkSession, run: StreamRun, *streams: Stream) -> None:
    """Run the queries of a job. If one fails, stop them all and raise its error.

    Without a trigger interval they run sequentially, so each sees the full output of earlier ones.
    """
    for group in [streams] if run.interval else [[stream] for stream in streams]:
        _run_streams_concurrently(spark, group, run)
