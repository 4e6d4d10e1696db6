"""Streaming deduplication that keeps a hot key from overloading a single task."""

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from latecast.functions.times import time_literal
from latecast.schemas import Schema
from latecast.session import cached
from latecast.sources.tables import read_table
from latecast.streaming.sinks import append_batch


def _deduplicate_locally(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicates within each Arrow record batch before the shuffle.

    Streaming deduplication has no map-side combine: it shuffles every row to its key's task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(pc.unique(keys), value_set=keys))

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per non-null ``key``, across restarts and however late duplicates arrive.

    State grows by one small entry per key, so start the query with ``state_on_disk``.
    """
    return _deduplicate_locally(stream, key).dropDuplicates([key])


class BoundedDedupSink:
    """A batch sink that appends a row unless ``table`` has its key within ``horizon`` of its arrival.

    It uses no state store or watermark, so no row is dropped as late. Each batch is anti-joined with
    the stored rows in its time range, which for an ordered stream spans only the last few batches.
    """

    def __init__(
        self, table: str, schema: Schema, key: str, arrival_column: str, horizon: str
    ) -> None:
        self._table = table
        self._schema = schema | {"batch_id": "bigint"}
        self._key, self._arrival = key, arrival_column
        self._horizon = lit(horizon).cast("interval")
        # High-water marks: (batch id, upper bound on the arrival times up to that batch).
        self._marks: list[tuple[int, datetime]] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        arrival_time = col(self._arrival)
        earliest_row = min_by(struct(*batch.columns), arrival_time).alias("row")
        with cached(
            batch.groupBy(self._key).agg(earliest_row).select("row.*")
        ) as deduplicated_df:
            since, until = deduplicated_df.select(
                F.min(arrival_time) - self._horizon, F.max(arrival_time)
            ).first()
            if since is not None:
                existing_keys_df = self._passed_since(deduplicated_df, batch_id, since)
                within_horizon = col("passed_at").between(
                    arrival_time - self._horizon, arrival_time + self._horizon
                )
                is_duplicate = (col(self._key) == col("passed_key")) & within_horizon
                append_batch(
                    deduplicated_df.join(existing_keys_df, is_duplicate, "left_anti"),
                    batch_id,
                    self._table,
                )
                self._marks.append((batch_id, max(until, self._marks[-1][1])))

    def _passed_since(
        self, batch: DataFrame, batch_id: int, since: datetime
    ) -> DataFrame:
        stored_df = read_table(batch.sparkSession, self._table, self._schema)
        if not self._marks:
            (max_arrival,) = stored_df.select(F.max(self._arrival)).first()
            self._marks.append((batch_id - 1, max_arrival or datetime.min))
        expired_batch_ids = [
            stored_id for stored_id, max_arrival in self._marks if max_arrival < since
        ]
        del self._marks[: max(len(expired_batch_ids) - 1, 0)]
        recent_df = stored_df.filter(
            col("batch_id") > max(expired_batch_ids, default=-1)
        )
        return recent_df.filter(col(self._arrival) >= time_literal(since)).select(
            col(self._key).alias("passed_key"), col(self._arrival).alias("passed_at")
        )
