"""Streaming sink tables with one partition per batch and compaction of older batches.

Compacted batches are stored in a hidden directory so that downstream streams do not reprocess
them as new data. ``tables.read_table`` returns both compacted and uncompacted batches.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from latecast.schemas import Schema, to_ddl
from latecast.sources import folders, segments


@dataclass(frozen=True)
class BatchTable:
    """A directory of partitions such as ``sink_batch_id=7``, committed in ascending order."""

    spark: SparkSession
    folder: str

    @property
    def _merged_folder(self) -> str:
        return f"{self.folder}/_merged"

    def last_merged(self) -> int:
        """Return the ID of the last compacted batch, or -1 if there is none."""
        return max((segment.last for segment in self._merged()), default=-1)

    def next_id(self) -> int:
        return max([self.last_merged(), *self._batches()]) + 1

    def read(self, schema: Schema) -> DataFrame:
        """Read all rows from both compacted and uncompacted batches."""
        compacted = self._merged()
        if not compacted:
            return self.spark.read.schema(to_ddl(schema)).parquet(self.folder)
        df = self.spark.read.schema(to_ddl(schema)).parquet(
            *(segment.path for segment in compacted)
        )
        if uncompacted := [
            path
            for batch_id, path in self._batches().items()
            if batch_id > compacted[-1].last
        ]:
            reader = self.spark.read.schema(to_ddl(schema)).option(
                "basePath", self.folder
            )
            df = df.unionByName(reader.parquet(*uncompacted))
        return df

    def compact(self, keep: int = 0) -> None:
        """Compact all but the latest ``keep`` batches, along with any trailing small segments."""
        compacted = self._merged()
        small_segments = compacted
        for index, segment in enumerate(compacted):
            if (
                folders.get_disk_usage(self.spark, segment.path).n_bytes
                >= segments.TARGET_FILE_BYTES
            ):
                small_segments = compacted[index + 1 :]
        self._merge(self._due(keep), small_segments)

    def keep_tidy(self, keep: int) -> None:
        """Compact incrementally for an active writer once ``2 * keep`` batches accumulate."""
        eligible_batches = self._due(keep)
        if len(eligible_batches) >= max(keep, 2):
            # Cleanup of the previous compaction is deferred until now so readers can finish.
            folders.remove_owned_dirs(self.spark, self.superseded())
            n_bytes = sum(
                folders.get_disk_usage(self.spark, path).n_bytes
                for path in eligible_batches.values()
            )
            older_segments = (
                self._merged() if n_bytes < segments.TARGET_FILE_BYTES else []
            )
            self._merge(
                eligible_batches,
                segments.select_compaction_candidates(
                    self.spark, older_segments, n_bytes
                ),
            )

    def superseded(self) -> list[str]:
        """Return the directories superseded by compaction, which new readers do not need."""
        last_compacted_id = self.last_merged()
        batch_paths = [
            path
            for batch_id, path in self._batches().items()
            if batch_id <= last_compacted_id
        ]
        return batch_paths + segments.superseded(self.spark, self._merged_folder)

    def _merged(self) -> list[segments.Segment]:
        return segments.live(self.spark, self._merged_folder)

    def _batches(self) -> dict[int, str]:
        names = folders.list_names(self.spark, self.folder, "*batch_id=[0-9]*")
        return dict(
            sorted((int(name.split("=")[1]), f"{self.folder}/{name}") for name in names)
        )

    def _due(self, keep: int) -> dict[int, str]:
        last_compacted_id = self.last_merged()
        uncompacted = [
            (batch_id, path)
            for batch_id, path in self._batches().items()
            if batch_id > last_compacted_id
        ]
        return dict(uncompacted[: max(len(uncompacted) - keep, 0)])

    def _merge(
        self, batches: dict[int, str], older_segments: list[segments.Segment]
    ) -> None:
        if not batches:
            return
        batch_paths = list(batches.values())
        segment_paths = [segment.path for segment in older_segments]
        df = self.spark.read.option("basePath", self.folder).parquet(
            *batch_paths, mergeSchema=True
        )
        batch_id_column = df.columns[-1]
        df = df.withColumn(batch_id_column, col(batch_id_column).cast("bigint"))
        if older_segments:
            segments_df = self.spark.read.parquet(*segment_paths, mergeSchema=True)
            df = segments_df.unionByName(df, allowMissingColumns=True)
        first_batch_id = older_segments[0].first if older_segments else min(batches)
        target = segments.get_segment_path(
            self._merged_folder, first_batch_id, max(batches)
        )
        segments.commit_compacted(df, segment_paths + batch_paths, target)
