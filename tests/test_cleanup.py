"""Tests that compaction and cleanup bound file counts without changing the data readers see."""

import os
from dataclasses import replace
from pathlib import Path

import pytest

from latecast.jobs.clean import clean_stores
from latecast.schemas import STREAM_PREDICTIONS
from latecast.sources import folders
from latecast.sources.batch_table import BatchTable
from latecast.sources.tables import read_table
from latecast.streaming import serving
from latecast.streaming.sinks import append_batch
from tests.samples import prediction
from tests.support import write_parquet
from tests.test_streaming import StreamHarness

ROWS_SCHEMA = {"id": "bigint", "batch_id": "bigint"}
VERSIONS_SCHEMA = {"id": "bigint", "version": "bigint"}


def _count_parquet_files(directory) -> int:
    return len(list(Path(directory).rglob("*.parquet")))


def test_compaction_bounds_file_count_and_appends_are_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path))
    for batch_id in (*range(30), 3, 29):
        append_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id, table.folder)
        table.keep_tidy(3)
        assert _count_parquet_files(tmp_path) <= 13
    assert sorted(read_table(spark, table.folder, ROWS_SCHEMA).collect()) == [
        (n, n) for n in range(30)
    ]


def test_stream_resumes_after_table_cleanup(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, STREAM_PREDICTIONS)
    run_config = replace(harness.run, state_partitions=1, keep_batches=1)
    for message_id in range(4):
        stream = harness.send([prediction(message_id)])
    serving.deliver_predictions(stream, harness.output, run_config)
    assert BatchTable(spark, harness.output).last_merged() >= 1
    report = clean_stores(spark, [harness.output], spare_batches=0).first()
    assert report.files_after < report.files_before and not report.expired
    assert _count_parquet_files(harness.output) == 1
    harness.crash_before_commit()
    serving.deliver_predictions(
        harness.send([prediction(0), prediction(4)]), harness.output, run_config
    )
    served_df = read_table(spark, harness.output, serving.SERVED_PREDICTIONS_SCHEMA)
    assert sorted(served_df.select("message_id", "sink_batch_id").collect()) == [
        (n, n) for n in range(5)
    ]


def test_directories_from_other_processes_are_reported_but_not_deleted(spark, tmp_path):
    dir_names = ["batch_id=0", "batch_id=1", "_staging-killed", "_staging-running"]
    for i, name in enumerate(dir_names):
        write_parquet(tmp_path / name / "rows.parquet", {"id": "bigint"}, [{"id": i}])
    os.utime(tmp_path / "_staging-killed", (0, 0))
    report = clean_stores(spark, [str(tmp_path)], spare_batches=0).first()
    assert [Path(path).name for path in report.expired] == dir_names[:3]
    assert all((tmp_path / name / "rows.parquet").exists() for name in dir_names)
    df = read_table(spark, str(tmp_path), ROWS_SCHEMA)
    assert sorted(df.collect()) == [(0, 0), (1, 1)]
    assert all("_merged" in path for path in df.inputFiles())


def test_interrupted_cleanup_leaves_store_readable_and_can_be_retried(spark, tmp_path):
    def raise_interrupt(*_) -> None:
        raise KeyboardInterrupt

    for batch_id in range(3):
        append_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id, str(tmp_path))
    for failure_point in ((folders, "move_folder"), (BatchTable, "superseded")):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(*failure_point, raise_interrupt)
            clean_stores(spark, [str(tmp_path)], spare_batches=0)
        assert read_table(spark, str(tmp_path), ROWS_SCHEMA).count() == 3
    clean_stores(spark, [str(tmp_path)], spare_batches=0)
    assert (
        _count_parquet_files(tmp_path),
        read_table(spark, str(tmp_path), ROWS_SCHEMA).count(),
    ) == (1, 3)
