"""Tests for streaming jobs across micro-batches, restarts, batch replays and write failures."""

import json
import threading
import time
from collections import defaultdict
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from latecast.errors import LatecastError
from latecast.jobs.ingest import read_order_lines
from latecast.operators.dashboard import window_states
from latecast.plans import streams, streams_sql
from latecast.plans.shared_sql import EVENTS_CTE, SCORED_CTE
from latecast.schemas import (
    ORDER_EVENTS,
    RISK_WINDOW_LOG,
    STREAM_PREDICTIONS,
    TABLES,
    Schema,
)
from latecast.sources.database import DatabaseTable
from latecast.sources.event_json import parse_events, filter_valid_events
from latecast.sources.tables import load, read_table, stream_table, get_table_path
from latecast.streaming import (
    intake,
    live,
    monitors,
    serving,
    settlement,
    upgrade,
    windows,
)
from latecast.streaming.progress import read_progress
from latecast.streaming.runner import StreamRun
from tests import samples
from tests.samples import (
    make_log_row,
    message,
    make_order_line,
    outcome,
    payload,
    prediction,
)
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_duckdb_query,
    create_df,
    use_tiny_batches,
    write_parquet,
)


@pytest.fixture(autouse=True)
def two_state_partitions(spark):
    """Use two shuffle partitions, as every batch commits each state partition, however small."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


class StreamHarness:
    """Manages the source directory, output path and run config of a streaming job under test."""

    def __init__(self, spark, base_dir: Path, schema: Schema) -> None:
        self.spark = spark
        self.schema = schema
        self.inbox = base_dir / "inbox"
        self.output = str(base_dir / "output")
        self.run = StreamRun(
            str(base_dir / "checkpoint"), progress_log=str(base_dir / "progress")
        )
        self.inbox.mkdir()

    def send(self, rows: list[dict]):
        """Write rows to a new source file and return a stream over the whole source directory."""
        file_index = len(list(self.inbox.iterdir()))
        write_parquet(self.inbox / f"{file_index}.parquet", self.schema, rows)
        return stream_table(self.spark, str(self.inbox), self.schema, files_per_batch=1)

    def crash_before_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after the batch was written."""
        for commits_dir in Path(self.run.checkpoint).glob("*/commits"):
            last_batch_id = max(
                int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
            )
            for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)


def _run_with_failures(spark, tmp_path, table: str, job) -> StreamHarness:
    """Run a job on an edge-case table in three out-of-order batches, with a restart and a crash."""
    harness = StreamHarness(spark, tmp_path, TABLES[table])
    rows = samples.odd_tables()[table]
    job(harness.send(rows[2::3]), harness.output, harness.run)
    job(harness.send(rows[0::3]), harness.output, harness.run)
    harness.crash_before_commit()
    job(harness.send(rows[1::3]), harness.output, harness.run)
    return harness


def _assert_equals_sql(actual_df, data_dir: str, sql: str) -> None:
    expected = run_duckdb_query(data_dir, sql)
    columns = [column[0] for column in expected.description]
    assert_same_rows(actual_df.select(*columns).collect(), expected.fetchall())


def test_extracted_features_match_reference_sql(spark, tmp_path, odd_tables):
    harness = _run_with_failures(
        spark, tmp_path, "order_events", intake.extract_features
    )
    features_df = read_table(spark, harness.output, intake.EVENT_FEATURES_SCHEMA)
    _assert_equals_sql(features_df, odd_tables, streams_sql.STREAM_EVENT_FEATURES)


def test_archive_matches_reference_sql(spark, tmp_path, odd_tables):
    harness = _run_with_failures(
        spark, tmp_path, "order_events", intake.archive_messages
    )
    archive_df = read_table(spark, harness.output, intake.ARCHIVE_SCHEMA)
    _assert_equals_sql(archive_df, odd_tables, streams_sql.STREAM_EVENT_ARCHIVE)
    assert Path(harness.output, "archive_date=2025-04-02").is_dir()


def test_every_message_is_either_quarantined_or_accepted(spark, tmp_path, odd_tables):
    accepted_path = str(tmp_path / "accepted")

    def job(messages_df, quarantine_path, run_config):
        intake.quarantine_invalid_messages(
            messages_df, accepted_path, quarantine_path, run_config
        )

    harness = _run_with_failures(spark, tmp_path, "order_events", job)
    quarantined_df = read_table(spark, harness.output, intake.QUARANTINE_SCHEMA)
    _assert_equals_sql(quarantined_df, odd_tables, streams_sql.STREAM_EVENT_QUARANTINE)
    accepted_sql = f"WITH {EVENTS_CTE} SELECT message_id, payload FROM usable"
    _assert_equals_sql(
        read_table(spark, accepted_path, ORDER_EVENTS), odd_tables, accepted_sql
    )


def test_deduplicates_events_across_restarts(spark, tmp_path, odd_tables):
    harness = _run_with_failures(
        spark, tmp_path, "order_events", intake.suppress_resent
    )
    distinct_sql = f"WITH {EVENTS_CTE} SELECT DISTINCT order_item_id, payload, event_time FROM usable"
    _assert_equals_sql(
        read_table(spark, harness.output, intake.UNIQUE_EVENTS_SCHEMA),
        odd_tables,
        distinct_sql,
    )
    _assert_equals_sql(
        streams.stream_event_dedup(spark, odd_tables), odd_tables, distinct_sql
    )


def test_dedup_horizon_evicts_old_state_and_keeps_new_out_of_order_events(
    spark, tmp_path
):
    harness = StreamHarness(spark, tmp_path, ORDER_EVENTS)
    # (order_item_id, arrival hour) pairs; events with the same key are duplicates.
    for message_id, (key, hour) in enumerate(
        [(1, 10), (1, 11), (2, 20), (1, 21), (3, 1), (1, 12)]
    ):
        event = message(message_id, payload(), order_item_id=key)
        stream_df = harness.send([event | {"received_at": datetime(2025, 4, 1, hour)}])
        intake.suppress_resent(
            stream_df, harness.output, harness.run, horizon="2 hours"
        )
    deduplicated_df = read_table(spark, harness.output, intake.UNIQUE_EVENTS_SCHEMA)
    assert sorted(collect_by_key(deduplicated_df, "message_id")) == [0, 2, 3, 4]


def test_lag_metrics_match_reference_sql(spark, tmp_path, odd_tables):
    harness = _run_with_failures(spark, tmp_path, "order_events", monitors.monitor_lag)
    metrics_df = monitors.read_lag(spark, harness.output)
    _assert_equals_sql(metrics_df, odd_tables, streams_sql.STREAM_LAG_MONITOR)


def test_accuracy_metrics_match_reference_sql(spark, tmp_path, odd_tables):
    def job(predictions_df, table, run_config):
        outcomes_path = get_table_path(odd_tables, "delivery_outcomes")
        monitors.monitor_accuracy(predictions_df, outcomes_path, table, run_config)

    harness = _run_with_failures(spark, tmp_path, "stream_predictions", job)
    metrics_df = monitors.read_accuracy(spark, harness.output)
    _assert_equals_sql(metrics_df, odd_tables, streams_sql.STREAM_LIVE_ACCURACY)


def test_running_window_totals_match_reference_sql(spark, tmp_path, odd_tables):
    harness = _run_with_failures(
        spark, tmp_path, "stream_predictions", windows.publish_window_updates
    )
    states_df = window_states(read_table(spark, harness.output, RISK_WINDOW_LOG))
    _assert_equals_sql(states_df, odd_tables, streams_sql.STREAM_WINDOW_UPDATES)


def test_window_states_match_reference_sql(spark, tmp_path, odd_tables):
    harness = _run_with_failures(
        spark, tmp_path, "risk_window_log", serving.maintain_window_states
    )
    states_df = serving.read_window_states(spark, harness.output)
    _assert_equals_sql(states_df, odd_tables, streams_sql.WINDOW_STATE_UPSERT)


def test_predictions_are_delivered_exactly_once(spark, tmp_path, odd_tables):
    harness = _run_with_failures(
        spark, tmp_path, "stream_predictions", serving.deliver_predictions
    )
    distinct_sql = (
        f"WITH {SCORED_CTE} SELECT DISTINCT * EXCLUDE (order_id, event_ts) FROM scored"
    )
    served_df = read_table(spark, harness.output, serving.SERVED_PREDICTIONS_SCHEMA)
    _assert_equals_sql(served_df, odd_tables, distinct_sql)
    _assert_equals_sql(
        streams.stream_prediction_sink(spark, odd_tables), odd_tables, distinct_sql
    )
    assert {row.sink_batch_id for row in served_df.collect()} == {0, 1, 2}


@dataclass(frozen=True)
class FlakyDatabase(DatabaseTable):
    """Fake database table that raises ConnectionError halfway through the first insert."""

    schema: dict[str, str] = field(default_factory=dict)
    rows: list[dict] = field(default_factory=list)

    def read(self, spark):
        return create_df(spark, self.schema, self.rows)

    def append(self, df) -> None:
        self.schema.update(df.dtypes)
        new_rows = [row.asDict() for row in df.collect()]
        if new_rows and not self.rows:
            self.rows.extend(new_rows[::2])
            raise ConnectionError("connection lost")
        self.rows.extend(new_rows)


def test_restart_completes_partially_written_database_batch(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, STREAM_PREDICTIONS)
    database = FlakyDatabase("jdbc:none", "served")
    with pytest.raises(StreamingQueryException, match="connection lost"):
        serving.deliver_predictions(
            harness.send(list(map(prediction, range(6)))), database, harness.run
        )
    serving.deliver_predictions(
        harness.send([prediction(5), prediction(6)]), database, harness.run
    )
    stored_rows = sorted(
        (row["message_id"], row["sink_batch_id"]) for row in database.rows
    )
    assert stored_rows == [(i, 0) for i in range(6)] + [(6, 1)]


def _make_prediction_at(
    message_id: int, time_of_day: str, late_prob: float = 0.5
) -> dict:
    return prediction(message_id, late_prob, event_ts=f"2025-03-09T{time_of_day}")


def test_batch_logs_only_updated_windows(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, STREAM_PREDICTIONS)
    for rows in (
        [
            _make_prediction_at(1, "02:00:59.999999", 0.25),
            _make_prediction_at(2, "09:00:00"),
        ],
        [_make_prediction_at(3, "02:00:00", 0.75)],
    ):
        windows.publish_window_updates(harness.send(rows), harness.output, harness.run)
    log_df = read_table(spark, harness.output, RISK_WINDOW_LOG)
    assert log_df.filter("batch_id = 1").drop("log_id").collect() == [
        ("2025-03-09T02:00:00", "2025-03-09T02:01:00", "Europe", 0.5, 2, 1)
    ]
    assert len(collect_by_key(log_df, "log_id")) == 3


def test_window_totals_are_written_exactly_once_after_database_failure(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, STREAM_PREDICTIONS)
    database = FlakyDatabase("jdbc:none", "log")
    stream_df = harness.send(
        [_make_prediction_at(1, "02:00:10"), _make_prediction_at(2, "02:01:10")]
    )
    with pytest.raises(StreamingQueryException, match="connection lost"):
        windows.publish_window_updates(stream_df, database, harness.run)
    windows.publish_window_updates(
        harness.send([_make_prediction_at(3, "02:00:20")]), database, harness.run
    )
    log_df = database.read(spark).select("batch_id", "window_start", "event_count")
    assert sorted(log_df.collect()) == [
        (0, "2025-03-09T02:00:00", 1),
        (0, "2025-03-09T02:01:00", 1),
        (1, "2025-03-09T02:00:00", 2),
    ]


def test_windows_close_after_allowed_lateness(spark, tmp_path, caplog):
    harness = StreamHarness(spark, tmp_path, STREAM_PREDICTIONS)

    def send_and_get_closed_windows(*rows: dict) -> list:
        windows.publish_closed_windows(
            harness.send(list(rows)), harness.output, harness.run
        )
        stored_rows = read_table(
            spark, harness.output, windows.MARKET_WINDOWS
        ).collect()
        return sorted(
            (f"{row.window_start:%H:%M}", row.event_count) for row in stored_rows
        )

    assert (
        send_and_get_closed_windows(
            _make_prediction_at(1, "02:00:10"), _make_prediction_at(2, "02:10:59.999")
        )
        == []
    )
    assert send_and_get_closed_windows(
        _make_prediction_at(3, "02:00:59.9995"), _make_prediction_at(4, "02:11:00")
    ) == [("02:00", 2)]
    harness.crash_before_commit()
    closed_windows = send_and_get_closed_windows(
        _make_prediction_at(5, "02:00:30"), _make_prediction_at(6, "03:00:00")
    )
    assert closed_windows == [("02:00", 2), ("02:10", 1), ("02:11", 1)]
    progress = (
        read_progress(spark, harness.run.progress_log).orderBy("batch_id").collect()
    )
    assert sum(row.rows_read for row in progress) == 6
    assert (
        sum(row.dropped_late_rows for row in progress) == 1
        and "dropped 1 late" in caplog.text
    )
    assert (progress[-1].state_rows, progress[-1].watermark) == (
        1,
        datetime(2025, 3, 9, 2, 50),
    )


@pytest.mark.parametrize("tables", ["generated_tables", "odd_tables"])
def test_multi_batch_replay_drops_only_late_rows(spark, request, tables, monkeypatch):
    data_dir = request.getfixturevalue(tables)
    use_tiny_batches(
        monkeypatch, load(spark, data_dir, "stream_predictions").count() // 8
    )
    bounds_sql = f"""
        WITH {SCORED_CTE},
        timed AS (
            SELECT *, date_trunc('minute', event_time) AS minute,
                max(event_time) OVER (ORDER BY ingest_batch_id) AS seen,
                max(event_time) OVER () AS last
            FROM scored WHERE event_time IS NOT NULL)
        SELECT minute, market, count(*) FILTER (event_time >= seen - INTERVAL 10 MINUTE), count(*)
        FROM timed WHERE minute + INTERVAL 11 MINUTE <= last GROUP BY ALL"""
    rows = streams.stream_closed_windows(spark, data_dir).collect()
    published_counts = {(row.window_start, row.market): row.event_count for row in rows}
    assert len(published_counts) == len(rows) > 0
    for minute, market, on_time_count, total_count in run_duckdb_query(
        data_dir, bounds_sql
    ).fetchall():
        assert on_time_count <= published_counts.pop((minute, market), 0) <= total_count
    assert not published_counts


def test_late_rows_are_counted_individually_across_restart(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, STREAM_PREDICTIONS)
    harness.send(
        [_make_prediction_at(1, "02:00:10"), _make_prediction_at(2, "02:30:00")]
    )
    late_rows = [_make_prediction_at(n, "02:00:30") for n in range(500)] + [
        _make_prediction_at(7, "02:19:59"),
        _make_prediction_at(8, "02:20:00"),
    ]
    windows.publish_closed_windows(harness.send(late_rows), harness.output, harness.run)
    harness.crash_before_commit()
    windows.publish_closed_windows(
        harness.send([_make_prediction_at(9, "02:31:00")]), harness.output, harness.run
    )
    progress = read_progress(spark, harness.run.progress_log).collect()
    published_windows = read_table(
        spark, harness.output, windows.MARKET_WINDOWS
    ).collect()
    dropped_count = sum(row.dropped_late_rows for row in progress)
    pending_count = 2
    assert dropped_count == 501
    assert (
        dropped_count
        + sum(row.event_count for row in published_windows)
        + pending_count
        == 505
    )
    assert sum(row.rows_read for row in progress) == 505


def test_upsert_skips_stale_and_replayed_rows(spark, tmp_path):
    first_batch = [
        make_log_row(1, 5, "2025-04-01T10:00:00"),
        make_log_row(2, 5, "2025-04-02T10:00:00"),
    ]
    second_batch = [
        make_log_row(3, 4, "2025-04-02T10:00:00"),
        make_log_row(4, 6, "2025-04-01T10:00:00"),
    ]
    for rows in (first_batch, second_batch, second_batch, []):
        serving.upsert_window_states(
            create_df(spark, RISK_WINDOW_LOG, rows), str(tmp_path)
        )
    assert [
        spark.read.parquet(str(path)).count() for path in sorted(tmp_path.iterdir())
    ] == [2, 1]
    states_df = serving.read_window_states(spark, str(tmp_path))
    assert sorted(row.log_id for row in states_df.collect()) == [2, 4]


def test_state_store_uses_configured_partition_count(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, STREAM_PREDICTIONS)
    run_config = replace(harness.run, state_partitions=3)
    windows.publish_window_updates(
        harness.send([_make_prediction_at(1, "02:00:10")]), harness.output, run_config
    )
    assert len(list(Path(run_config.checkpoint).glob("*/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2"


def test_rejects_new_checkpoint_for_existing_output_table(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, ORDER_EVENTS)
    messages_df = harness.send([message(1, payload())])
    intake.archive_messages(messages_df, harness.output, harness.run)
    with pytest.raises(LatecastError, match="not written from the checkpoint"):
        intake.archive_messages(
            messages_df, harness.output, StreamRun(str(tmp_path / "other"))
        )


def test_bounded_dedup_keeps_all_events_and_drops_duplicates_within_horizon(
    spark, odd_tables, monkeypatch
):
    use_tiny_batches(monkeypatch, 30)
    arrival_times_by_event = defaultdict(list)
    for row in streams.stream_event_dedup_bounded(spark, odd_tables).collect():
        arrival_times_by_event[row.order_item_id, row.payload].append(row.received_at)
    distinct_sql = (
        f"WITH {EVENTS_CTE} SELECT DISTINCT order_item_id, payload FROM usable"
    )
    assert set(arrival_times_by_event) == set(
        run_duckdb_query(odd_tables, distinct_sql).fetchall()
    )
    gaps = [
        b - a
        for times in arrival_times_by_event.values()
        for a, b in pairwise(sorted(times))
    ]
    assert min(gaps) > timedelta(hours=1)


def test_settled_prediction_keeps_run_number_when_inputs_are_redelivered(
    spark, tmp_path, caplog
):
    for name in ("scored", "delivered"):
        (tmp_path / name).mkdir()
    prediction_harness = StreamHarness(spark, tmp_path / "scored", STREAM_PREDICTIONS)
    outcome_harness = StreamHarness(
        spark, tmp_path / "delivered", TABLES["delivery_outcomes"]
    )
    ledger = settlement.Ledger(spark, prediction_harness.output)
    first_batch = (
        [prediction(1, 0.5), prediction(2, 0.5)],
        [outcome(1, 1), outcome(3, 1), outcome(4, -1)],
    )
    second_batch = (
        [prediction(3, 0.4), prediction(4), prediction(5, order_item_id=None)],
        [outcome(2, 0)],
    )
    for predictions, outcomes in (([], []), first_batch, second_batch, first_batch):
        summary_df = settlement.reconcile_predictions(
            prediction_harness.send(predictions),
            outcome_harness.send(outcomes),
            ledger,
            prediction_harness.run,
        )
        prediction_harness.crash_before_commit()
    assert caplog.text.count("No prediction was found") == 1
    assert [row[4:] for row in sorted(ledger.entries.read().collect())] == [
        ("settled", 1, True, 2),
        ("settled", 0, False, 3),
        ("settled", 1, False, 3),
        ("waiting", None, None, None),
        ("no_key", None, None, None),
    ]
    assert summary_df.first() == (5, 3, 1, 1, 1 / 3)


def test_upgraded_messages_parse_to_recovered_values(spark, tmp_path):
    order_lines = [
        make_order_line(
            n, department_name="Golf", department_id=department_id, category_name="Tees"
        )
        for n, department_id in enumerate([9, 9, 4, 4, 1, None, None, None])
    ]
    cases = [
        ({"Market": None, "market": "LATAM"}, {"market": "LATAM"}),
        (
            {"market": "LATAM", "Product Price": 5},
            {"market": "Europe", "item_price": 30.0},
        ),
        (
            {"Order Item Quantity": 2.0, "Latitude": "1e1"},
            {"item_quantity": 2, "latitude": 10.0},
        ),
        (
            {"Order Item Quantity": "3", "Latitude": " 1"},
            {"item_quantity": 3, "latitude": None},
        ),
        (
            {"Order Item Quantity": 2.5, "Latitude": "1e999"},
            {"item_quantity": None, "latitude": None},
        ),
        ({"Department Id": 2**31, "Department Name": "Golf"}, {"department_id": 4}),
        ({"Category Id": None, "Category Name": "tees"}, {"category_id": None}),
        ({"Category Id": True, "Category Name": "Tees"}, {"category_id": 7}),
        (
            {
                "Order Item Product Price": None,
                "Product Price": "40",
                "discount_ratio": "n/a",
            },
            {"item_price": 40.0, "discount_ratio": 0.25},
        ),
        ({"Order Item Product Price": "x", "Product Price": 5}, {"item_price": None}),
    ]
    harness = StreamHarness(spark, tmp_path, ORDER_EVENTS)
    messages = [
        message(n, payload(changes=overrides)) for n, (overrides, _) in enumerate(cases)
    ]
    messages_df = harness.send(
        [*messages, message(98, "{cut"), message(99, payload("soon"))]
    )
    upgrade.upgrade_messages(
        messages_df,
        create_df(spark, TABLES["order_lines"], order_lines),
        harness.output,
        harness.run,
    )
    parsed_df = parse_events(
        read_table(spark, f"{harness.output}/messages", ORDER_EVENTS)
    )
    for event, (_, expected) in zip(sorted(parsed_df.collect()), cases, strict=True):
        assert {name: event[name] for name in expected} == expected
        assert not event.has_type_error and len(json.loads(event.payload)) == 15
    quarantined_df = read_table(
        spark, f"{harness.output}/quarantine", intake.QUARANTINE_SCHEMA
    )
    assert sorted(quarantined_df.select("message_id", "reason").collect()) == [
        (98, "malformed"),
        (99, "bad_time"),
    ]
