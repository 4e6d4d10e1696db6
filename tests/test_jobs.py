"""End-to-end job tests, run through the CLI where a command exists."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from latecast import cli
from latecast.errors import MissingInputError, UnhealthyServiceError
from latecast.jobs import monitor, validate
from latecast.plans import validation
from latecast.plans.shared_sql import FEATURES_CTE
from latecast.schemas import EVENT_FIELDS
from latecast.sources.tables import get_table_path
from tests import samples
from tests.samples import NOON, SHIPPING_MODE_PARAMS
from tests.support import (
    assert_same_rows,
    collect_by_key,
    run_duckdb_query,
    compute_pairwise_auc,
)


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a function that runs a CLI command in the test session and returns its exit code."""
    monkeypatch.setattr(cli, "get_session", lambda name, settings: spark)

    def run_command(command: str, *flags: str, **options) -> int:
        option_args = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        return cli.main([command, *option_args, *flags])

    return run_command


def _read_report(report_dir: Path) -> list[dict]:
    files = sorted(max(report_dir.glob("v*")).glob("*.json"))
    return [
        json.loads(line) for path in files for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert command in capsys.readouterr().out


def test_errors_print_to_stderr_and_exit_nonzero(
    run, tmp_path, planted_history, capsys
):
    locations = {"order_lines": planted_history, "output": tmp_path}
    assert run("build-features", "--features", "market", "days_real", **locations) == 1
    assert "days_real" in capsys.readouterr().err
    assert run("query", name="nothing", data_dir=tmp_path) == 1
    assert "class_balance" in capsys.readouterr().err
    assert not list(tmp_path.iterdir())


def test_database_options_are_loaded_from_file(tmp_path):
    # The URL and user are dummy values.
    options = {
        "url": "jdbc:example://db.invalid/shop",
        "dbtable": "scores",
        "user": "reader",
    }
    (tmp_path / "db.json").write_text(json.dumps(options))
    assert (
        cli.parse_location(f"database:{tmp_path}/db.json").connection_options()
        == options
    )


def test_health_check_raises_on_missing_input_or_degraded_service(
    spark, tmp_path, empty_tables, caplog
):
    predictions_path = get_table_path(empty_tables, "stream_predictions")
    log_path = get_table_path(empty_tables, "risk_window_log")
    with pytest.raises(MissingInputError):
        monitor.report_health(
            spark, str(tmp_path / "absent"), log_path, str(tmp_path), NOON
        )
    for _ in range(2):
        with pytest.raises(UnhealthyServiceError):
            monitor.report_health(
                spark, predictions_path, log_path, str(tmp_path), NOON
            )
    assert "No prediction is recent" in caplog.text
    assert _read_report(tmp_path / "20250402T120000") == [
        {
            "as_of": "2025-04-02T12:00:00.000000",
            "status": "DEGRADED",
            "predictions": {"recent_predictions": 0, "latest_timestamp": "N/A"},
            "aggregates": {"total_aggregates": 0, "recent_aggregates": 0},
        }
    ]


def test_validation_error_identifies_missing_input(spark, tmp_path, odd_tables):
    predictions_path = get_table_path(odd_tables, "stream_predictions")
    with pytest.raises(MissingInputError, match="outcomes.csv"):
        validate.validate_predictions(
            spark, predictions_path, f"{tmp_path}/outcomes.csv", str(tmp_path)
        )


def test_validation_warns_if_there_are_no_predictions(spark, empty_tables, caplog):
    assert (
        validation.prediction_validation_report(spark, empty_tables)
        .first()
        .n_predictions
        == 0
    )
    assert "No prediction was found" in caplog.text


def test_replayed_messages_match_source_order_lines(spark, odd_tables):
    derived_keys = ("event_ts", "discount_ratio")
    fields = [
        (key, column) for key, column, _ in EVENT_FIELDS if key not in derived_keys
    ]
    expected_sql = f"""
        WITH {FEATURES_CTE}
        SELECT order_item_id, order_id, label, nullif(market, ''), nullif(delivery_status, ''),
            strftime(order_time, '%Y-%m-%dT%H:%M:%S'), round(discount_ratio, 4),
            {", ".join(column for _, column in fields)}
        FROM features WHERE label IN (0, 1) AND order_time IS NOT NULL"""
    actual = []
    for row in validation.validation_replay_export(spark, odd_tables).collect():
        event = json.loads(row.message)
        assert event["event_ts"] == row.event_ts and len(event) == len(EVENT_FIELDS)
        actual.append(
            (*row[:-1], event["discount_ratio"], *(event[key] for key, _ in fields))
        )
    assert_same_rows(actual, run_duckdb_query(odd_tables, expected_sql).fetchall())


def test_backtest_scores_exactly_the_labeled_lines_after_cutoff(
    spark, tmp_path, planted_history
):
    result_df = validate.backtest(
        spark, planted_history, str(tmp_path), datetime(2024, 1, 1)
    )
    scored = collect_by_key(result_df, "order_item_id")
    holdout_lines = [
        line
        for line in samples.make_synthetic_lines()
        if "/2024 " in line["order_date"] and line["late_delivery_risk"] in (0, 1)
    ]
    assert_same_rows(
        (row[:3] for row in scored.values()),
        (
            (line["order_item_id"], line["market"], line["late_delivery_risk"])
            for line in holdout_lines
        ),
    )
    baseline_auc = compute_pairwise_auc(
        (SHIPPING_MODE_PARAMS[line["shipping_mode"]][1], line["late_delivery_risk"])
        for line in holdout_lines
    )
    model_auc = compute_pairwise_auc(
        (row.late_prob, row.actual_late) for row in scored.values()
    )
    assert model_auc > baseline_auc - 0.02
    (summary,) = _read_report(next(tmp_path.rglob("reports/summary")))
    assert summary["n_pairs"] == len(holdout_lines)
