"""Command-line interface. Each subcommand runs one job and exposes its parameters as options."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame

from latecast.errors import LatecastError
from latecast.jobs import (
    clean,
    explore,
    ingest,
    monitor,
    promote,
    score,
    stream,
    train,
    validate,
)
from latecast.plans.catalog import run_query
from latecast.schemas import PII_COLUMNS
from latecast.session import get_session
from latecast.sources.database import DatabaseTable
from latecast.sources.tables import Location
from latecast.streaming.runner import StreamRun

COMMANDS: Mapping[str, Callable] = {
    "load-exports": ingest.load_exports,
    "merge-exports": ingest.merge_exports,
    "sales": ingest.summarize_sales,
    "profile": explore.profile_training_data,
    "profile-outcomes": explore.profile_outcomes,
    "audit-discounts": explore.audit_discount_rates,
    "build-features": explore.build_feature_table,
    "train": train.train_model,
    "train-prototype": train.train_prototype,
    "promote": promote.promote_model,
    "model-info": train.training_records,
    "explain": train.explain_model,
    "score-requests": score.score_requests,
    "compare-modes": score.compare_shipping_modes,
    "rescore": score.rescore_predictions,
    "export-replay": validate.export_replay,
    "validate": validate.validate_predictions,
    "backtest": validate.backtest,
    "health": monitor.report_health,
    "dashboard": monitor.refresh_dashboard,
    "drift": monitor.report_drift,
    "live": stream.score_live,
    "event-features": stream.extract_event_features,
    "quarantine": stream.quarantine_events,
    "archive": stream.archive_events,
    "upgrade": stream.upgrade_events,
    "deduplicate": stream.deduplicate_events,
    "monitor-lag": stream.monitor_lag,
    "monitor-accuracy": stream.monitor_accuracy,
    "settle": stream.settle_predictions,
    "deliver": stream.deliver_predictions,
    "window-updates": stream.publish_window_updates,
    "closed-windows": stream.publish_closed_windows,
    "window-states": stream.maintain_window_states,
    "clean": clean.clean_stores,
    "query": run_query,
}

# Help text by parameter name; a parameter has the same meaning in every job that uses it.
OPTION_HELP = {
    "as_of": "the ISO time to check; now by default",
    "batch_tables": "folders that streams append to, such as served predictions",
    "candidate_folder": "folder of the retrained model",
    "compact": "fold all changes into the history afterwards",
    "cross_validate": "measure the forest on three folds before refitting it",
    "cutoff": "the ISO time from which orders are replayed and not learned from",
    "data_dir": "folder with one <table>.parquet per table",
    "database_predictions": "database:<file> of a table that also gets the predictions",
    "database_window_log": "database:<file> of a table that gets the window log",
    "exports": "folder of order CSV files",
    "fail_on_empty_log": "end with an error if the aggregate log is empty",
    "features": "the columns to use; the 17 known at order time by default",
    "held_out": "table of order lines that neither model has learned from",
    "history": "order lines to start a new table from",
    "horizon": "how long an event is remembered, e.g. '12 hours'; for good by default",
    "json_lines": "the source holds text files with one JSON event per line",
    "lateness": "how long a window waits for late events, e.g. '10 minutes'",
    "ledger": "folder of the settled and waiting predictions",
    "model_folder": "folder of the saved model and its versions",
    "name": "name of the query",
    "order_lines": "table of order lines",
    "order_table": "folder of the order table that exports are merged into",
    "outcomes": "table of delivery outcomes",
    "outcomes_format": "parquet, json or csv",
    "output": "where to write the result",
    "predictions": "table of stored predictions",
    "requests": "table of orders to score",
    "sample_fraction": "share of the training lines to use, for quick experiments",
    "source": "folder that messages arrive in, or kafka:<file> with the source's options",
    "spare_batches": "how many of the newest batches stay as they are, for streams that follow",
    "table": "folder of the order table to upsert into",
    "tune": "compare four forest sizes and keep the best",
    "window_log": "the aggregate log of the live job",
    "window_states": "folder of the current window states",
}

# Options shared by all streaming jobs, keyed by ``StreamRun`` field.
RUN_OPTIONS = {
    "checkpoint": {"required": True, "help": "shared folder to resume from"},
    "interval": {"help": "keep running, e.g. every '10 seconds'"},
    "progress_log": {"help": "folder in which every batch of this job is recorded"},
    "state_partitions": {
        "type": int,
        "help": "partitions of the state, fixed by the first start",
    },
    "keep_batches": {
        "type": int,
        "help": "merge all but so many batch folders while running",
    },
}

DATABASE_PREFIX = "database:"

# Printed rows end up in scheduler logs, so exclude PII and raw records.
UNPRINTED_COLUMNS = (*PII_COLUMNS, "line_text")


def parse_location(text: str) -> Location:
    """Parse a table location.

    ``database:<file>`` names a JSON file of JDBC options, keeping passwords off the command line.
    """
    if not text.startswith(DATABASE_PREFIX):
        return text
    return parse_database_table(text)


def parse_database_table(text: str) -> DatabaseTable:
    options = json.loads(Path(text.removeprefix(DATABASE_PREFIX)).read_text())
    return DatabaseTable(options.pop("url"), options.pop("dbtable"), options)


def parse_utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(timezone.utc).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def parse_setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry of the form ``key=value``."""
    key, value = text.split("=", 1)
    return key, value


# argparse settings by parameter annotation; other types are parsed as strings.
_OPTION_SETTINGS = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    DatabaseTable | None: {"type": parse_database_table},
    datetime: {"type": parse_utc_time},
    datetime | None: {"type": parse_utc_time},
    Location: {"type": parse_location},
    Sequence[str]: {"nargs": "+"},
}


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    """Add an option for each parameter of ``job`` after the Spark session."""
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.annotation is StreamRun:
            for name, settings in RUN_OPTIONS.items():
                subparser.add_argument(f"--{name.replace('_', '-')}", **settings)
        else:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=parameter.default,
                help=OPTION_HELP[parameter.name],
                **_OPTION_SETTINGS.get(parameter.annotation, {}),
            )
    subparser.add_argument(
        "--conf",
        action="append",
        type=parse_setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        "latecast", description="Late-delivery risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in COMMANDS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
    return parser


def _show_result(result: DataFrame | Mapping | tuple | None) -> None:
    """Print the first rows of each DataFrame returned by a job."""
    if isinstance(result, DataFrame):
        result = {"result": result}
    elif isinstance(result, tuple):
        result = result._asdict()
    for name, df in (result or {}).items():
        print(f"{name}:")
        df.drop(*UNPRINTED_COLUMNS).show(truncate=40)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if the job raises ``LatecastError``."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    spark_conf = dict(options.pop("conf") or ())
    if "checkpoint" in options:
        options["run"] = StreamRun(**{name: options.pop(name) for name in RUN_OPTIONS})
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("latecast").setLevel(logging.INFO)
    try:
        _show_result(
            job(get_session(f"latecast {job.__name__}", spark_conf), **options)
        )
    except LatecastError as error:
        print(f"latecast: {error}", file=sys.stderr)
        return 1
    return 0
