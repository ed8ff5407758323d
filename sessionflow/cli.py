"""Command-line interface: ``python -m sessionflow <job> --input ... --output ...``."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sessionflow.jobs.analysis import analyze
from sessionflow.jobs.charts import write_chart_tables
from sessionflow.jobs.preprocess import collect_and_preprocess, preprocess
from sessionflow.jobs.report import report
from sessionflow.jobs.train import train
from sessionflow.models.predictor import Predictor
from sessionflow.session import create_session
from sessionflow.settings import Settings
from sessionflow.sources.browser_history import import_browser_history
from sessionflow.sources.domain_map import load_domain_map
from sessionflow.sources.raw_inputs import read_table
from sessionflow.sources.results import write_results
from sessionflow.streaming.alignment import LiveAlignment, union_visits_and_samples
from sessionflow.streaming.forecasts import LiveForecasts
from sessionflow.streaming.ram import RamMinutes, ingest_ram
from sessionflow.streaming.runner import Schedule, read_input_stream
from sessionflow.streaming.sessions import LiveSessions
from sessionflow.streaming.visits import CategoryActivity, VisitIngest

Command = Callable[[SparkSession, Namespace], None]

_PATH_ARG_HELP = {
    "input": "folder that holds the visits, the memory log and the domain map",
    "output": "folder to write to",
    "results": "output folder of an earlier training run",
    "models": "model folder",
    "report": "folder for the report's tables",
    "exports": "Parquet files of exported browser URL tables",
    "user-settings": "Parquet files with each user's time_zone",
    "requests": "Parquet or JSON files with a recent_categories column",
    "domain-map": "the list of domains and their categories",
    "visits": "folder in which Parquet files of raw visits arrive",
    "ram-log": "folder in which Parquet files of memory samples arrive",
    "history": "folder for the imported history files",
    "readings": "folder in which Parquet files of raw memory readings arrive",
}
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _register_command(name: str, *path_args: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, path_args
        return handler

    return register


@_register_command("preprocess", "input", "output")
def _preprocess(spark: SparkSession, args: Namespace) -> None:
    """Turn raw files into visits, sessions, memory statistics and behaviour types."""
    preprocess(spark, args.input, args.output, args.settings)


@_register_command(
    "collect",
    "exports",
    "user-settings",
    "readings",
    "domain-map",
    "history",
    "ram-log",
    "output",
)
def _collect(spark: SparkSession, args: Namespace) -> None:
    """Import browser exports, append new readings to the memory log, and preprocess both."""
    collect_and_preprocess(
        spark,
        export_dir=args.exports,
        user_settings_path=args.user_settings,
        reading_dir=args.readings,
        domain_map_path=args.domain_map,
        history_dir=args.history,
        log_dir=args.ram_log,
        output_dir=args.output,
        settings=args.settings,
    )


@_register_command("train", "input", "output", "models")
def _train(spark: SparkSession, args: Namespace) -> None:
    """Preprocess, fit and save both models, and generate per-user recommendations."""
    train(spark, args.input, args.output, args.models, args.settings)


@_register_command("report", "results", "models", "output")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Build the report tables from a completed training run."""
    report(spark, args.results, args.models, args.output, args.settings)


@_register_command("charts", "results", "models", "output")
def _charts(spark: SparkSession, args: Namespace) -> None:
    """Build the chart and dashboard tables from a completed training run."""
    write_chart_tables(spark, args.results, args.models, args.output, args.settings)


@_register_command("analyze", "input", "output", "models", "report")
def _analyze(spark: SparkSession, args: Namespace) -> None:
    """Train and report in one run."""
    analyze(spark, args.input, args.output, args.models, args.report, args.settings)


@_register_command("import-history", "exports", "user-settings", "output")
def _import_history(spark: SparkSession, args: Namespace) -> None:
    """Convert exported browser URL tables to visit files in each user's local time."""
    exports = read_table(spark, args.exports, ["row_id", "user_id", "last_visit_time"])
    time_zones = read_table(spark, args.user_settings, ["user_id", "time_zone"])
    import_browser_history(exports, time_zones, args.output)


@_register_command("predict", "requests", "models", "output")
def _predict(spark: SparkSession, args: Namespace) -> None:
    """Rank the next categories for what-if histories with a saved predictor."""
    predictor = Predictor.load(spark, args.models, args.settings.predictor)
    requests = read_table(spark, args.requests, ["recent_categories"])
    with write_results(
        spark, args.output, args.settings.files.result_format
    ) as results:
        results.save("predictions", predictor.rank_categories(requests.distinct()))


@_register_command("stream-ram", "readings", "output")
def _stream_ram(spark: SparkSession, args: Namespace) -> None:
    """Append incoming memory readings to the memory log."""
    ingest_ram(_read_ram_stream(spark, args), args.output, _build_schedule(args))


@_register_command("stream-ram-minutes", "readings", "output")
def _stream_ram_minutes(spark: SparkSession, args: Namespace) -> None:
    """Incrementally aggregate mean and peak memory usage per user and minute."""
    RamMinutes(spark, args.output).follow(
        _read_ram_stream(spark, args), _build_schedule(args)
    )


@_register_command("stream-visits", "visits", "domain-map", "output")
def _stream_visits(spark: SparkSession, args: Namespace) -> None:
    """Clean, deduplicate and store incoming visits."""
    job = VisitIngest(spark, args.output, _load_domain_map(spark, args))
    job.follow(_read_visit_stream(spark, args), _build_schedule(args))


@_register_command("stream-activity", "visits", "domain-map", "output")
def _stream_activity(spark: SparkSession, args: Namespace) -> None:
    """Incrementally count visits and users per category and hour."""
    job = CategoryActivity(spark, args.output, _load_domain_map(spark, args))
    job.follow(_read_visit_stream(spark, args), _build_schedule(args))


@_register_command("stream-sessions", "visits", "domain-map", "output")
def _stream_sessions(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the session summaries."""
    domain_map = _load_domain_map(spark, args)
    job = LiveSessions(
        spark, args.output, domain_map, args.settings.timeline.gap_seconds
    )
    job.follow(_read_visit_stream(spark, args), _build_schedule(args))


@_register_command("stream-alignment", "visits", "ram-log", "output")
def _stream_alignment(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the as-of join of visits to memory samples."""
    samples = read_input_stream(spark, "ram_log", args.ram_log, args.max_files)
    events = union_visits_and_samples(_read_visit_stream(spark, args), samples)
    LiveAlignment(spark, args.output).follow(events, _build_schedule(args))


@_register_command("stream-forecasts", "visits", "domain-map", "models", "output")
def _stream_forecasts(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each user's next-category prediction."""
    domain_map = _load_domain_map(spark, args)
    predictor = Predictor.load(spark, args.models, args.settings.predictor)
    gap_seconds = args.settings.timeline.gap_seconds
    job = LiveForecasts(spark, args.output, domain_map, predictor, gap_seconds)
    job.follow(_read_visit_stream(spark, args), _build_schedule(args))


def _load_domain_map(spark: SparkSession, args: Namespace) -> DataFrame:
    return load_domain_map(spark, args.domain_map, args.settings.files)


def _read_visit_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input_stream(spark, "visits", args.visits, args.max_files)


def _read_ram_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input_stream(spark, "ram_readings", args.readings, args.max_files)


def _build_schedule(args: Namespace) -> Schedule:
    return Schedule(args.poll_seconds, args.run_seconds)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="sessionflow")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (handler, path_args) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARG_HELP[path_arg]
            )
        subparser.add_argument(
            "--settings",
            type=Settings.from_toml,
            default=Settings(),
            help="TOML file of settings",
        )
        if name.startswith("stream-"):
            subparser.add_argument(
                "--max-files", type=int, help="most files in one micro-batch"
            )
            subparser.add_argument(
                "--poll-seconds", type=float, help="keep running, and look this often"
            )
            subparser.add_argument(
                "--run-seconds", type=float, help="stop after this long"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sessionflow").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or create_session(), args)
