"""Command-line interface: ``python -m jotflow <query> --data <folder> [--output <folder>] [settings]``."""

import argparse
import inspect
import logging
import signal
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from jotflow.plans import (
    consuming,
    delivery,
    estimates,
    groups,
    log,
    notebooks,
    producing,
    streams,
    tags,
)
from jotflow.session import build_session
from jotflow.settings import Settings


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the plan modules, keyed by name."""
    return {
        name: value
        for module in (
            producing,
            consuming,
            notebooks,
            log,
            groups,
            delivery,
            tags,
            estimates,
            streams,
        )
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    overrides = {field.name: getattr(args, field.name) for field in fields(Settings)}
    settings = Settings(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("jotflow").setLevel(logging.INFO)

    spark = build_session()
    if settings.watch:
        # Spark's signal handler would cancel the running batch, which a streaming query treats as a failure.
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, signal.default_int_handler)
    try:
        result = discover_queries()[args.query](spark, args.data, settings)
    except KeyboardInterrupt:
        return 0 if settings.watch else 130
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=60)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    queries = discover_queries()
    query_help = "\n".join(
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in queries.items()
    )
    parser = argparse.ArgumentParser(
        "jotflow",
        epilog=f"queries:\n{query_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    add_arg = parser.add_argument
    add_arg(
        "query",
        choices=queries,
        metavar="query",
        help="one of the queries listed below",
    )
    add_arg("--data", required=True, help="folder of the input tables")
    add_arg(
        "--output",
        help="folder that keeps the job's tables and progress (default: a trial run in scratch space)",
    )
    add_arg(
        "--save",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    add_arg(
        "--run-time",
        type=_utc_time,
        help="ISO time that counts as now (default: the clock)",
    )
    add_arg(
        "--list-name", help=f"title of the inbox lists (default: {Settings.list_name})"
    )
    add_arg(
        "--topic",
        help=f"topic of the producers and one-topic consumers (default: {Settings.topic})",
    )
    add_arg(
        "--max-message-bytes",
        type=int,
        help=f"message size limit (default: {Settings.max_message_bytes})",
    )
    add_arg(
        "--watch",
        action="store_true",
        help="keep a stream running until SIGINT or SIGTERM",
    )
    add_arg(
        "--poll-seconds",
        type=int,
        help="pause between looks in watch mode (default: producer 300, others 1)",
    )
    add_arg(
        "--batch-bytes",
        type=int,
        help=f"most input per micro-batch (default: {Settings.batch_bytes})",
    )
    add_arg(
        "--retries",
        type=int,
        help=f"restarts of a failing stream (default: {Settings.retries})",
    )
    add_arg("--brokers", help="Kafka bootstrap servers")
    add_arg(
        "--acks",
        choices=["all", "1", "0"],
        help=f"acknowledgements to wait for (default: {Settings.acks})",
    )
    add_arg(
        "--offset-reset",
        choices=["earliest", "latest"],
        help="where a new subscriber starts",
    )
    add_arg(
        "--group",
        help="the one group that subscribes (default: all groups of the topic)",
    )
    add_arg(
        "--start-offsets",
        type=int,
        nargs="+",
        help="first offset in each partition of a live topic",
    )
    add_arg(
        "--markdown",
        action="store_true",
        help="let a consumer append to Markdown files as well",
    )
    add_arg(
        "--notebooks",
        help="folder of existing Markdown notebooks (default: the table notebook_files)",
    )
    add_arg(
        "--drop-superseded",
        action="store_true",
        help="let the log cleaner delete its own replaced copy of the log",
    )
    add_arg(
        "--theme-features",
        type=int,
        help=f"hashed word slots for themes (default: {Settings.theme_features})",
    )
    return parser


def _utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)
