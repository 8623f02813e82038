"""Factory sensor telemetry on Spark. Topics, folders and limits come from the environment."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fabpulse.config import Settings
from fabpulse.operators.anomalies import window_baselines
from fabpulse.operators.events import (
    KEY_CHOICES,
    filter_valid_events,
    message_lines,
    reading_records,
)
from fabpulse.operators.kpis import latest_windows, windowed_kpis
from fabpulse.plans.catalog import discover_jobs
from fabpulse.schemas import EVENT_SCHEMA
from fabpulse.session import build_session
from fabpulse.storage.curated import CuratedTable, write_rollup_tiers
from fabpulse.storage.workspace import make_unique_path
from fabpulse.streaming import appends, live_windows, merges, patterns
from fabpulse.streaming.app import TelemetryApp, alert_topic, event_topic
from fabpulse.streaming.branch import Branch, Consumer, run
from fabpulse.streaming.console import MessagePrinter
from fabpulse.streaming.run_log import RunLog

Command = Callable[[SparkSession, Settings, argparse.Namespace], None]

# Consumers that the `follow` command can run alongside the main application.
CONSUMER_CLASSES = {
    consumer_cls.name: consumer_cls
    for consumer_cls in (
        appends.CleanEventSink,
        appends.SlidingLineKpiSink,
        appends.DeviceSessionSink,
        live_windows.BaselineAnomalyDetector,
        merges.MinuteKpiSink,
        merges.DeviceStateSink,
        merges.DedupEventSink,
        merges.DedupAlertSink,
        patterns.AlertCooldown,
        patterns.HeatThenVibrationDetector,
        patterns.InactivityDetector,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        overview = "\n".join(
            f"{name:32}{job.purpose}" for name, job in discover_jobs().items()
        )
        print(discover_jobs()[args.name].description if args.name else overview)
        return
    settings = Settings.from_env()
    args.action(build_session(f"fabpulse {args.command}"), settings, args)


def _run(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run the application: alerts, curated KPIs, quality summaries and quarantines."""
    TelemetryApp(spark, settings).run(args.once)


def _run_consumer(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Run an additional consumer, writing to a directory named after it."""
    consumer_cls = CONSUMER_CLASSES[args.consumer]
    topic = (alert_topic if consumer_cls is merges.DedupAlertSink else event_topic)(
        spark, settings
    )
    consumer = _create_consumer(spark, settings, consumer_cls)
    branch = Branch(
        consumer,
        topic,
        settings.checkpoint(consumer_cls.name),
        settings.starting_offsets,
    )
    run(branch, once=args.once, monitor=RunLog(spark, settings.run_log))


def _show_consumer_results(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Show the current output of an additional consumer."""
    _write_or_show(
        _create_consumer(spark, settings, CONSUMER_CLASSES[args.consumer]).read(), args
    )


def _create_consumer(
    spark: SparkSession, settings: Settings, consumer_cls: type[Consumer]
) -> Consumer:
    path = settings.output(consumer_cls.name)
    limits = settings.limits
    if consumer_cls is live_windows.BaselineAnomalyDetector:
        baselines = window_baselines(CuratedTable(spark, settings.curated).read())
        return consumer_cls(
            spark, path, baselines, limits, settings.window, settings.watermark
        )
    if issubclass(consumer_cls, appends.AppendSink):
        return consumer_cls(
            spark, path, limits, watermark=settings.watermark, trigger=settings.trigger
        )
    return consumer_cls(spark, path, limits)


def _show_run_history(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Show the latest micro-batch metrics or run lineage."""
    run_log = RunLog(spark, settings.run_log)
    history_df = run_log.progress() if args.log == "progress" else run_log.lineage()
    _write_or_show(history_df.orderBy(history_df.started_at.desc()), args)


def _tail(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Print the first messages of every batch of the event topic."""
    topic = event_topic(spark, settings)
    checkpoint = make_unique_path(spark, "tail")
    branch = Branch(
        MessagePrinter(args.rows), topic, checkpoint, settings.starting_offsets
    )
    run(branch, once=args.once)


def _dump_alerts(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Read the alert topic from the earliest to the latest offset."""
    _write_or_show(message_lines(alert_topic(spark, settings).read()), args)


def _publish(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Replay stored readings to the event topic as device messages."""
    records = reading_records(_load_readings(spark, args), args.key_by, settings.limits)
    event_topic(spark, settings).publish(records)


def _report(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Show the latest device windows in one hourly partition of a KPI table."""
    table = CuratedTable(spark, args.table or settings.curated)
    report_df = latest_windows(table.read(), args.at or table.newest_hour(), args.rows)
    report_df.show(args.rows, truncate=False)


def _compact(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Compact a KPI table's hourly partitions and drop exact duplicates."""
    target_table = CuratedTable(spark, args.into) if args.into else None
    CuratedTable(spark, args.table).compact(target_table, args.date)


def _backfill(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Backfill a KPI table from stored readings, overwriting the affected hourly partitions."""
    table = CuratedTable(spark, args.table)
    table.backfill(_load_readings(spark, args), settings.window, settings.limits)


def _upsert_kpis(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> None:
    """Recompute device windows from stored readings and upsert them into a KPI table."""
    events = filter_valid_events(_load_readings(spark, args), limits=settings.limits)
    CuratedTable(spark, args.table).upsert(windowed_kpis(events, settings.window))


def _roll_up(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Write five-minute, hourly and daily tables from a KPI table."""
    kpis = CuratedTable(spark, args.table).read()
    write_rollup_tiers(
        kpis.filter(kpis.date == args.date) if args.date else kpis, args.into
    )


def _run_job(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> None:
    """Run a built-in job on a data directory."""
    _write_or_show(discover_jobs()[args.name].run(spark, args.data_dir), args)


def _load_readings(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.schema(EVENT_SCHEMA).parquet(args.readings)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fabpulse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    common_args = {
        "--once": {"action": "store_true", "help": "stop at the topic's present end"},
        "table": {"help": "a folder of KPIs by date and hour"},
        "readings": {"help": "a Parquet file or folder of readings"},
        "--date": {"help": "only this day, as yyyy-MM-dd"},
        "--output": {
            "help": "write all rows to this new Parquet folder instead of printing"
        },
    }

    def add_command(
        name: str, action: Command, *arg_names: str, rows: int = 0
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **common_args[arg_name])
        if rows:
            subparser.add_argument(
                "--rows", type=int, default=rows, help="how many rows to print"
            )
        return subparser

    add_command("run", _run, "--once")
    add_command("follow", _run_consumer, "--once").add_argument(
        "consumer", choices=CONSUMER_CLASSES
    )
    add_command("show", _show_consumer_results, "--output", rows=20).add_argument(
        "consumer", choices=CONSUMER_CLASSES
    )
    add_command("runs", _show_run_history, "--output", rows=20).add_argument(
        "log", choices=("progress", "lineage")
    )
    add_command("tail", _tail, "--once", rows=5)
    add_command("dump-alerts", _dump_alerts, "--output", rows=20)
    publish_parser = add_command("publish", _publish, "readings")
    publish_parser.add_argument("--key-by", choices=KEY_CHOICES, default="device_id")
    report_parser = add_command("report", _report, rows=50)
    report_parser.add_argument(
        "table", nargs="?", help="by default the application's KPI table"
    )
    report_parser.add_argument(
        "--at", nargs=2, metavar=("yyyy-MM-dd", "HH"), help="by default the newest"
    )
    add_command("compact", _compact, "table", "--date").add_argument(
        "--into", help="by default in place"
    )
    add_command("backfill", _backfill, "table", "readings")
    add_command("upsert", _upsert_kpis, "table", "readings")
    add_command("roll-up", _roll_up, "table", "--date").add_argument(
        "into", help="the tiers' folder"
    )
    job_parser = add_command("job", _run_job, "--output", rows=20)
    job_parser.add_argument(
        "name", choices=discover_jobs(), metavar="name", help="see the command `jobs`"
    )
    job_parser.add_argument("data_dir", help="the folder that holds the tables")
    list_parser = subparsers.add_parser(
        "jobs", help="List the ready-made jobs, or describe one."
    )
    list_parser.add_argument("name", nargs="?", choices=discover_jobs(), metavar="name")
    return parser
