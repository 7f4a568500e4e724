"""Subcommands of the ``tickpane`` CLI."""

from argparse import (
    ArgumentDefaultsHelpFormatter,
    ArgumentParser,
    BooleanOptionalAction,
    Namespace,
)
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickpane import catalog
from tickpane.cli import options as cli
from tickpane.plans.metrics.backfill import DateRange, trade_metrics_backfill
from tickpane.session import build_session
from tickpane.sources.tables import FEED_FRAMES, GROUP_COMMITS
from tickpane.sources.topics import FolderTopic
from tickpane.storage import CHECKPOINT_SETTING
from tickpane.streaming.archive import ArchiveJob
from tickpane.streaming.dedup import DedupJob
from tickpane.streaming.job import StreamJob
from tickpane.streaming.latency import LatencyJob, union_latency_events
from tickpane.streaming.metrics import MetricsJob
from tickpane.streaming.pairs import PairMetricsJob
from tickpane.streaming.prices import LatestPriceJob
from tickpane.streaming.relay import RelayJob
from tickpane.streaming.repair import QuarantineJob, ReplayJob, read_quarantine_stream
from tickpane.streaming.resume import ResumedMetricsJob
from tickpane.streaming.sequences import SequenceJob
from tickpane.streaming.sessions import SessionHealthJob
from tickpane.streaming.silence import SilenceJob
from tickpane.streaming.surge import SurgeJob
from tickpane.streaming.text_relay import TextRelayJob, landed_lines


def _records(spark: SparkSession, options: Namespace) -> DataFrame:
    return cli.topic(options).read(spark)


def _frames(spark: SparkSession, options: Namespace) -> DataFrame:
    if not options.landing_folder:
        raise SystemExit(
            "this monitor reads frames; name their folder with --landing_folder"
        )
    return FEED_FRAMES.stream(spark, options.landing_folder)


def _frames_and_records(spark: SparkSession, options: Namespace) -> DataFrame:
    return union_latency_events(_frames(spark, options), _records(spark, options))


# Maps each monitor name to its job class and source reader.
_MONITORS = {
    ArchiveJob.name: (ArchiveJob, _records),
    QuarantineJob.name: (QuarantineJob, _records),
    DedupJob.name: (DedupJob, _records),
    LatestPriceJob.name: (LatestPriceJob, _records),
    PairMetricsJob.name: (PairMetricsJob, _records),
    SequenceJob.name: (SequenceJob, _records),
    SilenceJob.name: (SilenceJob, _records),
    SurgeJob.name: (SurgeJob, _records),
    SessionHealthJob.name: (SessionHealthJob, _frames),
    LatencyJob.name: (LatencyJob, _frames_and_records),
}


def _folder(spark: SparkSession, options: Namespace, job_name: str) -> str:
    """Resolve the persistent job folder.

    Without a durable checkpoint, the sinks of a restarted job would skip new batches as duplicates.
    """
    if options.folder:
        return options.folder
    if checkpoint_root := spark.conf.get(CHECKPOINT_SETTING, None):
        return f"{checkpoint_root}/{job_name}"
    raise SystemExit(
        f"a stream needs a lasting folder; pass --folder or set {CHECKPOINT_SETTING}"
    )


def _run_stream(job: StreamJob, stream_df: DataFrame, options: Namespace) -> None:
    if options.until == "finished":
        job.finish(stream_df)
    elif options.until == "drained":
        job.drain(stream_df)
    else:
        job.start(stream_df, options.every).wait()


def metrics(options: Namespace) -> None:
    """Compute streaming window metrics, print them and upsert the latest values into the store."""
    settings = cli.build_job_settings(options)
    spark = build_session(settings.job_name)
    folder = _folder(spark, options, settings.job_name)
    job = MetricsJob(spark, folder, settings, cli.store(spark, options))
    _run_stream(job, _records(spark, options), options)


def resume(options: Namespace) -> None:
    """Compute metrics from a consumer group's committed offsets: backlog first, then live data."""
    settings = cli.build_job_settings(options)
    spark = build_session(settings.job_name)
    folder = _folder(spark, options, settings.job_name)
    store = cli.store(spark, options)
    job = ResumedMetricsJob(spark, folder, options.kafka_group_id, settings, store)
    commits_df = spark.read.schema(GROUP_COMMITS.schema).parquet(options.commits)
    topic = cli.topic(options)
    if isinstance(topic, FolderTopic):
        job.group.seek(commits_df, topic.stored(spark))
    else:
        topic = job.group.seek_in_kafka(commits_df, topic, options.kafka_partitions)
    records_df = topic.read(spark)
    job.catch_up(records_df)
    _run_stream(job, records_df, options)


def _add_resume_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "commits",
        help="Parquet table of saved positions; --kafka_group_id names the group",
    )
    add(
        "--kafka_partitions",
        type=int,
        default=0,
        help="needed if some are in no group's commits",
    )
    parser.set_defaults(time_basis="arrival")


def relay(options: Namespace) -> None:
    """Relay frames or text lines from a landing folder to the topic, unchanged."""
    job_class = TextRelayJob if options.text else RelayJob
    spark = build_session(job_class.name)
    job = job_class(spark, _folder(spark, options, job_class.name), cli.topic(options))
    read_stream = landed_lines if options.text else FEED_FRAMES.stream
    _run_stream(job, read_stream(spark, options.landing_folder), options)


def _add_relay_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("landing_folder", help="where the feeders put Parquet files of frames")
    add(
        "--text",
        action="store_true",
        help="take files with a message per line, and echo each",
    )


def repair(options: Namespace) -> None:
    """Replay repairable quarantined records to the topic and mark the rest as parked."""
    spark = build_session(ReplayJob.name)
    job = ReplayJob(spark, _folder(spark, options, ReplayJob.name), cli.topic(options))
    _run_stream(job, read_quarantine_stream(spark, options.quarantine), options)


def _add_repair_options(parser: ArgumentParser) -> None:
    parser.add_argument("quarantine", help="the folder of that name in a job's folder")


def watch(options: Namespace) -> None:
    """Run a streaming monitor on the topic or on frames in the landing folder."""
    job_class, read_stream = _MONITORS[options.monitor]
    spark = build_session(options.monitor)
    job_kwargs = (
        {"read_within_s": options.read_within} if job_class is SilenceJob else {}
    )
    job = job_class(spark, _folder(spark, options, options.monitor), **job_kwargs)
    _run_stream(job, read_stream(spark, options), options)


def _add_watch_options(parser: ArgumentParser) -> None:
    parser.add_argument("monitor", choices=list(_MONITORS))
    parser.add_argument(
        "--landing_folder", help="where frames land, for monitors that read them"
    )
    parser.add_argument(
        "--read_within",
        type=int,
        default=30,
        help="how far market-silence trails the clock, in s",
    )


def backfill(options: Namespace) -> None:
    """Recompute window metrics by trade time, overwriting the given dates in the output table."""
    settings = cli.build_metric_settings(options)
    date_range = DateRange(options.first_date, options.last_date)
    spark = build_session("metrics-backfill")
    trade_metrics_backfill(
        spark, options.data_dir, options.folder, settings, date_range
    )


def _add_backfill_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("data_dir", help="folder that holds topic_records.parquet")
    add("folder", help="where the results and the skipped records are kept")
    add(
        "--first_date",
        type=date.fromisoformat,
        default=DateRange.first,
        help="first UTC date",
    )
    add(
        "--last_date",
        type=date.fromisoformat,
        default=DateRange.last,
        help="last UTC date",
    )


def run(options: Namespace) -> None:
    """Run a job once on a directory of input tables and show or write its result."""
    job = catalog.jobs()[options.job]
    if options.folder and not catalog.has_parameter(job, "folder"):
        raise SystemExit(
            f"{options.job} keeps no tables; use --output to store its result"
        )
    job_kwargs = {"folder": options.folder} if options.folder else {}
    if options.rebalance is not None and catalog.has_parameter(job, "rebalance"):
        job_kwargs["rebalance"] = options.rebalance
    result_df = job(build_session(options.job), options.data_dir, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _add_run_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "job",
        choices=list(catalog.jobs()),
        metavar="job",
        help="a name shown by 'jobs'",
    )
    add("data_dir", help="folder that holds the tables")
    add(
        "--output",
        help="new folder for the result as Parquet; if unset, its first rows are shown",
    )
    add(
        "--folder",
        help="where the job keeps its own tables; if unset, they last for the run",
    )
    add(
        "--rebalance",
        action=BooleanOptionalAction,
        help="deal messages out before parsing them",
    )


def jobs(_: Namespace) -> None:
    """List the jobs available to 'run'."""
    print(
        "\n".join(
            f"{name:30}{catalog.get_job_summary(job)}"
            for name, job in catalog.jobs().items()
        )
    )


_STREAM_OPTIONS = (cli.add_topic_options, cli.add_stream_options)
_METRICS_OPTIONS = (cli.add_metric_options, cli.add_job_options, cli.add_store_options)
_COMMANDS = {
    metrics: (*_METRICS_OPTIONS, *_STREAM_OPTIONS),
    resume: (*_METRICS_OPTIONS, *_STREAM_OPTIONS, _add_resume_options),
    relay: (_add_relay_options, *_STREAM_OPTIONS),
    repair: (_add_repair_options, *_STREAM_OPTIONS),
    watch: (_add_watch_options, *_STREAM_OPTIONS),
    backfill: (_add_backfill_options, cli.add_metric_options),
    run: (_add_run_options,),
    jobs: (),
}


def parse(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments, storing the subcommand's handler in ``command``."""
    parser = ArgumentParser("tickpane", description="Trade feed analytics on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_groups in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, defaulting to the process arguments."""
    options = parse(argv)
    options.command(options)
