"""The commands and their arguments."""

import datetime
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable

from tripweave.cli import commands
from tripweave.cli.reports import REPORTS
from tripweave.plans.compaction import ROWS_PER_FILE
from tripweave.plans.publish import BATCH_SIZE, SAMPLE_SIZE
from tripweave.sources.registry import ENRICHED_SUBJECT
from tripweave.streaming.enrichment import PREVIEW_ROWS, Join, OnMalformed
from tripweave.streaming.jobs import BATCH_SECONDS

_TOPIC_HELP = (
    "kafka://host:port[,host:port]/topic, or a folder that stands in for a topic"
)


def build_parser() -> ArgumentParser:
    """A parser whose result has the chosen command's function as `action`."""
    parser = ArgumentParser(
        prog="tripweave", description="Enrich bike-share trips with their stations."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--log-level", default="WARN", help="of Spark's own log (default: %(default)s)"
    )
    _add_key_value_arg(parser, "--conf", "a Spark setting")
    parser.set_defaults(max_per_trigger=None, partitions=1)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[[commands.Inputs], None], *groups: Callable
    ) -> ArgumentParser:
        added = subparsers.add_parser(
            action.__name__.replace("_", "-"),
            help=action.__doc__,
            description=action.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        added.set_defaults(action=action)
        for add_group in groups:
            add_group(added)
        return added

    publish = command(commands.publish, _add_publishing, _add_batch_size)
    publish.add_argument(
        "--no-header", action="store_true", help="the files have no header line"
    )
    publish.add_argument("--audit", help="table that lists every record sent")
    publish.add_argument(
        "--total-order",
        action="store_true",
        help="keep the order between keys, with one sender",
    )

    command(commands.republish, _add_files, _add_topic)

    sample = command(commands.sample, _add_publishing, _add_batch_size)
    sample.add_argument("--out", required=True, help="new folder for the sample files")
    sample.add_argument(
        "--size",
        type=int,
        default=SAMPLE_SIZE,
        help="lines per file (default: %(default)s)",
    )
    sample.add_argument(
        "--pause",
        type=float,
        metavar="SEC",
        help="send batch by batch, with this pause after each",
    )

    feed = command(
        commands.feed, _add_files, _add_stations, _add_batch_size, _add_result
    )
    feed.add_argument(
        "--job-folder",
        required=True,
        help="new folder for both topics and the stream's tables",
    )

    enrich = command(
        commands.enrich, _add_topic, _add_stations, _add_output, _add_trigger
    )
    enrich.add_argument(
        "--join", type=Join, choices=Join, default=Join.KEY, help="default: %(default)s"
    )
    enrich.add_argument(
        "--format", choices=commands.OUTPUTS, default="csv", help="default: %(default)s"
    )
    enrich.add_argument(
        "--batch-seconds", type=int, help="cut the backlog into batches by send time"
    )
    enrich.add_argument(
        "--on-malformed",
        type=OnMalformed,
        choices=OnMalformed,
        default=OnMalformed.SET_ASIDE,
    )
    enrich.add_argument(
        "--preview", type=int, default=PREVIEW_ROWS, help="rows to show of each batch"
    )
    enrich.add_argument(
        "--replay", action="store_true", help="start again at the earliest record"
    )

    command(commands.chain, _add_publishing, _add_stations, _add_output)

    follow = command(commands.follow, _add_topic, _add_trigger, _add_result)
    follow.add_argument(
        "job", choices=commands.STREAMS, metavar="job", help="one of the jobs below"
    )
    follow.add_argument("--updates", help="Parquet table of station changes")
    follow.add_argument("--trips", help="Parquet table of the trip history")
    follow.add_argument("--files", help="folder of trip files")
    follow.add_argument("--model", help="folder of a saved model")
    _add_stations(follow, required=False)
    _add_output(follow, required=False)
    follow.epilog = _summaries(
        {name: job for name, (job, _) in commands.STREAMS.items()}
    )

    backfill = command(commands.backfill, _add_files, _add_stations, _add_table)
    backfill.add_argument(
        "--days", type=datetime.date.fromisoformat, nargs="+", metavar="YYYY-MM-DD"
    )

    compact = command(commands.compact, _add_table)
    compact.add_argument(
        "--enriched", required=True, help="folder that the stream writes its table to"
    )
    compact.add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE, help="default: %(default)s"
    )

    command(commands.merge_files, _add_files, _add_table)

    refresh = command(commands.refresh, _add_stations, _add_table)
    refresh.add_argument("--trips", help="Parquet table of trips to enrich and store")

    merge_stations = command(commands.merge_stations, _add_table)
    merge_stations.add_argument(
        "--updates", required=True, help="Parquet table of station changes"
    )
    _add_stations(merge_stations, required=False)

    export = command(commands.export, _add_table, _add_result)
    export.add_argument(
        "kept_by",
        choices=commands.STORED_TABLES,
        help="the command that keeps the table",
    )

    train = command(commands.train, _add_stations)
    train.add_argument("kind", choices=commands.TRAINERS)
    train.add_argument(
        "--trips", required=True, help="Parquet table of trips to learn from"
    )
    train.add_argument("--model", required=True, help="new folder for the model")

    report = command(commands.report, _add_result)
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of the reports below"
    )
    report.add_argument("--data", required=True, help="folder of the dataset")
    report.epilog = _summaries(REPORTS)
    return parser


def _summaries(choices: dict[str, Callable]) -> str:
    return "\n".join(
        f"{name}\n    {choice.__doc__.splitlines()[0]}"
        for name, choice in sorted(choices.items())
    )


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _add_key_value_arg(command: ArgumentParser, flag: str, meaning: str) -> None:
    command.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=meaning,
    )


def _add_files(command: ArgumentParser) -> None:
    command.add_argument("--files", required=True, help="folder of trip files")


def _add_table(command: ArgumentParser) -> None:
    command.add_argument("--table", required=True, help="folder of the stored table")


def _add_result(command: ArgumentParser) -> None:
    command.add_argument("--out", help="new folder for the result as Parquet")


def _add_topic(command: ArgumentParser) -> None:
    command.add_argument(
        "--topic", required=True, help=f"the input topic: {_TOPIC_HELP}"
    )
    _add_key_value_arg(
        command,
        "--kafka",
        "an option of the Kafka connector, such as kafka.group.id=enrichment",
    )


def _add_publishing(command: ArgumentParser) -> None:
    _add_files(command)
    _add_topic(command)
    command.add_argument(
        "--partitions",
        type=int,
        default=1,
        help="partitions of a topic that is kept in a folder",
    )


def _add_batch_size(command: ArgumentParser) -> None:
    command.add_argument(
        "--batch-size",
        type=int,
        default=BATCH_SIZE,
        help="lines per batch (default: %(default)s)",
    )


def _add_stations(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--stations", required=required, help="folder of station CSV files"
    )
    command.add_argument(
        "--station-header",
        action="store_true",
        help="skip each station file's first line",
    )


def _add_output(command: ArgumentParser, required: bool = True) -> None:
    command.add_argument(
        "--enriched", required=required, help=f"the output topic: {_TOPIC_HELP}"
    )
    command.add_argument(
        "--registry", required=required, help="registered schemas, as Parquet or .json"
    )
    command.add_argument(
        "--subject", default=ENRICHED_SUBJECT, help="default: %(default)s"
    )
    command.add_argument(
        "--version",
        type=int,
        default=1,
        help="version of the subject (default: %(default)s)",
    )
    command.add_argument(
        "--job-folder",
        required=True,
        help="folder for the stream's progress and tables",
    )


def _add_trigger(command: ArgumentParser) -> None:
    command.add_argument(
        "--every",
        type=float,
        nargs="?",
        const=BATCH_SECONDS,
        metavar="SEC",
        help="keep running, with a batch every SEC or %(const)s seconds; without it, drain the topic and stop",
    )
    command.add_argument(
        "--stop-after",
        type=float,
        metavar="SEC",
        help="then finish the batch under way and stop",
    )
    command.add_argument(
        "--max-per-trigger",
        type=int,
        help="records, or a folder's files, per micro-batch",
    )
