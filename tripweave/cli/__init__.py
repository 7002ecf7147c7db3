"""Command-line interface. Run `python -m tripweave <command> --help` to see each job's arguments."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tripweave.cli.arguments import build_parser
from tripweave.cli.commands import Inputs
from tripweave.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given on the command line."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripweave").setLevel(logging.INFO)
    spark_conf = {"spark.log.level": args.log_level, **dict(args.conf)}
    spark = SparkSession.getActiveSession() or build_session(args.master, spark_conf)
    args.action(Inputs(spark, args))
