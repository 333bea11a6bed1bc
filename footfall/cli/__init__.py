"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence
from contextlib import nullcontext

from footfall.cli import analyses, batch, live, lookups
from footfall.session import session_builder
from footfall.streaming.progress import logged_progress

COMMANDS = (*batch.COMMANDS, *live.COMMANDS, *analyses.COMMANDS, *lookups.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Batch and streaming analytics for access logs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Cluster settings come from ``spark-submit`` or Spark's own configuration files."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    spark = session_builder(f"footfall {args.command}").getOrCreate()
    is_streaming = "checkpoints" in args
    with logged_progress(spark) if is_streaming else nullcontext():
        args.run(spark, args)
