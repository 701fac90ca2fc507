"""Command-line interface. Each command runs one job on a warehouse and prints its result as one line of JSON."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pictolex.cli import collections, images, retrieval, tables, texts, training
from pictolex.cli.command import Command, load_saved_encoders
from pictolex.jobs.images import NoImagesError
from pictolex.runtime import build_session

logger = logging.getLogger("pictolex")


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with a subparser for each command declared in this package."""
    parser = argparse.ArgumentParser(
        prog="pictolex", description="Multimodal retrieval jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (images, texts, collections, retrieval, training, tables):
        for member in vars(module).values():
            if isinstance(member, Command):
                member.add_to(
                    subparsers.add_parser(
                        member.name, help=member.summary, description=member.summary
                    )
                )
    return parser
