"""Helpers for declaring CLI commands, and options shared between commands."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pictolex.functions.vectors import Metric
from pictolex.models.base import Encoder
from pictolex.models.encoders import CropEncoder, HashingEncoder, ThumbnailEncoder
from pictolex.models.pretrained import (
    LanguageModel,
    MultimodalEncoder,
    OnnxCropEncoder,
    OnnxMultimodalEncoder,
)
from pictolex.models.shared_space import SharedSpaceEncoder
from pictolex.sources.tables import read_files
from pictolex.sources.warehouse import Warehouse
from pictolex.streaming.runner import Progress

CommandResult = dict[str, Any]
CommandHandler = Callable[[Warehouse, Namespace], CommandResult]

_DEFAULT_ENCODERS = {
    "hashing": HashingEncoder,
    "thumbnail": ThumbnailEncoder,
    "crop": CropEncoder,
    "pretrained": MultimodalEncoder,
}


class SavedEncoder(NamedTuple):
    """Path to a trained shared-space encoder. Loading is deferred until a Spark session exists."""

    folder: str


_MODEL_ENCODERS = {
    "shared": SavedEncoder,
    "pretrained": MultimodalEncoder,
    "onnx": OnnxCropEncoder,
    "onnx-multimodal": OnnxMultimodalEncoder,
}
_ENCODER_HELP = (
    f"{', '.join(_DEFAULT_ENCODERS)}, shared:<model folder>, pretrained:<model name>, onnx:<model file> "
    "or onnx-multimodal:<model folder>"
)


class Option:
    """A CLI flag and its ``argparse`` settings. Required unless ``default`` or ``action`` is given."""

    def __init__(self, flag: str, help_text: str, **settings: Any):
        default_suffix = (
            " (default: %(default)s)" if settings.get("default") is not None else ""
        )
        is_required = not {"default", "action"} & settings.keys()
        self.flag = flag
        self.settings = {
            "help": help_text + default_suffix,
            "required": is_required,
            **settings,
        }


@dataclass(frozen=True)
class Command:
    """A CLI subcommand named after its handler, with the handler's docstring as its help text."""

    run: CommandHandler
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")

    @property
    def summary(self) -> str:
        return self.run.__doc__

    def add_to(self, parser: ArgumentParser) -> None:
        parser.set_defaults(command=self)
        for option in (
            Option("--warehouse", "the warehouse's root folder on shared storage"),
            *self.options,
        ):
            parser.add_argument(option.flag, **option.settings)


def command(*options: Option) -> Callable[[CommandHandler], Command]:
    """Return a decorator that wraps a handler in a ``Command`` with the given options."""
    return lambda handler: Command(handler, options)


def parse_instant(text: str) -> datetime:
    """Parse an ISO date, ISO timestamp or 'now' into a UTC datetime. Assume UTC if no offset is given."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_encoder(text: str) -> Encoder | SavedEncoder:
    encoder_type, _, name_or_path = text.partition(":")
    if name_or_path and encoder_type in _MODEL_ENCODERS:
        return _MODEL_ENCODERS[encoder_type](name_or_path)
    if text in _DEFAULT_ENCODERS:
        return _DEFAULT_ENCODERS[text]()
    raise ArgumentTypeError(f"choose from {_ENCODER_HELP}")


def load_saved_encoders(spark: SparkSession, options: Namespace) -> Namespace:
    saved = {
        name: value
        for name, value in vars(options).items()
        if isinstance(value, SavedEncoder)
    }
    loaded = {
        name: SharedSpaceEncoder.read(spark, value.folder)
        for name, value in saved.items()
    }
    return Namespace(**vars(options) | loaded)


def collection_option(default: str) -> Option:
    return Option("--collection", "the collection's name or alias", default=default)


def output_option(default: str) -> Option:
    return Option("--output", "the table to write", default=default)


def encoder_option(default: str) -> Option:
    return Option("--encoder", _ENCODER_HELP, type=parse_encoder, default=default)


def cells_option(default: int) -> Option:
    return Option(
        "--cells",
        "cells of the inverted-file index; 0 to search by scanning",
        type=int,
        default=default,
    )


def source_option(table: str) -> Option:
    """Build the path option for Parquet files with a dataset table's schema, read by ``read_source``."""
    return Option(
        f"--{table.replace('_', '-')}",
        f"Parquet files with the columns of the table {table}",
    )


def read_source(warehouse: Warehouse, options: Namespace, table: str) -> DataFrame:
    return read_files(warehouse.spark, getattr(options, table), table)


def progress(options: Namespace) -> Progress:
    return Progress(options.checkpoint, options.interval)


def await_stream(query: StreamingQuery) -> CommandResult:
    """Block until the query terminates. With a trigger interval, it runs until it fails or is stopped."""
    query.awaitTermination()
    return {
        "batches": [
            batch.batchId
            for batch in query.recentProgress
            if "addBatch" in batch.durationMs
        ]
    }


RUN_TIME_OPTION = Option(
    "--run-time",
    "the ISO time that the run stands for",
    type=parse_instant,
    default="now",
)
METRIC_OPTION = Option(
    "--metric", "cosine or l2", type=Metric, default=Metric.COSINE.value
)
TEXT_INDEX_OPTION = Option(
    "--text-index", "the name of the full-text index", default="passage_terms"
)
LANGUAGE_MODEL_OPTION = Option(
    "--language-model",
    "a transformers model that writes text",
    type=LanguageModel,
    default=None,
)
STREAM_OPTIONS = (
    Option("--folder", "the folder in which files land"),
    Option("--checkpoint", "a folder on shared storage for the stream's progress"),
    Option(
        "--interval",
        "how often to look for files, such as '1 minute'; without it, stop when done",
        default=None,
    ),
    Option(
        "--files-per-batch", "the most files to take at a time", type=int, default=None
    ),
)
