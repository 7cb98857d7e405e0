"""Shared CLI options and the context that resolves them to tables and settings."""

import argparse
import json
from collections.abc import Callable
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from mintmart.functions.periods import utc
from mintmart.incremental.tables import TABLES
from mintmart.ingest.landing import DEFAULT_PREFIX
from mintmart.ingest.raw_table import RAW_EVENTS, read_events
from mintmart.models.graph import Models
from mintmart.plans.build import load_published_models
from mintmart.session import build_session
from mintmart.sources.files import read_documents
from mintmart.sources.journal import read_journal
from mintmart.sources.state import Folder
from mintmart.sources.tables import read_input
from mintmart.sources.warehouse import Warehouse
from mintmart.thresholds import (
    DEFAULT_ALARMS,
    DEFAULT_HEALTH,
    AlarmThresholds,
    HealthThresholds,
)


def _build_threshold_options(
    defaults: HealthThresholds | AlarmThresholds,
) -> dict[str, dict]:
    return {
        name.replace("_", "-"): {
            "type": type(value),
            "default": value,
            "help": f"default {value}",
        }
        for name, value in asdict(defaults).items()
    }


HEALTH_OPTIONS = _build_threshold_options(DEFAULT_HEALTH)
ALARM_OPTIONS = _build_threshold_options(DEFAULT_ALARMS)

OPTIONS = {
    "deliveries": {"required": True, "help": "Parquet with the broker's deliveries"},
    "json": {
        "action": "store_true",
        "help": "the deliveries are JSON files, one per delivery",
    },
    "journal": {"required": True, "help": "Parquet with the journal, or its jdbc: URL"},
    "journal-table": {
        "default": "events",
        "help": "the journal's table, for a jdbc: URL",
    },
    "jdbc-options": {
        "type": Path,
        "help": "a local JSON file with user, password and the like",
    },
    "bronze": {"required": True, "help": "the Bronze folder"},
    "prefix": {
        "default": DEFAULT_PREFIX,
        "help": "the path of the events within Bronze",
    },
    "warehouse": {"help": "the folder of the stored tables"},
    "raw": {"help": "Parquet with raw events, instead of the warehouse's raw table"},
    "inputs": {"help": "a folder with input tables as <table>.parquet"},
    "write": {"action": "store_true", "help": "write; without this it is a dry run"},
    "run": {
        "help": "names this run, so that a retry under the same name repeats nothing"
    },
    "watermark": {"required": True, "help": "the folder that keeps the watermark"},
    "weekly": {"action": "store_true", "help": "store the watermark after every week"},
    "target": {"required": True, "help": "the folder to write to"},
    "table": {"required": True, "help": "a table of the warehouse"},
    "tables": {
        "nargs": "+",
        "required": True,
        "choices": TABLES,
        "metavar": "TABLE",
        "help": "any of %(choices)s",
    },
    "inbox": {"required": True, "help": "the folder in which files arrive"},
    "checkpoint": {
        "required": True,
        "help": "the folder that keeps the stream's progress",
    },
    "every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "files-per-batch": {"type": int, "help": "the most files that one batch takes"},
    "now": {"type": utc, "help": "the clock, in ISO 8601 (default: the current time)"},
    "cutoff": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first day to predict",
    },
    "entitlements": {
        "help": "Parquet with the roles' entitlements, instead of the usual policy"
    },
    "since": {
        "type": date.fromisoformat,
        "help": "pass over the directories of earlier days",
    },
    "statement": {"required": True, "help": "Spark SQL"},
    "name": {"help": "what to run; leave it out for a list"},
    "output": {
        "help": "a new folder for the whole result, instead of printing its first rows"
    },
    **HEALTH_OPTIONS,
    **ALARM_OPTIONS,
}


class UsageError(Exception):
    """Raised when a command's options are missing or invalid."""


class Context:
    """Execution context for a command. Resources are initialized lazily."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args

    def required(self, option: str) -> str:
        """Return a conditionally required option, or raise `UsageError` if it is missing."""
        if getattr(self.args, option) is None:
            raise UsageError(f"this needs --{option}")
        return getattr(self.args, option)

    @cached_property
    def spark(self) -> SparkSession:
        return build_session(
            self.args.master, dict(pair.split("=", 1) for pair in self.args.conf)
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        root = self.required("warehouse")
        return Warehouse(self.spark, root)

    @cached_property
    def existing_bronze(self) -> str:
        if not Folder(self.spark, self.args.bronze).has(""):
            raise UsageError(f"there is no folder {self.args.bronze}")
        return self.args.bronze

    @cached_property
    def deliveries(self) -> DataFrame:
        if self.args.json:
            return read_documents(self.spark, self.args.deliveries)
        return read_input(self.spark, "broker_batches", self.args.deliveries)

    @cached_property
    def journal(self) -> DataFrame:
        if self.args.journal.startswith("jdbc:"):
            options_path = self.args.jdbc_options
            options = (
                json.loads(options_path.read_text(encoding="utf-8"))
                if options_path
                else {}
            )
            return read_journal(
                self.spark, self.args.journal, self.args.journal_table, **options
            )
        return read_input(self.spark, "event_journal", self.args.journal)

    @cached_property
    def raw(self) -> DataFrame:
        if self.args.raw:
            return read_input(self.spark, RAW_EVENTS, self.args.raw)
        return read_events(self.warehouse.snapshot())

    @cached_property
    def models(self) -> Models:
        if self.args.warehouse is None:
            return Models(self.raw)
        return load_published_models(self.raw, self.warehouse.snapshot())

    @cached_property
    def now(self) -> datetime:
        return self.args.now or datetime.now(UTC)

    @property
    def health(self) -> HealthThresholds:
        try:
            return HealthThresholds(
                *(getattr(self.args, name) for name in asdict(DEFAULT_HEALTH))
            )
        except ValueError as error:
            raise UsageError(error) from error

    @property
    def alarms(self) -> AlarmThresholds:
        return AlarmThresholds(
            *(getattr(self.args, name) for name in asdict(DEFAULT_ALARMS))
        )


class Command(NamedTuple):
    """A command handler and its `OPTIONS` keys. The handler's docstring is used as help text."""

    run: Callable[[Context], object]
    options: tuple[str, ...]


class CommandRegistry(dict[str, Command]):
    """Registry of CLI commands, keyed by name."""

    def add(self, name: str, *options: str) -> Callable:
        """Return a decorator that registers a function taking a `Context` as the command `name`."""

        def register(
            handler: Callable[[Context], object],
        ) -> Callable[[Context], object]:
            self[name] = Command(handler, options)
            return handler

        return register
