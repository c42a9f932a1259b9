"""Workload-signal analytics for call centres, on Spark."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import astuple
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.analytics.exploration import Selection
from shiftgauge.catalog import describe_queries, find_query
from shiftgauge.features.inputs import ROSTER_FEEDS, prepare_roster
from shiftgauge.features.refresh import FeatureTable
from shiftgauge.monitoring.drift import DEFAULT_THRESHOLDS, Thresholds
from shiftgauge.plans.analytics import run_analytics
from shiftgauge.plans.dashboard import (
    open_dashboard,
    open_model_pages,
    open_review_pages,
)
from shiftgauge.plans.ingest import run_ingest
from shiftgauge.plans.lineage import run_lineage
from shiftgauge.plans.operations import run_operations
from shiftgauge.plans.preprocess import run_preprocess
from shiftgauge.plans.release import run_release
from shiftgauge.plans.scoring import run_scoring
from shiftgauge.plans.training import DEFAULT_EXPERIMENT, Experiment, run_training
from shiftgauge.quality.outliers import IQR_MULTIPLIER
from shiftgauge.quality.queries import source_validation_job
from shiftgauge.scoring.rules import DEFAULT_WEIGHTS, RISK_LEVELS, Weights
from shiftgauge.session import build_session, local_session
from shiftgauge.sources.csv_files import write_csv
from shiftgauge.sources.journal import Entry, Journal
from shiftgauge.sources.tables import export_published, load_feeds
from shiftgauge.uploads.loading import read_uploads

CommandResult = Entry | DataFrame | dict[str, DataFrame] | str

_PREVIEW_ROWS = 60

_OPTIONS: dict[str, dict[str, Any]] = {
    "input": {"required": True, "help": "the folder to read"},
    "output": {"required": True, "help": "the folder to publish in"},
    "roster": {
        "required": True,
        "help": "the folder with agents, timeoff and daily_labels",
    },
    "uploads": {
        "required": True,
        "help": "an uploads table, or <site>/<feed>/*.csv files",
    },
    "processed": {"required": True, "help": "the output of preprocess"},
    "scored": {"required": True, "help": "the output of score"},
    "models": {"required": True, "help": "the output of train"},
    "store": {"required": True, "help": "the folder of stored runs"},
    "run-version": {"required": True, "help": "the name to store the run under"},
    "strict": {"action": "store_true", "help": "fail on any violation"},
    "quarantine": {"action": "store_true", "help": "also write the rejected raw rows"},
    "iqr-multiplier": {
        "type": float,
        "default": IQR_MULTIPLIER,
        "help": "width of the fences",
    },
    "window": {
        "type": int,
        "default": DEFAULT_EXPERIMENT.window,
        "help": "rows per rolling mean",
    },
    "weights": {
        "type": float,
        "nargs": 4,
        "default": astuple(DEFAULT_WEIGHTS),
        "metavar": ("WORKLOAD", "EFFICIENCY", "TONE", "RECOVERY"),
        "help": "component weights that add up to 1",
    },
    "test-share": {
        "type": float,
        "default": DEFAULT_EXPERIMENT.test_share,
        "help": "of agents",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_EXPERIMENT.seed,
        "help": "of split and forest",
    },
    "trees": {
        "type": int,
        "default": DEFAULT_EXPERIMENT.trees,
        "help": "in the forest",
    },
    "tree-depth": {
        "type": int,
        "default": DEFAULT_EXPERIMENT.tree_depth,
        "help": "at most",
    },
    "baseline": {"help": "the health baseline file, if it is not in the output folder"},
    "initialize-baseline": {
        "action": "store_true",
        "help": "create the baseline if it is absent",
    },
    "mean-delta": {
        "type": float,
        "default": DEFAULT_THRESHOLDS.mean_delta,
        "help": "alert limit",
    },
    "share-delta": {
        "type": float,
        "default": DEFAULT_THRESHOLDS.share_delta,
        "help": "likewise",
    },
    "teams": {"nargs": "*", "help": "only these teams"},
    "levels": {"nargs": "*", "choices": RISK_LEVELS, "help": "only these levels"},
    "search": {"default": "", "help": "a regular expression for the name or id"},
    "literal": {"action": "store_true", "help": "take the search text as it is"},
    "agent": {"type": int, "help": "show this agent's page"},
    "model": {"help": "show this model's page"},
    "trained": {"help": "the output of train, which a model's page needs"},
    "quality": {"action": "store_true", "help": "show the data-quality page"},
    "start-date": {
        "type": datetime.date.fromisoformat,
        "help": "first day of the history",
    },
    "end-date": {
        "type": datetime.date.fromisoformat,
        "help": "last day of the history",
    },
    "name": {"required": True, "help": "the query; see the list command"},
    "set": {
        "nargs": "*",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "its parameters",
    },
    "save": {
        "help": "a new folder for the whole result: CSV if it ends in .csv, else Parquet"
    },
}
_EXPERIMENT_OPTIONS = ("window", "test-share", "seed", "trees", "tree-depth")
_FILTER_OPTIONS = ("teams", "levels", "search", "literal", "start-date", "end-date")


def _build_experiment(given: Namespace) -> Experiment:
    return Experiment(
        given.window, given.test_share, given.seed, given.trees, given.tree_depth
    )


def _build_filter(given: Namespace) -> Selection:
    return Selection(
        given.teams,
        given.levels,
        given.search,
        given.start_date,
        given.end_date,
        given.literal,
    )


def validate(spark: SparkSession, given: Namespace) -> CommandResult:
    """Validate the raw feeds against their data contract."""
    return source_validation_job(spark, given.input, given.strict)


def preprocess(spark: SparkSession, given: Namespace) -> CommandResult:
    """Clean the raw feeds and report on data quality."""
    return run_preprocess(
        spark,
        given.input,
        given.output,
        given.iqr_multiplier,
        quarantine=given.quarantine,
    )


def ingest(spark: SparkSession, given: Namespace) -> CommandResult:
    """Append each uploaded file exactly once to a copy of the raw feeds and clean the result."""
    return run_ingest(
        spark, given.input, read_uploads(spark, given.uploads), given.output
    )


def score(spark: SparkSession, given: Namespace) -> CommandResult:
    """Build features, scores and explanations from raw or preprocessed feeds."""
    return run_scoring(
        spark, given.input, given.output, given.window, Weights(*given.weights)
    )


def trace(spark: SparkSession, given: Namespace) -> CommandResult:
    """Trace each score's lineage: source rows, imputed values, dropped calls and stale days."""
    return run_lineage(
        spark, given.input, given.output, given.window, Weights(*given.weights)
    )


def analyze(spark: SparkSession, given: Namespace) -> CommandResult:
    """Summarise the scoring output by team, level and day."""
    return run_analytics(spark, given.input, given.output)


def train(spark: SparkSession, given: Namespace) -> CommandResult:
    """Fit and evaluate the baseline classifiers on raw or preprocessed feeds."""
    return run_training(spark, given.input, given.output, _build_experiment(given))


def operate(spark: SparkSession, given: Namespace) -> CommandResult:
    """Store a completed run under its version and generate a health report."""
    return run_operations(
        spark,
        given.run_version,
        processed_dir=given.processed,
        scored_dir=given.scored,
        models_dir=given.models,
        store_dir=given.store,
        output_dir=given.output,
        baseline_path=given.baseline,
        initialize_baseline=given.initialize_baseline,
        thresholds=Thresholds(given.mean_delta, given.share_delta),
    )


def dashboard(spark: SparkSession, given: Namespace) -> CommandResult:
    """Show a run's filtered overview, or its agent, model or data quality page."""
    pages = open_dashboard(spark, given.processed, given.scored, given.trained)
    selection = _build_filter(given)
    if given.agent is not None:
        return pages.agent_page(given.agent, selection)
    if given.model is not None:
        return pages.model_page(given.model)
    return pages.quality_page() if given.quality else pages.overview_page(selection)


def review(spark: SparkSession, given: Namespace) -> CommandResult:
    """Show the overview or an agent's page using only the scoring output."""
    pages = open_review_pages(spark, given.scored)
    selection = _build_filter(given)
    if given.agent is None:
        return pages.overview_page(selection)
    return pages.agent_page(given.agent, selection)


def models(spark: SparkSession, given: Namespace) -> CommandResult:
    """Show a model's page using only the training output. Defaults to the best model."""
    return open_model_pages(spark, given.models).page(given.model)


def release(spark: SparkSession, given: Namespace) -> CommandResult:
    """Run the full pipeline into a new directory and write a release manifest."""
    manifest = run_release(
        spark,
        given.input,
        given.output,
        given.run_version,
        iqr_multiplier=given.iqr_multiplier,
        weights=Weights(*given.weights),
        experiment=_build_experiment(given),
    )
    return json.dumps(manifest, indent=2)


def refresh(spark: SparkSession, given: Namespace) -> CommandResult:
    """Incrementally update a stored feature table with a batch of calls and transcripts."""
    table = FeatureTable(spark, given.output, given.window)
    roster = prepare_roster(load_feeds(spark, given.roster, ROSTER_FEEDS))
    batch = load_feeds(spark, given.input, ["calls", "transcripts"], add_row_no=False)
    return f"{table.refresh(roster, *batch.values()).count()} agent-days changed"


def export(spark: SparkSession, given: Namespace) -> CommandResult:
    """Export a stage's tables and documents to a new, flat directory as CSV and JSON."""
    export_published(Journal(spark, given.input), given.output)
    return f"exported to {given.output}"


def query(spark: SparkSession, given: Namespace) -> CommandResult:
    """Run a built-in query, streaming job or privacy job."""
    query_fn = find_query(given.name)
    result = query_fn(spark, given.input, **_parse_query_params(query_fn, given))
    if given.save is None:
        return result
    if given.save.endswith(".csv"):
        write_csv(result, given.save)
    else:
        result.write.parquet(given.save)
    return f"saved to {given.save}"


def _parse_query_params(query_fn: Callable, given: Namespace) -> dict[str, Any]:
    """Build a query's keyword arguments from the command-line options.

    Strings are passed through unchanged; numbers, booleans and lists are parsed as JSON. Queries
    that accept ``selection`` or ``presets`` receive the command-line filters.
    """
    _, _, *params = inspect.signature(query_fn).parameters.values()
    param_types = {param.name: param.annotation for param in params}
    filters = {
        "selection": _build_filter(given),
        "presets": {"selection": _build_filter(given)},
    }
    kwargs = {name: value for name, value in filters.items() if name in param_types}
    for name, _, raw_value in (assignment.partition("=") for assignment in given.set):
        if not param_types.get(name, "").startswith(
            ("str", "int", "float", "bool", "Sequence")
        ):
            raise ValueError(
                f"{query_fn.__name__} has no parameter {name} that --set can give"
            )
        kwargs[name] = (
            raw_value if param_types[name].startswith("str") else json.loads(raw_value)
        )
    for param in params:
        if param.default is param.empty and param.name not in kwargs:
            raise ValueError(f"{query_fn.__name__} needs --set {param.name}=VALUE")
    return kwargs


_COMMANDS = {
    validate: ("input", "strict"),
    preprocess: ("input", "output", "iqr-multiplier", "quarantine"),
    ingest: ("input", "uploads", "output"),
    score: ("input", "output", "window", "weights"),
    trace: ("input", "output", "window", "weights"),
    analyze: ("input", "output"),
    train: ("input", "output", *_EXPERIMENT_OPTIONS),
    operate: (
        *("run-version", "processed", "scored", "models", "store", "output"),
        *("baseline", "initialize-baseline", "mean-delta", "share-delta"),
    ),
    dashboard: (
        "processed",
        "scored",
        "trained",
        "agent",
        "model",
        "quality",
        *_FILTER_OPTIONS,
    ),
    review: ("scored", "agent", *_FILTER_OPTIONS),
    models: ("models", "model"),
    release: (
        "input",
        "output",
        "run-version",
        "iqr-multiplier",
        "weights",
        *_EXPERIMENT_OPTIONS,
    ),
    refresh: ("roster", "input", "output", "window"),
    export: ("input", "output"),
    query: ("name", "input", "set", "save", *_FILTER_OPTIONS),
}


def _parse_args(argv: Sequence[str] | None) -> Namespace:
    parser = argparse.ArgumentParser(prog="shiftgauge", description=__doc__)
    parser.add_argument(
        "--local", metavar="MEMORY", help="run on this machine alone, as in 8g"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    list_parser = subparsers.add_parser("list", help="Describe the ready-made queries.")
    list_parser.add_argument("names", nargs="*", help="describe these in full")
    list_parser.set_defaults(run=None)
    return parser.parse_args(argv)


def _print_result(result: CommandResult) -> None:
    if isinstance(result, DataFrame):
        result.show(_PREVIEW_ROWS, truncate=80)
    elif isinstance(result, Entry):
        print(f"published {result.path()}")
    elif isinstance(result, str):
        print(result)
    else:
        for title, table in result.items():
            print(title)
            _print_result(table)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. On invalid data or configuration, print one line to stderr and return 1."""
    args = _parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shiftgauge").setLevel(logging.INFO)
    try:
        if args.run is None:
            _print_result(describe_queries(args.names))
        else:
            spark = local_session(args.local) if args.local else build_session()
            _print_result(args.run(spark, args))
    except ValueError as error:
        print(f"shiftgauge: {error}", file=sys.stderr)
        return 1
    return 0
