"""Command-line interface: ``python -m pitscore run | job | jobs``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame

from pitscore.errors import LeakageError, SourceError
from pitscore.model.proposals import (
    FULL_BUDGET,
    AdaptiveSearch,
    Budget,
    RandomSearch,
    Range,
)
from pitscore.model.trees import TreeSettings
from pitscore.plans import (
    advances,
    audits,
    diagnostics,
    evaluation,
    features,
    lifecycle,
    loading,
    profiling,
    repayment,
    training,
    tuning,
    upkeep,
)
from pitscore.runtime import build_session
from pitscore.sources.exports import Layout
from pitscore.sources.tables import StoredTable
from pitscore.streaming import bank, decisions

JOB_MODULES = (
    loading,
    advances,
    features,
    audits,
    profiling,
    training,
    tuning,
    repayment,
    lifecycle,
    diagnostics,
    evaluation,
    upkeep,
    bank,
    decisions,
)
STRATEGIES = {cls.name: cls for cls in (AdaptiveSearch, RandomSearch)}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, source, ...) -> DataFrame`` functions, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
        and inspect.signature(function).return_annotation is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--input", required=True, help="folder of the Parquet exports")
    common.add_argument(
        "--output", required=True, help="folder for everything that is stored"
    )
    common.add_argument(
        "--labels", default=Layout.labels, help="name of the outcomes export"
    )
    common.add_argument(
        "--shards",
        nargs="+",
        default=Layout.shards,
        help="names of the transaction exports",
    )
    common.add_argument(
        "--feature-table", help="stored features to use instead of the histories"
    )
    common.add_argument(
        "--extra-features",
        nargs="+",
        default=(),
        help="numeric columns of the advances to use too",
    )
    common.add_argument(
        "--time-format",
        nargs=2,
        action="append",
        default=[],
        metavar=("EXPORT", "FORMAT"),
        help="how an export writes its times as text, such as MM/dd/yyyy",
    )
    common.add_argument(
        "--show", type=int, default=100, help="how many result rows to print"
    )

    parser = argparse.ArgumentParser(
        prog="pitscore", description="Repayment scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="build features, tune, fit and report"
    )
    run_parser.add_argument("--search", choices=STRATEGIES, default="adaptive")
    run_parser.add_argument("--trials", type=int, default=FULL_BUDGET.trials)
    run_parser.add_argument(
        "--trees", type=int, nargs=3, metavar=("FEWEST", "MOST", "STEP")
    )
    tuning_group = run_parser.add_mutually_exclusive_group()
    tuning_group.add_argument(
        "--retune", action="store_true", help="search even if settings are stored"
    )
    tuning_group.add_argument(
        "--settings",
        type=_parse_tree_settings,
        help="JSON of settings to store and use",
    )
    job_parser = subparsers.add_parser(
        "job", parents=[common], help="run one job and store its result"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job_parser.add_argument(
        "--options", type=json.loads, default={}, help="JSON of the job's parameters"
    )
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _parse_tree_settings(text: str) -> TreeSettings:
    try:
        return TreeSettings.from_record(json.loads(text))
    except ValueError as error:
        raise argparse.ArgumentTypeError(error) from error


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in discover_jobs().items()
        }
        print(
            "".join(f"{name:30}{summary}\n" for name, summary in summaries.items()),
            end="",
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitscore").setLevel(logging.INFO)
    layout = Layout(
        options.input,
        labels=options.labels,
        shards=tuple(options.shards),
        feature_table=options.feature_table,
        extra_features=tuple(options.extra_features),
        time_formats=dict(options.time_format),
    )
    try:
        result = (_run_model if options.command == "run" else _run_job)(layout, options)
    except (SourceError, LeakageError) as error:
        parser.exit(1, f"pitscore: {error}\n")
    result.show(options.show, truncate=False)


def _build_search_budget(
    trees: Sequence[int] | None = None, **overrides: int
) -> Budget:
    """Return ``FULL_BUDGET`` with optional overrides for ``trials``, ``at_once`` and ``trees``."""
    return replace(
        FULL_BUDGET, trees=Range(*trees) if trees else FULL_BUDGET.trees, **overrides
    )


def _build_search_strategy(
    search: str = AdaptiveSearch.name, **budget: Any
) -> RandomSearch:
    return STRATEGIES[search](_build_search_budget(**budget))


def _run_model(layout: Layout, options: argparse.Namespace) -> DataFrame:
    spark, output = build_session(), options.output
    if options.settings:
        report = repayment.repayment_model_rerun(
            spark, layout, output, options.settings
        )
    else:
        strategy = _build_search_strategy(
            options.search, trials=options.trials, trees=options.trees
        )
        report = repayment.repayment_model_run(
            spark, layout, output, strategy, options.retune
        )
    return report.orderBy("section", "item")


def _run_job(layout: Layout, options: argparse.Namespace) -> DataFrame:
    spark = build_session()
    job = discover_jobs()[options.name]
    deserializers = {
        "settings": TreeSettings.from_record,
        "budget": lambda record: _build_search_budget(**record),
        "strategy": lambda record: _build_search_strategy(**record),
    }
    job_kwargs = {
        name: deserializers[name](value) if name in deserializers else value
        for name, value in options.options.items()
    }
    if "output" in inspect.signature(job).parameters:
        return job(spark, layout, output=options.output, **job_kwargs)
    table = StoredTable(spark, f"{options.output}/{options.name}")
    return table.replace(job(spark, layout, **job_kwargs)).read()
