"""Command-line interface with one subcommand per job, for schedulers and data stewards."""

import json
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hubwright.audit.quality import REPORT_TABLE, run_quality_gate
from hubwright.audit.shape import preview_tables
from hubwright.functions.business_rules import Roster
from hubwright.keys.registry import DECISIONS, KeyRegistry
from hubwright.keys.settings import DiscoverySettings
from hubwright.plans import daily_increment
from hubwright.plans.business_vault import audit_vault, build_marts
from hubwright.plans.initial_load import publish_initial_snapshot
from hubwright.plans.landing_to_vault import refresh_vault
from hubwright.plans.order_lines import load_order_lines
from hubwright.plans.sales_mart import build_sales_mart
from hubwright.session import build_session
from hubwright.sources.catalog import Schema
from hubwright.sources.datasets import CUSTOMER_DATASETS, DATASETS
from hubwright.sources.runs import read_finished_tables
from hubwright.sources.state import VersionedState
from hubwright.streaming.ingest import ingest_all, ingest_dataset
from hubwright.streaming.vault import stream_vault
from hubwright.vault.compaction import compact_vault
from hubwright.vault.loader import load_vault
from hubwright.vault.model import OBJECTS_BY_NAME

MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    options.job(spark or build_session(f"hubwright {options.command}"), options)


def _publish_initial(spark: SparkSession, options: Namespace) -> None:
    """Turn the source exports into every system's first landing snapshot."""
    result = publish_initial_snapshot(
        spark,
        options.source_root,
        options.landing_root,
        options.date,
        managers=options.managers,
    )
    if options.save_state:
        daily_increment.seed_state(result.state, options.save_state, options.date)
    _show(result.input_shapes)
    _show(result.key_counts)


def _seed_state(spark: SparkSession, options: Namespace) -> None:
    """Take the daily run's starting state from Bronze and a customer master."""
    bronze = _resolve_schema(spark, options, "bronze").read(daily_increment.PUBLISHED)
    tables = daily_increment.build_state_from_bronze(
        spark.read.parquet(options.customer_master), bronze
    )
    daily_increment.seed_state(tables, options.state_root, options.date)


def _publish_daily(spark: SparkSession, options: Namespace) -> None:
    """Apply change events to the saved state and publish the changed records."""
    events = daily_increment.read_unprocessed_events(
        spark, options.events, options.state_root
    )
    root_paths = options.state_root, options.landing_root
    _show(
        daily_increment.publish_daily_increment(
            events, *root_paths, options.date, options.managers, options.change_feed
        )
    )


def _list_old_state(spark: SparkSession, options: Namespace) -> None:
    """Print the folders of saved state that are superseded and may be deleted."""
    state = VersionedState(spark, options.state_root)
    for name in CUSTOMER_DATASETS:
        for folder in state.superseded(name, options.keep):
            print(folder)


def _ingest(spark: SparkSession, options: Namespace) -> None:
    """Append new landing files to Bronze."""
    locations = (
        options.landing_root,
        options.checkpoint_root,
        _resolve_schema(spark, options, "bronze"),
    )
    if options.dataset:
        ingest_dataset(*options.dataset, *locations, options.include_existing)
    else:
        ingest_all(*locations, options.include_existing)


def _load_vault(spark: SparkSession, options: Namespace) -> None:
    """Load vault objects from all of Bronze, which also places backfilled rows."""
    load_vault(
        _resolve_schema(spark, options, "bronze"),
        _resolve_schema(spark, options, "vault"),
        options.objects,
    )


def _stream_vault(spark: SparkSession, options: Namespace) -> None:
    """Catch vault objects up with Bronze, each from a checkpoint of its own."""
    bronze = _resolve_schema(spark, options, "bronze")
    vault = _resolve_schema(spark, options, "vault")
    stream_vault(bronze, vault, options.checkpoint_root, options.objects)


def _refresh_vault(spark: SparkSession, options: Namespace) -> None:
    """Ingest new landing files and load just their rows into the vault."""
    bronze = _resolve_schema(spark, options, "bronze")
    vault = _resolve_schema(spark, options, "vault")
    refresh_vault(options.landing_root, options.checkpoint_root, bronze, vault)


def _compact_vault(spark: SparkSession, options: Namespace) -> None:
    """Merge the small files of vault tables, without changing their rows."""
    _show(compact_vault(_resolve_schema(spark, options, "vault"), options.objects))


def _load_order_lines(spark: SparkSession, options: Namespace) -> None:
    """Take the export of order lines through landing and Bronze into the vault."""
    schemas = _resolve_schema(spark, options, "bronze"), _resolve_schema(
        spark, options, "vault"
    )
    load_order_lines(
        options.source_root,
        options.landing_root,
        options.date,
        *schemas,
        options.checkpoint_root,
    )


def _check_quality(spark: SparkSession, options: Namespace) -> None:
    """Store the sound Bronze rows typed, and quarantine the others with their failing columns."""
    target = _resolve_schema(spark, options, "quality")
    run_quality_gate(
        read_finished_tables(_resolve_schema(spark, options, "bronze"), options.tables),
        target,
    )
    _show(target.table(REPORT_TABLE).read().filter("rows_failed > 0"))


def _build_sales_mart(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the sales facts and their customer, product, seller and date dimensions."""
    build_sales_mart(
        _resolve_schema(spark, options, "vault"),
        _resolve_schema(spark, options, "gold"),
    )


def _build_marts(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the point-in-time table, the payment bridge and the golden customer records."""
    build_marts(
        _resolve_schema(spark, options, "vault"),
        _resolve_schema(spark, options, "marts"),
        options.days,
    )


def _audit_vault(spark: SparkSession, options: Namespace) -> None:
    """Store the orphan report and the reconciliation with Bronze."""
    audit_vault(
        *(
            _resolve_schema(spark, options, layer)
            for layer in ("bronze", "vault", "metadata")
        )
    )


def _discover_keys(spark: SparkSession, options: Namespace) -> None:
    """Find, score and store the likely business keys of tables."""
    settings = {
        field.name: getattr(options, field.name) for field in fields(DiscoverySettings)
    }
    registry = KeyRegistry(_resolve_schema(spark, options, "metadata"))
    source = _resolve_schema(spark, options, "bronze")
    analysis = registry.analyze(source, options.tables, DiscoverySettings(**settings))
    _show(registry.candidates_of(analysis.id))
    if options.recommend:
        _show(registry.recommend(analysis, options.tables).orderBy("table_name"))


def _decide_key(spark: SparkSession, options: Namespace) -> None:
    """Confirm or reject a table's key candidate, or all of its candidates."""
    registry = KeyRegistry(_resolve_schema(spark, options, "metadata"))
    registry.decide(options.status, options.table, options.columns)


def _preview(spark: SparkSession, options: Namespace) -> None:
    """Show a few rows of tables."""
    for name, df in preview_tables(
        _resolve_schema(spark, options, "bronze").read(options.tables)
    ).items():
        print(name)
        _show(df)


def _resolve_schema(spark: SparkSession, options: Namespace, layer: str) -> Schema:
    name = getattr(options, layer)
    location = f"{options.warehouse}/{name}" if options.warehouse else None
    return Schema(spark, name, location, getattr(options, "buckets", None))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _load_roster(path: str) -> Roster:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _limit_option(default: object) -> dict:
    if isinstance(default, bool):
        type_kwargs = {"action": BooleanOptionalAction}
    else:
        type_kwargs = (
            {"nargs": "+"} if isinstance(default, tuple) else {"type": type(default)}
        )
    return {**type_kwargs, "default": default, "help": "default: %(default)s"}


_SEARCH_LIMITS = {
    field.name.replace("_", "-"): _limit_option(field.default)
    for field in fields(DiscoverySettings)
}

_OPTIONS = {
    "source-root": {"required": True, "help": "folder of the source exports"},
    "landing-root": {"required": True, "help": "folder of the dated drops"},
    "checkpoint-root": {
        "required": True,
        "help": "folder for checkpoints and remembered schemas",
    },
    "state-root": {"required": True, "help": "folder of the daily run's saved state"},
    "save-state": {
        "metavar": "STATE_ROOT",
        "help": "also save the state for the daily runs",
    },
    "customer-master": {
        "required": True,
        "help": "Parquet path of the customer master",
    },
    "events": {"required": True, "help": "Parquet path of the change events"},
    "date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the drops' date, yyyy-MM-dd",
    },
    "managers": {
        "type": _load_roster,
        "help": "JSON file with two account managers per customer group",
    },
    "change-feed": {
        "action": "store_true",
        "help": "add operation, source, batch and load time",
    },
    "keep": {
        "type": int,
        "default": 7,
        "help": "newest copies to keep; default: %(default)s",
    },
    "bronze": {
        "default": "bronze",
        "help": "Bronze schema, as schema or catalog.schema",
    },
    "vault": {"default": "silver", "help": "raw vault schema"},
    "marts": {
        "default": "marts",
        "help": "schema for the tables derived from the vault",
    },
    "gold": {"default": "gold", "help": "schema for the sales star"},
    "quality": {
        "default": "quality",
        "help": "schema for accepted and quarantined rows",
    },
    "metadata": {"default": "metadata", "help": "schema for key analyses and audits"},
    "dataset": {
        "nargs": 2,
        "metavar": ("SYSTEM", "ENTITY"),
        "help": "default: all datasets",
    },
    "include-existing": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "whether the very first run reads the files that are already there",
    },
    "objects": {
        "nargs": "+",
        "choices": OBJECTS_BY_NAME,
        "metavar": "NAME",
        "help": "default: all",
    },
    "buckets": {
        "type": int,
        "help": "bucket new vault tables by hash key into this many",
    },
    "days": {
        "nargs": "+",
        "type": date.fromisoformat,
        "help": "point-in-time days to rebuild",
    },
    "tables": {
        "nargs": "+",
        "default": list(DATASETS),
        "help": "default: all datasets",
    },
    "recommend": {
        "action": "store_true",
        "help": "also store a recommended key per table",
    },
    "status": {"required": True, "choices": DECISIONS},
    "table": {"required": True},
    "columns": {"nargs": "+", "help": "the candidate's columns, in its order"},
    **_SEARCH_LIMITS,
}

_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], list[str]]] = {
    "publish-initial": (
        _publish_initial,
        ["source-root", "landing-root", "date", "save-state", "managers"],
    ),
    "seed-state": (_seed_state, ["customer-master", "bronze", "state-root", "date"]),
    "publish-daily": (
        _publish_daily,
        ["events", "state-root", "landing-root", "date", "managers", "change-feed"],
    ),
    "list-old-state": (_list_old_state, ["state-root", "keep"]),
    "ingest": (
        _ingest,
        ["landing-root", "checkpoint-root", "bronze", "dataset", "include-existing"],
    ),
    "load-vault": (_load_vault, ["bronze", "vault", "objects", "buckets"]),
    "stream-vault": (
        _stream_vault,
        ["bronze", "vault", "checkpoint-root", "objects", "buckets"],
    ),
    "refresh-vault": (
        _refresh_vault,
        ["landing-root", "checkpoint-root", "bronze", "vault", "buckets"],
    ),
    "compact-vault": (_compact_vault, ["vault", "objects"]),
    "load-order-lines": (
        _load_order_lines,
        [
            "source-root",
            "landing-root",
            "checkpoint-root",
            "date",
            "bronze",
            "vault",
            "buckets",
        ],
    ),
    "check-quality": (_check_quality, ["bronze", "quality", "tables"]),
    "build-sales-mart": (_build_sales_mart, ["vault", "gold"]),
    "build-marts": (_build_marts, ["vault", "marts", "days"]),
    "audit-vault": (_audit_vault, ["bronze", "vault", "metadata"]),
    "discover-keys": (
        _discover_keys,
        ["bronze", "metadata", "tables", "recommend", *_SEARCH_LIMITS],
    ),
    "decide-key": (_decide_key, ["metadata", "status", "table", "columns"]),
    "preview": (_preview, ["bronze", "tables"]),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="hubwright", description="From file drops to a raw Data Vault."
    )
    parser.add_argument(
        "--warehouse",
        help="folder that holds the schemas; needed without a lasting metastore",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, option_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in option_names:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser
