"""Run the warehouse's jobs from a shell or a scheduler.

Secrets come from the environment: ROLLCALL_SALT for the pseudonyms, and ROLLCALL_SOURCE with its
companions for the account source. A command that builds exits with 1 if it did not publish.
"""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module
from inspect import getdoc, getmembers, isfunction
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rollcall.clock import utc
from rollcall.jobs import live
from rollcall.jobs.daily import run_daily
from rollcall.jobs.gold import Gold
from rollcall.jobs.stepwise import build_stepwise
from rollcall.jobs.warehouse import Warehouse
from rollcall.maintenance.backfill import backfill
from rollcall.maintenance.erasure import find_deleted_ids, erase_and_publish
from rollcall.maintenance.withdrawal import withdraw_loads
from rollcall.session import build_session
from rollcall.settings import DEFAULTS, Settings
from rollcall.sources.accounts import read_accounts, source_from_environment
from rollcall.sources.lookups import (
    read_lookup_files,
    store_lookups,
    read_stored_lookups,
)
from rollcall.storage.location import Location
from rollcall.storage.scratch import staged
from rollcall.streaming.runner import await_queries

EXIT_NOT_PUBLISHED = 1
_QUERY_PACKAGES = (
    "jobs",
    "ingest",
    "plans",
    "quality",
    "maintenance",
    "reports",
    "privacy",
    "learning",
)


def get_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every query that runs on a snapshot, by name."""
    modules = (
        import_module(f"rollcall.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: query
        for module in modules
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_warehouse(args: Namespace) -> Warehouse:
    if not os.environ.get("ROLLCALL_SALT"):
        raise SystemExit("set ROLLCALL_SALT to the warehouse's secret salt")
    return Warehouse(
        Location(build_session(), args.root), os.environ["ROLLCALL_SALT"], args.settings
    )


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.show(truncate=False)


def _lookups(args: Namespace) -> None:
    """Replace the stored lookups with the CSV files of a folder."""
    warehouse = _open_warehouse(args)
    store_lookups(
        read_lookup_files(Location(warehouse.spark, args.folder)),
        warehouse.lookup_folder,
    )


def _daily(args: Namespace) -> int:
    """Extract, load, build, check and publish."""
    warehouse = _open_warehouse(args)
    report = run_daily(
        warehouse.spark,
        source_from_environment(os.environ),
        read_stored_lookups(warehouse.lookup_folder),
        root=args.root,
        run_at=args.at,
        salt=warehouse.salt,
        settings=args.settings,
    )
    return 0 if report.is_verified else EXIT_NOT_PUBLISHED


def _extract(args: Namespace) -> None:
    """Only land new accounts and control totals."""
    _open_warehouse(args).extract_from(source_from_environment(os.environ)).run(args.at)


def _load(args: Namespace) -> None:
    """Only append newly landed files to bronze."""
    _open_warehouse(args).load(args.at)


def _build(args: Namespace) -> int:
    """Only build from bronze, check and publish."""
    warehouse = _open_warehouse(args)
    lookups = read_stored_lookups(warehouse.lookup_folder)
    build = build_stepwise if args.stop_at_failure else Warehouse.build
    report = warehouse.build_if_fresh(
        warehouse.bronze(), lookups, args.at, args.full, build
    )
    return 0 if warehouse.publish(report) else EXIT_NOT_PUBLISHED


def _backfill(args: Namespace) -> None:
    """Extract a time range again into silver and bronze; build afterwards to publish it."""
    warehouse = _open_warehouse(args)
    country_codes = read_stored_lookups(warehouse.lookup_folder).country_codes
    backfill(
        warehouse,
        source_from_environment(os.environ),
        country_codes,
        args.since,
        args.until,
        args.at,
    )
    warehouse.load(args.at)


def _withdraw(args: Namespace) -> None:
    """Take bad bronze loads out of silver and of all later builds; build afterwards to publish."""
    warehouse = _open_warehouse(args)
    country_codes = read_stored_lookups(warehouse.lookup_folder).country_codes
    _write_or_show(
        withdraw_loads(
            warehouse,
            warehouse.bronze().registrations,
            country_codes,
            args.loads,
            args.at,
        ),
        args,
    )


def _erase(args: Namespace) -> int:
    """Erase the players whom the source no longer has, publish, and print the paths that still hold any."""
    warehouse = _open_warehouse(args)
    lifetime = (args.settings.first_watermark, args.at)
    source = read_accounts(
        warehouse.spark, source_from_environment(os.environ), lifetime
    )
    with staged(warehouse.spark, source.select("player_id").dropna()) as accounts:
        if accounts.isEmpty():
            raise SystemExit(
                "the source has no accounts; refusing to erase every player"
            )
        if args.dry_run:
            gone = find_deleted_ids(warehouse.bronze().registrations, accounts)
            print(f"{gone.count()} players would be erased")
            _write_or_show(gone, args)
            return 0
        erasure = erase_and_publish(
            warehouse, accounts, read_stored_lookups(warehouse.lookup_folder), args.at
        )
    _write_or_show(erasure.ledger, args)
    for leftover in erasure.leftovers.toLocalIterator():
        print(leftover.path)
    return 0 if erasure.published else EXIT_NOT_PUBLISHED


def _intake(args: Namespace) -> None:
    """Append the JSON messages that arrive in a folder to the live bronze table."""
    warehouse = _open_warehouse(args)
    await_queries(
        live.create_message_intake(
            warehouse, Location(warehouse.spark, args.folder)
        ).start(args.every)
    )


def _stream(args: Namespace) -> None:
    """Keep a live table current from the landing folders or from the messages."""
    await_queries(
        live.create_streaming_job(
            _open_warehouse(args), args.name, args.from_messages
        ).start(args.every)
    )


def _superseded(args: Namespace) -> None:
    """List the data folders that are no longer in use, for the retention job to delete."""
    for path in _open_warehouse(args).superseded():
        print(path)


def _status(args: Namespace) -> None:
    """Print the last build's findings and the published table versions as JSON."""
    warehouse = _open_warehouse(args)
    release = warehouse.gold.published()
    print(
        json.dumps(
            {
                "last_build": warehouse.runs.latest(),
                "published": release and release.versions,
            },
            indent=2,
        )
    )


def _sql(args: Namespace) -> None:
    """Run Spark SQL on the published gold tables. No secret is needed."""
    spark = build_session()
    release = Gold(Location(spark, args.root) / "gold").published()
    if release is None:
        raise SystemExit("nothing has been published yet")
    release.create_views()
    _write_or_show(spark.sql(args.statement), args)


def _query(args: Namespace) -> None:
    """Run one of the worked examples on a snapshot folder."""
    _write_or_show(
        get_snapshot_queries()[args.name](build_session(), args.snapshot), args
    )


def _queries(args: Namespace) -> None:
    """List the worked examples."""
    for name, query in get_snapshot_queries().items():
        print(f"{name:32}{getdoc(query).splitlines()[0]}")


def _read_settings(path: str) -> Settings:
    return Settings.from_toml(Path(path).read_text(encoding="utf-8"))


def _build_parser() -> ArgumentParser:
    on_warehouse = ArgumentParser(add_help=False)
    on_warehouse.add_argument("root", help="the warehouse's folder")
    on_warehouse.add_argument(
        "--at",
        type=utc,
        default=datetime.now(UTC),
        help="the run's time (default: now)",
    )
    on_warehouse.add_argument(
        "--settings",
        type=_read_settings,
        default=DEFAULTS,
        help="a TOML file of overrides",
    )
    with_rows = ArgumentParser(add_help=False)
    with_rows.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of showing a few",
    )
    continuous = ArgumentParser(add_help=False)
    continuous.add_argument(
        "--every",
        help="keep running, such as every '5 minutes' (default: stop when caught up)",
    )

    parser = ArgumentParser(
        prog="rollcall",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], int | None], *parents: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), parents=parents, help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    command(_lookups, on_warehouse).add_argument("folder")
    for run in (_daily, _extract, _load):
        command(run, on_warehouse)
    building = command(_build, on_warehouse)
    building.add_argument(
        "--full", action="store_true", help="rebuild silver from all of bronze"
    )
    building.add_argument(
        "--stop-at-failure",
        action="store_true",
        help="skip the tables that depend on a failed one",
    )
    ranged = command(_backfill, on_warehouse)
    ranged.add_argument("since", type=utc)
    ranged.add_argument("until", type=utc)
    command(_withdraw, on_warehouse, with_rows).add_argument(
        "loads", type=utc, nargs="+", metavar="ingested_at"
    )
    erasing = command(_erase, on_warehouse, with_rows)
    erasing.add_argument(
        "--dry-run", action="store_true", help="only list the ids that would be erased"
    )
    command(_intake, on_warehouse, continuous).add_argument("folder")
    streamed = command(_stream, on_warehouse, continuous)
    streamed.add_argument("name", choices=live.STREAMS)
    streamed.add_argument(
        "--from-messages",
        action="store_true",
        help="read what the intake command stores",
    )
    command(_superseded, on_warehouse)
    command(_status, on_warehouse)
    command(_sql, on_warehouse, with_rows).add_argument("statement")
    example = command(_query, with_rows)
    example.add_argument("name", choices=get_snapshot_queries(), metavar="name")
    example.add_argument("snapshot")
    command(_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    args = _build_parser().parse_args(arguments)
    return args.run(args) or 0
