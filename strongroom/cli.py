"""Run the archive's jobs and reports from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from strongroom import queries
from strongroom.errors import ArchiveError
from strongroom.functions.invoices import STORAGE_DIRS
from strongroom.operators import (
    accounts,
    audit_log,
    failure_log,
    index,
    quality,
    retrieval,
    settlement,
)
from strongroom.plans import (
    backfill,
    bundles,
    cold_storage,
    housekeeping,
    pdf_archival,
    stored_files,
    weekly,
)
from strongroom.plans.erasure import erase_customers
from strongroom.plans.expiry import GRACE_PERIOD, expirable_files
from strongroom.plans.index_repair import repair_index
from strongroom.plans.requests import export_orders, find_documents, find_orders
from strongroom.plans.structured_load import load_delivery
from strongroom.queries.rehearsal import create_sandbox_run
from strongroom.run import Run
from strongroom.schema import (
    AUDIT_LOG,
    CORE_TABLES,
    CUSTOMERS,
    DQ_FAILURES,
    LOG_TABLES,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PDF_INDEX,
    to_ddl,
)
from strongroom.session import build_session
from strongroom.sources.archive import Archive
from strongroom.sources.files import filter_existing_files, list_files
from strongroom.sources.snapshot import REQUESTS_SCHEMA, Snapshot
from strongroom.streaming.records import load_files

logger = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Archive, date], DataFrame]] = {
    "census": lambda archive, _: weekly.census(archive),
    "tables": lambda archive, _: weekly.describe_tables(archive),
    "failures": lambda archive, _: quality.failures(archive.records),
    "scorecard": lambda archive, _: quality.scorecard(archive.records),
    "unknown-orders": lambda archive, _: quality.find_unknown_order_refs(
        archive.records
    ),
    "duplicate-accounts": lambda archive, _: accounts.account_clusters(
        archive.records(CUSTOMERS)
    ),
    "settlement": lambda archive, _: settlement.reconcile_order_amounts(
        archive.records
    ),
    "control-totals": lambda archive, _: settlement.control_totals(archive.records),
    "double-charges": lambda archive, _: settlement.double_charges(
        archive.records(PAYMENTS)
    ),
    "price-outliers": lambda archive, _: settlement.price_outliers(
        archive.records(ORDER_ITEMS)
    ),
    "orphans": lambda archive, today: index.find_unresolved_orphans(
        archive.read(PDF_INDEX), archive.records(ORDERS), today
    ),
    "backlog": lambda archive, today: index.backlog(archive.read(PDF_INDEX), today),
    "relocation-plan": lambda archive, _: index.relocation_plan(
        archive.read(PDF_INDEX)
    ),
    "coverage": lambda archive, _: index.coverage(
        archive.records(ORDERS), archive.read(PDF_INDEX)
    ),
    "audit-sample": lambda archive, _: retrieval.audit_sample(
        archive.records(ORDERS), archive.read(PDF_INDEX)
    ),
    "failure-trend": lambda archive, _: failure_log.weekly_trend(
        archive.read(DQ_FAILURES)
    ),
    "failure-streaks": lambda archive, today: failure_log.find_failure_streaks(
        archive.read(DQ_FAILURES), today
    ),
    "run-statuses": lambda archive, _: audit_log.run_statuses(archive.read(AUDIT_LOG)),
    "step-reliability": lambda archive, _: audit_log.step_reliability(
        archive.read(AUDIT_LOG)
    ),
    "document-runs": lambda archive, _: pdf_archival.get_run_reports(archive),
    "run-lineage": lambda archive, _: audit_log.run_lineage(
        *map(archive.read, LOG_TABLES)
    ),
}

_ARGUMENTS = {
    "--root": {"required": True, "help": "the archive's root folder or URI"},
    "--run-id": {"required": True, "help": "names the run; give it again to resume"},
    "--run-date": {
        "required": True,
        "type": date.fromisoformat,
        "help": "the day that the run is for",
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "the run's time, with a zone (default: now)",
    },
    "--retention-days": {
        "type": int,
        "default": audit_log.RETENTION_DAYS,
        "help": "how long audit rows are kept",
    },
    "--future-dates": {
        "action": "store_true",
        "help": "also log orders and payments dated after the run date",
    },
    "--inventory": {
        "help": "a Parquet table with the path of every object, to use instead of listing folders"
    },
    "--every": {
        "help": "keep running at an interval such as '5 minutes' (default: stop when caught up)"
    },
    "--active-days": {
        "type": int,
        "default": cold_storage.ACTIVE_DAYS,
        "help": "how long an order stays active",
    },
    "--limit": {
        "type": int,
        "default": bundles.BUNDLE_BYTES,
        "help": "the most bytes in a bundle",
    },
    "--requests": {"required": True, "help": "a Parquet table of requests"},
    "--from-bundles": {
        "action": "store_true",
        "help": "read the bundles and not the single files",
    },
    "--idle-days": {
        "type": int,
        "default": index.IDLE_DAYS,
        "help": "how long an unused file stays where it is",
    },
    "--grace-days": {
        "type": int,
        "default": GRACE_PERIOD.days,
        "help": "how long uncommitted files count as in use",
    },
    "--model-folder": {
        "help": "where a query that learns keeps its model, and finds it again"
    },
    "--snapshot": {"required": True, "help": "the snapshot's folder"},
    "--taken-on": {
        "type": date.fromisoformat,
        "help": "the day of the snapshot, as the run date (default: today)",
    },
    "--output": {
        "help": "a new folder for the whole result, as Parquet (default: show the first rows)"
    },
}
_RUN = ("--root", "--run-id", "--run-date", "--clock")
_COMMAND_SPECS = {
    "create-tables": ("create the tables that are missing", "--root"),
    "import-snapshot": ("fill an archive from a snapshot", "--root", "--snapshot"),
    "backfill": (
        "rebuild the curated tables from a snapshot's loads",
        "--root",
        "--snapshot",
        "--output",
    ),
    "load": ("load, merge and check the CSV delivery", *_RUN, "--future-dates"),
    "archive-documents": (
        "validate, move and index the landed PDFs",
        *_RUN,
        "--inventory",
    ),
    "housekeeping": (
        "reconcile orphans, summarise failures, purge the audit log",
        *_RUN,
        "--retention-days",
    ),
    "weekly": (
        "load, archive documents and keep house",
        *_RUN,
        "--retention-days",
        "--inventory",
    ),
    "stream-csv": (
        "append CSV files to the raw tables as they land",
        "--root",
        "--run-id",
        "--every",
    ),
    "requeue": (
        "move what a run quarantined back to landing",
        "--root",
        "--run-id",
        "--output",
    ),
    "relocate": ("move reconciled orphans from quarantine into the archive", *_RUN),
    "move-cold": (
        "move old orders to the cold tables",
        "--root",
        "--run-date",
        "--active-days",
    ),
    "compact-failure-log": (
        "remove the failures that retried runs logged twice",
        "--root",
    ),
    "compact-tables": (
        "merge the small files of the curated and operations tables",
        "--root",
    ),
    "expirable-files": (
        "list the table and scratch files that are not in use",
        "--root",
        "--grace-days",
        "--output",
    ),
    "plan-lifecycle": (
        "which files stay, go cold or expire",
        "--root",
        "--requests",
        "--idle-days",
        "--output",
    ),
    "repair-index": (
        "index stray documents and withdraw lost ones",
        *_RUN,
        "--inventory",
    ),
    "erase": (
        "erase the requesting people with their orders and documents",
        *_RUN,
        "--requests",
    ),
    "pack": ("copy the archived documents into monthly bundles", "--root", "--limit"),
    "audit-files": (
        "check the stored documents against the index",
        "--root",
        "--inventory",
        "--output",
    ),
    "export": (
        "everything that is held on the requested orders",
        "--root",
        "--requests",
        "--output",
    ),
    "find-documents": (
        "the stored paths of the requested orders' documents",
        "--root",
        "--requests",
        "--output",
    ),
    "find-orders": (
        "the requested customers' orders within their dates",
        "--root",
        "--requests",
        "--output",
    ),
    "restore": (
        "copy the requested documents to restore/",
        "--root",
        "--requests",
        "--from-bundles",
        "--output",
    ),
    "report": ("a report on an archive", "--root", "--output"),
    "query": (
        "a query on a snapshot",
        "--snapshot",
        "--taken-on",
        "--model-folder",
        "--output",
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if the job rejects its settings or input."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("strongroom").setLevel(logging.INFO)
    try:
        result = _execute(build_session(), args)
    except ArchiveError as exc:
        logger.error("%s", exc)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(100, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="strongroom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (help_text, *flags) in _COMMAND_SPECS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for flag in flags:
            subparser.add_argument(flag, **_ARGUMENTS[flag])
    for name, choices in (
        ("report", REPORTS),
        ("query", queries.get_queries_by_name()),
    ):
        subparsers.choices[name].add_argument(
            "name", choices=sorted(choices), metavar="name", help="one of %(choices)s"
        )
    return parser


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    now = datetime.now(timezone.utc)
    if args.command == "query":
        query = queries.get_queries_by_name()[args.name]
        run_date = args.taken_on or now.date()
        optional_kwargs = {
            "run": create_sandbox_run(run_date),
            "model_folder": args.model_folder,
        }
        kwargs = {
            name: value
            for name, value in optional_kwargs.items()
            if name in inspect.signature(query).parameters
        }
        return query(spark, args.snapshot, **kwargs)
    archive = Archive(spark, args.root)

    def create_run() -> Run:
        return Run(args.run_id, args.run_date, args.clock or now)

    def read_inventory() -> DataFrame | None:
        return (
            spark.read.parquet(args.inventory).select("path")
            if args.inventory
            else None
        )

    def read_requests() -> DataFrame:
        return spark.read.schema(to_ddl(REQUESTS_SCHEMA)).parquet(args.requests)

    match args.command:
        case "create-tables":
            archive.create_tables()
        case "import-snapshot":
            backfill.import_snapshot(archive, Snapshot(spark, args.snapshot))
        case "backfill":
            return backfill.replay_loads(archive, Snapshot(spark, args.snapshot).raw)
        case "load":
            optional_rules = (
                quality.get_future_date_rules(args.run_date)
                if args.future_dates
                else ()
            )
            load_delivery(
                archive, create_run(), (*quality.STANDARD_RULES, *optional_rules)
            )
        case "archive-documents":
            pdf_archival.archive_documents(archive, create_run(), read_inventory())
        case "housekeeping":
            housekeeping.keep_house(archive, create_run(), args.retention_days)
        case "weekly":
            weekly.run_week(
                archive, create_run(), args.retention_days, read_inventory()
            )
        case "stream-csv":
            load_files(
                archive, lambda: Run.starting_now(args.run_id), args.every
            ).awaitTermination()
        case "requeue":
            return pdf_archival.requeue_quarantined(archive, args.run_id).select(
                "path", "error"
            )
        case "relocate":
            pdf_archival.relocate_reconciled(archive, create_run())
        case "move-cold":
            cold_storage.move_cold_orders(archive, args.run_date, args.active_days)
        case "compact-failure-log":
            housekeeping.compact_failure_log(archive)
        case "compact-tables":
            for spec in CORE_TABLES:
                archive.table(spec).compact()
        case "expirable-files":
            return expirable_files(archive, timedelta(days=args.grace_days))
        case "plan-lifecycle":
            paths = list_files(
                spark, archive.folder, STORAGE_DIRS, stored_files.ARCHIVE_DEPTH + 1
            ).select("path")
            objects = filter_existing_files(paths, archive.folder).withColumnRenamed(
                "modified_at", "stored_at"
            )
            cutoff = now - timedelta(days=args.idle_days)
            return index.build_lifecycle_plan(
                objects, archive.read(PDF_INDEX), read_requests(), cutoff
            )
        case "repair-index":
            repair_index(archive, create_run(), read_inventory())
        case "erase":
            erase_customers(archive, create_run(), read_requests())
        case "pack":
            bundles.pack_stored_documents(archive, args.limit)
        case "audit-files":
            return stored_files.audit_files(archive, inventory=read_inventory())
        case "export":
            return export_orders(archive, read_requests())
        case "find-documents":
            return find_documents(archive, read_requests())
        case "find-orders":
            return find_orders(archive, read_requests())
        case "restore" if args.from_bundles:
            return bundles.restore_from_bundles(archive, read_requests())
        case "restore":
            return stored_files.restore_documents(archive, read_requests())
        case "report":
            return REPORTS[args.name](archive, now.date())
    return None
