"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

A job's options are the parameters of its function. A dataset is given as a table name, a Parquet
path, or "text:" followed by a directory of customer or transaction files. The result is printed,
and a failed job exits with status 1. Without a metastore, table definitions are persisted between
runs in the warehouse directory.
"""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import fields, is_dataclass
from datetime import UTC, date, datetime, time
from fractions import Fraction
from types import NoneType, UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quaywork.catalog.lasting import lasting_catalog
from quaywork.catalog.tables import catalog_is_in_memory, read_table
from quaywork.errors import JobError
from quaywork.models import ages, amount_limits, linkage, load_volume, payment, segments
from quaywork.operators import counting, partitions, reconcile
from quaywork.plans.audits import copies as copy_audits
from quaywork.plans.audits import (
    customer_files,
    inspection,
    profiles,
    sketches,
    transaction_files,
)
from quaywork.plans.audits import loads as load_audits
from quaywork.plans.customers import (
    changes,
    cycle,
    erasure,
    identity,
    refresh,
    snapshots,
)
from quaywork.plans.customers import loads as customer_loads
from quaywork.plans.history import cycle as history_cycle
from quaywork.plans.history import loads, maintenance, merges, reads
from quaywork.plans.reports import enrichment, spending
from quaywork.plans.transfers import copies, exports, migration, sync
from quaywork.progress import StepCallback, log_step
from quaywork.queries import run_query
from quaywork.session import JOB_SETTINGS, settings
from quaywork.sources.lines import read_lines
from quaywork.sources.transactions import list_load_dates, read_transaction_lines
from quaywork.storage.journal import Ledger
from quaywork.streaming import closing, customers, replica, totals, transactions
from quaywork.streaming.feed import StreamRun

COMMAND_GROUPS = {
    "transfer": "Copy files and tables between stores.",
    "customers": "Load, publish and track the daily customer drops.",
    "history": "Load and maintain the transaction history.",
    "audit": "Check and profile files, loads and copies.",
    "report": "Derive datasets for others to read.",
    "stream": "Load data continuously as it arrives.",
    "model": "Set limits, fill in lost values and link records.",
}
JOBS: dict[str, list[Callable]] = {
    "transfer": [
        copies.transfer_validated,
        copies.copy_inbound,
        copies.copy_outbound,
        copies.copy_backlog,
        sync.sync_folder,
        exports.export_table,
        exports.export_changed_dates,
        exports.export_number_ranges,
        migration.migrate_tables,
        migration.export_tables,
        migration.import_tables,
    ],
    "customers": [
        refresh.refresh_table,
        refresh.refresh_guarded,
        refresh.refresh_under_readers,
        cycle.run_cycle,
        snapshots.ingest_and_publish,
        snapshots.republish_drops,
        snapshots.restore_snapshot,
        customer_loads.load_with_quarantine,
        customer_loads.load_widening,
        customer_loads.backfill_drops,
        changes.seed_customers,
        changes.upsert_drops,
        changes.write_change_feed,
        changes.merge_versions,
        identity.group_identities,
        erasure.departed_customers,
        erasure.erase_customers,
    ],
    "history": [
        loads.load_day,
        history_cycle.run_history_cycle,
        loads.catch_up,
        loads.reload_dates,
        loads.attach_history,
        loads.file_by_sale_day,
        merges.append_new_only,
        merges.merge_corrections,
        maintenance.deduplicate,
        maintenance.compact_to_columnar,
        maintenance.archive_expired,
        maintenance.repair_replica,
        reads.read_latest_days,
        reads.preview_newest,
    ],
    "audit": [
        inspection.inspect_dataset,
        counting.preview,
        partitions.partition_sizes,
        counting.row_count,
        reconcile.reconcile_counts,
        copy_audits.reconcile_partitions,
        copy_audits.reconcile_rows,
        copy_audits.reconcile_columns,
        copy_audits.reconcile_snapshots,
        customer_files.audit_arrivals,
        customer_files.find_key_conflicts,
        customer_files.infer_layouts,
        customer_files.audit_export_fidelity,
        transaction_files.audit_parse_losses,
        transaction_files.load_repairing_quotes,
        transaction_files.draw_audit_sample,
        load_audits.audit_repeated_loads,
        load_audits.find_number_gaps,
        load_audits.find_orphans,
        load_audits.report_late_arrivals,
        profiles.measure_columns,
        profiles.profile_columns,
        profiles.score_drift,
        sketches.sketch_customers,
        sketches.estimate_customers,
        sketches.estimate_amount_percentiles,
        sketches.find_heavy_keys,
        sketches.summarise_numbers,
        sketches.screen_numbers,
    ],
    "report": [
        enrichment.publish_enriched,
        enrichment.customers_as_of_sale,
        spending.refresh_spending,
        spending.refresh_spending_from_files,
        spending.export_sales_rollup,
    ],
    "stream": [
        customers.ingest_customers,
        customers.upsert_customers,
        transactions.load_history,
        transactions.pass_on_once,
        totals.total_sale_days,
        totals.count_hourly_intake,
        replica.reconcile_continuously,
        closing.close_sale_days,
    ],
    "model": [
        amount_limits.derive_amount_limits,
        load_volume.flag_load_volumes,
        payment.train_cash_model,
        payment.score_cash,
        ages.impute_ages,
        segments.segment_customers,
        linkage.link_customers,
    ],
}

_ARGUMENT_PARSERS: dict[type, Callable[[str], Any]] = {
    str: str,
    int: int,
    float: float,
    Fraction: Fraction,
    date: date.fromisoformat,
    time: time.fromisoformat,
    datetime: datetime.fromisoformat,
    cycle.Run: cycle.Run.parse,
    # These two types need a SparkSession, so they stay strings until one is available.
    DataFrame: str,
    StructType: str,
}
_PREVIEW_ROWS = 20


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("quaywork").setLevel(logging.INFO)

    builder = SparkSession.builder.config(map=JOB_SETTINGS)
    spark = (builder.enableHiveSupport() if args.metastore else builder).getOrCreate()
    is_ephemeral = args.session_catalog or args.job is run_query
    persist_catalog = catalog_is_in_memory(spark) and not is_ephemeral
    with lasting_catalog(spark) if persist_catalog else nullcontext() as catalog:

        def on_step(step: str, subject: str) -> None:
            log_step(step, subject)
            if catalog:
                catalog.save()

        try:
            result = args.job(**_build_job_arguments(args, spark, on_step))
        except JobError as error:
            print(f"{type(error).__name__}: {error}", file=sys.stderr)
            return 1
        _report_result(result, args.output)
    return 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quaywork", description=__doc__)
    parser.add_argument(
        "--metastore", action="store_true", help="use the cluster's Hive metastore"
    )
    parser.add_argument(
        "--session-catalog",
        action="store_true",
        help="neither find nor keep tables of other runs",
    )
    parser.add_argument(
        "--output", help="write the resulting rows to this new Parquet folder"
    )
    group_subparsers = parser.add_subparsers(required=True, metavar="AREA")
    for group, jobs in JOBS.items():
        group_parser = group_subparsers.add_parser(group, help=COMMAND_GROUPS[group])
        job_subparsers = group_parser.add_subparsers(required=True, metavar="JOB")
        for job in jobs:
            _add_command(job_subparsers, job.__name__.replace("_", "-"), job)
    _add_command(group_subparsers, "query", run_query)
    return parser


def _add_command(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    command = subparsers.add_parser(
        name,
        help=summary,
        description=description.replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    command.set_defaults(job=job)
    now = datetime.now(UTC).replace(tzinfo=None)
    time_defaults = {"run_ts": now, "run_date": now.date(), "load_dt": now.date()}

    for param in inspect.signature(job).parameters.values():
        param_type = _unwrap_optional_type(param)
        flag = "--" + param.name.replace("_", "-")
        default = time_defaults.get(param.name, param.default)
        if param_type is StreamRun:
            command.add_argument(
                "--checkpoint", required=True, help="folder of saved progress"
            )
            command.add_argument("--files-per-batch", type=int)
            command.add_argument("--interval", help='keep running, as in "1 minute"')
        elif param_type is bool:
            command.add_argument(flag, action="store_true")
        elif param_type not in (SparkSession, Ledger) and param.name != "on_step":
            is_list = get_origin(param_type) is list
            required = default is param.empty
            command.add_argument(
                flag,
                type=_ARGUMENT_PARSERS[
                    get_args(param_type)[0] if is_list else param_type
                ],
                nargs="+" if is_list else None,
                required=required,
                default=default,
                help=(
                    None
                    if required or param_type is StructType
                    else "default: %(default)s"
                ),
            )


def _unwrap_optional_type(param: inspect.Parameter) -> type:
    """Return a parameter's annotated type with any ``| None`` removed."""
    if isinstance(param.annotation, UnionType):
        return next(
            member for member in get_args(param.annotation) if member is not NoneType
        )
    return param.annotation


def _build_job_arguments(
    args: argparse.Namespace, spark: SparkSession, on_step: StepCallback
) -> dict:
    job_kwargs = {}
    for name, param in inspect.signature(args.job).parameters.items():
        param_type = _unwrap_optional_type(param)
        value = getattr(args, name, param.default)
        if param_type is SparkSession:
            value = spark
        elif param_type is StreamRun:
            trigger_options = args.files_per_batch, args.interval
            value = StreamRun(args.checkpoint, *trigger_options, on_step)
        elif name == "on_step":
            value = on_step
        elif param_type is DataFrame:
            value = _read_dataset(spark, value)
        elif param_type is StructType and isinstance(value, str):
            value = StructType.fromDDL(value)
        job_kwargs[name] = value
    return job_kwargs


def _read_dataset(spark: SparkSession, name: str) -> DataFrame:
    if name.startswith("text:"):
        directory = name.removeprefix("text:")
        reader = (
            read_transaction_lines if list_load_dates(spark, directory) else read_lines
        )
        return reader(spark, directory)
    if "/" not in name:
        return read_table(spark, name)
    # Load dates are strings everywhere, so partition discovery must not infer them as dates.
    with settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return spark.read.parquet(name)


def _report_result(result: Any, output_path: str | None) -> None:
    """Print a job result as JSON. DataFrames are written to ``output_path``, or else previewed."""

    def serialize(value: Any) -> Any:
        if isinstance(value, DataFrame):
            if output_path:
                value.write.parquet(output_path)
            else:
                value.show(_PREVIEW_ROWS, truncate=False)
            return output_path
        if is_dataclass(value):
            return {
                field.name: serialize(getattr(value, field.name))
                for field in fields(value)
            }
        if isinstance(value, dict):
            return {str(key): serialize(item) for key, item in value.items()}
        return [serialize(item) for item in value] if isinstance(value, list) else value

    if (payload := serialize(result)) is not None:
        print(json.dumps(payload, default=str))
