"""Build, inspect and query the mart from the command line."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date
from importlib import import_module
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rxmart import quality, tables
from rxmart.jobs import backfill, emissions, extract, landing, registry, setup
from rxmart.jobs.adjustments import adjust_counts
from rxmart.jobs.corrections import apply_corrections
from rxmart.jobs.refresh import CHANGES_ONLY, compute_monthly_control_totals, refresh
from rxmart.jobs.run_log import KINDS
from rxmart.mart import PublishedMart
from rxmart.plans.dimensions import CALENDAR_START
from rxmart.scope import Scope
from rxmart.session import build_session
from rxmart.sources import JdbcSource, ParquetSource, Source
from rxmart.sources.corrections import read_corrections
from rxmart.sources.landed import LandedSource, landed_table
from rxmart.sources.ranges import IDS_PER_BATCH
from rxmart.storage import Store, Table
from rxmart.storage.figures import Gate
from rxmart.storage.scratch import keeping_results
from rxmart.storage.store import MissingTableError
from rxmart.streaming.doctor_activity import follow_doctor_activity
from rxmart.streaming.documents_daily import follow_documents_daily
from rxmart.streaming.ingredient_monthly import follow_ingredient_monthly
from rxmart.streaming.peak_days import follow_peak_days
from rxmart.streaming.runner import read_feed
from rxmart.views import bundles, operations, workplaces
from rxmart.views.bundles import Bundle
from rxmart.views.serving import as_records, serve

_TABLES = {table.name: table for table in tables.REFRESHED_TABLES}

# Each stream with the source table whose layout its feed has.
_STREAMS = {
    "documents-daily": (follow_documents_daily, "document_changes"),
    "peak-days": (follow_peak_days, "document_changes"),
    "doctor-activity": (follow_doctor_activity, "issued_documents"),
    "ingredient-monthly": (follow_ingredient_monthly, "prescription_lines"),
}

_VIEWS = {
    "documents": lambda mart, args: bundles.documents_view(mart, _build_scope(args)),
    "doctors": lambda mart, args: bundles.doctors_view(
        mart, _build_scope(args), args.today
    ),
    "pool": lambda mart, args: bundles.pool_view(mart, _build_scope(args)),
    "audit": lambda mart, args: bundles.audit_view(
        mart, _build_scope(args), args.limit
    ),
    "doctor": lambda mart, args: bundles.build_doctor_view(
        mart, _get_required_arg(args, "doctor"), _build_scope(args)
    ),
    "doctor-day": lambda mart, args: bundles.build_doctor_day_view(
        mart, _get_required_arg(args, "doctor"), _get_required_arg(args, "day")
    ),
    "institution": lambda mart, args: bundles.build_institution_view(
        mart, _get_required_arg(args, "institution"), _build_scope(args)
    ),
    "unit": lambda mart, args: Bundle(
        doctors=lambda: workplaces.get_unit_doctors(
            mart, _get_required_arg(args, "unit"), _build_scope(args)
        )
    ),
    "filters": lambda mart, args: Bundle(
        options=lambda: operations.list_filter_options(mart)
    ),
    "loads": lambda mart, args: Bundle(
        runs=lambda: operations.recent_loads(mart.table(tables.LOAD_RUNS))
    ),
    "logins": lambda mart, args: Bundle(
        log=lambda: operations.recent_logins(mart.table(tables.ACCESS_LOG))
    ),
    "overview": lambda mart, args: bundles.overview(mart),
    "status": lambda mart, args: bundles.build_status_view(mart),
}


def _get_required_arg(args: Namespace, option: str) -> str:
    if getattr(args, option) is None:
        raise ValueError(f"this view needs --{option}")
    return getattr(args, option)


def _build_scope(args: Namespace) -> Scope:
    if args.last_days is not None:
        return Scope.last_days(
            args.last_days, args.end or args.today, args.state, args.type
        )
    return Scope(args.start, args.end, args.state, args.type)


def _build_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.mart, Gate(args.max_shrink_pct, args.max_violation_pct))


def _build_source(store: Store, args: Namespace) -> Source:
    if args.landed:
        return LandedSource(Store(store.spark, args.source))
    if not args.source.startswith("jdbc:"):
        return ParquetSource(store.spark, args.source)
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else None
    return JdbcSource(store.spark, args.source, args.jdbc_namespace, options)


def _print_results(**results: DataFrame) -> None:
    """Print result sets of the size of a dashboard panel as one JSON object."""
    _print_json({name: as_records(result) for name, result in results.items()})


def _print_json(content: object) -> None:
    print(json.dumps(content, ensure_ascii=False, indent=2))


def _print_load_metrics(store: Store, loaded: Sequence[Table]) -> None:
    """Print what was counted during the load, which takes no further scan."""
    status = quality.get_table_status(PublishedMart(store), loaded, recount=False)
    _print_results(
        tables=status, violations=quality.get_observed_violations(store, loaded)
    )


def _setup(store: Store, args: Namespace) -> None:
    """Create missing tables, migrate older layouts and seed the medication lookups."""
    for table in tables.ALL_TABLES:
        setup.migrate(store, table)
    setup.set_up(_build_source(store, args), store)


def _refresh(store: Store, args: Namespace) -> None:
    """Build and publish the mart."""
    only = [_TABLES[name] for name in args.only or _TABLES]
    options = args.since, args.kind, args.requested_by, args.calendar_start
    refresh(_build_source(store, args), store, args.today, only, *options)
    _print_load_metrics(store, only)


def _correct(store: Store, args: Namespace) -> None:
    """Apply the source's correction feeds to a mart that was built from its export."""
    source = _build_source(store, args)
    rebuilt = apply_corrections(source, store, read_corrections(source), args.today)
    _print_json({fact.name: sorted(months) for fact, months in rebuilt.items()})


def _adjust(store: Store, args: Namespace) -> None:
    """Add the source's correction feeds to the tables of sums, without rebuilding any month."""
    source = _build_source(store, args)
    adjusted = adjust_counts(source, store, read_corrections(source), args.batch)
    _print_json({"adjusted": [table.name for table in adjusted]})


def _land(store: Store, args: Namespace) -> None:
    """Copy the source in buckets to a folder of its own, for later jobs to read as --landed."""
    landing.land(_build_source(store, args), store, buckets=args.buckets)
    _print_load_metrics(
        store, [landed_table(name) for name in landing.OPERATIONAL_TABLES]
    )


def _backfill(store: Store, args: Namespace) -> None:
    """Check the main facts against the source month by month, and reload what is damaged."""
    options = (
        Scope(args.start, args.end),
        args.today,
        args.batch_ids,
        args.batches_per_leg,
    )
    _print_results(
        months=backfill.reconcile_and_backfill(
            _build_source(store, args), store, *options
        )
    )


def _emissions(store: Store, args: Namespace) -> None:
    """Bring the per-document fact up to date by rereading recent ids."""
    if args.full:
        emissions.load_all(
            _build_source(store, args), store, args.batch_ids, args.batches_per_leg
        )
    else:
        emissions.load_recent(
            _build_source(store, args), store, args.batch_ids, args.lookback
        )
    _print_load_metrics(store, [tables.EMISSIONS])


def _extract(store: Store, args: Namespace) -> None:
    """Copy the source's documents out in id ranges, carrying on where the last run stopped."""
    sizes = {"batch_ids": args.batch_ids, "batches_per_leg": args.batches_per_leg}
    extract.extract(
        _build_source(store, args), store, **sizes, equal_depth=args.equal_depth
    )
    _print_load_metrics(store, [extract.LANDED_DOCUMENTS])


def _registry(store: Store, args: Namespace) -> None:
    """Replace the drug registry with a CSV export."""
    print(json.dumps({"records": registry.load_registry_files(args.csv, store)}))


def _stream(store: Store, args: Namespace) -> None:
    """Keep a table current from Parquet files that arrive in a folder."""
    follow, layout = _STREAMS[args.name]
    feed = read_feed(store.spark, layout, args.feed, args.files_per_batch)
    follow(feed, _build_source(store, args), store, args.every).awaitTermination()


def _view(store: Store, args: Namespace) -> None:
    """Print the result sets of a dashboard page or drill-down."""
    served = serve(
        store, lambda mart: _VIEWS[args.name](mart, args), timeout=args.timeout
    )
    _print_json({name: result.value for name, result in served.items()})


def _check(store: Store, args: Namespace) -> None:
    """Summarise the mart and reconcile it with the source."""
    source = _build_source(store, args)
    mart = PublishedMart(store)
    _print_results(
        tables=quality.get_table_status(mart),
        daily_fact=quality.summarise_daily_fact(mart),
        months=compute_monthly_control_totals(mart),
        documents=quality.reconcile_documents(source, mart),
        specialties=quality.specialty_attribution(source, mart),
        pool=quality.get_pool_totals(mart),
        source_violations=quality.count_source_violations(source),
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write one of the standard reports to a new folder of Parquet files."""
    module, _, function = args.name.partition(".")
    try:
        report = getattr(import_module(f"rxmart.reports.{module}"), function)
    except (ImportError, AttributeError) as error:
        raise ValueError(f"there is no report {args.name} in rxmart.reports") from error
    report(spark, args.source).write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rxmart", description=__doc__)
    parser.add_argument(
        "--spark-log-level", default="ERROR", choices=["ERROR", "WARN", "INFO"]
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, reads_source: bool = True):
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(
            run=lambda spark, args: run(_build_store(spark, args), args), **vars(Gate())
        )
        sub.add_argument(
            "--mart", required=True, help="folder that holds the published tables"
        )
        if reads_source:
            sub.add_argument(
                "--source", required=True, help="folder of Parquet tables or JDBC URL"
            )
            sub.add_argument(
                "--jdbc-namespace", help="database schema that holds the tables"
            )
            sub.add_argument(
                "--jdbc-options", type=Path, help="JSON file of JDBC reader options"
            )
            sub.add_argument(
                "--landed", action="store_true", help="the source was made by `land`"
            )
            sub.add_argument(
                "--max-shrink-pct", type=float, help="refuse tables that shrink more"
            )
            sub.add_argument(
                "--max-violation-pct", type=float, help="or that break a rule more"
            )
        return sub.add_argument

    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    batch = {"type": int, "default": IDS_PER_BATCH, "help": "ids per batch"}
    leg = {
        "type": int,
        "help": "batches between two publications; by default four per core",
    }
    command(_setup)
    command(_check)

    option = command(_refresh)
    option(
        "--only",
        nargs="+",
        choices=_TABLES,
        metavar="TABLE",
        help="build just these tables",
    )
    option(
        "--since",
        **day,
        help="rebuild from its month on, and older months that changed",
    )
    changes_only = {"action": "store_const", "const": CHANGES_ONLY, "dest": "since"}
    option(
        "--changed",
        **changes_only,
        help="rebuild only the months that a change reaches",
    )
    option(
        "--calendar-start",
        **day,
        default=CALENDAR_START,
        help="first day of the calendar",
    )
    option("--today", **day, help="last day of the calendar")
    option("--kind", choices=KINDS, default=KINDS[0], help="for the run log")
    option("--requested-by", help="for the run log")

    option = command(_correct)
    option("--today", **day, help="last day of the calendar")

    option = command(_adjust)
    option(
        "--batch",
        required=True,
        help="a name for these corrections, so that they count once",
    )

    option = command(_land)
    option(
        "--buckets",
        type=int,
        help="files per table; by default one per shuffle partition",
    )

    option = command(_backfill)
    option(
        "--start", **day, help="first day of the history to check, and of the calendar"
    )
    option("--end", **day, help="last day of the history to check")
    option("--today", **day, help="last day of the calendar")
    option("--batch-ids", **batch)
    option("--batches-per-leg", **leg)

    option = command(_emissions)
    option("--full", action="store_true", help="load every id, or resume doing so")
    option("--batch-ids", **batch)
    option("--batches-per-leg", **leg)
    option(
        "--lookback",
        type=int,
        default=emissions.LOOKBACK_BATCHES,
        help="batches to reread",
    )

    option = command(_extract)
    option(
        "--equal-depth",
        action="store_true",
        help="cut even dense ids at their quantiles",
    )
    option("--batch-ids", **batch)
    option("--batches-per-leg", **leg)

    option = command(_registry, reads_source=False)
    option("--csv", required=True, help="file, folder or glob of the Latin-1 export")

    option = command(_stream)
    option("name", choices=_STREAMS)
    option("--feed", required=True, help="folder in which files arrive")
    option("--files-per-batch", type=int)
    option(
        "--every", help="interval such as '5 minutes'; without it, stop when drained"
    )

    option = command(_view, reads_source=False)
    option("name", choices=_VIEWS)
    option("--start", **day)
    option("--end", **day)
    option(
        "--last-days",
        type=int,
        help="start this many days before the end, or before today",
    )
    option("--today", **day, default=date.today())
    option("--state")
    option("--type", type=int, help="document type code")
    option("--limit", help="rows per audit ranking")
    option("--doctor", help="doctor id")
    option("--unit", type=int, help="unit id")
    option("--timeout", type=float, help="seconds after which the page is cancelled")
    option("--day", metavar="YYYY-MM-DD")
    option("--institution", help="UNIDADE:<unit id>, CNES:<facility code> or digits")

    report = commands.add_parser(
        "report", help=_report.__doc__, description=_report.__doc__
    )
    report.set_defaults(run=_report)
    report.add_argument(
        "name", help="module and function, such as triage.issuing_bursts"
    )
    report.add_argument("--source", required=True, help="folder of Parquet tables")
    report.add_argument("--output", required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rxmart").setLevel(logging.INFO)
    try:
        with keeping_results():
            args.run(
                build_session(settings={"spark.log.level": args.spark_log_level}), args
            )
    except (ValueError, MissingTableError, AnalysisException) as error:
        parser.exit(2, f"rxmart: {error}\n")
