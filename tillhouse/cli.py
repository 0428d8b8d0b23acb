"""Load, maintain and query a shop's lakehouse."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.plans import (
    compaction,
    corrections,
    gold,
    history,
    incremental,
    merges,
    notices,
)
from tillhouse.plans.shop import StoredShop
from tillhouse.pricing.margins import publish_margins
from tillhouse.quality import rejects
from tillhouse.registry import all_queries, lakehouse_queries
from tillhouse.reporting.dashboard import publish_wide_sales
from tillhouse.session import build_session, scratch_space
from tillhouse.sources import schemas
from tillhouse.sources.lakehouse import SALES_QUARANTINE, Lakehouse
from tillhouse.sources.landing import Landing
from tillhouse.sources.raw import RawData
from tillhouse.sources.tables import TableSpec
from tillhouse.streaming import best_sellers, live_pricing, sales, stock
from tillhouse.streaming.runner import read_feed

_HISTORY_FILES = ("sales.parquet", "raw_sales.parquet")

# For each live table: the stream that keeps it, and the feeds that the stream reads.
_LIVE_TABLES = {
    sales.DISTINCT_SALES.name: (sales.stream_distinct_sales, ["landing"]),
    sales.CATEGORY_WINDOWS.name: (sales.stream_window_totals, ["landing"]),
    best_sellers.SALES_COUNTERS.name: (best_sellers.stream_sales_counters, ["landing"]),
    stock.DEPLETION_ALERTS.name: (stock.stream_depletion_alerts, ["landing"]),
    stock.CURRENT_STOCK.name: (stock.stream_current_stock, ["counts"]),
    live_pricing.LIVE_PRICED_SALES.name: (
        live_pricing.stream_live_prices,
        ["landing", "counts"],
    ),
}


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _open_lakehouse(args: Namespace) -> Lakehouse:
    return Lakehouse(_get_session(), args.lake, args.database, args.camel_case)


def _open_landing(args: Namespace) -> Landing:
    landing = Landing(_get_session(), args.landing, args.pattern)
    if not getattr(args, "files", None) and any(map(landing.has, _HISTORY_FILES)):
        raise SystemExit(
            f"{args.landing} holds the history too. Name new files with --pattern."
        )
    return landing


def _read_sales_stream(args: Namespace) -> DataFrame:
    landing = _open_landing(args)
    return read_feed(
        landing.spark, landing.folder.uri, schemas.SALES, pattern=landing.pattern
    )


def _read_inventory_stream(args: Namespace) -> DataFrame:
    return read_feed(_get_session(), args.counts, schemas.INVENTORY_UPDATES)


def _read(path: str, schema: StructType) -> DataFrame:
    rows = _get_session().read.parquet(path)
    schemas.validate_schema(schema, rows.schema)
    return schemas.normalize_column_names(rows).to(schema)


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _history(args: Namespace) -> None:
    """Load the raw history through bronze and silver to gold, replacing what was there."""
    lake = _open_lakehouse(args)
    history.load_history(RawData(lake.spark, args.raw), lake)
    history.control_totals(lake).show(truncate=False)


def _load(args: Namespace) -> None:
    """Append landed sales files to silver, each only once, and refresh daily gold."""
    lake = _open_lakehouse(args)
    landing = _open_landing(args)
    if args.files:
        loaded = incremental.load_sales_files(
            lake, landing, args.files, args.new_columns, args.reload
        )
        print(f"Loaded {len(loaded)} of {len(args.files)} files.")
    elif args.reload:
        raise SystemExit("Name the files to --reload.")
    else:
        landed = landing.listing()
        n_loaded = notices.load_notified_files(
            lake, landing, landed, new_columns=args.new_columns
        )
        print(f"Loaded {n_loaded} of {landed.count()} files.")


def _watch(args: Namespace) -> None:
    """Stream sales files into silver and daily gold as they land, or as they are announced."""
    lake = _open_lakehouse(args)
    if args.notices:
        arrivals = read_feed(lake.spark, args.notices, schemas.FILE_ARRIVALS)
        stream = sales.stream_from_file_notifications(
            lake, _open_landing(args), arrivals, args.every
        )
    else:
        stream = sales.stream_into_silver(lake, _open_landing(args), args.every)
    stream.awaitTermination()


def _follow(args: Namespace) -> None:
    """Keep one of the live tables up to date from arriving sales or stock counts."""
    start, needed = _LIVE_TABLES[args.table]
    if missing := [f"--{feed}" for feed in needed if not getattr(args, feed)]:
        raise SystemExit(f"{args.table} needs {' and '.join(missing)}.")
    feeds = [
        _read_sales_stream(args) if feed == "landing" else _read_inventory_stream(args)
        for feed in needed
    ]
    start(_open_lakehouse(args), *feeds, every=args.every).awaitTermination()


def _restock(args: Namespace) -> None:
    """Merge stock counts into silver and refresh the risk table."""
    lake = _open_lakehouse(args)
    counts = _read(args.counts, schemas.INVENTORY_UPDATES)
    merges.upsert_inventory(lake, counts)
    if args.reprice:
        print(f"Repriced {corrections.reprice_sales(lake, counts).count()} sales.")


def _relist(args: Namespace) -> None:
    """Merge catalog changes into silver, and recover the quarantined sales that they price."""
    lake = _open_lakehouse(args)
    merges.upsert_products(lake, _read(args.changes, schemas.PRODUCT_UPDATES))
    if lake.open(SALES_QUARANTINE).exists:
        print(f"Recovered {corrections.recover_quarantined_sales(lake).count()} sales.")


def _quarantine(args: Namespace) -> None:
    """Count the sales that the loads have refused, by reason."""
    rejects.quarantine_history(_open_lakehouse(args)).groupBy("reason").count().show(
        truncate=False
    )


def _gold(args: Namespace) -> None:
    """Bring the gold tables up to date with silver."""
    lake = _open_lakehouse(args)
    gold.refresh_sales_daily(lake, args.rebuild)
    gold.refresh_inventory_risk(lake)
    if args.wide:
        publish_wide_sales(lake, StoredShop(lake))
    if args.deliveries:
        deliveries = _read(args.deliveries, schemas.DELIVERIES)
        publish_margins(lake, StoredShop(lake).priced_sales, deliveries)


def _compact(args: Namespace) -> None:
    """Rewrite the small files that frequent loads leave behind."""
    lake = _open_lakehouse(args)
    target_bytes = args.file_mb * 2**20
    n_days, *_ = [
        compaction.compact(lake, spec, target_bytes) for spec in sales.LOAD_TABLES
    ]
    print(f"Compacted {n_days} days.")


def _show(args: Namespace) -> None:
    """Print rows of a stored table."""
    _open_lakehouse(args).read(args.table).show(args.rows)


def _query(args: Namespace) -> None:
    """Run a ready-made query on a folder of raw data, or a report or model on a lakehouse."""
    result = all_queries()[args.name](_get_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _publish(args: Namespace) -> None:
    """Run reports or models on the lakehouse, and store each there as `report_<name>`."""
    lake = _open_lakehouse(args)
    for name in args.names:
        lake.open(TableSpec(f"report_{name}")).replace(
            all_queries()[name](lake.spark, lake.root)
        )


def _queries(args: Namespace) -> None:
    """List the ready-made queries; those with a star also run on a lakehouse."""
    starred = lakehouse_queries()
    for name, query in all_queries().items():
        print(f"{name:30}{'*' if name in starred else ' '} {_get_doc_summary(query)}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable[[Namespace], None], on_lake: bool = True) -> Callable:
        name = run.__name__.lstrip("_")
        summary = _get_doc_summary(run)
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(run=run)
        add = options.add_argument
        if on_lake:
            add("--lake", required=True, help="root folder of the lakehouse")
            add("--database", help="catalog database in which to show the tables")
            add(
                "--camel-case",
                action="store_true",
                help="name its columns like DailyRevenue",
            )
        return add

    def add_landing(add: Callable, required: bool) -> None:
        add("--landing", required=required, help="folder in which sales files land")
        add("--pattern", default="*", help="their names, such as 'sales_incremental_*'")

    add = command(_history)
    add("--raw", required=True, help="folder with the five raw files")

    add = command(_load)
    add_landing(add, required=True)
    add(
        "--no-new-columns",
        dest="new_columns",
        action="store_false",
        help="ignore extra columns",
    )
    add(
        "--reload",
        action="store_true",
        help="append files again that were loaded before",
    )
    add("files", nargs="*", help="names of the files; by default all that have landed")

    add = command(_watch)
    add_landing(add, required=True)
    add(
        "--notices",
        help="folder in which arrival notices land; load only what they announce",
    )
    add("--every", help="interval such as '1 minute'; by default stop once caught up")

    add = command(_follow)
    add("table", choices=_LIVE_TABLES)
    add_landing(add, required=False)
    add("--counts", help="folder in which stock counts land")
    add("--every", help="interval such as '1 minute'; by default stop once caught up")

    add = command(_restock)
    add("counts", help="Parquet file or folder of stock counts")
    add(
        "--reprice",
        action="store_true",
        help="also reprice the stored sales of those days",
    )

    add = command(_relist)
    add("changes", help="Parquet file or folder of catalog changes")

    command(_quarantine)

    add = command(_gold)
    add(
        "--rebuild",
        action="store_true",
        help="sum every day anew instead of only what changed",
    )
    add(
        "--wide",
        action="store_true",
        help="also rewrite all sales with customer and supplier",
    )
    add(
        "--deliveries",
        help="also rewrite the daily margins, at the costs in this file or folder",
    )

    add = command(_compact)
    add(
        "--file-mb",
        type=int,
        default=128,
        help="size of the files to aim for, in megabytes",
    )

    add = command(_show)
    add("table", help="such as gold_sales_daily")
    add("--rows", type=int, default=20, help="number of rows to print")

    add = command(_query, on_lake=False)
    add(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that `queries` lists",
    )
    add(
        "--data",
        required=True,
        help="folder of raw data, or root folder of a lakehouse",
    )
    add("--output", help="new folder for the whole result as Parquet")
    add("--rows", type=int, default=20, help="number of rows to print without --output")

    add = command(_publish)
    add(
        "names",
        nargs="+",
        choices=lakehouse_queries(),
        metavar="name",
        help="as in `queries`",
    )

    command(_queries, on_lake=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that the arguments name."""
    args = _build_parser().parse_args(argv)
    with nullcontext() if args.run is _queries else scratch_space(_get_session()):
        args.run(args)
