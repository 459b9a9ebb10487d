"""Command-line interface: `python -m refinery <command>`. Exits with status 1 if a load fails."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from refinery import model
from refinery.catalog import named_queries
from refinery.gold.star import gold_summary, load_gold
from refinery.identity.master import build_master
from refinery.incremental.customers import (
    customer_changes,
    maintain_customer_keys,
    merge_customers,
)
from refinery.incremental.products import merge_products
from refinery.incremental.sales import maintain_daily_sales, merge_orders
from refinery.incremental.weekly import load_weekly
from refinery.plans import bronze, deliveries, erasure, publish, refresh, silver
from refinery.plans.steps import LoadFailedError, results_to_df
from refinery.quality import impact, suite
from refinery.quality.sales import quarantine_sales
from refinery.session import build_session, current_time
from refinery.snapshot import Snapshot, viewing
from refinery.sources.merged import MergedLayer
from refinery.sources.warehouse import Warehouse
from refinery.streaming import jobs
from refinery.streaming.sinks import await_all

STREAMS = ("sales", "customers", "products", "quality", "countries")

ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse"},
    "source": {"help": "folder with the text extracts"},
    "feeds": {"help": "folder with typed Parquet feeds"},
    "folder": {"help": "a loaded warehouse, or a raw Parquet export"},
    "query": {
        "choices": named_queries(),
        "metavar": "query",
        "help": "a name that `queries` lists",
    },
    "ids": {"help": "Parquet table with a column cst_id"},
    "job": {"choices": STREAMS},
    "statement": {"help": "SQL over views named <layer>_<table>"},
    "layer": {"choices": model.LAYERS, "help": "reset this layer only"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "the clock of the run (default: now)",
    },
    "max_rejects": {
        "type": int,
        "help": "fail an extract with more bad lines than this (default: never)",
    },
    "allowed_share": {
        "type": Fraction,
        "help": "findings per row that a table may have (default: 0.02)",
    },
    "rejects": {
        "action": "store_true",
        "help": "list the lines that a load would set aside instead",
    },
    "only": {
        "metavar": "CHECK",
        "help": "list this check's findings instead of the report",
    },
    "every": {
        "metavar": "INTERVAL",
        "help": 'keep running at an interval such as "1 minute"',
    },
    "merged": {
        "action": "store_true",
        "help": "read the silver tables as the batches have left them",
    },
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the product models train on versions before this day",
    },
    "history_from": {
        "type": date.fromisoformat,
        "help": "the volume model trains on orders from this day on",
    },
    "first_day": {
        "type": date.fromisoformat,
        "help": "start of the period that a report or forecast covers",
    },
    "last_day": {"type": date.fromisoformat, "help": "end of that period"},
}


def init(warehouse: Warehouse, layer: str | None = None) -> DataFrame:
    """Drop all tables and their data, then create empty bronze and silver tables."""
    if layer:
        warehouse.reset_layer(layer)
    else:
        warehouse.reset()
    return warehouse.describe()


def describe(warehouse: Warehouse) -> DataFrame:
    """List the tables and columns of the bronze, silver and gold layers."""
    return warehouse.describe()


def inventory(warehouse: Warehouse) -> DataFrame:
    """List all stored tables, including user-created ones, with row counts and load times."""
    return warehouse.inventory()


def inspect_files(spark: SparkSession, source: str, rejects: bool = False) -> DataFrame:
    """Validate the headers and row structure of source files without loading them."""
    lines = deliveries.read_extract_lines(spark, source)
    return deliveries.find_rejects(lines) if rejects else deliveries.check_files(lines)


def load_bronze(
    warehouse: Warehouse, source: str, max_rejects: int | None = None
) -> DataFrame:
    """Reload the bronze tables from the text extracts."""
    return results_to_df(
        warehouse, bronze.load_bronze(warehouse, source, max_rejects=max_rejects)
    )


def load_silver(warehouse: Warehouse, as_of: datetime | None = None) -> DataFrame:
    """Rebuild the silver tables from the bronze layer."""
    return silver.summarize_silver_load(warehouse, silver.load_silver(warehouse, as_of))


def publish_silver(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    allowed_share: Fraction = publish.MAX_VIOLATION_RATIO,
) -> DataFrame:
    """Rebuild the silver tables and publish only those that pass the quality checks."""
    return publish.publish_silver(warehouse, as_of, allowed_share=allowed_share)


def build_gold(warehouse: Warehouse, merged: bool = False) -> DataFrame:
    """Rebuild the star schema and the customer history."""
    return gold_summary(
        warehouse,
        load_gold(warehouse, silver=MergedLayer(warehouse) if merged else None),
    )


def check(
    warehouse: Warehouse,
    as_of: datetime | None = None,
    only: str | None = None,
    merged: bool = False,
) -> DataFrame:
    """Run the sixteen quality checks on a loaded warehouse."""
    as_of = as_of or current_time(warehouse.spark)
    tables = MergedLayer(warehouse) if merged else warehouse
    return (
        suite.run_check(tables, only, as_of)
        if only
        else suite.build_quality_report(tables, as_of)
    )


def set_aside(warehouse: Warehouse, as_of: datetime | None = None) -> None:
    """Rebuild the audit tables for accepted sales, quarantined sales and discarded customer rows."""
    quarantine_sales(warehouse, warehouse.read(model.RAW_SALES), as_of)
    warehouse.replace(
        model.CUSTOMER_DISCARDS,
        impact.find_discarded_customers(warehouse.read(model.RAW_CUSTOMERS)),
    )


def refresh_all(
    warehouse: Warehouse,
    source: str,
    as_of: datetime | None = None,
    max_rejects: int | None = None,
) -> DataFrame:
    """Reset the warehouse, load bronze and silver, and run the quality checks."""
    return refresh.refresh(warehouse, source, as_of, max_rejects=max_rejects)


def resume(warehouse: Warehouse, source: str | None) -> DataFrame:
    """Resume the last load with its original settings, skipping completed tables."""
    return results_to_df(warehouse, refresh.resume(warehouse, source))


def merge(warehouse: Warehouse, feeds: str) -> None:
    """Apply pending batches to the merged tables, which are initialized from the bronze layer."""
    read_feed = Snapshot(warehouse.spark, feeds).read
    customers = warehouse.read(model.RAW_CUSTOMERS)
    sales = warehouse.read(model.RAW_SALES)
    customer_batches = read_feed(model.CUSTOMER_BATCHES)
    sales_batches = read_feed(model.SALES_BATCHES)
    merge_customers(warehouse, customers, customer_batches)
    merge_products(
        warehouse, warehouse.read(model.RAW_PRODUCTS), read_feed(model.PRODUCT_BATCHES)
    )
    merge_orders(warehouse, sales, sales_batches)
    maintain_daily_sales(warehouse, sales, sales_batches)
    maintain_customer_keys(warehouse, customers, sales, customer_batches, sales_batches)


def weekly(
    warehouse: Warehouse, feeds: str, as_of: datetime | None = None
) -> DataFrame:
    """Process pending batches through the silver layer, quality checks and star schema."""
    load_weekly(warehouse, Snapshot(warehouse.spark, feeds), as_of)
    return warehouse.read(model.WEEKLY_LOG).orderBy("batch_date", "stage", "name")


def master(warehouse: Warehouse) -> None:
    """Rebuild each person's master record and the mapping from customer IDs to master records."""
    build_master(warehouse)


def erase(warehouse: Warehouse, ids: str) -> DataFrame:
    """Permanently delete customers from all tables, retaining their sales without a customer reference."""
    return erasure.erase_customers(warehouse, warehouse.spark.read.parquet(ids))


def compact(warehouse: Warehouse) -> None:
    """Compact the merged tables for faster reads. Must not run concurrently with a merge or stream."""
    for table in model.MAINTAINED_TABLES:
        warehouse.versioned(table).compact()


def compare_customers(warehouse: Warehouse, feeds: str) -> DataFrame:
    """Save and list the customers that the next full extract would insert, update or delete."""
    next_extract = Snapshot(warehouse.spark, feeds).read(model.NEXT_CUSTOMERS)
    warehouse.replace(
        model.CUSTOMER_CHANGES,
        customer_changes(warehouse.read(model.RAW_CUSTOMERS), next_extract),
    )
    return warehouse.read(model.CUSTOMER_CHANGES)


def watch(warehouse: Warehouse, source: str, every: str | None = None) -> None:
    """Append each unprocessed extract file to its bronze table."""
    await_all(jobs.ingest_extracts(warehouse, source, every))


def stream(
    job: str, warehouse: Warehouse, feeds: str, every: str | None = None
) -> None:
    """Run a streaming job that updates one table from a typed file feed."""
    read_stream = Snapshot(warehouse.spark, feeds).stream
    start_job, source_table, static_tables = {
        "sales": (jobs.append_clean_sales, model.RAW_SALES, []),
        "customers": (jobs.keep_latest_customers, model.RAW_CUSTOMERS, []),
        "products": (jobs.keep_product_validity, model.RAW_PRODUCTS, []),
        "quality": (jobs.monitor_sales_quality, model.RAW_SALES, []),
        "countries": (
            jobs.keep_country_sales,
            model.SALES_BATCHES,
            [model.CUSTOMERS, model.LOCATIONS],
        ),
    }[job]
    await_all(
        [
            start_job(
                warehouse,
                read_stream(source_table),
                *map(warehouse.read, static_tables),
                every,
            )
        ]
    )


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL query on the warehouse."""
    warehouse.register_views()
    return warehouse.spark.sql(statement)


def run(
    spark: SparkSession,
    query: str,
    folder: str,
    as_of: datetime | None = None,
    merged: bool = False,
    cutoff: date | None = None,
    history_from: date | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run a named check, profile, report or model on a folder without modifying it."""
    query_fn = named_queries()[query]
    date_options = {
        "cutoff": cutoff,
        "history_from": history_from,
        "first_day": first_day,
        "last_day": last_day,
    }
    query_kwargs = {name: value for name, value in date_options.items() if value}
    if (
        unsupported := query_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise SystemExit(f"{query} takes no {', '.join(sorted(unsupported))}")
    with viewing(as_of, merged):
        return query_fn(spark, folder, **query_kwargs)


def queries() -> None:
    """List the named queries."""
    for name, query in named_queries().items():
        print(f"{name:28}{inspect.getdoc(query)}")


COMMANDS: dict[str, Callable] = {
    "init": init,
    "describe": describe,
    "inventory": inventory,
    "inspect": inspect_files,
    "load-bronze": load_bronze,
    "load-silver": load_silver,
    "publish-silver": publish_silver,
    "load-gold": build_gold,
    "check": check,
    "set-aside": set_aside,
    "refresh": refresh_all,
    "resume": resume,
    "merge": merge,
    "weekly": weekly,
    "master": master,
    "erase": erase,
    "compact": compact,
    "compare": compare_customers,
    "watch": watch,
    "stream": stream,
    "sql": sql,
    "run": run,
    "queries": queries,
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per function in `COMMANDS`. Parameters with defaults become options."""
    parser = argparse.ArgumentParser(
        prog="refinery", description="A layered warehouse for CRM and ERP extracts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        signature = inspect.signature(handler)
        for key, parameter in signature.parameters.items():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{key.replace('_', '-')}",
                    default=parameter.default,
                    **ARGUMENTS[key],
                )
            elif key != "spark":
                subparser.add_argument(
                    key,
                    nargs="?" if "None" in parameter.annotation else None,
                    **ARGUMENTS[key],
                )
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=100,
                metavar="ROWS",
                help="rows to print otherwise",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = vars(build_parser().parse_args(argv))
    handler = COMMANDS[options["command"]]
    parameters = inspect.signature(handler).parameters
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("refinery").setLevel(logging.INFO)
    if parameters:
        options["spark"] = build_session()
    if "warehouse" in parameters:
        options["warehouse"] = Warehouse(options["spark"], options["warehouse"])

    try:
        result = handler(**{key: options[key] for key in parameters})
    except LoadFailedError as error:
        print(error, file=sys.stderr)
        return 1
    if options.get("output"):
        result.write.parquet(options["output"])
    elif result is not None:
        result.show(options["show"], truncate=False)
    return 0
