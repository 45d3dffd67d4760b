"""Marts built from catalog tables, stored with a description of every column.

The sources are tables of a catalog database, found by name. The marts are stored as
catalog tables too, each column with a text that says what it holds, so that whoever
queries a mart finds the explanation beside the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.plans.marts import MART_NAMES, run_all_marts
from shopmarts.sources.readers import SourceSchemaError, schema_problems, source_path
from shopmarts.sources.schemas import LOAD_TIME, SOURCE_NAMES, SOURCE_SCHEMAS
from shopmarts.sources.store import TableStore

#: What each column of the marts holds.
MART_COLUMNS: dict[str, dict[str, str]] = {
    "fact_session": {
        "session_id": "Web session, as decimal text",
        "client_id": "Shopper of the session; the smallest id if its rows name several",
        "session_at_ts": "Earliest readable start time",
        "ip": "Address the shopper came from",
        "os": "Operating system of the shopper's device",
        "total_page_views": "Pages opened, repeats included",
        "unique_pages_viewed": "Different pages opened",
        "total_item_views": "Product events: views and cart changes",
        "unique_items_viewed": "Different products among the product events",
        "total_add_to_cart_quantity": "Units put into the cart, less negative corrections",
        "total_remove_from_cart_quantity": "Units taken out of the cart",
        "add_to_cart_events": "How often something was put into the cart",
        "remove_from_cart_events": "How often something was taken out of the cart",
        "first_item_view_at": "Time of the first product event",
        "last_item_view_at": "Time of the last product event",
        "has_page_view": "1 if a page was opened, else 0",
        "has_item_view": "1 if there is a product event, else 0",
        "has_add_to_cart": "1 if something was put into the cart, else 0",
    },
    "fact_order": {
        "order_id": "Order number",
        "session_id": "Web session that placed the order, as decimal text",
        "client_id": "Shopper of that session; the smallest id if there are several",
        "order_at_ts": "When the order was placed",
        "client_name": "Name given with the order",
        "payment_info": "Masked card or account number",
        "payment_method": "Way of payment as exported",
        "phone": "Phone number given with the order",
        "shipping_address": "Where the order was sent",
        "shipping_cost": "Shipping in dollars; empty where the export has no plain number",
        "state": "State in the shipping address, as exported",
        "tax_rate": "Sales tax as a share of 1",
        "unique_items_ordered": "Different products in the session's cart additions",
        "total_units_ordered": "Units in the session's cart additions",
        "avg_price_per_unit": "Mean price over the cart additions, not weighted by units",
        "gross_item_revenue": "Units times price over the cart additions",
        "returned_date": "Day of the first return",
        "is_refunded_flag": "1 if a return was refunded, else 0",
        "net_item_revenue": "Gross revenue, or 0 for a refunded order",
    },
    "dim_client": {
        "client_id": "Shopper; one row stands for sessions without a known one",
        "client_name": "Last in the alphabet of the names on the shopper's orders",
        "ip": "Address of the latest session",
        "os": "Operating system of the latest session",
        "first_session_at": "Start of the first session",
        "last_session_at": "Start of the latest session",
        "total_sessions": "Number of sessions",
        "first_order_at": "Time of the first order",
        "last_order_at": "Time of the latest order",
        "total_orders": "Number of orders, 0 if none",
    },
    "dim_sku": {
        "item_name": "Product name as tracked",
        "gross_units_sold": "Units on all order lines",
        "returned_units": "Units on refunded order lines",
        "net_units_sold": "Units on the other order lines",
        "avg_price_per_unit": "Mean price over all order lines, not weighted by units",
        "net_revenue": "Units times price over order lines that were not refunded",
    },
    "dim_employee": {
        "employee_id": "Employee number; repeated for people hired or leaving more than once",
        "hire_date": "Hire date as typed into the sheet",
        "quit_date": "Last day at work; empty for those still employed",
        "city": "City of the workplace",
        "annual_salary": "Yearly pay in dollars",
        "title": "Job title",
    },
    "dim_finance": {
        "finance_date": "Calendar day",
        "gross_revenue": "Revenue of the day's orders before refunds",
        "refunded_revenue": "Revenue of the day's orders that were refunded later",
        "net_revenue": "Revenue of the day's orders that were kept",
        "shipping_cost": "Shipping of the day's orders",
        "tech_tool_expense": "Expenses booked for tools and software",
        "warehouse_expense": "Expenses booked for the warehouse",
        "other_expense": "Expenses booked as other",
        "raw_hr_expense": "Expenses booked for staff",
        "active_employee_count": "People employed on the day",
        "estimated_payroll_expense": "A day's pay of everyone employed, a year's being 365 days' pay",
        "total_costs_booked": "Shipping and all booked expenses",
        "total_costs_estimated": "Shipping and expenses, with estimated pay in place of booked staff expenses",
        "booked_profit": "Net revenue less booked costs",
        "estimated_profit": "Net revenue less estimated costs",
    },
}


def register_sources(spark: SparkSession, source_dir: str, database: str) -> None:
    """Makes the source files of a folder tables of a catalog database, without copying them.

    A table of that name is pointed at the new folder.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in SOURCE_NAMES:
        table, location = f"{database}.{name}", source_path(source_dir, name)
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path=location, source="parquet")


def read_catalog_source(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """One source from the catalog, with its declared columns and types; the case of names doesn't matter.

    Raises SourceSchemaError if a column that the marts need is missing or of another type. The load time isn't needed.
    """
    table = spark.table(f"{database}.{name}" if database else name)
    needed = [f for f in SOURCE_SCHEMAS[name].fields if f.name != LOAD_TIME]
    problems = schema_problems(table.schema, type(table.schema)(needed))
    if problems:
        raise SourceSchemaError(f"{name} in the catalog: " + "; ".join(problems))
    stored = {c.lower(): c for c in table.columns}
    return table.select(*[F.col(f"`{stored[f.name]}`").cast(f.dataType).alias(f.name) for f in needed])


def publish_described_marts(spark: SparkSession, store: TableStore, database: str | None = None, as_of=None) -> DataFrame:
    """Builds and stores all marts from the catalog's sources, and returns the data dictionary.

    One row per column of a mart: mart, column_name, position, data_type, description as stored, and filled_rows, the rows
    that have a value there. Earlier contents of the marts are replaced.
    """
    sources = {name: read_catalog_source(spark, name, database) for name in SOURCE_NAMES}
    run_all_marts(spark, sources, store, as_of, descriptions=MART_COLUMNS)
    return reduce(DataFrame.unionByName, [describe_table(spark, name) for name in MART_NAMES])


def describe_table(spark: SparkSession, name: str) -> DataFrame:
    """The data dictionary of one catalog table, read in a single pass."""
    table = spark.table(name)
    columns = [
        F.struct(
            F.lit(name).alias("mart"),
            F.lit(f.name.lower()).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.lit(f.metadata.get("comment")).alias("description"),
            F.count(F.col(f"`{f.name}`")).alias("filled_rows"),
        )
        for position, f in enumerate(table.schema.fields, 1)
    ]
    return table.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))
