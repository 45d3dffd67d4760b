"""Declared schemas of the eight raw sources.

The loader lands each source as one Parquet table.  Every column may be NULL;
`_fivetran_synced` is the zone-less time at which the loader wrote the row and
is read only by freshness checks and incremental loads.
"""

from __future__ import annotations

from pyspark.sql import types as T

LOAD_TIME = "_fivetran_synced"

_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields] + [T.StructField(LOAD_TIME, _TS, True)])


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "web_sessions": _schema(
        ("session_id", T.LongType()),
        ("client_id", T.LongType()),
        ("session_at", T.StringType()),
        ("ip", T.StringType()),
        ("os", T.StringType()),
    ),
    "page_views": _schema(
        ("session_id", T.LongType()),
        ("page_name", T.StringType()),
    ),
    "item_views": _schema(
        ("session_id", T.LongType()),
        ("item_name", T.StringType()),
        ("item_view_at", _TS),
        ("add_to_cart_quantity", T.LongType()),
        ("remove_from_cart_quantity", T.LongType()),
        ("price_per_unit", T.DecimalType(18, 2)),
    ),
    "web_orders": _schema(
        ("order_id", T.StringType()),
        ("session_id", T.LongType()),
        ("client_name", T.StringType()),
        ("order_at", _TS),
        ("payment_method", T.StringType()),
        ("payment_info", T.StringType()),
        ("shipping_address", T.StringType()),
        ("shipping_cost", T.StringType()),
        ("state", T.StringType()),
        ("phone", T.StringType()),
        ("tax_rate", T.DoubleType()),
    ),
    "order_returns": _schema(
        ("order_id", T.StringType()),
        ("returned_at", T.DateType()),
        ("is_refunded", T.StringType()),
    ),
    "expenses": _schema(
        ("date", T.DateType()),
        ("expense_type", T.StringType()),
        ("expense_amount", T.StringType()),
    ),
    "hr_joins": _schema(
        ("employee_id", T.LongType()),
        ("hire_date", T.StringType()),
        ("city", T.StringType()),
        ("annual_salary", T.DecimalType(18, 2)),
        ("title", T.StringType()),
    ),
    "hr_quits": _schema(
        ("employee_id", T.LongType()),
        ("quit_date", T.DateType()),
    ),
}

SOURCE_NAMES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Planning sheets: read by single reports, not by the marts.
PLANNING_SCHEMAS: dict[str, T.StructType] = {
    "expense_budgets": _schema(
        ("budget_month", T.DateType()),
        ("expense_type", T.StringType()),
        ("city", T.StringType()),
        ("budget_amount", T.DecimalType(18, 2)),
    ),
}

# The four web tables are fed continuously; the sheet tables are synced less often.
WEB_SOURCES = ("web_sessions", "page_views", "item_views", "web_orders")

# Freshness thresholds per source, in days: (warn after, error after).
FRESHNESS_DAYS: dict[str, tuple[int, int]] = {
    "web_sessions": (1, 3),
    "page_views": (1, 3),
    "item_views": (1, 3),
    "web_orders": (1, 3),
    "expenses": (7, 14),
    "order_returns": (7, 14),
    "hr_joins": (30, 60),
    "hr_quits": (30, 60),
}
