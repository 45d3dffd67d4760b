"""Building, storing and exposing the six marts in one run.

The marts form a small dependency graph: the daily finance mart reads the
order mart and the employee roster.  ``run_all_marts`` stores the marts in
dependency order and feeds finance the *stored* order mart and roster, so no
mart is computed twice and each Spark job's lineage starts at Parquet files.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopmarts.operators import cleaning
from shopmarts.operators.clients import dim_client
from shopmarts.operators.finance import DEFAULT_MAX_DAYS, daily_expense_pivot, daily_revenue, dim_finance_from_daily
from shopmarts.operators.orders import fact_order
from shopmarts.operators.products import dim_sku
from shopmarts.operators.sessions import fact_session
from shopmarts.operators.workforce import dim_employee
from shopmarts.sources.store import TableStore, materialize

MART_KEYS: dict[str, str] = {
    "fact_session": "session_id",
    "fact_order": "order_id",
    "dim_client": "client_id",
    "dim_sku": "item_name",
    "dim_employee": "employee_id",
    "dim_finance": "finance_date",
}
MART_NAMES = tuple(MART_KEYS)


def build_mart(name: str, src: dict[str, DataFrame], as_of=None, upstream: dict[str, DataFrame] | None = None) -> DataFrame:
    """Lazy plan of one mart from the raw sources.

    ``upstream`` may supply, for the finance mart, an already built
    ``dim_employee`` and either ``fact_order`` or its ``daily_revenue``, and
    ``daily_expenses``.
    """
    upstream = upstream or {}
    if name == "fact_session":
        return fact_session(src["web_sessions"], src["page_views"], src["item_views"])
    if name == "fact_order":
        return fact_order(src["web_orders"], src["web_sessions"], src["item_views"], src["order_returns"])
    if name == "dim_client":
        return dim_client(src["web_sessions"], src["web_orders"])
    if name == "dim_sku":
        return dim_sku(src["web_orders"], src["item_views"], src["order_returns"])
    if name == "dim_employee":
        return dim_employee(src["hr_joins"], src["hr_quits"])
    if name == "dim_finance":
        roster = upstream.get("dim_employee")
        if roster is None:
            roster = build_mart("dim_employee", src)
        revenue = upstream.get("daily_revenue")
        if revenue is None:
            orders = upstream.get("fact_order")
            revenue = daily_revenue(orders if orders is not None else build_mart("fact_order", src))
        expenses = upstream.get("daily_expenses")
        if expenses is None:
            expenses = daily_expense_pivot(cleaning.clean_expenses(src["expenses"]))
        return dim_finance_from_daily(revenue, expenses, roster, as_of, DEFAULT_MAX_DAYS)
    raise KeyError(name)


def build_marts(src: dict[str, DataFrame], as_of=None) -> dict[str, DataFrame]:
    """Lazy plans of all six marts; finance shares the order and roster plans."""
    marts = {n: build_mart(n, src) for n in MART_NAMES if n != "dim_finance"}
    marts["dim_finance"] = build_mart("dim_finance", src, as_of, marts)
    return marts


def publish_marts(marts: dict[str, DataFrame], store: TableStore) -> dict[str, str]:
    """Store every given mart with all its columns, replacing earlier contents; returns the version paths."""
    return {name: store.publish(name, df) for name, df in marts.items()}


def run_all_marts(spark: SparkSession, src: dict[str, DataFrame], store: TableStore, as_of=None, parallel: bool = True, descriptions: dict[str, dict[str, str]] | None = None) -> DataFrame:
    """Build and store all six marts; one row per mart with the number of rows stored.

    The five marts that read only sources are independent Spark jobs and are
    submitted concurrently; finance then reads the stored order mart (through
    its day-sized daily revenue) and the stored roster.  Each mart is replaced
    atomically (see :class:`TableStore`), so a run stopped part-way and started
    again ends with the same six tables.  ``descriptions`` may say, per mart,
    what its columns hold.
    """
    descriptions = descriptions or {}
    independent = [n for n in MART_NAMES if n != "dim_finance"]

    def store_one(name: str) -> DataFrame:
        store.publish(name, build_mart(name, src), descriptions=descriptions.get(name))
        return store.read(name)

    if parallel:
        with ThreadPoolExecutor(max_workers=len(independent)) as pool:
            stored = dict(zip(independent, pool.map(store_one, independent)))
    else:
        stored = {name: store_one(name) for name in independent}
    daily = materialize(spark, daily_revenue(stored["fact_order"]), "daily-revenue")
    finance = build_mart("dim_finance", src, as_of, {"daily_revenue": daily, "dim_employee": stored["dim_employee"]})
    store.publish("dim_finance", finance, descriptions=descriptions.get("dim_finance"))
    stored["dim_finance"] = store.read("dim_finance")
    rows = [(name, stored[name].count()) for name in MART_NAMES]
    return spark.createDataFrame(rows, T.StructType([T.StructField("mart", T.StringType()), T.StructField("row_count", T.LongType())]))


BASE_VIEWS = {
    "base_sessions": ("web_sessions", cleaning.clean_sessions),
    "base_page_views": ("page_views", cleaning.clean_page_views),
    "base_item_view": ("item_views", cleaning.clean_item_views),
    "base_orders": ("web_orders", cleaning.clean_orders),
    "base_returns": ("order_returns", cleaning.clean_returns),
    "base_expenses": ("expenses", cleaning.clean_expenses),
    "base_hr_joins": ("hr_joins", cleaning.clean_hr_joins),
    "base_hr_quits": ("hr_quits", cleaning.clean_hr_quits),
}
INTERMEDIATE_VIEWS = {
    "int_session": "fact_session",
    "int_order": "fact_order",
    "int_client": "dim_client",
    "int_sku": "dim_sku",
    "int_employee": "dim_employee",
    "int_finance": "dim_finance",
}


def register_views(src: dict[str, DataFrame], as_of=None) -> list[str]:
    """Expose the cleaned and intermediate results as temporary SQL views; no rows are stored."""
    names = []
    for view, (source, clean) in BASE_VIEWS.items():
        clean(src[source]).createOrReplaceTempView(view)
        names.append(view)
    marts = build_marts(src, as_of)
    for view, mart in INTERMEDIATE_VIEWS.items():
        marts[mart].createOrReplaceTempView(view)
        names.append(view)
    return names
