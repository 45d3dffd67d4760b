"""Runnable jobs: one function per query, each taking a session and the folder of raw sources.

``source_dir`` holds the eight raw tables as ``<name>.parquet``.  Jobs that
store results write them through :class:`~shopmarts.sources.store.TableStore`
under the session's store root and return the stored rows; the others return
a lazy DataFrame.

Reports run up to today, and freshness is judged now. Another day or time can be
given as an argument, or for a whole session as ``spark.shopmarts.asOf`` (calendar
cap and roster day) and ``spark.shopmarts.now`` (the freshness clock).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import cleaning, clusters, models
from shopmarts.operators import carts as ct
from shopmarts.operators import clients as cl
from shopmarts.operators import finance as fin
from shopmarts.operators import orders as od
from shopmarts.operators import products as pr
from shopmarts.operators import quality as qa
from shopmarts.operators import recommendations as rc
from shopmarts.operators import reports as rp
from shopmarts.operators import restatements as rs
from shopmarts.operators import sequences as sq
from shopmarts.operators import sessions as se
from shopmarts.operators import workforce as wf
from shopmarts.plans import activity, catalog, erasure, incremental
from shopmarts.plans import marts as mt
from shopmarts.plans.landing import land_sources
from shopmarts.sources import read_source, read_sources, source_path
from shopmarts.sources.store import TableStore, materialize
from shopmarts.streaming import carts as cart_streams
from shopmarts.streaming import marts as streams


def report_day(spark: SparkSession, as_of: str | None = None) -> str:
    """Calendar cap and roster day: the one given, that of the session's settings, or today."""
    return as_of or spark.conf.get("spark.shopmarts.asOf", None) or _evaluate(spark, F.current_date())


def clock(spark: SparkSession, now: str | None = None) -> str:
    """Time at which freshness is judged: the one given, that of the session's settings, or now."""
    return now or spark.conf.get("spark.shopmarts.now", None) or _evaluate(spark, F.localtimestamp())


def _evaluate(spark: SparkSession, value: Column) -> str:
    return spark.range(1).select(value.cast("string")).first()[0]


def _src(spark: SparkSession, source_dir: str, *names: str) -> dict[str, DataFrame]:
    return read_sources(spark, source_dir, names)


def _one(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return read_source(spark, source_path(source_dir, name), name)


def _publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark)
    store.publish(name, df)
    return store.read(name)


# Cleaning -----------------------------------------------------------------


def clean_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned session rows: the id as text, the start time still text, duplicates kept."""
    return cleaning.clean_sessions(_one(spark, source_dir, "web_sessions"))


def clean_page_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned page-view rows: session id as text and the page name as given."""
    return cleaning.clean_page_views(_one(spark, source_dir, "page_views"))


def clean_item_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned item-view rows with typed quantities and prices and the view time renamed."""
    return cleaning.clean_item_views(_one(spark, source_dir, "item_views"))


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned, de-duplicated order rows with lenient shipping-cost parsing."""
    return cleaning.clean_orders(_one(spark, source_dir, "web_orders"))


def clean_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned return rows: order id, return date and the raw refund word."""
    return cleaning.clean_returns(_one(spark, source_dir, "order_returns"))


def clean_expenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned expenses; kept rows whose amount does not parse are stored as a quarantine table."""
    raw = _one(spark, source_dir, "expenses")
    TableStore(spark).publish("expense_amount_rejects", cleaning.expense_amount_rejects(raw))
    return cleaning.clean_expenses(raw)


def expense_amount_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine of expense rows whose amount cannot become a number, stored and returned."""
    return _publish(spark, "expense_amount_rejects", cleaning.expense_amount_rejects(_one(spark, source_dir, "expenses")))


def clean_hr_joins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned hire rows with the hire date taken from the first date-shaped substring."""
    return cleaning.clean_hr_joins(_one(spark, source_dir, "hr_joins"))


def clean_hr_quits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned quit rows: employee id and quit date."""
    return cleaning.clean_hr_quits(_one(spark, source_dir, "hr_quits"))


# Session, order, client and product building blocks -----------------------


def canonical_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per session with the column-wise smallest client, parsed time, IP and OS."""
    return se.canonical_sessions(_one(spark, source_dir, "web_sessions"))


def session_page_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session id in the page views: view count and distinct page names."""
    return se.session_page_metrics(_one(spark, source_dir, "page_views"))


def session_item_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session id in the item views: views, distinct items, cart quantities and events, view span."""
    return se.session_item_metrics(_one(spark, source_dir, "item_views"))


def order_return_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order id in the returns: earliest return date and the refund flag."""
    return od.returns_by_order(_one(spark, source_dir, "order_returns"))


def session_baskets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session: distinct items, units, mean unit price and gross revenue of cart additions."""
    return od.session_baskets(_one(spark, source_dir, "item_views"))


def enriched_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders joined to every session row, the basket and the return status, before one row per order is kept."""
    s = _src(spark, source_dir, "web_orders", "web_sessions", "item_views", "order_returns")
    return od.enriched_order_rows(s["web_orders"], s["web_sessions"], s["item_views"], s["order_returns"])


def client_session_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: first and last session time and distinct sessions."""
    return cl.client_session_metrics(_one(spark, source_dir, "web_sessions"))


def client_latest_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: IP and OS of the latest session row."""
    return cl.client_latest_session(_one(spark, source_dir, "web_sessions"))


def client_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: first and last order time and distinct orders, attributed through sessions."""
    s = _src(spark, source_dir, "web_orders", "web_sessions")
    return cl.client_order_metrics(s["web_orders"], s["web_sessions"])


def client_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: the greatest client name on any of their orders."""
    s = _src(spark, source_dir, "web_orders", "web_sessions")
    return cl.client_names(s["web_orders"], s["web_sessions"])


def order_item_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines inferred from cart additions: each order with every positive addition of its session."""
    s = _src(spark, source_dir, "web_orders", "item_views")
    return pr.order_item_lines(s["web_orders"], s["item_views"])


def order_item_lines_with_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines with every return row of their order attached."""
    s = _src(spark, source_dir, "web_orders", "item_views", "order_returns")
    return pr.order_item_lines_with_returns(pr.order_item_lines(s["web_orders"], s["item_views"]), s["order_returns"])


# Marts --------------------------------------------------------------------

_MART_SOURCES = {
    "fact_session": ("web_sessions", "page_views", "item_views"),
    "fact_order": ("web_orders", "web_sessions", "item_views", "order_returns"),
    "dim_client": ("web_sessions", "web_orders"),
    "dim_sku": ("web_orders", "item_views", "order_returns"),
    "dim_employee": ("hr_joins", "hr_quits"),
}


def _build_and_store(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _publish(spark, name, mt.build_mart(name, _src(spark, source_dir, *_MART_SOURCES[name])))


def build_fact_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session mart, stored as table ``fact_session``."""
    return _build_and_store(spark, source_dir, "fact_session")


def build_fact_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order mart, stored as table ``fact_order``."""
    return _build_and_store(spark, source_dir, "fact_order")


def build_dim_client(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client mart, stored as table ``dim_client``."""
    return _build_and_store(spark, source_dir, "dim_client")


def build_dim_sku(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product mart, stored as table ``dim_sku``."""
    return _build_and_store(spark, source_dir, "dim_sku")


def build_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee roster, stored as table ``dim_employee``."""
    return _build_and_store(spark, source_dir, "dim_employee")


_FINANCE_SOURCES = ("web_orders", "web_sessions", "item_views", "order_returns", "expenses", "hr_joins", "hr_quits")


def _finance_inputs(spark: SparkSession, source_dir: str):
    """Daily revenue and daily expenses, each computed once and stored (they are read twice), and the roster.

    Only these day-sized tables are materialized; the order mart itself is
    computed once inside the daily revenue job and never stored here.
    """
    s = _src(spark, source_dir, *_FINANCE_SOURCES)
    revenue = materialize(spark, fin.daily_revenue(mt.build_mart("fact_order", s)), "daily-revenue")
    expenses = materialize(spark, fin.daily_expense_pivot(cleaning.clean_expenses(s["expenses"])), "daily-expenses")
    return revenue, expenses, mt.build_mart("dim_employee", s)


def build_dim_finance(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Daily profit and loss mart, stored as table ``dim_finance``."""
    revenue, expenses, roster = _finance_inputs(spark, source_dir)
    return _publish(spark, "dim_finance", fin.dim_finance_from_daily(revenue, expenses, roster, report_day(spark, as_of)))


def run_all_marts(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Build and store all six marts; returns the stored row count of each."""
    return mt.run_all_marts(spark, read_sources(spark, source_dir), TableStore(spark), report_day(spark, as_of))


def expose_model_views(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Register the cleaned and intermediate views; returns each view's row count through SQL."""
    names = mt.register_views(read_sources(spark, source_dir), report_day(spark, as_of))
    counts = [(n, spark.sql(f"SELECT count(*) FROM {n}").first()[0]) for n in names]
    return spark.createDataFrame(counts, "view_name string, row_count bigint")


# Finance building blocks -------------------------------------------------


def daily_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order date: gross, refunded and net revenue and shipping cost of the order mart."""
    s = _src(spark, source_dir, *_MART_SOURCES["fact_order"])
    return fin.daily_revenue(mt.build_mart("fact_order", s))


def daily_expense_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per expense date: cleaned amounts pivoted into tech tool, warehouse, other and HR totals."""
    return fin.daily_expense_pivot(cleaning.clean_expenses(_one(spark, source_dir, "expenses")))


def employment_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roster rows with a parseable hire date, as employment intervals with salary."""
    s = _src(spark, source_dir, "hr_joins", "hr_quits")
    return wf.employment_intervals(wf.dim_employee(s["hr_joins"], s["hr_quits"]))


def finance_date_bounds(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """First and last day of the finance calendar."""
    revenue, expenses, roster = _finance_inputs(spark, source_dir)
    return fin.bounds_from_daily(revenue, expenses, roster, report_day(spark, as_of))


def _calendar(spark: SparkSession, source_dir: str, as_of: str | None = None):
    revenue, expenses, roster = _finance_inputs(spark, source_dir)
    calendar = fin.finance_calendar(fin.bounds_from_daily(revenue, expenses, roster, report_day(spark, as_of)))
    return materialize(spark, calendar, "calendar"), roster


def finance_calendar(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Every day of the finance calendar, stored once as it is small and read repeatedly."""
    return _calendar(spark, source_dir, as_of)[0]


def daily_payroll(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Per calendar day with anyone employed: distinct headcount and estimated payroll."""
    calendar, roster = _calendar(spark, source_dir, as_of)
    return fin.daily_payroll(calendar, wf.employment_intervals(roster))


def active_roster_as_of(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Employees active on the report day with their active roster rows and daily salary rate."""
    s = _src(spark, source_dir, "hr_joins", "hr_quits")
    return wf.active_roster_as_of(wf.employment_intervals(wf.dim_employee(s["hr_joins"], s["hr_quits"])), report_day(spark, as_of))


# Sources, checks and quality reports ---------------------------------------


def land_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the eight raw sources as tables; one row per source with rows read and stored."""
    return land_sources(spark, source_dir, TableStore(spark))


def check_source_freshness(spark: SparkSession, source_dir: str, now: str | None = None) -> DataFrame:
    """Per source: newest load time, its age and a pass, warn or error status."""
    return qa.source_freshness(read_sources(spark, source_dir), clock(spark, now))


def _stored_marts(spark: SparkSession, source_dir: str, as_of: str | None = None) -> dict[str, DataFrame]:
    """Build and store all marts, then read them back as stored."""
    store = TableStore(spark)
    mt.run_all_marts(spark, read_sources(spark, source_dir), store, report_day(spark, as_of))
    return {name: store.read(name) for name in mt.MART_NAMES}


def test_mart_keys(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """The twelve declared key tests on the six stored marts."""

    return qa.key_test_report(_stored_marts(spark, source_dir, as_of), mt.MART_KEYS)


def _lazy_marts(spark: SparkSession, source_dir: str, as_of: str | None = None) -> dict[str, DataFrame]:
    s = read_sources(spark, source_dir)
    marts = {n: mt.build_mart(n, s) for n in mt.MART_NAMES if n != "dim_finance"}
    daily = materialize(spark, fin.daily_revenue(marts["fact_order"]), "daily-revenue")
    marts["dim_finance"] = mt.build_mart("dim_finance", s, report_day(spark, as_of), {**marts, "daily_revenue": daily})
    return marts


def unique_key_violations(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Every non-null mart key value found on more than one row, with its count."""
    return qa.unique_key_violations(_lazy_marts(spark, source_dir, as_of), mt.MART_KEYS)


def null_key_violations(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Rows with a NULL key in each of the six marts."""
    return qa.null_key_violations(_lazy_marts(spark, source_dir, as_of), mt.MART_KEYS)


def orphan_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reference: child rows, NULL references and references to no parent row."""
    return qa.orphan_rows_report(read_sources(spark, source_dir))


def unparseable_values_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per parsed text column: rows, NULL texts and texts that fail to parse."""
    return qa.unparseable_values_report(_src(spark, source_dir, "web_sessions", "web_orders", "expenses", "hr_joins"))


def duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per source: rows, distinct rows ignoring load time, and exact repeats."""
    return qa.duplicate_rows_report(read_sources(spark, source_dir))


def expense_type_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalized expense type: rows, total, unparsed amounts and whether finance books it."""
    return qa.expense_type_audit(cleaning.clean_expenses(_one(spark, source_dir, "expenses")))


def refund_vocabulary_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw refund word: rows and whether the order and product marts treat it as a refund."""
    return qa.refund_vocabulary_audit(_one(spark, source_dir, "order_returns"))


def order_conflict_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids with more than one distinct cleaned version."""
    return od.order_conflict_report(_one(spark, source_dir, "web_orders"))


def late_arrivals_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per event source and load date: rows, rows loaded over a day late, rows without event time."""
    return qa.late_arrivals_by_source(_src(spark, source_dir, "web_sessions", "item_views", "web_orders"))


# Analytics reports -------------------------------------------------------

def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return mt.build_mart(name, _src(spark, source_dir, *_MART_SOURCES[name]))


def session_order_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session of the session mart: orders, their span, shipping total and an order flag."""
    return rp.session_order_rollup(_mart(spark, source_dir, "fact_session"), _mart(spark, source_dir, "fact_order"))


def order_refund_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's refund flag with its text label."""
    return od.order_refund_labels(_mart(spark, source_dir, "fact_order"))


def daily_session_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session day: sessions reaching a page view, an item view, the cart and an order."""
    return rp.daily_session_funnel(_mart(spark, source_dir, "fact_session"), _mart(spark, source_dir, "fact_order"))


def cart_abandonment_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per session day: cart sessions, those without an order and their cart value."""
    s = read_sources(spark, source_dir)
    return rp.cart_abandonment_daily(
        mt.build_mart("fact_session", s), mt.build_mart("fact_order", s), od.session_baskets(s["item_views"])
    )


def client_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly and cumulative net revenue per client by months since their first order."""
    return rp.client_lifetime_value(_mart(spark, source_dir, "fact_order"))


def session_conversion_by_os(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions, cart sessions and ordering sessions per normalized operating system and month."""
    s = _src(spark, source_dir, "web_sessions", "page_views", "item_views", "web_orders", "order_returns")
    return rp.session_conversion_by_os(mt.build_mart("fact_session", s), mt.build_mart("fact_order", s))


def basket_size_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per month by the number of distinct items in their basket."""
    return rp.basket_size_distribution(_mart(spark, source_dir, "fact_order"))


def refund_rate_by_item(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product: orders holding it, refunded ones among them and the refund rate."""
    s = _src(spark, source_dir, *_MART_SOURCES["fact_order"])
    return rp.refund_rate_by_item(mt.build_mart("fact_order", s), s["item_views"])


def sessions_by_os_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessions and distinct clients per operating system and day."""
    return rp.sessions_by_os_day(_mart(spark, source_dir, "fact_session"))


def client_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-session cohorts with active clients per later month."""
    return rp.client_cohort_retention(_mart(spark, source_dir, "fact_session"))


def client_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per client: orders, gross and net revenue, refunds and order span from the order mart."""
    return rp.client_order_value(_mart(spark, source_dir, "fact_order"))


def client_rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client segments for marketing: scores from 1 to 5 for recency, frequency and value of orders."""
    clients = rp.client_order_value(_mart(spark, source_dir, "fact_order"))
    return rp.client_rfm_scores(materialize(spark, clients, "client-order-value"))


def repeat_purchase_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: days until a client's next order, as a mean and a median."""
    return rp.repeat_purchase_interval(_mart(spark, source_dir, "fact_order"))


def expense_budget_variance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month and expense type: booked expenses, the budget and the difference."""
    return rp.expense_budget_variance(cleaning.clean_expenses(_one(spark, source_dir, "expenses")), _one(spark, source_dir, "expense_budgets"))


def state_month_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, net revenue and shipping per shipping state and order month."""
    return rp.state_month_revenue(_mart(spark, source_dir, "fact_order"))


def payment_method_month_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and gross revenue per payment method and month, with the method's share."""
    return rp.payment_method_month_mix(_mart(spark, source_dir, "fact_order"))


def return_delay_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: returned and refunded orders and mean days to the first return."""
    return rp.return_delay_by_month(_mart(spark, source_dir, "fact_order"))


def top_items_by_net_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty products with the highest kept revenue."""
    return pr.top_items_by_net_revenue(_mart(spark, source_dir, "dim_sku"))


def item_pair_co_adds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products added to the cart in a common session, with the session count."""
    return rp.item_pair_co_adds(_one(spark, source_dir, "item_views"))


def _finance_mart(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    revenue, expenses, roster = _finance_inputs(spark, source_dir)
    return fin.dim_finance_from_daily(revenue, expenses, roster, report_day(spark, as_of))


def monthly_pnl(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Monthly roll-up of the daily profit and loss statement."""
    return rp.monthly_pnl(_finance_mart(spark, source_dir, as_of))


def finance_running_totals(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Cumulative net revenue and profits over the finance calendar."""
    return rp.finance_running_totals(_finance_mart(spark, source_dir, as_of))


def headcount_by_title_month(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Active employees per title at each month end of the two years closing with the period."""
    close = date.fromisoformat(report_day(spark, as_of))
    first = date(close.year - 1, 1, 1)
    s = _src(spark, source_dir, "hr_joins", "hr_quits")
    intervals = wf.employment_intervals(wf.dim_employee(s["hr_joins"], s["hr_quits"]), keep=("title",))
    return rp.headcount_by_title_month(intervals, first.isoformat(), close.isoformat())


def payroll_by_city_month(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Estimated payroll and employee-days per work city and month over the finance calendar."""
    calendar, roster = _calendar(spark, source_dir, as_of)
    return rp.payroll_by_city_month(calendar, wf.employment_intervals(roster, keep=("city",)))


def approx_daily_active_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct clients with a session per day."""
    return rp.approx_daily_active_clients(_one(spark, source_dir, "web_sessions"))


def rolling_active_clients(spark: SparkSession, source_dir: str) -> DataFrame:
    """About how many clients were active in the 28 days up to each day, from stored sketches that new sessions add to."""
    table = f"client_sketches_{incremental.feed_tag(source_dir)}"
    return activity.rolling_active_clients(activity.update_sketches(spark, _one(spark, source_dir, "web_sessions"), TableStore(spark), table))


def item_view_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ordered sequences of products that many sessions view one after the other."""
    return sq.item_view_sequences(spark, _one(spark, source_dir, "item_views"))


def approx_item_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct sessions that viewed each product."""
    return rp.approx_item_reach(_one(spark, source_dir, "item_views"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order month: order count and approximate median, 90th and 99th percentile revenue."""
    return rp.approx_order_value_quantiles(_mart(spark, source_dir, "fact_order"))


# Clusters and models -----------------------------------------------------


def client_session_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clients grouped into clusters of those sharing sessions, with cluster size."""
    from_sessions = _one(spark, source_dir, "web_sessions").select("session_id", "client_id")
    return materialize(spark, clusters.client_session_clusters(spark, from_sessions), "client-clusters")


def recommend_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each client the ten products, not yet in a cart of theirs, that go best with those that were."""
    s = _src(spark, source_dir, "item_views", "web_sessions")
    return rc.recommend_products(spark, s["item_views"], se.canonical_sessions_by_id(s["web_sessions"]))


def refund_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's refund probability from a model trained on the order mart's training split."""
    orders = materialize(spark, _mart(spark, source_dir, "fact_order"), "fact_order")
    return models.refund_propensity(orders)


def cart_addition_to_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every cart addition with the order that it went into: the next one of its session."""
    orders = materialize(spark, _mart(spark, source_dir, "fact_order").select("order_id", "session_id", "order_at_ts"), "order-times")
    return ct.additions_with_next_order(_one(spark, source_dir, "item_views"), orders)


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net revenue of each order month as known at every month close, and how much each close changed it."""
    s = _src(spark, source_dir, "web_orders", "web_sessions", "item_views", "order_returns")
    return rs.revenue_restatements(spark, s["web_orders"], s["web_sessions"], s["item_views"], s["order_returns"])


def daily_revenue_forecast(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """Net revenue forecast for the four weeks after the finance calendar."""
    finance = materialize(spark, _finance_mart(spark, source_dir, as_of), "dim_finance")
    return models.daily_revenue_forecast(finance)


# Catalog -----------------------------------------------------------------


def publish_mart_catalog(spark: SparkSession, source_dir: str, as_of: str | None = None) -> DataFrame:
    """All six marts as catalog tables with described columns, built from catalog tables; returns the data dictionary."""
    catalog.register_sources(spark, source_dir, "shop_sources")
    return catalog.publish_described_marts(spark, TableStore(spark), "shop_sources", report_day(spark, as_of))


def erase_client(spark: SparkSession, source_dir: str, client_id: int | None = None, as_of: str | None = None) -> DataFrame:
    """Landed tables and marts stored without one client's rows; rows before and rows erased per table.

    Without an argument, the client is that of the session's setting ``spark.shopmarts.eraseClient``.
    """
    if client_id is None:
        client_id = int(spark.conf.get("spark.shopmarts.eraseClient"))
    return erasure.erase_client(spark, read_sources(spark, source_dir), TableStore(spark), client_id, report_day(spark, as_of))


# Incremental upserts -----------------------------------------------------


def _updater(kind, spark: SparkSession, source_dir: str, table: str):
    return kind(spark, TableStore(spark), table)


def incremental_session_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session mart kept by load-time increments: catches up from the stored mark and returns the mart."""
    updater = _updater(incremental.SessionMartUpdater, spark, source_dir, f"fact_session_upserts_{incremental.feed_tag(source_dir)}")
    return incremental.catch_up(updater, _src(spark, source_dir, *updater.sources))


def incremental_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order mart kept by load-time increments merged by order id."""
    updater = _updater(incremental.OrderMartUpdater, spark, source_dir, f"fact_order_upserts_{incremental.feed_tag(source_dir)}")
    return incremental.catch_up(updater, _src(spark, source_dir, *updater.sources))


# Streams -------------------------------------------------------------------


def _stream_names(spark: SparkSession, source_dir: str, name: str) -> tuple[TableStore, str, str]:
    store = TableStore(spark)
    tag = incremental.feed_tag(source_dir)
    return store, f"{name}_{tag}", store.folder(f"_streams/{name}_{tag}")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_fact_session(spark: SparkSession, source_dir: str) -> DataFrame:
    """Session mart maintained from the three source streams; processes what has arrived, then returns it."""
    store, table, checkpoint = _stream_names(spark, source_dir, "fact_session_stream")
    _drain(streams.maintain_fact_session(spark, source_dir, store, table, checkpoint))
    return incremental.SessionMartUpdater(spark, store, table).current()


def stream_fact_order_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order mart upserted from the four source streams."""
    store, table, checkpoint = _stream_names(spark, source_dir, "fact_order_stream")
    _drain(streams.maintain_fact_order(spark, source_dir, store, table, checkpoint))
    return incremental.OrderMartUpdater(spark, store, table).current()


def stream_daily_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live daily revenue of the streamed order mart, revised as returns arrive."""
    store, table, checkpoint = _stream_names(spark, source_dir, "daily_revenue_stream")
    _drain(
        streams.maintain_fact_order(
            spark, source_dir, store, f"{table}__orders", checkpoint, daily_revenue_table=table
        )
    )
    return streams.daily_revenue_view(store, table)


def stream_expense_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily expense pivot maintained from the expense stream; rejects go to its quarantine."""
    store, table, checkpoint = _stream_names(spark, source_dir, "expense_pivot_stream")
    _drain(streams.maintain_expense_pivot(spark, source_dir, store, table, checkpoint))
    return store.read(table)


def stream_cart_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carts left behind, maintained from the streams of sessions, item views and orders."""
    store, table, checkpoint = _stream_names(spark, source_dir, "cart_reminder_stream")
    _drain(cart_streams.maintain_cart_reminders(spark, source_dir, store, table, checkpoint))
    return store.read(table)


def stream_item_activity_hourly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly product activity maintained from the item-view stream."""
    store, table, checkpoint = _stream_names(spark, source_dir, "item_activity_stream")
    _drain(streams.maintain_item_activity_hourly(spark, source_dir, store, table, checkpoint))
    return streams.item_activity_table(spark, store, table).read()
