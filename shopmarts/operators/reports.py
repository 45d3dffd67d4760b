"""Analytics reports built on the marts.

Each report reads one or two marts and is a grouped aggregate, a join of
aggregates or an ordered pass over the finance calendar (which holds at most
10,000 days).  None of them materialises (row × day), (order × item) or
(item × item × session) products except :func:`item_pair_co_adds`, whose
output is the pairs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.functions import daily_salary_rate, iso_timestamp, month_start
from shopmarts.functions.business import MONEY, MONEY6


def _order_sessions(fact_order_df: DataFrame) -> DataFrame:
    """Distinct session ids that placed at least one order, with a marker column."""
    return fact_order_df.select("session_id").where(F.col("session_id").isNotNull()).distinct().withColumn("_ordered", F.lit(True))


def session_order_rollup(fact_session_df: DataFrame, fact_order_df: DataFrame) -> DataFrame:
    """Per session of the session mart: its orders, their time span, shipping total and a 0/1 order flag."""
    per_session = fact_order_df.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.min("order_at_ts").alias("first_order_at"),
        F.max("order_at_ts").alias("last_order_at"),
        F.sum(F.coalesce(F.col("shipping_cost"), F.lit(0))).alias("total_shipping_cost"),
    )
    j = fact_session_df.select("session_id").join(per_session, "session_id", "left")
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast(T.LongType())
    return j.select(
        "session_id",
        orders.alias("total_orders"),
        "first_order_at",
        "last_order_at",
        F.coalesce(F.col("total_shipping_cost"), F.lit(0)).cast(MONEY).alias("total_shipping_cost"),
        F.when(orders > 0, 1).otherwise(0).cast(T.IntegerType()).alias("has_order"),
    )


def daily_session_funnel(fact_session_df: DataFrame, fact_order_df: DataFrame) -> DataFrame:
    """Per session day: sessions, and how many reached a page view, an item view, the cart and an order."""
    s = fact_session_df.where(F.col("session_at_ts").isNotNull()).join(_order_sessions(fact_order_df), "session_id", "left")
    return s.groupBy(F.col("session_at_ts").cast(T.DateType()).alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("has_page_view") == 1).alias("sessions_with_page_view"),
        F.count_if(F.col("has_item_view") == 1).alias("sessions_with_item_view"),
        F.count_if(F.col("has_add_to_cart") == 1).alias("sessions_with_cart"),
        F.count_if(F.col("_ordered").isNotNull()).alias("sessions_with_order"),
    )


def cart_abandonment_daily(fact_session_df: DataFrame, fact_order_df: DataFrame, baskets: DataFrame) -> DataFrame:
    """Per session day: sessions with a cart addition, those without an order, and the value of their carts."""
    carts = fact_session_df.where(F.col("session_at_ts").isNotNull() & (F.col("has_add_to_cart") == 1)).select(
        "session_id", "session_at_ts"
    )
    j = carts.join(_order_sessions(fact_order_df), "session_id", "left").join(
        baskets.select("session_id", "gross_item_revenue"), "session_id", "left"
    )
    abandoned = F.col("_ordered").isNull()
    return j.groupBy(F.col("session_at_ts").cast(T.DateType()).alias("session_date")).agg(
        F.count(F.lit(1)).alias("cart_sessions"),
        F.count_if(abandoned).alias("abandoned_sessions"),
        F.sum(F.when(abandoned, F.coalesce(F.col("gross_item_revenue"), F.lit(0))).otherwise(F.lit(0))).cast(MONEY).alias("abandoned_value"),
    )


def sessions_by_os_day(fact_session_df: DataFrame) -> DataFrame:
    """Sessions and distinct clients per operating system (as the mart chose it) and day."""
    return (
        fact_session_df.where(F.col("session_at_ts").isNotNull())
        .groupBy("os", F.col("session_at_ts").cast(T.DateType()).alias("session_date"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("client_id").alias("clients"))
    )


def client_cohort_retention(fact_session_df: DataFrame) -> DataFrame:
    """Monthly cohorts by first session month, with active clients per later month and cohort size."""
    active = (
        fact_session_df.where(F.col("client_id").isNotNull() & F.col("session_at_ts").isNotNull())
        .select("client_id", month_start(F.col("session_at_ts").cast(T.DateType())).alias("active_month"))
        .distinct()
    )
    cohorts = active.groupBy("client_id").agg(F.min("active_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offset = F.months_between(F.col("active_month"), F.col("cohort_month")).cast(T.IntegerType())
    counts = (
        active.join(cohorts, "client_id")
        .groupBy("cohort_month", offset.alias("month_offset"))
        .agg(F.count(F.lit(1)).alias("active_clients"))
    )
    return counts.join(sizes, "cohort_month").select("cohort_month", "month_offset", "active_clients", "cohort_size")


def client_order_value(fact_order_df: DataFrame) -> DataFrame:
    """Per client as the order mart assigns orders: orders, gross and net revenue, refunds and order span."""
    return fact_order_df.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("gross_item_revenue").cast(MONEY).alias("gross_revenue"),
        F.sum("net_item_revenue").cast(MONEY).alias("net_revenue"),
        F.count_if(F.col("is_refunded_flag") == 1).alias("refunded_orders"),
        F.min("order_at_ts").alias("first_order_at"),
        F.max("order_at_ts").alias("last_order_at"),
    )


def _score_starts(clients: DataFrame, value: str, width: int) -> list:
    """The smallest values that score 2, 3, 4 and 5; None where no client does.

    A value scores by the share of clients below it. Clients are counted per value, and values
    are ranked within ranges of ``width``, so neither a common value nor the whole table
    has to be sorted in one task.
    """
    counts = clients.groupBy(value).agg(F.count(F.lit(1)).alias("n")).withColumn("range", F.floor(F.col(value) / width))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.groupBy("range").agg(F.sum("n").alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lower"))
    within = Window.partitionBy("range").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = counts.withColumn("within", F.coalesce(F.sum("n").over(within), F.lit(0))).join(ranges, "range")
    step = 5 * (F.col("lower") + F.col("within"))
    total = clients.count()
    return list(below.agg(*[F.min(F.when(step >= k * total, F.col(value))) for k in range(1, 5)]).first())


def client_rfm_scores(client_order_value_df: DataFrame) -> DataFrame:
    """Per client, scores from 1 to 5 for how recently, how often and for how much they bought.

    A score is 1 plus a fifth of the clients below, rounded down, so equal values score alike.
    No order time counts as the earliest. Reads its input several times, so pass a stored table.
    """
    epoch = F.lit("1970-01-01").cast(T.TimestampNTZType())
    micros = F.timestamp_diff("MICROSECOND", epoch, F.col("last_order_at").cast(T.TimestampNTZType()))
    clients = client_order_value_df.where(F.col("client_id").isNotNull()).select(
        "client_id",
        F.coalesce(micros, F.lit(-(2**63))).alias("recency"),
        F.col("orders").alias("frequency"),
        F.coalesce("net_revenue", F.lit(0)).cast(MONEY).alias("monetary"),
    )
    widths = {"recency": 86_400_000_000, "frequency": 1, "monetary": 1}  # a day, an order, a dollar
    scores = []
    for value, width in widths.items():
        starts = [s for s in _score_starts(clients, value, width) if s is not None]
        reached = [(F.col(value) >= F.lit(s)).cast(T.IntegerType()) for s in starts]
        scores.append(sum(reached, F.lit(1)).cast(T.IntegerType()).alias(f"{value}_score"))
    return clients.select("client_id", *scores)


def repeat_purchase_interval(fact_order_df: DataFrame) -> DataFrame:
    """Per month of the earlier order: intervals between consecutive orders of a client, in days.

    Orders are counted per client and day first, so a busy client is no more than one row a day.
    """
    day = F.col("order_at_ts").cast(T.DateType())
    days = fact_order_df.where(F.col("client_id").isNotNull() & day.isNotNull()).groupBy("client_id", day.alias("day")).agg(F.count(F.lit(1)).alias("orders"))
    following = F.datediff(F.lead("day").over(Window.partitionBy("client_id").orderBy("day")), "day")
    same_day = F.struct(F.lit(0).alias("days"), (F.col("orders") - 1).alias("n"))
    next_day = F.struct(following.alias("days"), F.when(following.isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast(T.LongType()).alias("n"))
    intervals = days.select("client_id", month_start("day").alias("month"), F.array(same_day, next_day).alias("both"))
    intervals = intervals.select("client_id", "month", F.inline("both")).where("n > 0")
    return intervals.groupBy("month").agg(
        F.sum("n").alias("intervals"),
        F.count_distinct("client_id").alias("clients"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"),
        F.percentile("days", F.lit(0.5), F.col("n")).alias("median_days"),
    )


def expense_budget_variance(expenses: DataFrame, expense_budgets: DataFrame) -> DataFrame:
    """Per month and expense type, lower-cased without outer spaces: booked, budgeted, and booked minus budgeted.

    ``expenses`` are cleaned. Rows without a date form a month of their own, and missing amounts count as 0.
    """
    kind, none = F.lower(F.trim("expense_type")).alias("expense_type"), F.lit(0).cast(MONEY)
    booked = expenses.select(month_start("expense_date").alias("month"), kind, F.col("expense_amount").cast(MONEY).alias("booked"), none.alias("budgeted"))
    planned = expense_budgets.where(F.trim("expense_type") != "").select(
        month_start("budget_month").alias("month"), kind, none.alias("booked"), F.col("budget_amount").cast(MONEY).alias("budgeted")
    )
    sums = [F.coalesce(F.sum(c), F.lit(0)).cast(MONEY).alias(f"{c}_expense") for c in ("booked", "budgeted")]
    both = booked.unionByName(planned).groupBy("month", "expense_type").agg(*sums)
    return both.withColumn("variance", (F.col("booked_expense") - F.col("budgeted_expense")).cast(MONEY))


def state_month_revenue(fact_order_df: DataFrame) -> DataFrame:
    """Orders, net revenue and shipping per shipping state (as written) and order month."""
    return fact_order_df.groupBy("state", month_start(F.col("order_at_ts").cast(T.DateType())).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("net_item_revenue").cast(MONEY).alias("net_revenue"),
        F.sum(F.coalesce(F.col("shipping_cost"), F.lit(0))).cast(MONEY).alias("shipping_cost"),
    )


def payment_method_month_mix(fact_order_df: DataFrame) -> DataFrame:
    """Orders and gross revenue per payment method and month, with the method's share of the month's orders."""
    per_method = (
        fact_order_df.where(F.col("order_at_ts").isNotNull())
        .groupBy("payment_method", month_start(F.col("order_at_ts").cast(T.DateType())).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("gross_item_revenue").cast(MONEY).alias("gross_revenue"))
    )
    month_total = F.sum("orders").over(Window.partitionBy("month"))
    return per_method.withColumn("order_share", (F.col("orders") / month_total).cast(T.DoubleType()))


def return_delay_by_month(fact_order_df: DataFrame) -> DataFrame:
    """Per order month: returned orders, refunded ones and mean days from order date to first return."""
    days = F.datediff(F.col("returned_date"), F.col("order_at_ts").cast(T.DateType()))
    return (
        fact_order_df.where(F.col("returned_date").isNotNull() & F.col("order_at_ts").isNotNull())
        .groupBy(month_start(F.col("order_at_ts").cast(T.DateType())).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("returned_orders"),
            F.count_if(F.col("is_refunded_flag") == 1).alias("refunded_orders"),
            F.avg(days).cast(T.DoubleType()).alias("avg_days_to_return"),
        )
    )


def monthly_pnl(dim_finance_df: DataFrame) -> DataFrame:
    """Monthly roll-up of the daily profit and loss statement."""
    sums = {
        "gross_revenue": MONEY,
        "net_revenue": MONEY,
        "total_costs_booked": MONEY,
        "total_costs_estimated": MONEY6,
        "booked_profit": MONEY,
        "estimated_profit": MONEY6,
    }
    return dim_finance_df.groupBy(month_start("finance_date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        *[F.sum(c).cast(t).alias(c) for c, t in sums.items()],
        F.count_if(F.col("active_employee_count") > 0).alias("payroll_days"),
    )


def finance_running_totals(dim_finance_df: DataFrame) -> DataFrame:
    """Cumulative net revenue and profits over the finance calendar (one ordered pass over at most 10,000 days)."""
    w = Window.orderBy("finance_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dim_finance_df.select(
        "finance_date",
        F.sum("net_revenue").over(w).cast(MONEY).alias("cumulative_net_revenue"),
        F.sum("booked_profit").over(w).cast(MONEY).alias("cumulative_booked_profit"),
        F.sum("estimated_profit").over(w).cast(MONEY6).alias("cumulative_estimated_profit"),
    )


def item_pair_co_adds(item_views: DataFrame) -> DataFrame:
    """Unordered pairs of different products added to the cart in a common session, with the session count.

    Additions are first reduced to distinct (session, item) pairs; the pairs of
    a session are its contribution to the output, and a session with unusually
    many items is split across tasks by adaptive skew-join handling.
    """
    adds = (
        item_views.where(F.col("session_id").isNotNull() & F.col("item_name").isNotNull() & (F.col("add_to_cart_quantity") > 0))
        .select("session_id", "item_name")
        .distinct()
    )
    a = adds.select("session_id", F.col("item_name").alias("item_a"))
    b = adds.select("session_id", F.col("item_name").alias("item_b"))
    return (
        a.join(b, "session_id")
        .where(F.col("item_a") < F.col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def client_lifetime_value(fact_order_df: DataFrame) -> DataFrame:
    """Per client and month since their first order month: orders, net revenue and cumulative net revenue.

    Orders count for the client the order mart assigns; orders without a
    client or an order time are left out.  The running total is a window per
    client over that client's months, which are at most the months of history.
    """
    monthly = (
        fact_order_df.where(F.col("client_id").isNotNull() & F.col("order_at_ts").isNotNull())
        .groupBy("client_id", month_start(F.col("order_at_ts").cast(T.DateType())).alias("order_month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net_item_revenue").cast(MONEY).alias("net_revenue"))
    )
    per_client = Window.partitionBy("client_id")
    running = per_client.orderBy("order_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.min("order_month").over(per_client)
    return monthly.select(
        "client_id",
        first.alias("first_order_month"),
        F.months_between(F.col("order_month"), first).cast(T.IntegerType()).alias("month_offset"),
        "orders",
        "net_revenue",
        F.sum("net_revenue").over(running).cast(MONEY).alias("cumulative_net_revenue"),
    )


def session_conversion_by_os(fact_session_df: DataFrame, fact_order_df: DataFrame) -> DataFrame:
    """Per operating system (trimmed, lower-cased) and session month: sessions, cart sessions, ordering sessions and conversion."""
    s = fact_session_df.where(F.col("session_at_ts").isNotNull()).join(_order_sessions(fact_order_df), "session_id", "left")
    agg = s.groupBy(
        F.lower(F.trim(F.col("os"))).alias("os"), month_start(F.col("session_at_ts").cast(T.DateType())).alias("month")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("has_add_to_cart") == 1).alias("cart_sessions"),
        F.count_if(F.col("_ordered").isNotNull()).alias("ordering_sessions"),
    )
    return agg.withColumn("conversion_rate", (F.col("ordering_sessions") / F.col("sessions")).cast(T.DoubleType()))


def basket_size_distribution(fact_order_df: DataFrame) -> DataFrame:
    """Per order month and basket size (distinct items credited to the order): number of orders."""
    return (
        fact_order_df.where(F.col("order_at_ts").isNotNull())
        .groupBy(month_start(F.col("order_at_ts").cast(T.DateType())).alias("month"), F.col("unique_items_ordered").alias("basket_items"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def refund_rate_by_item(fact_order_df: DataFrame, item_views: DataFrame) -> DataFrame:
    """Per product: orders whose basket holds it, how many of them the order mart counts as refunded, and the rate.

    Orders are first counted per session (all, and refunded), and baskets
    reduced to distinct (session, item) pairs, so the join yields one row per
    (session, item) however many orders a session holds.
    """
    items = (
        item_views.where((F.col("add_to_cart_quantity") > 0) & F.col("session_id").isNotNull())
        .select(F.col("session_id").cast(T.StringType()).alias("session_id"), "item_name")
        .distinct()
    )
    per_session = (
        fact_order_df.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("is_refunded_flag") == 1).alias("n_refunded"))
    )
    return (
        per_session.join(items, "session_id")
        .groupBy("item_name")
        .agg(F.sum("n_orders").cast(T.LongType()).alias("orders"), F.sum("n_refunded").cast(T.LongType()).alias("refunded_orders"))
        .withColumn("refund_rate", (F.col("refunded_orders") / F.col("orders")).cast(T.DoubleType()))
    )


def _month_index(day: F.Column, first_month: F.Column) -> F.Column:
    return ((F.year(day) - F.year(first_month)) * 12 + F.month(day) - F.month(first_month)).cast(T.IntegerType())


def headcount_by_title_month(intervals: DataFrame, first_month, last_month) -> DataFrame:
    """Active employees per job title on the last day of each month from ``first_month`` to ``last_month``.

    Each interval row expands only to the month ends it covers (a contiguous
    run of at most the report's months), so no roster × calendar join is needed.
    """
    first = F.trunc(F.lit(first_month).cast(T.DateType()), "month")
    n_months = _month_index(F.lit(last_month).cast(T.DateType()), first)
    hire, quit = F.col("hire_date"), F.col("quit_date")
    lo = F.greatest(_month_index(hire, first), F.lit(0))
    quit_idx = _month_index(quit, first) - F.when(quit < F.last_day(quit), 1).otherwise(0)
    hi = F.least(F.coalesce(quit_idx, n_months), n_months)
    covered = intervals.where(quit.isNull() | (quit >= hire)).where(lo <= hi).select(
        "employee_id", "title", F.explode(F.sequence(lo, hi)).alias("m")
    )
    return covered.groupBy(F.last_day(F.add_months(first, F.col("m"))).alias("month_end"), "title").agg(
        F.count_distinct("employee_id").alias("active_employees")
    )


def payroll_by_city_month(calendar: DataFrame, intervals: DataFrame) -> DataFrame:
    """Estimated payroll and active (row, day) pairs per work city and month over the finance calendar.

    Each interval, cut to the calendar, is split into its months and each
    month's overlap contributes days × daily rate, so no day-level rows exist.
    The calendar's first and last day enter as scalar subqueries; pass a
    stored calendar so that they are cheap scans.
    """
    first_cal = calendar.agg(F.min("finance_date")).scalar()
    last_cal = calendar.agg(F.max("finance_date")).scalar()
    first = F.greatest(F.col("hire_date"), first_cal)
    last = F.least(F.coalesce(F.col("quit_date"), last_cal), last_cal)
    spans = (
        intervals.where(F.col("quit_date").isNull() | (F.col("quit_date") >= F.col("hire_date")))
        .select("city", daily_salary_rate("annual_salary").alias("rate"), first.alias("first_day"), last.alias("last_day"))
        .where(F.col("first_day") <= F.col("last_day"))
    )
    first_month = F.trunc(F.col("first_day"), "month")
    months = spans.select(
        "city",
        "rate",
        "first_day",
        "last_day",
        F.explode(F.sequence(F.lit(0), _month_index(F.col("last_day"), first_month))).alias("i"),
        first_month.alias("m0"),
    ).withColumn("month", F.add_months(F.col("m0"), F.col("i")))
    overlap = F.datediff(F.least(F.col("last_day"), F.last_day(F.col("month"))), F.greatest(F.col("first_day"), F.col("month"))) + 1
    return months.groupBy("city", "month").agg(
        F.sum(F.col("rate") * overlap).cast(MONEY6).alias("payroll"),
        F.sum(overlap).cast(T.LongType()).alias("employee_days"),
    )


def _approx_distinct(c: str, lg_k: int) -> F.Column:
    """Distinct-count estimate from a mergeable HLL sketch.

    The sketch keeps exact hash coupons while a group is small and switches to
    HLL registers (2**lg_k of them) as it grows, so small groups are counted
    exactly and large ones within about 1.04 / sqrt(2**lg_k) relative error.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast(T.DoubleType())


def approx_daily_active_clients(web_sessions: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct clients with a session per day."""
    t = iso_timestamp("session_at")
    return (
        web_sessions.where(F.col("client_id").isNotNull() & t.isNotNull())
        .groupBy(t.cast(T.DateType()).alias("session_date"))
        .agg(_approx_distinct("client_id", lg_k).alias("active_clients"))
    )


def approx_item_reach(item_views: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct sessions that viewed each product."""
    return (
        item_views.where(F.col("session_id").isNotNull())
        .groupBy("item_name")
        .agg(_approx_distinct("session_id", lg_k).alias("sessions_reached"))
    )


def approx_order_value_quantiles(fact_order_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per order month: exact order count and approximate 50th, 90th and 99th percentile of gross revenue."""
    value = F.col("gross_item_revenue").cast(T.DoubleType())
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (
        fact_order_df.where(F.col("order_at_ts").isNotNull())
        .groupBy(month_start(F.col("order_at_ts").cast(T.DateType())).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select("month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )
