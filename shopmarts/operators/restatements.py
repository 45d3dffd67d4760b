"""How each month's revenue was restated, as late rows changed what was known.

At the close of a month, the order mart holds what had been loaded by then. Instead of
building it again for every close, one pass over the rows finds when each order changed:
when a version of it, its session, its cart or a refund came in. Every state of an order
adds its revenue at the close that first knows it, and takes it back at the one that knows
better. Summed up by month, these changes give the revenue at every close.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmarts.functions import ORDER_REFUND_TOKENS, refund_word_matches
from shopmarts.functions.business import MONEY
from shopmarts.sources.schemas import LOAD_TIME
from shopmarts.sources.store import materialize


def _loaded() -> Column:
    return F.trunc(F.col(LOAD_TIME), "month").alias("close")


def load_months(*sources: DataFrame) -> list[date]:
    """Months in which any of the sources loaded a row, in order."""
    found = {r[0] for s in sources for r in s.select(_loaded()).distinct().collect()}  # one row per calendar month
    return sorted(found - {None})


def _sessions_over_time(web_sessions: DataFrame, item_views: DataFrame) -> DataFrame:
    """Per session its states in order: from which close on, the smallest client, and the revenue of its cart additions."""
    revenue = (F.col("add_to_cart_quantity") * F.coalesce("price_per_unit", F.lit(0))).cast(MONEY)
    clients = web_sessions.select("session_id", _loaded(), "client_id", F.lit(0).cast(MONEY).alias("gross"))
    carts = item_views.where("add_to_cart_quantity > 0").select("session_id", _loaded(), F.lit(None).cast("long").alias("client_id"), revenue.alias("gross"))
    monthly = clients.unionByName(carts).where("session_id is not null").groupBy("session_id", "close").agg(F.min("client_id").alias("client_id"), F.sum("gross").alias("gross"))
    so_far = W.partitionBy("session_id").orderBy("close")
    states = monthly.select("session_id", F.struct("close", F.min("client_id").over(so_far).alias("client_id"), F.sum("gross").over(so_far).cast(MONEY).alias("gross")).alias("state"))
    return states.groupBy("session_id").agg(F.sort_array(F.collect_list("state")).alias("states"))  # at most one for each close


def _versions_over_time(web_orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each version of an order in each state of its session: from one close on, until another.

    Versions that agree in session and time have the same revenue, so they count as one.
    """
    id_or_null = F.struct(F.col("order_id").isNull().alias("missing"), F.coalesce("order_id", F.lit("")).alias("id")).alias("order")
    versions = web_orders.groupBy(id_or_null, "order_id", "session_id", "order_at").agg(F.min(_loaded()).alias("first"))
    placed = versions.where("session_id is not null").join(sessions, "session_id", "left").unionByName(versions.where("session_id is null"), allowMissingColumns=True)
    states = F.coalesce("states", F.array().cast(sessions.schema["states"].dataType))
    known = F.filter(states, lambda s: s["close"] <= F.col("first"))
    at_first = F.get(known, F.size(known) - 1)
    first = F.struct(F.col("first").alias("close"), at_first["client_id"].alias("client_id"), F.coalesce(at_first["gross"], F.lit(0).cast(MONEY)).alias("gross"))
    all_states = F.concat(F.array(first), F.filter(states, lambda s: s["close"] > F.col("first")))
    rows = placed.select("order", "order_id", "session_id", "order_at", all_states.alias("states")).select("*", F.posexplode("states").alias("at", "state"))
    return rows.select("order", "order_id", "session_id", "order_at", "state.*", F.get("states", F.col("at") + 1)["close"].alias("until"))


def _winners(versions: DataFrame, closes: list[date]) -> DataFrame:
    """For order ids with several versions: the one that the order mart keeps, at every close."""
    last = lambda column: [F.col(column).isNull().alias(f"no_{column}"), F.col(column)]
    rank = F.struct(*last("client_id"), *last("session"), *last("order_at"), "gross")
    months = F.array(*[F.struct(F.lit(m).alias("close"), F.lit(n).alias("until")) for m, n in zip(closes, [*closes[1:], None], strict=True)])
    covered = F.filter(months, lambda m: (m["close"] >= F.col("close")) & (F.col("until").isNull() | (m["close"] < F.col("until"))))
    rows = versions.withColumn("session", F.col("session_id").cast("string")).select("order", "order_id", rank.alias("best"), F.inline(covered))
    return rows.groupBy("order", "order_id", "close", "until").agg(F.min("best").alias("best")).select("order_id", "best.order_at", "best.gross", "close", "until")


def revenue_restatements(spark: SparkSession, web_orders: DataFrame, web_sessions: DataFrame, item_views: DataFrame, order_returns: DataFrame, refund_tokens=ORDER_REFUND_TOKENS) -> DataFrame:
    """Per close and order month: orders and net revenue as known then, and the change since the close before.

    A close is a month in which any of the sources loaded a row. What is known at a close equals the order mart over the rows
    loaded until then. Orders without a time form a month of their own.
    """
    closes = load_months(web_orders, web_sessions, item_views, order_returns)
    versions = materialize(spark, _versions_over_time(web_orders, _sessions_over_time(web_sessions, item_views)), "order-versions")
    several = versions.groupBy("order").agg((F.min(F.struct("session_id", "order_at")) != F.max(F.struct("session_id", "order_at"))).alias("several")).where("several").select("order")
    several = materialize(spark, several, "orders-with-versions")
    states = versions.join(several, "order", "left_anti").select("order_id", "order_at", "gross", "close", "until")
    if closes:
        states = states.unionByName(_winners(versions.join(several, "order", "left_semi"), closes))

    refunds = order_returns.where(refund_word_matches("is_refunded", refund_tokens) & F.col("order_id").isNotNull()).groupBy("order_id").agg(F.min(_loaded()).alias("refunded"))
    # An order earns from the close that knows it until its refund or its next state.
    earns_until = F.least("until", F.when(F.col("refunded").isNotNull(), F.greatest("refunded", "close")))
    change = lambda close, orders, net: F.struct(close.alias("close"), F.lit(orders).cast("long").alias("orders"), net.cast(MONEY).alias("net_revenue"))
    nothing = F.lit(0)
    changes = F.array(change(F.col("close"), 1, F.col("gross")), change(F.col("until"), -1, nothing), change(earns_until, 0, -F.col("gross")))
    month = F.trunc("order_at", "month").alias("order_month")
    changed = states.join(refunds, "order_id", "left").select(month, F.inline(changes)).where("close is not null").groupBy("order_month", "close").agg(F.sum("orders").alias("orders"), F.sum("net_revenue").alias("net_revenue"))
    changed = materialize(spark, changed, "revenue-changes")

    every = changed.select("order_month").distinct().select("order_month", F.explode(F.array(*[F.lit(m) for m in closes]).cast("array<date>")).alias("close"))
    so_far = W.partitionBy("order_month").orderBy("close")
    rows = every.withColumn("orders", F.lit(0).cast("long")).withColumn("net_revenue", F.lit(0).cast(MONEY)).unionByName(changed).groupBy("order_month", "close").agg(F.sum("orders").alias("orders"), F.sum("net_revenue").alias("restated_by"))
    known = rows.select(F.col("close").alias("close_month"), "order_month", F.sum("orders").over(so_far).alias("orders"), F.sum("restated_by").over(so_far).cast(MONEY).alias("net_revenue"), F.col("restated_by").cast(MONEY).alias("restated_by"))
    return known.where("orders > 0")
