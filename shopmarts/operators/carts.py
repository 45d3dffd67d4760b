"""Which order each cart addition went into."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def additions_with_next_order(item_views: DataFrame, orders: DataFrame) -> DataFrame:
    """Every cart addition with the next order of its session: the earliest that isn't before the addition.

    ``orders`` is the order mart. Orders at the same time rank by id. An addition without a session, a time or a later order
    has no order. Repeated additions stay.

    Additions and orders are put on one timeline for each session and day, where one running minimum from the end finds the
    next order of all of them; a day without a later order takes the first one of the days after it. So a session with very
    many events is dealt by day, and no addition is paired with several orders.
    """
    added = item_views.where("add_to_cart_quantity > 0").select(
        F.col("session_id").cast("string").alias("session_id"), "item_name", "item_view_at", F.col("add_to_cart_quantity").alias("units"), "price_per_unit"
    )
    order = F.struct("order_at_ts", "order_id")
    placed = orders.where("order_id is not null and session_id is not null and order_at_ts is not null").select("session_id", order.alias("order"), F.to_date("order_at_ts").alias("day"))
    can_match = F.col("session_id").isNotNull() & F.col("item_view_at").isNotNull()

    timed = added.where(can_match).withColumn("day", F.to_date("item_view_at"))
    events = timed.withColumn("at", F.col("item_view_at")).unionByName(placed.withColumn("at", F.col("order.order_at_ts")), allowMissingColumns=True)
    from_here = W.partitionBy("session_id", "day").orderBy(F.desc("at")).rangeBetween(W.unboundedPreceding, W.currentRow)
    same_day = events.withColumn("same_day", F.min("order").over(from_here)).where("units is not null")

    # Days with additions or orders of a session, each with the first order of a later day.
    days = timed.select("session_id", "day").distinct().unionByName(placed.select("session_id", "day", "order"), allowMissingColumns=True).groupBy("session_id", "day").agg(F.min("order").alias("order"))
    later_days = W.partitionBy("session_id").orderBy(F.desc("day")).rowsBetween(W.unboundedPreceding, -1)
    later = days.select("session_id", "day", F.min("order").over(later_days).alias("later")).where("later is not null")

    found = same_day.join(later, ["session_id", "day"], "left").withColumn("order", F.coalesce("same_day", "later"))
    columns = [*added.columns, F.col("order.order_id").alias("order_id"), F.col("order.order_at_ts").alias("order_at_ts")]
    return found.select(*columns).unionByName(added.where(~can_match), allowMissingColumns=True)
