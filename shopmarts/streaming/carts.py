"""Reminders for carts that were left behind, kept current while events stream in.

A cart is left behind when no order follows its last addition within a day. Events come in
any order, so a reminder may be wrong until a late order or addition arrives; it is then
withdrawn or revised. A streaming aggregation keeps each session's additions and order
times in Spark's state store, and every batch judges anew only the sessions it has events
of.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopmarts.functions.business import MONEY
from shopmarts.sources.store import TableStore
from shopmarts.streaming.marts import BATCH, _last_batch, _stage, _start
from shopmarts.streaming.sources import source_stream

HOURS = 24


def session_carts(web_sessions: DataFrame, item_views: DataFrame, web_orders: DataFrame) -> DataFrame:
    """Per session: smallest client, cart additions as structs of time, units and value, and different order times."""
    value = (F.col("add_to_cart_quantity") * F.coalesce("price_per_unit", F.lit(0))).cast(MONEY)
    addition = F.struct(F.col("item_view_at").alias("at"), F.col("add_to_cart_quantity").alias("units"), value.alias("value"))
    additions = item_views.where("add_to_cart_quantity > 0 and item_view_at is not null").select("session_id", addition.alias("addition"))
    orders = web_orders.where("order_at is not null").select("session_id", "order_at")
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [web_sessions.select("session_id", "client_id"), additions, orders])
    return events.where("session_id is not null").groupBy("session_id").agg(F.min("client_id").alias("client_id"), F.collect_list("addition").alias("additions"), F.collect_set("order_at").alias("orders"))


def carts_left_behind(carts: DataFrame) -> DataFrame:
    """Every session with its last addition, units and value of its open cart; the last three are null where there is none.

    There is none after an order within a day of the last addition. The cart holds what was added after the latest order
    before that addition.
    """
    timed = carts.withColumn("last", F.array_max(F.transform("additions", lambda a: a["at"])))
    until = F.col("last") + F.make_dt_interval(hours=F.lit(HOURS))
    ordered = F.exists("orders", lambda at: (at >= F.col("last")) & (at <= until))
    before = F.array_max(F.filter("orders", lambda at: at < F.col("last")))
    cart = F.filter("additions", lambda a: F.coalesce(a["at"] > F.col("before"), F.lit(True)))
    units = F.aggregate("cart", F.lit(0).cast("long"), lambda so_far, a: so_far + a["units"])
    value = F.aggregate("cart", F.lit(0).cast(MONEY), lambda so_far, a: (so_far + a["value"]).cast(MONEY))
    left = F.col("last").isNotNull() & ~ordered
    found = timed.withColumn("before", before).withColumn("left", left).withColumn("cart", cart)
    return found.select(F.col("session_id").cast("string").alias("session_id"), "client_id", *[F.when(F.col("left"), c).alias(n) for c, n in ((F.col("last"), "last_add_at"), (units, "cart_units"), (value, "cart_value"))])


def maintain_cart_reminders(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keeps one reminder per session with a cart left behind, whatever the order in which events arrive.

    A batch's sessions replace theirs in the stored table, which becomes visible together with the batch's number, so a batch
    that is repeated after a stop changes nothing twice. All additions of a session must fit into one row of the state.
    """

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_batch(store, table):
            return
        judged = _stage(spark, store, f"{table}__changes", carts_left_behind(batch), batch_id)
        reminders = judged.where("last_add_at is not null")
        if store.exists(table):
            reminders = store.read(table).join(judged.select("session_id"), "session_id", "left_anti").unionByName(reminders)
        store.publish(table, reminders, {BATCH: batch_id})

    sources = [source_stream(spark, source_dir, name, max_files_per_trigger) for name in ("web_sessions", "item_views", "web_orders")]
    return _start(session_carts(*sources).writeStream.outputMode("update").foreachBatch(each), checkpoint, f"carts_{table}", available_now, processing_time)
