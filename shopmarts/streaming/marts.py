"""Structured Streaming queries that keep marts and live aggregates current.

Every query writes through ``foreachBatch`` into the versioned table store,
and every stored version records the last streaming batch it contains, so a
batch replayed after a failure is either skipped or rewrites identical rows:
restarts from the checkpoint neither lose nor double count rows.  No
watermark is used, because late rows must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopmarts.functions.business import MONEY
from shopmarts.operators import cleaning
from shopmarts.operators import finance as fin
from shopmarts.plans.incremental import OrderMartUpdater, SessionMartUpdater, default_buckets
from shopmarts.sources.bucketed import BucketedTable
from shopmarts.sources.schemas import SOURCE_SCHEMAS
from shopmarts.sources.store import TableStore
from shopmarts.streaming.sources import envelope_stream, source_stream, split_envelope

BATCH = "stream_batch"


def _start(writer, checkpoint: str, name: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def _last_batch(store: TableStore, table: str) -> int:
    return (store.meta(table) or {}).get(BATCH, -1)


def _stage(spark: SparkSession, store: TableStore, folder: str, batch: DataFrame, batch_id: int) -> DataFrame:
    """Write a micro-batch's rows under ``folder`` (idempotently, per batch id) and read them back."""
    path = f"{store.folder(folder)}/batch={batch_id}"
    batch.write.mode("overwrite").parquet(path)
    return spark.read.schema(batch.schema).parquet(path)


def maintain_fact_session(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Keep the session mart current while sessions, page views and item views stream in, in any order."""
    updater = SessionMartUpdater(spark, store, table, buckets)
    stream = envelope_stream(spark, source_dir, updater.sources, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        updater.apply(split_envelope(batch, updater.sources), stream_batch=batch_id)

    return _start(stream.writeStream.foreachBatch(each), checkpoint, f"fact_session_{table}", available_now, processing_time)


_REVENUE = ("gross_revenue", "refunded_revenue", "net_revenue", "shipping_cost")


def revenue_delta(change) -> DataFrame:
    """Change of daily revenue (and of the order count per day) caused by one applied increment."""

    def signed(rows: DataFrame, sign: int) -> DataFrame:
        gross = F.coalesce(F.col("gross_item_revenue"), F.lit(0))
        return rows.select(
            F.col("order_at_ts").cast(T.DateType()).alias("finance_date"),
            (gross * sign).alias("gross_revenue"),
            (F.when(F.col("is_refunded_flag") == 1, gross).otherwise(F.lit(0)) * sign).alias("refunded_revenue"),
            (F.coalesce(F.col("net_item_revenue"), F.lit(0)) * sign).alias("net_revenue"),
            (F.coalesce(F.col("shipping_cost"), F.lit(0)) * sign).alias("shipping_cost"),
            F.lit(sign).alias("orders"),
        )

    return signed(change.after, 1).unionByName(signed(change.before, -1))


def _merge_revenue(totals: DataFrame | None, delta: DataFrame) -> DataFrame:
    rows = delta if totals is None else totals.unionByName(delta)
    return (
        rows.groupBy("finance_date")
        .agg(*[F.sum(c).cast(MONEY).alias(c) for c in _REVENUE], F.sum("orders").cast(T.LongType()).alias("orders"))
        .where(F.col("orders") != 0)
    )


def maintain_fact_order(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int | None = None,
    daily_revenue_table: str | None = None,
) -> StreamingQuery:
    """Keep the order mart current as orders, session rows, cart events and returns stream in.

    With ``daily_revenue_table`` the daily revenue of the maintained mart is
    kept as well: each batch adds the revenue of the changed orders' new rows
    and subtracts that of their old rows, so a late refund revises its order
    date without rescanning the mart.  The stored totals carry an ``orders``
    count per day; days left without orders are dropped.
    """
    updater = OrderMartUpdater(spark, store, table, buckets)
    stream = envelope_stream(spark, source_dir, updater.sources, max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        def revise_revenue(change) -> None:
            if _last_batch(store, daily_revenue_table) >= batch_id:
                return
            totals = store.read(daily_revenue_table) if store.exists(daily_revenue_table) else None
            store.publish(daily_revenue_table, _merge_revenue(totals, revenue_delta(change)), {BATCH: batch_id})

        updater.apply(
            split_envelope(batch, updater.sources),
            stream_batch=batch_id,
            before_commit=revise_revenue if daily_revenue_table else None,
        )

    return _start(stream.writeStream.foreachBatch(each), checkpoint, f"fact_order_{table}", available_now, processing_time)


def daily_revenue_view(store: TableStore, table: str) -> DataFrame:
    """The maintained daily revenue, without its internal order count."""
    return store.read(table).drop("orders")


_PIVOT_COLUMNS = ("tech_tool_expense", "warehouse_expense", "other_expense", "raw_hr_expense")


def maintain_expense_pivot(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest expenses as a stream: quarantine unparseable amounts and keep daily pivot totals.

    Totals are additive, so each batch's per-day sums are added to the stored
    totals; the stored version's batch id makes a replayed batch a no-op.
    Quarantined rows of batch ``b`` live under ``<table>__quarantine/batch=b``.
    """
    quarantine = f"{table}__quarantine"

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= _last_batch(store, table):
            return
        raw = _stage(spark, store, f"{table}__received", batch.select(*SOURCE_SCHEMAS["expenses"].fieldNames()), batch_id)
        cleaning.expense_amount_rejects(raw).write.mode("overwrite").parquet(f"{store.folder(quarantine)}/batch={batch_id}")
        partial = fin.daily_expense_pivot(cleaning.clean_expenses(raw))
        if store.exists(table):
            partial = (
                store.read(table)
                .unionByName(partial)
                .groupBy("finance_date")
                .agg(*[F.sum(c).cast(MONEY).alias(c) for c in _PIVOT_COLUMNS])
            )
        store.publish(table, partial, {BATCH: batch_id})

    stream = source_stream(spark, source_dir, "expenses", max_files_per_trigger)
    return _start(stream.writeStream.foreachBatch(each), checkpoint, f"expenses_{table}", available_now, processing_time)


def expense_quarantine(spark: SparkSession, store: TableStore, table: str) -> DataFrame:
    """Quarantined expense rows of every batch committed to the pivot ``table``."""
    committed = _last_batch(store, table)
    path = store.folder(f"{table}__quarantine")
    schema = "expense_date date, expense_type string, expense_amount string, batch int"
    if committed < 0 or not store.has_data(path):
        return spark.createDataFrame([], schema).drop("batch")
    return spark.read.schema(schema).parquet(path).where(F.col("batch") <= committed).drop("batch")


def hourly_item_activity(item_views: DataFrame) -> DataFrame:
    """Views, cart-add events and units added per item and hour of view time (batch or streaming)."""
    qty = F.col("add_to_cart_quantity")
    return (
        item_views.where(F.col("item_view_at").isNotNull())
        .groupBy("item_name", F.window("item_view_at", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("views"),
            F.count_if(qty > 0).alias("add_events"),
            F.sum(F.when(qty > 0, qty).otherwise(F.lit(0))).alias("units_added"),
        )
        .select(
            "item_name",
            F.col("w.start").alias("hour_start"),
            "views",
            "add_events",
            F.col("units_added").cast(T.LongType()).alias("units_added"),
        )
    )


ITEM_HOUR_KEY = ("item_name", "hour_start")


def item_activity_table(spark: SparkSession, store: TableStore, table: str, buckets: int | None = None) -> BucketedTable:
    """The stored hourly item activity, bucketed on (item, hour)."""
    return BucketedTable(spark, store.folder(table), "activity", ITEM_HOUR_KEY, buckets or default_buckets(spark))


def maintain_item_activity_hourly(
    spark: SparkSession,
    source_dir: str,
    store: TableStore,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_files_per_trigger: int | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Hourly product activity from the item-view stream, late rows counted in their own hour.

    A stateful streaming aggregation keeps the running totals per (item, hour)
    in Spark's state store; each batch emits the groups it changed (update
    mode), which replace those groups in the stored table.  The table is
    bucketed on (item, hour), so a batch rewrites only the buckets it touches.
    """
    activity = item_activity_table(spark, store, table, buckets)

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= activity.meta().get(BATCH, -1):
            return
        changed = _stage(spark, store, f"{table}/changes", batch, batch_id)
        activity.upsert(changed, changed.select(*ITEM_HOUR_KEY), {BATCH: batch_id})

    agg = hourly_item_activity(source_stream(spark, source_dir, "item_views", max_files_per_trigger))
    writer = agg.writeStream.outputMode("update").foreachBatch(each)
    return _start(writer, checkpoint, f"items_{table}", available_now, processing_time)
