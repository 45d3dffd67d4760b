"""Keeping stored marts current from increments of their sources.

Arriving source rows are appended to a received store, the mart keys they
touch are found, those keys are recomputed with the same operators that build
the mart in batch (over the received rows of those keys only), and the rows
of the touched keys are replaced in the stored mart.  Because recomputation
uses the batch operators on a key-closed set of rows, after all rows have
arrived the mart equals the batch build.

Layout, so that an increment costs in proportion to what it touches:

* received rows are partitioned by increment sequence number and by a hash
  bucket of their routing key (session or order id), so recomputation reads
  only the buckets of touched keys;
* the mart is a :class:`~shopmarts.sources.bucketed.BucketedTable`: only the
  buckets holding touched keys are rewritten, and a manifest commit makes the
  new rows visible at once.

The manifest's metadata records the last committed increment, the per-source
load-time high-water marks and the last streaming batch applied.  Received
folders above the committed sequence are ignored and rewritten by the next
run, so a failed run leaves mart and marks unchanged, and a replayed streaming
batch is skipped.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.operators import orders as od
from shopmarts.operators import sessions as se
from shopmarts.sources.bucketed import BUCKET, BucketedTable, bucket_of
from shopmarts.sources.schemas import LOAD_TIME, SOURCE_SCHEMAS
from shopmarts.sources.store import TableStore, materialize

_SEQ = "seq"
BUCKETS_CONF = "spark.shopmarts.buckets"


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for new incremental state: ``spark.shopmarts.buckets``, else the session's shuffle partitions.

    It does not depend on the first input, which may be empty; a table keeps the count it was created with.
    """
    return int(spark.conf.get(BUCKETS_CONF, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def feed_tag(location: str) -> str:
    """Short stable tag of a feed location, so state of different feeds never mixes."""
    return hashlib.sha1(location.encode("utf-8")).hexdigest()[:10]


def _semi(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys.k``, NULL matching NULL."""
    return df.join(keys, df[column].eqNullSafe(keys["k"]), "left_semi")


@dataclass
class Change:
    """One applied increment: touched keys and the mart rows of those keys before and after."""

    keys: DataFrame
    before: DataFrame
    after: DataFrame


class IncrementalMart:
    """A stored mart kept current by recomputing the keys that new source rows touch."""

    key: str = ""
    sources: tuple[str, ...] = ()
    routing: dict[str, str] = {}
    # Further copies of a source's received rows, bucketed on another key:
    # layout name -> (source, routing key).
    extra_layouts: dict[str, tuple[str, str]] = {}

    def __init__(self, spark: SparkSession, store: TableStore, table: str, buckets: int | None = None):
        self.spark = spark
        self.store = store
        self.table = table
        self.mart = BucketedTable(spark, store.folder(table), "mart", self.key, buckets or default_buckets(spark))
        self.buckets = self.mart.buckets
        self.received_root = store.folder(f"{table}/received")

    # state -------------------------------------------------------------

    def state(self) -> dict:
        """Committed sequence number, per-source load-time marks and last streaming batch."""
        meta = self.mart.meta()
        return {"seq": meta.get("seq", 0), "marks": meta.get("marks", {}), "stream_batch": meta.get("stream_batch", -1)}

    def _schema(self, source: str) -> T.StructType:
        extra = [T.StructField(_SEQ, T.IntegerType()), T.StructField(BUCKET, T.IntegerType())]
        return T.StructType(SOURCE_SCHEMAS[source].fields + extra)

    def received(self, source: str, upto: int, buckets: list[int] | None = None, layout: str | None = None) -> DataFrame:
        """Committed received rows of a source up to sequence ``upto``, optionally only some buckets.

        ``layout`` names one of ``extra_layouts`` to read the copy bucketed on its key.
        """
        path = f"{self.received_root}/{layout or source}"
        if not self.store.has_data(path):
            return self.spark.createDataFrame([], SOURCE_SCHEMAS[source])
        rows = self.spark.read.schema(self._schema(source)).parquet(path).where(F.col(_SEQ) <= upto)
        if buckets is not None:
            rows = rows.where(F.col(BUCKET).isin(buckets))
        return rows.drop(_SEQ, BUCKET)

    def _write_received(self, folder: str, seq: int, rows: DataFrame, key: str) -> str:
        path = f"{self.received_root}/{folder}/{_SEQ}={seq}"
        # Gathered by bucket, a bucket gets one file, or a few when it is large, and not one from every task.
        rows.withColumn(BUCKET, bucket_of(key, self.buckets)).hint("rebalance", BUCKET).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        return path

    def _receive(self, seq: int, new_rows: dict[str, DataFrame]) -> dict[str, DataFrame]:
        stored = {}
        for source, rows in new_rows.items():
            path = self._write_received(source, seq, rows.select(*SOURCE_SCHEMAS[source].fieldNames()), self.routing[source])
            stored[source] = self.spark.read.schema(SOURCE_SCHEMAS[source]).parquet(path)
        for layout, (source, key) in self.extra_layouts.items():
            if source in stored:
                self._write_received(layout, seq, stored[source], key)
        return stored

    def _bucket_ids(self, keys: DataFrame) -> list[int]:
        """Buckets of the given keys (at most ``buckets`` small integers)."""
        return [r[0] for r in keys.select(bucket_of("k", self.buckets)).distinct().collect()]

    def current(self) -> DataFrame | None:
        """The stored mart, or None before its first increment."""
        return self.mart.read()

    # work --------------------------------------------------------------

    def touched(self, new: dict[str, DataFrame], seq: int) -> DataFrame:
        """Keys (column ``k``) of the mart rows that the new source rows can change."""
        raise NotImplementedError

    def recompute(self, keys: DataFrame, seq: int) -> DataFrame:
        """Mart rows of the given keys, computed from the received rows with the batch operators."""
        raise NotImplementedError

    def mart_keys(self, keys: DataFrame) -> DataFrame:
        """Touched keys in the form of the mart's key column."""
        return keys

    def apply(
        self,
        new_rows: dict[str, DataFrame],
        stream_batch: int | None = None,
        track_marks: bool = False,
        before_commit=None,
    ) -> Change | None:
        """Apply one increment; returns None when it is a streaming batch already applied.

        With ``track_marks`` each source's high-water mark advances to the
        newest load time among its new rows.  ``before_commit(change)`` runs
        after the new rows are computed and before the mart commit, so that a
        derived table can be committed first and skip a replayed batch itself.
        """
        st = self.state()
        if stream_batch is not None and stream_batch <= st["stream_batch"]:
            return None
        seq = st["seq"] + 1
        new = self._receive(seq, {s: new_rows[s] for s in self.sources if s in new_rows})
        marks = {}
        if track_marks:
            for s, rows in new.items():
                newest = rows.agg(F.max(LOAD_TIME)).first()[0]
                if newest is not None:
                    marks[s] = newest.isoformat(sep=" ")
        for s in self.sources:
            new.setdefault(s, self.spark.createDataFrame([], SOURCE_SCHEMAS[s]))
        keys = materialize(self.spark, self.touched(new, seq).select(F.col("k")).distinct(), f"{self.table}-keys")
        mart_keys = self.mart_keys(keys)
        after = materialize(self.spark, self.recompute(keys, seq), f"{self.table}-after")
        # Bucket folders are never overwritten, so this lazy read of the old
        # rows stays valid after the commit below.
        old = self.mart.read(self.mart.bucket_ids(mart_keys))
        if old is None:
            before = self.spark.createDataFrame([], after.schema)
        else:
            before = old.join(mart_keys, self.mart.matches(old, mart_keys), "left_semi")
        meta = {
            "seq": seq,
            "marks": {**st["marks"], **marks},
            "stream_batch": stream_batch if stream_batch is not None else st["stream_batch"],
        }
        change = Change(mart_keys, before, after)
        if before_commit is not None:
            before_commit(change)
        self.mart.upsert(after, mart_keys, meta)
        return change

    # batch increments by load time -------------------------------------

    def run(self, sources: dict[str, DataFrame], upto=None) -> Change | None:
        """Read rows loaded after each source's high-water mark (and up to ``upto``) and apply them.

        Rows whose load time equals the mark are read again and only those not
        yet received are kept, so late rows sharing the mark's load time are not lost.
        """
        st = self.state()
        new_rows = {}
        for s in self.sources:
            df = sources[s].select(*SOURCE_SCHEMAS[s].fieldNames())
            if upto is not None:
                df = df.where(F.col(LOAD_TIME) <= F.lit(upto).cast(T.TimestampNTZType()))
            mark = st["marks"].get(s)
            if mark is not None:
                at_mark = F.col(LOAD_TIME) == F.lit(mark).cast(T.TimestampNTZType())
                seen = self.received(s, st["seq"]).where(at_mark)
                df = df.where(F.col(LOAD_TIME) > F.lit(mark).cast(T.TimestampNTZType())).unionByName(df.where(at_mark).exceptAll(seen))
            new_rows[s] = df
        return self.apply(new_rows, track_marks=True)


class SessionMartUpdater(IncrementalMart):
    """The session mart: a session's row depends only on rows with its session id."""

    key = "session_id"
    sources = ("web_sessions", "page_views", "item_views")
    routing = {"web_sessions": "session_id", "page_views": "session_id", "item_views": "session_id"}

    def touched(self, new, seq):
        return reduce(DataFrame.unionByName, [new[s].select(F.col("session_id").alias("k")) for s in self.sources])

    def recompute(self, keys, seq):
        ids = self._bucket_ids(keys)
        rel = {s: _semi(self.received(s, seq, ids), "session_id", keys) for s in self.sources}
        return se.fact_session(rel["web_sessions"], rel["page_views"], rel["item_views"])

    def mart_keys(self, keys):
        return keys.select(F.col("k").cast(T.StringType()).alias("k"))


class OrderMartUpdater(IncrementalMart):
    """The order mart: an order depends on its versions, their sessions' rows and baskets, and its returns."""

    key = "order_id"
    sources = ("web_orders", "web_sessions", "item_views", "order_returns")
    routing = {"web_orders": "order_id", "order_returns": "order_id", "web_sessions": "session_id", "item_views": "session_id"}
    extra_layouts = {"web_orders_by_session": ("web_orders", "session_id")}

    def touched(self, new, seq):
        sessions = materialize(
            self.spark,
            new["web_sessions"].select(F.col("session_id").alias("k"))
            .unionByName(new["item_views"].select(F.col("session_id").alias("k")))
            .where(F.col("k").isNotNull())
            .distinct(),
            f"{self.table}-new-sessions",
        )
        # Orders of those sessions, read only from their session buckets.
        orders = self.received("web_orders", seq, self._bucket_ids(sessions), layout="web_orders_by_session")
        via_sessions = orders.join(sessions, orders["session_id"] == sessions["k"], "left_semi")
        return (
            new["web_orders"].select(F.col("order_id").alias("k"))
            .unionByName(via_sessions.select(F.col("order_id").alias("k")))
            .unionByName(new["order_returns"].select(F.col("order_id").alias("k")))
        )

    def recompute(self, keys, seq):
        order_buckets = self._bucket_ids(keys)
        orders = materialize(self.spark, _semi(self.received("web_orders", seq, order_buckets), "order_id", keys), f"{self.table}-orders")
        sessions = orders.where(F.col("session_id").isNotNull()).select(F.col("session_id").alias("k")).distinct()
        session_buckets = self._bucket_ids(sessions)
        session_rows = self.received("web_sessions", seq, session_buckets)
        views = self.received("item_views", seq, session_buckets)
        return od.fact_order(
            orders,
            session_rows.join(sessions, session_rows["session_id"] == sessions["k"], "left_semi"),
            views.join(sessions, views["session_id"] == sessions["k"], "left_semi"),
            _semi(self.received("order_returns", seq, order_buckets), "order_id", keys),
        )


def load_time_slices(sources: dict[str, DataFrame], names, slices: int) -> list:
    """Load-time cut points that split the named sources into roughly equal increments."""
    times = reduce(DataFrame.unionByName, [sources[n].select(LOAD_TIME) for n in names])
    probs = [k / slices for k in range(1, slices)]
    cuts = times.select(F.percentile_approx(LOAD_TIME, probs, 1000).alias("q")).first()[0] or []
    return sorted({c for c in cuts if c is not None})


def catch_up(updater: IncrementalMart, sources: dict[str, DataFrame], slices: int = 4) -> DataFrame:
    """Bring a mart up to date in load-time order, one increment per slice, and return it."""
    for cut in load_time_slices(sources, updater.sources, slices):
        updater.run(sources, upto=cut)
    updater.run(sources)
    return updater.current()
