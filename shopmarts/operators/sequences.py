"""Paths that shoppers often take through the products."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.sources.store import materialize

LEAST_SESSIONS, ONE_IN = 10, 200
_ANY_LENGTH = 2**31 - 1


def item_view_sequences(spark: SparkSession, item_views: DataFrame, least_sessions: int = LEAST_SESSIONS, one_in: int = ONE_IN) -> DataFrame:
    """Ordered lists of two or more different products that enough sessions view in that order, with their number.

    Other views may lie between. Products viewed at the same time have no order. Enough is ``least_sessions``, and one in
    ``one_in`` of all sessions with views. Views without a session, product or time are left out.
    """
    views = item_views.where("session_id is not null and item_name is not null and item_view_at is not null")
    moments = views.groupBy("session_id", "item_view_at").agg(F.collect_set("item_name").alias("items"))
    paths = moments.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("item_view_at", "items"))).alias("moments"))
    paths = materialize(spark, paths.select(F.transform("moments", lambda m: m["items"]).alias("sequence")), "viewing-paths")

    sessions = paths.count()
    enough = max(least_sessions, -(-sessions // one_in))
    if sessions < enough:
        return spark.createDataFrame([], "items array<string>, sessions bigint")
    search = PrefixSpan(minSupport=(enough - 0.5) / sessions, maxPatternLength=_ANY_LENGTH)
    found = search.findFrequentSequentialPatterns(paths).where((F.size("sequence") > 1) & ~F.exists("sequence", lambda items: F.size(items) > 1))
    return found.select(F.flatten("sequence").alias("items"), F.col("freq").alias("sessions")).where(F.size(F.array_distinct("items")) == F.size("items"))
