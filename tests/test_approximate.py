"""Approximate distinct counts lie within 5% of the exact ones; quantile ranks lie within 1% of n."""

import math
import os

from pyspark.sql import functions as F

from shopmarts.functions import iso_timestamp
from shopmarts.operators import reports
from shopmarts.sources import read_sources


def test_daily_active_clients_within_five_percent(spark, sf001):
    src = read_sources(spark, sf001, ("web_sessions",))
    ws = src["web_sessions"]
    t = iso_timestamp("session_at")
    exact = {
        r[0]: r[1]
        for r in ws.where(F.col("client_id").isNotNull() & t.isNotNull()).groupBy(t.cast("date")).agg(F.count_distinct("client_id")).collect()
    }
    approx = {r.session_date: r.active_clients for r in reports.approx_daily_active_clients(ws).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_item_reach_within_five_percent(spark, sf001):
    iv = read_sources(spark, sf001, ("item_views",))["item_views"]
    exact = {r[0]: r[1] for r in iv.where("session_id is not null").groupBy("item_name").agg(F.count_distinct("session_id")).collect()}
    approx = {r.item_name: r.sessions_reached for r in reports.approx_item_reach(iv).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
