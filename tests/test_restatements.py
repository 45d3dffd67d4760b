"""Restated revenue against the order mart built again for every close."""

import datetime as dt
import random
from decimal import Decimal
from shopmarts.operators.restatements import revenue_restatements
from shopmarts.sources.schemas import SOURCE_SCHEMAS

SOURCES = ("web_orders", "web_sessions", "item_views", "order_returns")


def test_no_rows(spark):
    assert revenue_restatements(spark, *[spark.createDataFrame([], SOURCE_SCHEMAS[name]) for name in SOURCES]).collect() == []
