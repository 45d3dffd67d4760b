"""Invariants of the marts on the sf0.01 tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shopmarts.plans import marts as mt
from shopmarts.sources import read_sources


@pytest.fixture(scope="module")
def built(spark, sf001):
    return mt.build_marts(read_sources(spark, sf001), "2025-12-31")


def test_product_units_split_into_returned_and_kept(built):
    bad = built["dim_sku"].where(F.col("gross_units_sold") != F.col("returned_units") + F.col("net_units_sold"))
    assert bad.count() == 0


def test_daily_gross_revenue_is_net_plus_refunded(built):
    fin = built["dim_finance"]
    assert fin.where(F.col("gross_revenue") != F.col("net_revenue") + F.col("refunded_revenue")).count() == 0
    assert fin.where(F.col("booked_profit") != F.col("net_revenue") - F.col("total_costs_booked")).count() == 0


def test_calendar_has_no_gaps_and_stops_at_as_of(built):
    days = [r.finance_date for r in built["dim_finance"].select("finance_date").collect()]
    assert days == sorted(days)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))
    assert days[-1] <= dt.date(2025, 12, 31)


def test_order_mart_revenue_rules(built):
    fo = built["fact_order"]
    assert fo.where((F.col("is_refunded_flag") == 1) & (F.col("net_item_revenue") != 0)).count() == 0
    assert fo.where((F.col("is_refunded_flag") == 0) & (F.col("net_item_revenue") != F.col("gross_item_revenue"))).count() == 0
    assert fo.groupBy("order_id").count().where("count > 1").count() == 0


def test_session_flags_follow_counters(built):
    fs = built["fact_session"]
    assert fs.where((F.col("has_page_view") == 1) != (F.col("total_page_views") > 0)).count() == 0
    assert fs.where((F.col("has_add_to_cart") == 1) != (F.col("add_to_cart_events") > 0)).count() == 0
