"""Physical plans of the marts stay on the JVM, avoid nested-loop joins, and push work into the scans."""

import pytest

from shopmarts.plans import marts as mt
from shopmarts.sources import read_sources

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin", "CartesianProduct")


@pytest.fixture(scope="module")
def plans(spark, sf001):
    src = read_sources(spark, sf001)
    marts = mt.build_marts(src, "2025-12-31")
    return {name: df._jdf.queryExecution().executedPlan().toString() for name, df in marts.items()}


@pytest.mark.parametrize("mart", mt.MART_NAMES)
def test_no_python_or_nested_loop_nodes(plans, mart):
    assert not [node for node in FORBIDDEN if node in plans[mart]]


def test_filters_and_columns_reach_the_scans(plans):
    sku = plans["dim_sku"]
    assert "PushedFilters: [IsNotNull(add_to_cart_quantity), GreaterThan(add_to_cart_quantity,0)" in sku
    assert "item_view_at" not in sku and "remove_from_cart_quantity" not in sku
    order = plans["fact_order"]
    assert "FileScan parquet [session_id" in order and "page_name" not in order


def test_order_winner_is_limited_before_its_shuffle(plans):
    assert plans["fact_order"].count("WindowGroupLimit") >= 2
