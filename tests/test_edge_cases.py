"""Edge cases of the mart definitions, each on a few rows built by the test."""

import datetime as dt
from decimal import Decimal as D

import pytest

from shopmarts.operators import cleaning
from shopmarts.operators.quality import not_null_violations, source_freshness, unique_violations
from shopmarts.operators.workforce import dim_employee, employment_intervals
from shopmarts.plans.marts import publish_marts
from shopmarts.sources import SOURCE_NAMES, SOURCE_SCHEMAS, TableStore

T = dt.datetime
SYNC = T(2024, 1, 6)


# Every row below is made up for the test.
def df(spark, name, rows):
    return spark.createDataFrame([(*r, SYNC) for r in rows], SOURCE_SCHEMAS[name])


def order(oid, sid, phone=None, ship="1.00"):
    return (oid, sid, "N", T(2024, 1, 1, 9), None, None, None, ship, None, phone, None)


def test_freshness_states_and_empty_source(spark):
    now = "2024-01-10 00:00:00"
    sources = {n: df(spark, n, []) for n in SOURCE_NAMES}
    ages = {"web_sessions": T(2024, 1, 9, 12), "page_views": T(2024, 1, 9), "item_views": T(2024, 1, 8), "web_orders": T(2024, 1, 6)}
    for name, loaded in ages.items():
        sources[name] = spark.createDataFrame([(None,) * (len(SOURCE_SCHEMAS[name]) - 1) + (loaded,)], SOURCE_SCHEMAS[name])
    got = {r.source: (r.age_seconds, r.status) for r in source_freshness(sources, now).collect()}
    assert got["web_sessions"] == (43200, "pass")
    assert got["page_views"] == (86400, "pass")  # exactly one day is not over the threshold
    assert got["item_views"] == (172800, "warn")
    assert got["web_orders"] == (345600, "error")
    assert got["hr_quits"] == (None, "error")


def test_strict_expense_cleaning_fails_on_unparseable_amounts(spark):
    raw = df(spark, "expenses", [(dt.date(2024, 1, 1), "other", "N/A"), (dt.date(2024, 1, 1), "other", "(12.50)")])
    lenient = sorted((r.expense_amount for r in cleaning.clean_expenses(raw).collect()), key=lambda v: (v is None, v))
    assert lenient == [D("12.50"), None]
    with pytest.raises(Exception):
        cleaning.clean_expenses(raw, strict=True).collect()


def test_single_frame_key_checks(spark):
    frame = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k bigint")
    assert [(r.k, r["count"]) for r in unique_violations(frame, "k").collect()] == [(1, 2)]
    assert not_null_violations(frame, "k").count() == 2


def test_publish_marts_replaces_contents(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"), register=False)
    publish_marts({"a": spark.range(3), "b": spark.range(1)}, store)
    publish_marts({"a": spark.range(5)}, store)
    assert (store.read("a").count(), store.read("b").count()) == (5, 1)
