"""Cleaned tables, order rows and order lines, with rows worked out by hand. All persons are made up."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from shopmarts.operators import cleaning
from shopmarts.plans.marts import BASE_VIEWS, INTERMEDIATE_VIEWS, build_marts, register_views
from shopmarts.sources.schemas import SOURCE_SCHEMAS

AT, SYNC = datetime(2024, 3, 5, 9, 30), datetime(2024, 4, 1)


def table(spark, name, rows):
    return spark.createDataFrame([(*r, SYNC) for r in rows], SOURCE_SCHEMAS[name])


def rows(df):
    return Counter(map(tuple, df.collect()))


def order(order_id, session_id, phone="1", shipping="4.99", tax=0.05):
    return (order_id, session_id, "Ann", AT, "card", "*1", "Road 1", shipping, "NY", phone, tax)


def cleaned(order_id, session_id, phone="1", shipping=D("4.99"), tax=0.05):
    return (order_id, session_id, "Ann", AT, "card", "*1", "Road 1", shipping, "NY", phone, tax)


@pytest.fixture(scope="module")
def shop(spark):
    return {
        "web_sessions": table(spark, "web_sessions", [(1, 10, "n/a", "::1", " iOS"), (1, 11, None, None, "mac"), (1, 11, None, None, "mac"), (None, None, "2024-03-05", "", "")]),
        "page_views": table(spark, "page_views", [(1, "Home "), (1, "Home "), (None, None)]),
        "item_views": table(spark, "item_views", [(1, "pen", AT, 2, None, D("1.50")), (1, "pen", AT, 2, None, D("1.50")), (1, None, None, 1, 3, None), (1, "ink", AT, 0, 0, D(9)), (2, "ink", AT, -1, 0, D(9)), (None, "ink", AT, 5, 0, D(9))]),
        "web_orders": table(spark, "web_orders", [order("A", 1), order("A", 1), order("A", 1, phone="1 ext 2"), order("B", 2, shipping="USD 4.99"), order("b", None, shipping="5.005", tax=None), order(None, 1, shipping="")]),
        "order_returns": table(spark, "order_returns", [("A", date(2024, 3, 9), "no"), ("A", date(2024, 3, 7), "YES"), ("B", None, " yes"), ("b ", date(2024, 3, 8), "yes"), (None, date(2024, 3, 1), "yes")]),
    }


def test_cleaned_tables(spark, shop):
    assert rows(cleaning.clean_sessions(shop["web_sessions"])) == Counter([(10, "::1", " iOS", "n/a", "1"), (11, None, "mac", None, "1"), (11, None, "mac", None, "1"), (None, "", "", "2024-03-05", None)])
    assert rows(cleaning.clean_page_views(shop["page_views"])) == {("1", "Home "): 2, (None, None): 1}
    assert rows(cleaning.clean_item_views(shop["item_views"]))[("1", "pen", AT, 2, None, D("1.50"))] == 2
    assert cleaning.clean_item_views(shop["item_views"]).dtypes == [("session_id", "string"), ("item_name", "string"), ("item_view_at_ts", "timestamp_ntz"), ("add_to_cart_quantity", "bigint"), ("remove_from_cart_quantity", "bigint"), ("price_per_unit", "decimal(18,2)")]
    assert rows(cleaning.clean_orders(shop["web_orders"])) == Counter(
        [cleaned("A", "1"), cleaned("A", "1", phone="1 ext 2"), cleaned("B", "2", shipping=None), cleaned("b", None, shipping=D("5.01"), tax=None), cleaned(None, "1", shipping=None)]
    )
    returns = cleaning.clean_returns(shop["order_returns"])
    assert returns.columns == ["order_id", "returned_date", "is_refunded"] and rows(returns)[("B", None, " yes")] == 1 and returns.count() == 5


def test_hires_and_quits(spark):
    texts = {"2024-03-05": date(2024, 3, 5), "hired 2024-03-05": date(2024, 3, 5), "2024-03-05 09:00:00": date(2024, 3, 5), "2024-02-30": None, "03/05/2024": None, "05-Mar-2024": None, None: None}
    joins = table(spark, "hr_joins", [(i, text, " Rome", D(100), None) for i, text in enumerate(texts)])
    assert rows(cleaning.clean_hr_joins(joins)) == Counter((i, day, " Rome", D("100.00"), None) for i, day in enumerate(texts.values()))
    quits = [(1, date(2099, 1, 1)), (1, date(2099, 1, 1)), (None, None)]
    assert rows(cleaning.clean_hr_quits(table(spark, "hr_quits", quits))) == Counter(quits)


def test_views_show_cleaned_tables_and_marts(spark, shop):
    src = {name: shop.get(name) or table(spark, name, []) for name in SOURCE_SCHEMAS}
    assert set(register_views(src, "2024-12-31")) == {*BASE_VIEWS, *INTERMEDIATE_VIEWS}
    assert spark.sql("SELECT count(*) FROM base_orders WHERE order_id = 'A'").first()[0] == 2
    for view, mart in INTERMEDIATE_VIEWS.items():
        assert rows(spark.table(view)) == rows(build_marts(src, "2024-12-31")[mart])
    assert spark.sql("SELECT is_refunded_flag FROM int_order WHERE order_id = 'A'").first()[0] == 1
