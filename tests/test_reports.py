"""Reports over small marts, with rows worked out by hand."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from shopmarts.operators import quality, reports
from shopmarts.sources.schemas import SOURCE_SCHEMAS

JAN, FEB, MAR = date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1)


def at(text):
    return None if text is None else datetime.fromisoformat(f"2024-{text}")


def rows(df):
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def sessions(spark):
    data = [("1", 7, "01-05 10:00", "iOS", 1, 1, 1), ("2", 7, "01-05 23:59", "iOS", 1, 1, 1), ("3", 8, "01-05 00:00", None, 0, 0, 0), ("4", 7, "03-01 10:00", "mac", 1, 0, 1), ("5", None, None, "mac", 1, 1, 1), ("6", 9, "03-02 08:00", "mac", 1, 1, 0)]
    return spark.createDataFrame([(s, c, at(t), *r) for s, c, t, *r in data], "session_id string, client_id long, session_at_ts timestamp_ntz, os string, has_page_view int, has_item_view int, has_add_to_cart int")


@pytest.fixture(scope="module")
def orders(spark):
    data = [
        ("a", "1", 7, "01-05 10:30", "card", "5.00", "NY", 2, "10.00", "01-09", 1, "0"),
        ("b", "1", 7, "01-31 10:30", "card", None, "ny", 2, "10.00", "01-30", 0, "10.00"),
        ("c", "9", None, "01-06 12:00", None, "1.00", "NY", 0, "0", None, 0, "0"),
        ("d", "4", 7, None, "card", "2.00", None, 1, "3.00", "01-09", 0, "3.00"),
        ("e", None, 8, "03-06 12:00", "card", None, None, 1, "4.50", None, 0, "4.50"),
    ]
    rows = [(o, s, c, at(t), p, None if ship is None else D(ship), st, n, D(g), None if back is None else at(f"{back} 00:00").date(), f, D(net)) for o, s, c, t, p, ship, st, n, g, back, f, net in data]
    return spark.createDataFrame(rows, "order_id string, session_id string, client_id long, order_at_ts timestamp_ntz, payment_method string, shipping_cost decimal(18,2), state string, unique_items_ordered long, gross_item_revenue decimal(38,2), returned_date date, is_refunded_flag int, net_item_revenue decimal(38,2)")


def test_session_reports(spark, sessions, orders):
    none = (0, None, None, D(0), 0)
    assert rows(reports.session_order_rollup(sessions, orders)) == Counter([("1", 2, at("01-05 10:30"), at("01-31 10:30"), D(5), 1), ("2", *none), ("3", *none), ("4", 1, None, None, D(2), 1), ("5", *none), ("6", *none)])
    assert rows(reports.daily_session_funnel(sessions, orders)) == Counter([(date(2024, 1, 5), 3, 2, 2, 2, 1), (MAR, 1, 1, 0, 1, 1), (date(2024, 3, 2), 1, 1, 1, 0, 0)])
    baskets = spark.createDataFrame([("1", D(9)), ("2", D("2.50"))], "session_id string, gross_item_revenue decimal(38,2)")
    assert rows(reports.cart_abandonment_daily(sessions, orders, baskets)) == Counter([(date(2024, 1, 5), 2, 1, D("2.50")), (MAR, 1, 0, D(0))])
    assert rows(reports.sessions_by_os_day(sessions)) == Counter([("iOS", date(2024, 1, 5), 2, 1), (None, date(2024, 1, 5), 1, 1), ("mac", MAR, 1, 1), ("mac", date(2024, 3, 2), 1, 1)])
    assert rows(reports.client_cohort_retention(sessions)) == Counter([(JAN, 0, 2, 2), (JAN, 2, 1, 2), (MAR, 0, 1, 1)])
    assert rows(reports.session_conversion_by_os(sessions, orders)) == Counter([("ios", JAN, 2, 2, 1, 0.5), (None, JAN, 1, 0, 0, 0.0), ("mac", MAR, 2, 1, 1, 0.5)])


def test_order_reports(spark, orders):
    assert rows(reports.client_order_value(orders)) == Counter([(7, 3, D(23), D(13), 1, at("01-05 10:30"), at("01-31 10:30")), (None, 1, D(0), D(0), 0, at("01-06 12:00"), at("01-06 12:00")), (8, 1, D("4.5"), D("4.5"), 0, at("03-06 12:00"), at("03-06 12:00"))])
    assert rows(reports.state_month_revenue(orders)) == Counter([("NY", JAN, 2, D(0), D(6)), ("ny", JAN, 1, D(10), D(0)), (None, None, 1, D(3), D(2)), (None, MAR, 1, D("4.5"), D(0))])
    assert rows(reports.payment_method_month_mix(orders)) == Counter([("card", JAN, 2, D(20), 2 / 3), (None, JAN, 1, D(0), 1 / 3), ("card", MAR, 1, D("4.5"), 1.0)])
    assert rows(reports.return_delay_by_month(orders)) == Counter([(JAN, 2, 1, 1.5)])  # 4 days after and 1 day before
    assert rows(reports.client_lifetime_value(orders)) == Counter([(7, JAN, 0, 2, D(10), D(10)), (8, MAR, 0, 1, D("4.5"), D("4.5"))])
    assert rows(reports.basket_size_distribution(orders)) == Counter([(JAN, 2, 2), (JAN, 0, 1), (MAR, 1, 1)])
    views = spark.createDataFrame([(1, "pen", 1), (1, "pen", 3), (4, "pen", 1), (4, "ink", 0), (None, "ink", 1), (9, None, 2)], "session_id long, item_name string, add_to_cart_quantity long")
    assert rows(reports.refund_rate_by_item(orders, views)) == Counter([("pen", 3, 1, 1 / 3), (None, 1, 0, 0.0)])
    pairs = spark.createDataFrame([(1, "b", 1), (1, "a", 1), (1, "a", 2), (2, "a", 1), (2, "b", 1), (2, "B", 1), (3, "a", 1), (3, "b", 0), (None, "a", 1), (None, "b", 1)], "session_id long, item_name string, add_to_cart_quantity long")
    assert rows(reports.item_pair_co_adds(pairs)) == Counter([("a", "b", 2), ("B", "a", 1), ("B", "b", 1)])


def test_finance_and_staff_reports(spark):
    columns = ["gross_revenue", "net_revenue", "total_costs_booked", "total_costs_estimated", "booked_profit", "estimated_profit"]
    days = [(date(2024, 1, 30), *map(D, (10, 9, 1, 2, 8, 7)), 0), (date(2024, 1, 31), *map(D, (1, 1, 0, 3, 1, -2)), 4), (FEB, *map(D, (5, 5, 7, 7, -2, -2)), 4)]
    finance = spark.createDataFrame(days, f"finance_date date, {', '.join(f'{c} decimal(38,6)' for c in columns)}, active_employee_count long")
    assert rows(reports.monthly_pnl(finance)) == Counter([(JAN, 2, *map(D, (11, 10, 1, 5, 9, 5)), 1), (FEB, 1, *map(D, (5, 5, 7, 7, -2, -2)), 1)])
    assert rows(reports.finance_running_totals(finance)) == Counter([(date(2024, 1, 30), D(9), D(8), D(7)), (date(2024, 1, 31), D(10), D(9), D(5)), (FEB, D(15), D(7), D(3))])

    staff = [(1, "2024-01-31", None, "cook", "x", 365), (1, "2024-01-01", "2024-02-28", "cook", "x", 730), (2, "2024-01-10", "2024-01-31", None, "y", None), (3, "2024-03-01", "2024-02-01", "cook", "x", 1)]
    intervals = spark.createDataFrame(staff, "employee_id long, h string, q string, title string, city string, s int").selectExpr("employee_id", "cast(h as date) hire_date", "cast(q as date) quit_date", "title", "city", "cast(s as decimal(18,2)) annual_salary")
    assert rows(reports.headcount_by_title_month(intervals, "2024-01-01", "2024-02-29")) == Counter([(date(2024, 1, 31), "cook", 1), (date(2024, 1, 31), None, 1), (date(2024, 2, 29), "cook", 1)])
    calendar = spark.sql("SELECT explode(sequence(date'2024-01-30', date'2024-02-02')) AS finance_date")
    assert rows(reports.payroll_by_city_month(calendar, intervals)) == Counter([("x", JAN, D(5), 3), ("x", FEB, D(6), 4), ("y", JAN, D(0), 2)])


def test_quality_reports(spark):
    sync = at("02-01 00:00")
    table = lambda name, data: spark.createDataFrame([(*r, sync) for r in data], SOURCE_SCHEMAS[name])
    views = table("page_views", [(1, "a"), (1, "a"), (1, None), (1, None), (None, "a")])
    again = spark.createDataFrame([(1, "a", at("03-01 00:00"))], SOURCE_SCHEMAS["page_views"])
    assert [tuple(r)[-3:] for r in quality.duplicate_rows_report({"page_views": views.union(again)}).collect()] == [(6, 3, 3)]
    expenses = spark.createDataFrame([(" Other ", D(1)), ("other", D(2)), ("travel", None)], "expense_type string, expense_amount decimal(10,2)")
    assert rows(quality.expense_type_audit(expenses)) == Counter([("other", 2, D(3), 0, True), ("travel", 1, D(0), 1, False)])
    words = quality.refund_vocabulary_audit(table("order_returns", [("a", None, "YES"), ("b", None, "YES"), ("c", None, "True"), ("d", None, " yes"), ("e", None, None)]))
    found = {r[0]: tuple(r)[1:] for r in words.collect()}
    assert found == {"YES": (2, True, False), "True": (1, False, True), " yes": (1, False, False), None: (1, False, False)}


def test_late_arrivals(spark):
    table = lambda name, data: spark.createDataFrame(data, SOURCE_SCHEMAS[name])
    sources = {
        "web_sessions": table("web_sessions", [(1, 1, "2024-02-01 00:00:00", "", "", at("02-02 00:00")), (1, 1, "2024-01-31T23:59:59", "", "", at("02-02 00:00")), (1, 1, "n/a", "", "", at("02-02 09:00"))]),
        "item_views": table("item_views", []),
        "web_orders": table("web_orders", [("a", 1, "", at("01-01 00:00"), *[""] * 6, 0.0, at("02-03 00:00"))]),
    }
    assert rows(quality.late_arrivals_by_source(sources)) == Counter([("web_sessions", date(2024, 2, 2), 3, 1, 1), ("web_orders", date(2024, 2, 3), 1, 1, 0)])
