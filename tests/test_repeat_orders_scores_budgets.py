"""Reports on repeat orders, client scores and budgets; report dates that follow the clock."""

import datetime as dt
from decimal import Decimal

from shopmarts.operators import reports
from shopmarts.plans import jobs


def _day(text):
    return dt.date.fromisoformat(text)


def _time(text):
    return dt.datetime.fromisoformat(text)


def test_repeat_purchase_interval(spark):
    rows = [
        (1, "2024-01-10 08:00"), (1, "2024-01-10 09:00"), (1, "2024-01-10 09:00"), (1, "2024-01-31 23:00"), (1, "2024-03-01 00:00"),
        (2, "2024-01-05 12:00"), (2, "2024-01-09 01:00"), (3, "2024-01-01 00:00"), (None, "2024-01-01 00:00"), (None, "2024-01-02 00:00"),
    ]
    frame = spark.createDataFrame([(c, _time(t)) for c, t in rows] + [(2, None)], "client_id long, order_at_ts timestamp_ntz")
    found = [tuple(r) for r in reports.repeat_purchase_interval(frame).collect()]
    # January: 0, 0, 21 and 30 days for client 1, 4 days for client 2.
    assert found == [(_day("2024-01-01"), 5, 2, 11.0, 4.0)]


def test_client_scores_follow_the_share_of_clients_below(spark):
    values = [(i, 1 if i < 6 else i, None if i < 2 else _time(f"2024-01-{i:02d} 10:00"), Decimal(i % 3) / 2) for i in range(1, 12)]
    frame = spark.createDataFrame([*values, (None, 9, None, Decimal(7))], "client_id long, orders long, last_order_at timestamp_ntz, net_revenue decimal(38,2)")

    def score(value, column):
        below = sum((v[column] or dt.datetime.min if column == 2 else v[column]) < value for v in values)
        return 1 + 5 * below // len(values)

    found = {r[0]: tuple(r)[1:] for r in reports.client_rfm_scores(frame).collect()}
    assert found == {v[0]: (score(v[2] or dt.datetime.min, 2), score(v[1], 1), score(v[3], 3)) for v in values}


def test_budget_variance_joins_spellings_and_missing_sides(spark):
    booked = [("2024-01-05", "HR ", "10.00"), ("2024-01-09", "hr", None), ("2024-02-01", "travel", "3.50"), (None, "hr", "1.00")]
    planned = [("2024-01-01", " hr", "a", "4.00"), ("2024-01-20", "Hr", None, "5.00"), (None, "HR", "a", "2.00"), ("2024-01-01", "  ", "a", "9.00"), ("2024-01-01", None, "a", "9.00"), ("2024-03-01", "other", "a", None)]
    expenses = spark.createDataFrame(booked, "d string, expense_type string, a string").selectExpr("cast(d as date) expense_date", "expense_type", "cast(a as decimal(10,2)) expense_amount")
    budgets = spark.createDataFrame(planned, "d string, expense_type string, city string, a string").selectExpr("cast(d as date) budget_month", "expense_type", "city", "cast(a as decimal(18,2)) budget_amount")
    found = {(str(r.month), r.expense_type): (float(r.booked_expense), float(r.budgeted_expense), float(r.variance)) for r in reports.expense_budget_variance(expenses, budgets).collect()}
    assert found == {
        ("2024-01-01", "hr"): (10, 9, 1),
        ("2024-02-01", "travel"): (3.5, 0, 3.5),
        ("2024-03-01", "other"): (0, 0, 0),
        ("None", "hr"): (1, 2, -1),
    }


def test_report_day_is_today_unless_given(spark):
    settings = {k: spark.conf.get(k) for k in ("spark.shopmarts.asOf", "spark.shopmarts.now")}
    try:
        for key in settings:
            spark.conf.unset(key)
        assert abs((_day(jobs.report_day(spark)) - dt.date.today()).days) <= 1
        assert abs((_time(jobs.clock(spark)) - dt.datetime.now(dt.UTC).replace(tzinfo=None)).total_seconds()) < 60
        assert jobs.report_day(spark, "2024-05-01") == "2024-05-01"
    finally:
        for key, value in settings.items():
            spark.conf.set(key, value)
