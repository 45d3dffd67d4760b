"""Learned models reach useful held-out accuracy on data the test builds with a known signal."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from shopmarts.operators.models import daily_revenue_forecast, held_out_auc, refund_propensity


def test_refund_model_separates_refunds_on_held_out_orders(spark):
    # Orders made up for the test, with refunds driven by payment method and units.
    rng = random.Random(3)
    rows = []
    for i in range(4000):
        method = rng.choice(["card", "paypal", "gift_card", " Card"])
        units = rng.randint(1, 12)
        risk = (0.6 if method.strip().lower() == "gift_card" else 0.05) + 0.02 * units
        rows.append(
            (
                f"SO{i:011d}",
                dt.datetime(2025, 1, 1) + dt.timedelta(hours=i),
                method,
                "CA" if i % 3 else None,
                units,
                1,
                Decimal(units * 5).quantize(Decimal("0.01")),
                Decimal("4.99") if i % 7 else None,
                0.05,
                1 if rng.random() < risk else 0,
            )
        )
    schema = (
        "order_id string, order_at_ts timestamp_ntz, payment_method string, state string, total_units_ordered bigint,"
        " unique_items_ordered bigint, gross_item_revenue decimal(38,2), shipping_cost decimal(18,2), tax_rate double,"
        " is_refunded_flag int"
    )
    orders = spark.createDataFrame(rows, schema).withColumn("avg_price_per_unit", F.lit(Decimal("5.000000")).cast("decimal(22,6)"))
    scored = refund_propensity(orders)
    assert scored.count() == 4000
    assert scored.where("refund_probability < 0 or refund_probability > 1").count() == 0
    assert held_out_auc(scored) > 0.75


def test_forecast_beats_the_mean_on_held_out_weeks(spark):
    start = dt.date(2024, 1, 1)
    days = [start + dt.timedelta(days=k) for k in range(400)]
    weekly = [0, 10, 20, 30, 40, 80, 120]
    rows = [(d, Decimal(100 + 0.5 * k + weekly[d.weekday()]).quantize(Decimal("0.01"))) for k, d in enumerate(days)]
    df = spark.createDataFrame(rows, "finance_date date, net_revenue decimal(38,2)")
    held = 28
    train = df.where(F.col("finance_date") <= F.lit(days[-held - 1]))
    fc = {r.finance_date: r.predicted_net_revenue for r in daily_revenue_forecast(train, horizon_days=held).collect()}
    truth = {d: float(v) for d, v in rows[-held:]}
    assert set(fc) == set(truth)
    mean = sum(float(v) for _, v in rows[:-held]) / (len(rows) - held)
    err = sum(abs(fc[d] - truth[d]) for d in truth) / held
    base = sum(abs(mean - truth[d]) for d in truth) / held
    assert err < 0.2 * base
