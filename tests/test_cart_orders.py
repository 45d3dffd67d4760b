"""Cart additions and their orders against a plain search."""

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from shopmarts.operators.carts import additions_with_next_order


def test_each_addition_gets_the_next_order(spark):
    pick = random.Random(6)
    times = [None, *(datetime(2024, 1, 1, 20) + timedelta(hours=h) for h in range(0, 90, 3)), datetime(2099, 1, 1)]
    session = lambda: pick.choice([None, *range(8)])
    views = [(session(), pick.choice(["mug", None]), pick.choice(times), pick.choice([None, -1, 0, 1, 4]), pick.choice([None, Decimal("2.50")])) for _ in range(300)]
    views += views[:20]
    orders = [(pick.choice([None, f"o{i}", f"o{i}"]), pick.choice([None, "9", *map(str, range(7))]), pick.choice(times)) for i in range(40)]
    orders += [("p2", "1", times[5]), ("p1", "1", times[5])]

    expected = Counter()
    for s, item, at, units, price in views:
        if (units or 0) > 0:
            later = [(t, o) for o, of, t in orders if None not in (o, of, t, s, at) and of == str(s) and t >= at]
            t, o = min(later, default=(None, None))
            expected[None if s is None else str(s), item, at, units, price, o, t] += 1
    item_views = spark.createDataFrame(views, "session_id long, item_name string, item_view_at timestamp_ntz, add_to_cart_quantity long, price_per_unit decimal(18,2)")
    mart = spark.createDataFrame(orders, "order_id string, session_id string, order_at_ts timestamp_ntz")
    found = additions_with_next_order(item_views, mart)
    assert Counter(map(tuple, found.collect())) == expected
    assert found.columns == ["session_id", "item_name", "item_view_at", "units", "price_per_unit", "order_id", "order_at_ts"]
    assert additions_with_next_order(item_views.limit(0), mart).collect() == []
