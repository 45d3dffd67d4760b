"""Reminders from streams that arrive in any order, across restarts, against a plain pass over all rows."""

import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

from shopmarts.sources.schemas import SOURCE_SCHEMAS
from shopmarts.sources.store import TableStore
from shopmarts.streaming.carts import maintain_cart_reminders

DAY = timedelta(days=1)


def plain_reminders(sessions, views, orders):
    clients, added, ordered, rows = {}, defaultdict(list), defaultdict(list), Counter()
    for session, client in sessions:
        if client is not None:
            clients[session] = min(client, clients.get(session, client))
    for session, at, units, price in views:
        if session is not None and at is not None and (units or 0) > 0:
            added[session].append((at, units, units * (price or 0)))
    for session, at in orders:
        if at is not None:
            ordered[session].append(at)
    for session, additions in added.items():
        last = max(additions)[0]
        if not any(last <= at <= last + DAY for at in ordered[session]):
            since = max((at for at in ordered[session] if at < last), default=datetime.min)
            cart = [a for a in additions if a[0] > since]
            rows[str(session), clients.get(session), last, sum(a[1] for a in cart), Decimal(sum(a[2] for a in cart))] += 1
    return rows


def test_any_order_and_restarts_give_the_same_reminders(spark, tmp_path):
    pick = random.Random(8)
    start = datetime(2024, 2, 28, 23, 0, 0, 120000)
    time = lambda: pick.choice([None, *(start + timedelta(hours=h) for h in range(0, 80, 8)), start + timedelta(microseconds=5)])
    session = lambda: pick.choice([None, *range(40)])
    sessions = [(session(), pick.choice([None, 1, 2, 9])) for _ in range(60)]
    views = [(session(), time(), pick.choice([None, -1, 0, 1, 5]), pick.choice([None, Decimal("2.50"), Decimal(3)])) for _ in range(200)]
    orders = [(session(), time()) for _ in range(50)] + [(77, start + DAY), (78, start + DAY + timedelta(microseconds=1))]
    views += [(77, start, 1, None), (78, start, 1, None), (78, start, 1, None)]
    expected = plain_reminders(sessions, views, orders)
    assert len(expected) > 10 and ("78", None, start, 2, 0) in expected and not any(r[0] == "77" for r in expected)

    rows = {
        "web_sessions": [(s, c, "", "", "", start) for s, c in sessions],
        "item_views": [(s, "mug", at, n, 0, p, start) for s, at, n, p in views],
        "web_orders": [("o", s, "", at, *[""] * 6, 0.0, start) for s, at in orders],
    }
    for attempt in range(2):
        feed, store = str(tmp_path / f"feed{attempt}"), TableStore(spark, str(tmp_path / f"store{attempt}"), register=False)
        for name in rows:
            pick.shuffle(rows[name])
        for part in range(3):
            for name in rows:
                spark.createDataFrame(rows[name][part::3], SOURCE_SCHEMAS[name]).coalesce(1).write.mode("append").parquet(os.path.join(feed, f"{name}.parquet"))
            query = maintain_cart_reminders(spark, feed, store, "carts", str(tmp_path / f"checkpoint{attempt}"), max_files_per_trigger=1)
            query.awaitTermination()
            assert query.exception() is None
        assert Counter(map(tuple, store.read("carts").collect())) == expected
