"""Recommendations against a plain version that scores every product for every client."""

import itertools
import math
import random
import tracemalloc
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pytest

from shopmarts.operators.recommendations import best_for_clients, recommend_products


def plain_recommendations(views, clients, k):
    carts, owned = defaultdict(set), defaultdict(set)
    for session, item, added in views:
        if session is not None and item is not None and (added or 0) > 0:
            carts[session].add(item)
    for session, client in clients.items():
        if client is not None:
            owned[client] |= carts[session]
    having = Counter(i for items in carts.values() for i in items)
    both = Counter(p for items in carts.values() for p in itertools.permutations(items, 2))
    exact = lambda n, a, b: Decimal(n) / Decimal(a * b).sqrt() if math.isqrt(a * b) ** 2 != a * b else Decimal(n) / math.isqrt(a * b)
    similar = {p: exact(n, having[p[0]], having[p[1]]).quantize(Decimal("0.000001"), ROUND_HALF_UP) for p, n in both.items()}
    rows = set()
    for client, items in owned.items():
        scores = {i: sum(similar.get((i, j), 0) for j in items) for i in having if i not in items}
        best = sorted((i for i in scores if scores[i] > 0), key=lambda i: (-scores[i], i.encode()))[:k]
        rows |= {(client, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    return rows


@pytest.mark.parametrize("blocks", [{}, {"client_rows": 40, "product_rows": 100}])
def test_equals_plain_version(spark, blocks):
    pick = random.Random(2)
    items = ["mug", "Mug", "é", "猫", "mug ", "", *(f"item {i}" for i in range(25)), None]
    weights = [30, 20, *[2] * (len(items) - 2)]
    views = [(pick.choice([None, *range(90)]), pick.choices(items, weights)[0], pick.choice((None, -1, 0, 1, 1, 3))) for _ in range(900)]
    views += [(1000 + i, item, 1) for i in range(128) for item in (("a", "b") if i == 0 else ("a",))] + [(2000 + i, "b", 1) for i in range(127)]  # 1 of 128: half a millionth
    clients = {s: pick.choice([None, *range(30)]) for s in range(70)} | {1001: 77}
    item_views = spark.createDataFrame([*views, *views[:50]], "session_id long, item_name string, add_to_cart_quantity long")
    sessions = spark.createDataFrame(list(clients.items()), "session_id long, client_id long")
    found = [tuple(r) for r in recommend_products(spark, item_views, sessions, k=4, **blocks).collect()]
    expected = plain_recommendations(views, clients, 4)
    assert len(found) == len(expected) and set(found) == expected
    assert (77, 1, "b", Decimal("0.007813")) in expected


def test_no_rows(spark):
    item_views = spark.createDataFrame([(1, "a", 0)], "session_id long, item_name string, add_to_cart_quantity long")
    assert recommend_products(spark, item_views, spark.createDataFrame([(1, 1)], "session_id long, client_id long")).collect() == []


def test_best_products_of_many_clients_take_little_memory():
    clients, items, k = 20_000, 40, 10
    owned = pa.array([[i % items] for i in range(clients)], pa.list_(pa.int64()))
    products = pa.array([[j for j in range(items) if j != i] for i in range(items)], pa.list_(pa.int64()))
    tracemalloc.start()
    counts, best, scores = best_for_clients(owned, np.arange(items), products, np.tile(np.arange(1, items), items), k)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.tolist() == [k] * clients and scores[:k].tolist() == [*range(39, 29, -1)] and best[:k].tolist() == [*range(39, 29, -1)]
    assert peak < 60 * k * clients  # a tuple of three numbers would take more than twice that
