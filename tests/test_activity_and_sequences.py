"""Rolling client counts against exact ones, and viewing sequences against a plain search."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from shopmarts.operators.sequences import item_view_sequences
from shopmarts.plans.activity import rolling_active_clients, update_sketches
from shopmarts.sources.store import TableStore

SESSIONS = "client_id long, session_at string, _fivetran_synced timestamp_ntz"


def test_rolling_clients_stay_close_over_several_runs(spark, tmp_path):
    pick = random.Random(9)
    first, load = date(2024, 2, 1), datetime(2024, 6, 1)
    days = [first + timedelta(days=d) for d in (*range(20), *range(60, 90))]
    rows = [(pick.choice([None, *range(9000)]), pick.choice((f"{pick.choice(days)} 10:00:00", f"{pick.choice(days)}T23:59:59+02:00", "n/a", None)), load + timedelta(hours=i // 3000)) for i in range(30_000)]
    store = TableStore(spark, str(tmp_path), register=False)
    for until in (5000, 17_000, 17_000, len(rows)):  # cuts rows of the same load time apart; the third run has nothing new
        counts = rolling_active_clients(update_sketches(spark, spark.createDataFrame(rows[:until], SESSIONS), store, "sketches"))
    found = {r.activity_date: r.active_clients for r in counts.collect()}

    by_day = defaultdict(set)
    for client, at, _ in rows:
        if client is not None and at not in (None, "n/a"):
            by_day[date.fromisoformat(at[:10])].add(client)
    exact = {}
    for day in (first + timedelta(days=d) for d in range((max(by_day) - first).days + 1)):
        if clients := set().union(*(by_day.get(day - timedelta(days=b), set()) for b in range(28))):
            exact[day] = len(clients)
    assert found.keys() == exact.keys() and len(exact) < 90
    assert all(abs(found[d] - n) <= 0.05 * n for d, n in exact.items())


def test_later_runs_read_only_new_sessions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path), register=False)
    rows = [(i, "2024-01-01", datetime(2024, 1, 2 + i)) for i in range(3)]
    update_sketches(spark, spark.createDataFrame(rows, SESSIONS), store, "sketches")
    broken = F.when(F.col("_fivetran_synced") < F.lit("2024-01-04"), F.raise_error(F.lit("read an old session")).cast("string")).otherwise(F.col("session_at"))
    later = spark.createDataFrame([*rows, (9, "2024-01-01", datetime(2024, 1, 9))], SESSIONS).withColumn("session_at", broken)
    counts = rolling_active_clients(update_sketches(spark, later, store, "sketches")).collect()
    assert [(r.activity_date, r.active_clients) for r in counts] == [(date(2024, 1, 1), 4.0)]


def test_sequences_equal_a_plain_search(spark):
    pick = random.Random(7)
    start = datetime(2024, 1, 1)
    views = [(pick.choice([None, *range(40)]), pick.choices(["mug", "Mug", "tea", "é", "pen", None], [5, 2, 3, 2, 1, 1])[0], pick.choice([None, *(start + timedelta(hours=h) for h in range(9))])) for _ in range(260)]
    by_session = defaultdict(list)
    for session, item, at in views:
        if None not in (session, item, at):
            by_session[session].append((at, item))
    followed = Counter()
    for events in by_session.values():
        items = sorted({item for _, item in events})
        for n in range(2, len(items) + 1):
            for path in itertools.permutations(items, n):
                now = datetime.min
                for item in path:
                    now = min((at for at, i in events if i == item and at > now), default=None)
                    if now is None:
                        break
                followed[path] += now is not None
    found = item_view_sequences(spark, spark.createDataFrame([*views, *views[:40]], "session_id long, item_name string, item_view_at timestamp_ntz"), least_sessions=5, one_in=7)
    enough = max(5, -(-len(by_session) // 7))
    expected = {path: n for path, n in followed.items() if n >= enough}
    assert {tuple(r[0]): r[1] for r in found.collect()} == expected
    assert any(len(path) > 2 for path in expected)
    assert item_view_sequences(spark, spark.createDataFrame(views[:3], "session_id long, item_name string, item_view_at timestamp_ntz")).collect() == []
