"""Client clusters equal a brute-force union-find on small hand-built session tables."""

import random

from pyspark.sql import types as T

from shopmarts.operators.clusters import client_session_clusters
from shopmarts.sources import read_sources

SCHEMA = T.StructType(
    [T.StructField("session_id", T.LongType()), T.StructField("client_id", T.LongType()), T.StructField("session_at", T.StringType())]
)


def brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, c in rows:
        if c is not None:
            parent.setdefault(c, c)
    by_session = {}
    for s, c in rows:
        if s is not None and c is not None:
            by_session.setdefault(s, set()).add(c)
    for clients in by_session.values():
        clients = sorted(clients)
        for c in clients[1:]:
            a, b = find(clients[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for c in parent:
        comps.setdefault(find(c), []).append(c)
    out = {}
    for members in comps.values():
        for c in members:
            out[c] = (min(members), len(members))
    return out


# Session rows in these tests are made up.
def _check(spark, rows):
    df = spark.createDataFrame([(s, c, None) for s, c in rows], SCHEMA)
    got = {r.client_id: (r.cluster_id, r.cluster_size) for r in client_session_clusters(spark, df).collect()}
    assert got == brute_force(rows)


def test_chain_of_sessions_forms_one_cluster(spark):
    # A long chain: session k links clients k and k+1, plus a NULL client and a NULL session.
    rows = [(k, k) for k in range(1, 40)] + [(k, k + 1) for k in range(1, 40)] + [(100, None), (None, 7), (200, 500)]
    _check(spark, rows)


def test_random_graph_matches_union_find(spark):
    rng = random.Random(7)
    rows = [(rng.randrange(300), rng.randrange(400)) for _ in range(700)]
    rows += [(s, s) for s in range(50)]  # repeated rows and self-contained sessions
    _check(spark, rows + rows[:50])


def test_clusters_of_the_session_table_match_union_find(spark, sf001):
    sessions = read_sources(spark, sf001, ("web_sessions",))["web_sessions"]
    rows = [(r.session_id, r.client_id) for r in sessions.select("session_id", "client_id").collect()]
    got = {r.client_id: (r.cluster_id, r.cluster_size) for r in client_session_clusters(spark, sessions).collect()}
    want = brute_force(rows)
    assert got == want
    assert any(size > 1 for _, size in want.values())
