"""Clusters of clients that share sessions (connected components).

Two clients are linked when some session has rows for both.  Links are built
as a star per session (every client to the session's smallest client), which
is linear in the session rows instead of quadratic in the clients of a
session.  Components are found by contracting the graph: in each round every node
merges into its first neighbour in a random order, which removes a fixed share of
the nodes.  The last few thousand links are merged in one task.

Each round's links and merges are written under the session's checkpoint folder, so
lineage stays short and a lost executor never replays earlier rounds.  It also means
that every join reads two stored tables, with no aggregate between the shuffle and
the join, so Spark can split the partition of a node with very many links.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.sources.store import materialize

FEW_LINKS = 10_000


def client_links(web_sessions: DataFrame) -> DataFrame:
    """Undirected links (u, v) with v < u: each client of a session to the session's smallest client."""
    pairs = (
        web_sessions.where(F.col("session_id").isNotNull() & F.col("client_id").isNotNull())
        .select("session_id", "client_id")
        .distinct()
    )
    roots = pairs.groupBy("session_id").agg(F.min("client_id").alias("root"))
    return (
        pairs.join(roots, "session_id")
        .where(F.col("client_id") != F.col("root"))
        .select(F.col("client_id").alias("u"), F.col("root").alias("v"))
        .distinct()
    )


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node id of its component.

    ``links`` has ``u`` and ``v``, in any order and with repeats; null ends link
    nothing.  Returns (node, component) for each node with a link to another.
    """
    edges = materialize(spark, _distinct_links(links.select("u", "v")), "cc-links")
    merged: list[DataFrame] = []
    while edges.count() > FEW_LINKS:
        # Each node merges into its neighbour that comes first in a random order, if that comes before the node itself.
        order = _random_order(len(merged))
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        first = both.groupBy("u").agg(F.min(order("v")).alias("into"))
        moved = first.where(F.col("into") < order("u")).select(F.col("u").alias("node"), F.col("into.node").alias("parent"))
        moved = materialize(spark, moved, "cc-merged")
        merged.append(moved)
        edges = materialize(spark, _distinct_links(_relabel(_relabel(edges, "u", moved), "v", moved)), "cc-links")
    kind = edges.schema["u"].dataType.simpleString()
    merged.append(materialize(spark, edges.coalesce(1).mapInPandas(_merge_all, f"node {kind}, parent {kind}"), "cc-merged"))

    # Where a node ends: where the node it merged into first ends. So follow the merges from the last round to the first.
    roots = merged.pop()
    while merged:
        moved = merged.pop()
        later = roots.join(moved.select("node"), "node", "left_anti")
        roots = materialize(spark, _relabel(moved, "parent", roots).unionByName(later), "cc-roots")
    smallest = materialize(spark, roots.groupBy("parent").agg(F.least(F.min("node"), F.col("parent")).alias("component")), "cc-smallest")
    members = roots.where(F.col("node") != F.col("parent")).unionByName(smallest.select(F.col("parent").alias("node"), "parent"))
    return members.join(smallest, "parent").select("node", "component")


def _merge_all(links: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over the few links left: every node but one of each component, with that one."""
    parent: dict = {}

    def root(node):
        while (above := parent.setdefault(node, node)) != node:
            parent[node] = node = parent[above]
        return node

    for part in links:
        for u, v in zip(part["u"], part["v"], strict=True):
            parent[root(u)] = root(v)
    rows = [(node, root(node)) for node in list(parent)]
    yield pd.DataFrame([r for r in rows if r[0] != r[1]], columns=["node", "parent"])


def _random_order(round_number: int) -> Callable[[str], Column]:
    return lambda node: F.struct(F.xxhash64(F.lit(round_number), F.col(node)).alias("place"), F.col(node).alias("node"))


def _distinct_links(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"), (F.col("u") != F.col("v")).alias("apart")).where("apart").select("u", "v").distinct()


def _relabel(rows: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """Replaces the nodes in ``column`` by the parents they merged into."""
    parents = moved.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    joined = rows.join(parents, F.col(column) == F.col("_node"), "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).select(*rows.columns)


def client_session_clusters(spark: SparkSession, web_sessions: DataFrame) -> DataFrame:
    """Per client: the smallest client id of its cluster and the cluster's size.

    A client sharing no session with another forms a cluster of one.
    """
    nodes = web_sessions.where(F.col("client_id").isNotNull()).select(F.col("client_id").alias("node")).distinct()
    found = materialize(spark, connected_components(spark, client_links(web_sessions)), "client-clusters")
    labels = nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = materialize(spark, found.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")), "client-cluster-sizes")
    return labels.join(sizes, "component", "left").select(
        F.col("node").cast(T.LongType()).alias("client_id"),
        F.col("component").cast(T.LongType()).alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).cast(T.LongType()).alias("cluster_size"),
    )
