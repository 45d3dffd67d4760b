"""Products that a client may want next, judged by what is added to carts together.

Two products are similar when many of the sessions that have one also have the other. A
product's score for a client is the sum of its similarities to the client's products.

Only pairs that occur are stored. Scores are summed up inside tasks: each takes a block of
clients and a block of products with their similarities, and returns the best few for each
client, so there is never a row for every client and product. Both kinds of block travel as
arrays, one per client and one per product, so that a task holds little more than the numbers.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmarts.functions.business import MONEY6
from shopmarts.sources.store import materialize

BEST = 10
CLIENT_ROWS, PRODUCT_ROWS = 500_000, 2_000_000  # numbers in a block: products of clients, and similar products
_MICRO = 1_000_000


def cart_products(item_views: DataFrame) -> DataFrame:
    """Each product that was added to a session's cart, once per session."""
    return item_views.where("session_id is not null and item_name is not null and add_to_cart_quantity > 0").select("session_id", "item_name").distinct()


def _numbered_products(spark: SparkSession, in_carts: DataFrame) -> DataFrame:
    """Products with their number of sessions and an id that keeps the order of names."""
    counts = in_carts.groupBy("item_name").agg(F.count(F.lit(1)).alias("sessions"))
    return materialize(spark, counts.repartitionByRange("item_name").sortWithinPartitions("item_name").withColumn("product", F.monotonically_increasing_id()), "products")


def similar_products(in_carts: DataFrame) -> DataFrame:
    """Pairs of different products (product, other) that share sessions, in both orders, with their similarity in millionths.

    ``in_carts`` has session_id, product and sessions. The similarity is the number of sessions with both, divided by the
    square root of the product of the numbers of sessions with each, rounded half up.
    """
    one, two = (in_carts.select("session_id", F.col("product").alias(name), F.col("sessions").alias(f"{name}_sessions")) for name in ("product", "other"))
    pairs = one.join(two, "session_id").where("product < other").groupBy("product", "other", "product_sessions", "other_sessions").agg(F.count(F.lit(1)).alias("both"))
    share = F.col("both") * _MICRO / F.sqrt(F.col("product_sessions").cast("double") * F.col("other_sessions"))
    similar = pairs.select("product", "other", F.floor(share + 0.5).cast("int").alias("similarity")).where("similarity > 0")
    return similar.withColumn("pair", F.explode(F.array(F.struct("product", "other"), F.struct(F.col("other").alias("product"), F.col("product").alias("other"))))).select("pair.*", "similarity")


def best_for_clients(owned: pa.ListArray, others: np.ndarray, products: pa.ListArray, similarity: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best new products of each client: how many each has, then the products and their scores, client by client.

    ``owned`` lists the products of each client. ``others`` ascends; ``products`` lists those similar to each of them, and
    ``similarity`` runs parallel to all these lists. Ties go to the smaller product.
    """
    starts, similar = products.offsets.to_numpy(), products.values.to_numpy()
    candidates = np.unique(similar)
    place = np.searchsorted(candidates, similar)
    bounds, mine = owned.offsets.to_numpy(), owned.values.to_numpy()
    at = np.minimum(np.searchsorted(others, mine), len(others) - 1)
    first, last = starts[at], np.where(others[at] == mine, starts[at + 1], starts[at])
    counts = np.zeros(len(owned), np.int64)
    best, best_scores = np.empty(len(owned) * k, np.int64), np.empty(len(owned) * k, np.int64)
    end = 0
    for i in range(len(owned)):
        of_client = slice(bounds[i], bounds[i + 1])
        parts = [slice(a, b) for a, b in zip(first[of_client], last[of_client], strict=True) if a < b]
        if not parts:
            continue
        scores = np.bincount(np.concatenate([place[p] for p in parts]), np.concatenate([similarity[p] for p in parts]), len(candidates)).astype(np.int64)
        at = np.minimum(np.searchsorted(candidates, mine[of_client]), len(candidates) - 1)
        scores[at[candidates[at] == mine[of_client]]] = 0
        least = max(1, np.partition(scores, -k)[-k] if len(scores) > k else 1)
        good = np.flatnonzero(scores >= least)
        good = good[np.lexsort((good, -scores[good]))][:k]
        counts[i] = len(good)
        best[end : end + len(good)], best_scores[end : end + len(good)] = candidates[good], scores[good]
        end += len(good)
    return counts, best[:end], best_scores[:end]


def recommend_products(spark: SparkSession, item_views: DataFrame, sessions: DataFrame, k: int = BEST, client_rows: int = CLIENT_ROWS, product_rows: int = PRODUCT_ROWS) -> DataFrame:
    """Per client and rank: the k products with the highest scores that the client hasn't added to a cart yet.

    ``sessions`` has one row per session with session_id (a number) and client_id. Sessions of unknown clients still count for
    similarity. Equal scores rank by product name. Clients without products get no row, and products without a score neither.
    """
    named = materialize(spark, cart_products(item_views), "cart-products")
    products = _numbered_products(spark, named)
    in_carts = materialize(spark, named.join(products, "item_name").select("session_id", "product", "sessions"), "cart-product-ids")
    similar = materialize(spark, similar_products(in_carts), "similar-products")
    owned = in_carts.join(sessions.where("client_id is not null").select("session_id", "client_id"), "session_id")
    owned = materialize(spark, owned.groupBy("client_id").agg(F.collect_set("product").alias("owned")), "client-products")

    client_blocks = 1 + (owned.agg(F.sum(F.size("owned"))).first()[0] or 0) // client_rows
    product_blocks = 1 + similar.count() // product_rows
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    clients = owned.select("client_id", "owned", F.pmod(F.xxhash64("client_id"), F.lit(client_blocks)).alias("of_clients"), every(product_blocks).alias("of_products"))
    lists = similar.groupBy(F.pmod(F.xxhash64("product"), F.lit(product_blocks)).alias("of_products"), "other").agg(F.collect_list(F.struct("product", "similarity")).alias("pairs"))
    candidates = lists.select("of_products", "other", F.col("pairs.product").alias("products"), F.col("pairs.similarity").alias("similarity"), every(client_blocks).alias("of_clients"))

    def best(clients: pa.Table, candidates: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 3
        if clients.num_rows and candidates.num_rows:
            candidates = candidates.select(["other", "products", "similarity"]).sort_by("other").combine_chunks()
            others, products, similarity = (column.chunk(0) for column in candidates.columns)
            counts, *found = best_for_clients(clients["owned"].combine_chunks(), others.to_numpy(), products, similarity.values.to_numpy(), k)
            found = [np.repeat(clients["client_id"].to_numpy(), counts), *found]
        return pa.table(found, names=["client_id", "product", "score"])

    blocks = ["of_clients", "of_products"]
    found = clients.groupBy(*blocks).cogroup(candidates.groupBy(*blocks)).applyInArrow(best, "client_id long, product long, score long")
    ranked = found.withColumn("rank", F.row_number().over(W.partitionBy("client_id").orderBy(F.desc("score"), "product"))).where(F.col("rank") <= k)
    score = (F.col("score").cast("decimal(20,0)") * F.lit(Decimal(1) / _MICRO)).cast(MONEY6)
    return ranked.join(products, "product").select("client_id", "rank", "item_name", score.alias("score"))
