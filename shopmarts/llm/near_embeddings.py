"""Near-duplicate embeddings by product quantisation.

Equal vectors with equal labels form one class, and classes are compared. Each class
vector lies in the coarse list of its nearest centroid. What is left of it after the
centroid is cut into short pieces, and each piece is replaced by the nearest word of a
small codebook. A vector looks for partners by adding up tabled products of its own
pieces with the code words, without reading the partners' vectors.

Two bounds make the search complete for whatever codebooks were learned:

* Lists: for unit vectors x and y no further apart than d, in the lists of a and b, the
  gaps x·a - x·b and y·b - y·a add up to at most d·|a - b|. So one of the two finds the
  other if each probes all lists whose gap is at most half of that.
* Codes: a product with the coded partner is off by at most the length of the partner's
  coding error, which is stored beside its code.

Pairs that remain are checked by exact cosine. Centroids and codebooks are fitted on a
sample of at most SAMPLE_ROWS vectors; every row is indexed and searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators.clusters import connected_components
from shopmarts.sources.store import materialize

SAMPLE_ROWS = 20_000
LIST_ROWS, MOST_LISTS, TASK_ROWS = 2_000, 1_024, 4_000
PIECES, CODE_WORDS = 16, 256
SLACK = 1e-5  # covers rounding in single precision


def k_means(rows: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Up to k centroids of the rows."""
    centroids = rows[np.random.default_rng(1).permutation(len(rows))[:k]].copy()
    for _ in range(rounds):
        nearest = np.argmin((centroids**2).sum(1) - 2 * rows @ centroids.T, axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, rows)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


@dataclass
class Quantiser:
    """Unit centroids of the coarse lists, and a codebook for each piece of the remainder."""

    centroids: np.ndarray
    pieces: list[np.ndarray]  # the dimensions of each piece
    books: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centroids = k_means(sample, lists)
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        rest = sample - centroids[np.argmax(sample @ centroids.T, axis=1)]
        pieces = np.array_split(np.arange(sample.shape[1]), min(PIECES, sample.shape[1]))
        return cls(centroids, pieces, [k_means(rest[:, p], CODE_WORDS) for p in pieces])

    def encode(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each row's list, code and length of the coding error."""
        own = np.argmax(rows @ self.centroids.T, axis=1)
        rest = rows - self.centroids[own]
        codes = np.empty((len(rows), len(self.books)), np.uint8)
        missed = np.zeros(len(rows))
        for i, (piece, book) in enumerate(zip(self.pieces, self.books, strict=True)):
            codes[:, i] = np.argmin((book**2).sum(1) - 2 * rest[:, piece] @ book.T, axis=1)
            missed += ((rest[:, piece] - book[codes[:, i]]) ** 2).sum(1)
        return own, codes, np.sqrt(missed)

    def probes(self, rows: np.ndarray, own: np.ndarray, apart: float) -> np.ndarray:
        """Which lists each row has to search for vectors no further than `apart`."""
        products = rows @ self.centroids.T
        gaps = products[np.arange(len(rows)), own][:, None] - products
        between = np.sqrt(np.maximum(2 - 2 * self.centroids @ self.centroids.T, 0))
        return gaps <= apart * between[own] / 2 + SLACK

    def products(self, rows: np.ndarray, coarse: int, codes: np.ndarray) -> np.ndarray:
        """Inner products of rows with coded vectors of one list, by table lookup."""
        total = np.repeat((rows @ self.centroids[coarse])[:, None], len(codes), axis=1)
        for i, (piece, book) in enumerate(zip(self.pieces, self.books, strict=True)):
            total += (rows[:, piece] @ book.T)[:, codes[:, i]]
        return total


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps very large and very small ones in range
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _usable(vector: Column) -> Column:
    """Not null, not all zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cosine(a: str, b: str) -> Column:
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, p: s + p)
    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def near_pairs(spark: SparkSession, classes: DataFrame, least_cosine: float) -> DataFrame:
    """Pairs (u, v) with u < v of `classes` (id, label, vector) that share a label and reach the cosine."""
    total = classes.count()
    share = min(1.0, SAMPLE_ROWS / max(total, 1))
    sample = classes.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("vector").limit(SAMPLE_ROWS).toPandas()
    if not len(sample):
        sample = classes.select("vector").limit(1).toPandas()
    if not len(sample):
        return classes.select(F.col("id").alias("u"), F.col("id").alias("v")).limit(0)
    quantiser = Quantiser.fit(_unit(sample["vector"]), int(np.clip(total // LIST_ROWS, 1, MOST_LISTS)))
    apart = float(np.sqrt(2 - 2 * least_cosine))

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = _unit(part["vector"])
            own, codes, missed = quantiser.encode(rows)
            row, coarse = np.nonzero(quantiser.probes(rows, own, apart))
            yield pd.DataFrame({"label": part["label"], "list": own, "id": part["id"], "code": [c.tobytes() for c in codes], "missed": missed, "unit": None})
            yield pd.DataFrame({"label": part["label"].to_numpy()[row], "list": coarse, "id": part["id"].to_numpy()[row], "code": None, "missed": 0.0, "unit": [rows[r].tobytes() for r in row]})

    kind = classes.schema["label"].dataType.simpleString()
    dealt = materialize(spark, classes.select("id", "label", "vector").mapInPandas(deal, f"label {kind}, list int, id long, code binary, missed double, unit binary"), "embedding-lists")
    coded, asking = dealt.where("code is not null").drop("unit"), dealt.where("unit is not null").select("label", "list", "id", "unit")
    # A crowded list is searched in parts, by as many tasks as it needs.
    parts = materialize(spark, coded.groupBy("label", "list").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("parts")), "embedding-parts")
    coded = coded.join(parts, ["label", "list"]).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    asking = asking.join(parts, ["label", "list"]).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    asking = asking.select(*[F.col(c).alias(c) for c in ("label", "list", "part", "id", "unit")])  # columns of its own, for the join of groups

    def search(key: tuple, held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(held) and len(asked):
            codes = np.frombuffer(b"".join(held["code"]), np.uint8).reshape(len(held), -1)
            ids, least = held["id"].to_numpy(), (least_cosine - held["missed"].to_numpy() - SLACK).astype(np.float32)
            for first in range(0, len(asked), 512):
                some = asked.iloc[first : first + 512]
                rows = np.frombuffer(b"".join(some["unit"]), np.float32).reshape(len(some), -1)
                a, b = np.nonzero(quantiser.products(rows, int(key[1]), codes) >= least)
                found.append(np.column_stack([some["id"].to_numpy()[a], ids[b]]))
        pairs = np.concatenate(found) if found else np.zeros((0, 2), np.int64)
        return pd.DataFrame({"u": pairs.min(axis=1), "v": pairs.max(axis=1)})[pairs[:, 0] != pairs[:, 1]] if len(pairs) else pd.DataFrame({"u": [], "v": []}, dtype="int64")

    groups = ["label", "list", "part"]
    candidates = coded.groupBy(groups).cogroup(asking.groupBy(groups)).applyInPandas(search, "u long, v long").distinct()
    vectors = classes.select("id", "vector")
    return (
        candidates.join(vectors.toDF("u", "a"), "u").join(vectors.toDF("v", "b"), "v").where(_cosine("a", "b") >= least_cosine).select("u", "v")
    )


def group_near_embeddings(
    spark: SparkSession, rows: DataFrame, least_cosine: float = 0.93, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Per row: its id, n_links (other rows linked to it), component_id (smallest id reachable by links) and kept.

    Rows link when their labels are equal and the cosine of their vectors reaches `least_cosine`. A null label, and a
    vector that is null, zero, or has null or non-finite components, links with nothing. So does a vector of another length
    than most. Repeated rows count as rows of their own.
    """
    rows = rows.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector"))
    usable = rows.where(_usable(F.col("vector")) & F.col("label").isNotNull())
    length = usable.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size("vector") == (length["length"] if length else 0))
    classes = materialize(spark, usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "embedding-classes")
    pairs = materialize(spark, near_pairs(spark, classes, least_cosine), "embedding-pairs")
    copies = classes.select(F.col("id").alias("v"), "copies")
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    others = materialize(spark, both.join(copies, "v").groupBy(F.col("u").alias("node")).agg(F.sum("copies").alias("others")), "embedding-links")
    components = connected_components(spark, pairs)
    described = classes.join(others, classes["id"] == others["node"], "left").drop("node").join(components, F.col("id") == F.col("node"), "left")
    described = materialize(
        spark,
        described.select(
            F.col("label").alias("_label"), F.col("vector").alias("_vector"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
        ),
        "embedding-groups",
    )
    joined = rows.join(described, (F.col("label") == F.col("_label")) & (F.col("vector") == F.col("_vector")), "left")
    component = F.coalesce("component_id", "id")
    return joined.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return group_near_embeddings(spark, spark.read.parquet(f"{source_dir}/embeddings.parquet"))
