"""From raw documents to token ids: the steps that turn a crawl into training data.

Each stage takes the documents that the one before kept, and is written as Parquet before
the next one reads it. All but the last return the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm import byte_bpe
from shopmarts.llm.mixing import mix_sources
from shopmarts.llm.quality import select_good
from shopmarts.llm.secrets import redact_secrets
from shopmarts.llm.shingle_join import group_near_documents
from shopmarts.sources.store import materialize


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents that importance resampling rejects."""
    return select_good(spark, docs, spark.read.parquet(f"{source_dir}/labels.parquet")).select(*docs.columns)


def _with_row(docs: DataFrame) -> DataFrame:
    """Adds `row`, a key made of a row's file and its place there, as ids may repeat or be null."""
    return docs.withColumn("row", F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one row of each group of near-duplicates: that with the smallest id, and a null id only where all are null."""
    rows = _with_row(docs)
    groups = materialize(spark, group_near_documents(spark, rows, id_column="row").select("row", "component_id"), "pipeline-groups")
    others = groups.where("row != component_id")
    members = others.union(others.select(F.col("component_id").alias("row"), "component_id").distinct())
    order = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(*docs.columns), "row")
    members = materialize(spark, members.join(rows.select("row", order.alias("order")), "row"), "pipeline-members")
    kept = members.groupBy("component_id").agg(F.min("order")["row"].alias("row"))
    dropped = materialize(spark, members.join(kept, "row", "left_anti").select("row"), "pipeline-copies")
    return rows.join(dropped, "row", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces keys and passwords by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Takes each document as often as the mix of sources asks: not at all, once or twice."""
    rows = _with_row(docs)
    copies = materialize(spark, mix_sources(spark, rows, row_column="row").where("copies > 0").select("row", "copies"), "pipeline-mix")
    return rows.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each text and where the tokens stand in it, with digests to check copies by."""
    return byte_bpe.encode(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of `source_dir`."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, source_dir), f"corpus-{name}")
    return docs
