"""Numbering rows within groups of any size, without putting a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmarts.sources.store import materialize


def number_rows(spark: SparkSession, rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Adds `place`, from 0 in each group by the ordering columns, and `group_size`.

    Nulls come first and form a group of their own. All rows are sorted at once, so the rows of a large group lie in several
    parts. Each part counts its rows of a group, and only these counts are added up. The rows are stored on the way; those
    equal in all ordering columns have places that depend on how they were stored.
    """
    in_order = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    stored = materialize(spark, in_order.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")), "numbered-rows")
    parts = stored.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.count(F.lit(1)).alias("_count"), F.min("_row").alias("_first"))
    so_far = W.partitionBy("_group").orderBy("_of")
    parts = parts.select("_group", "_of", (F.sum("_count").over(so_far) - F.col("_count") - F.col("_first")).alias("_shift"), F.sum("_count").over(W.partitionBy("_group")).alias("group_size"))
    found = stored.join(parts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return found.select(*rows.columns, (F.col("_row") + F.col("_shift")).alias("place"), "group_size")
