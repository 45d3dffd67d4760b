"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words. The ratio of target to size says how many copies
of each of its documents the mix expects. The whole part is certain: every document
is taken that often. For the rest, a document's fraction is its inclusion
probability p. With a uniform number u drawn from its id, documents rank by
(u / (1 - u)) / (p / (1 - p)), and the first ones are taken once more until the
target is filled. Rosén's Pareto sampling works this way: the size of the sample is
fixed and the given probabilities hold closely.

The order is cut without sorting a source. Ranks are counted in 256 steps, then the
step that holds the cut in 256 smaller ones, so a task sees only the documents of one
65,536th of a source. Only ids, sizes and sources are stored and shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmarts.sources.store import materialize

WORD = r"[^\x20\x09-\x0D]+"
SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
RANK_BITS, STEP_BITS = 48, 8


def _key() -> Column:
    """Orders the documents of a source; no two rows tie."""
    return F.struct("rank", "id", "size", "row")


def source_targets(
    sizes: DataFrame,
    weights: tuple[float, ...] = SOURCE_WEIGHTS,
    total_share: float = TOTAL_SHARE,
    most_copies: float = MOST_COPIES,
) -> DataFrame:
    """Per source of `sizes` (source, source_size): its target in words.

    Sources in order of code points, null last, take the weights in turn and share `total_share` of all words by
    them. No target exceeds `most_copies` times its source; what is over goes to the others by weight. Sources that
    meet their limit are those with the smallest limit for their weight, so running sums over that order settle all.
    """
    turn = (F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    by_need = W.orderBy("need", F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(W.unboundedPreceding, -1)
    after = by_need.rowsBetween(0, W.unboundedFollowing)
    total = F.sum("source_size").over(W.partitionBy(F.lit(0))) * F.lit(float(total_share))
    level = (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(most_copies)))
        .withColumn("need", F.col("most") / F.col("weight"))
        .withColumn("total", total)
        .withColumn("level", level)
        # The first source that its level does not fill fixes the level of all that follow; later ones only give lower levels.
        .withColumn("level", F.max(F.when(F.col("level") < F.col("need"), F.col("level"))).over(W.partitionBy(F.lit(0))))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), F.col("most"))).alias("target"))
    )


def mix_sources(
    spark: SparkSession,
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    preference_column: str | None = None,
    row_column: str | None = None,
    seed: int = 7,
    **target_options: object,
) -> DataFrame:
    """Per document: id, `size` in words, `source_size`, its source's `target`, and `copies` and `taken` words in the mix.

    `preference_column` may make some documents of a source likelier than others (null or negative: 0); without it they
    are alike. `row_column` names a key that no two rows share; it stands in the result too, to join by where ids repeat or
    are null. Texts that are null or empty have size 0 and are never taken. Repeated rows are documents of their own;
    where they tie, one or the other is taken. No document is taken more than `most_copies` times, 2 by default.
    Whole documents never fill a target exactly: one last document, the one nearest in size to what is missing, is
    taken where that comes closer.
    """
    most_copies = int(target_options.get("most_copies", MOST_COPIES))
    preference = F.greatest(F.coalesce(F.col(preference_column).cast("double"), F.lit(0.0)), F.lit(0.0)) if preference_column else F.lit(1.0)
    drawn_from = F.when(F.col(id_column).isNull(), F.xxhash64(F.col(text_column), F.lit(seed))).otherwise(F.xxhash64(F.col(id_column), F.lit(seed)))
    draw = (F.pmod(drawn_from, F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    sized = materialize(
        spark,
        docs.select(
            F.col(id_column).alias("id"),
            F.col(source_column).alias("source"),
            F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
            preference.alias("preference"),
            draw.alias("u"),
            (F.col(row_column) if row_column else F.monotonically_increasing_id()).alias("row"),
        ),
        "mix-sizes",
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("preference")).alias("preferred"))
    # Stored, so that Spark knows how small these tables are and joins them without moving the documents.
    totals = materialize(spark, totals, "mix-sources")
    plan = materialize(spark, _of_source(source_targets(totals.select("source", "source_size"), **target_options), totals.select("source", "preferred")), "mix-targets")

    expected = F.least(F.lit(float(most_copies)), F.coalesce(F.try_divide(F.col("target") * F.col("preference"), F.col("preferred")), F.lit(0.0)))
    p = F.col("expected") - F.col("whole")
    odds = F.col("u") / (1 - F.col("u")) * (1 - p) / p
    ranked = (
        _of_source(sized, plan)
        .withColumn("expected", expected)
        .withColumn("whole", F.floor("expected"))
        # The order of the odds, as a whole number of RANK_BITS bits; null where no further copy is allowed.
        .withColumn("rank", F.when(F.col("whole") >= most_copies, None).when(p <= 0, F.lit(1.0)).otherwise(odds / (1 + odds)))
        .withColumn("rank", F.floor(F.col("rank") * ((1 << RANK_BITS) - 1)))
    )
    certain = ranked.groupBy("source").agg(F.sum(F.col("whole") * F.col("size")).alias("certain"))
    cut = _of_source(plan, certain).select("source", (F.col("target") - F.col("certain")).alias("missing"), F.lit(0).cast("long").alias("low"))
    for bits in (RANK_BITS, RANK_BITS - STEP_BITS):
        cut = materialize(spark, _narrow(ranked, cut, bits), "mix-cut")
    cut = materialize(spark, _last_taken(ranked, cut, RANK_BITS - 2 * STEP_BITS), "mix-cut")
    cut = materialize(spark, _nearest_to_rest(ranked, cut), "mix-cut")  # a source whose copies are all certain has no cut

    more = F.coalesce(F.col("rank") < F.col("low"), F.lit(False)) | F.coalesce(_key() <= F.col("last_taken"), F.lit(False)) | F.coalesce(_key() == F.col("nearest"), F.lit(False))
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("whole") + F.coalesce(more, F.lit(False)).cast("int"))
    return _of_source(ranked, cut, "left").select(
        F.col("id").alias(id_column), *([F.col("row").alias(row_column)] if row_column else []), "size", "source_size", "target", copies.cast("int").alias("copies"), (copies * F.col("size")).cast("long").alias("taken")
    )


def _of_source(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Adds the columns that `table` has for each row's source, null included."""
    return rows.join(table.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def _narrow(ranked: DataFrame, cut: DataFrame, bits: int) -> DataFrame:
    """Per source: the step, out of 256 in the range of `bits` bits from `low`, in which the missing words are reached."""
    width = 1 << (bits - STEP_BITS)
    counted = (
        _of_source(ranked, cut)
        .where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + (1 << bits)))
        .groupBy("source", "missing", (F.col("rank") - F.col("rank") % width).alias("low"))
        .agg(F.sum("size").alias("words"))
    )
    before = F.sum("words").over(W.partitionBy("source").orderBy("low")) - F.col("words")
    reached = counted.withColumn("missing", F.col("missing") - before).where(F.col("missing") >= 0)
    return reached.groupBy("source").agg(F.max_by("missing", "low").alias("missing"), F.max("low").alias("low"))


def _last_taken(ranked: DataFrame, cut: DataFrame, bits: int) -> DataFrame:
    """Per source: the last document of the step from `low` that the missing words still cover, and the `rest` after it."""
    step = _of_source(ranked, cut).where((F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("low") + (1 << bits)))
    running = F.sum("size").over(W.partitionBy("source").orderBy("rank", "id", "size", "row").rowsBetween(W.unboundedPreceding, 0))
    filled = step.withColumn("filled", running).where(F.col("filled") <= F.col("missing"))
    last = filled.groupBy("source").agg(F.max(_key()).alias("last_taken"), F.max("filled").alias("filled"))
    return _of_source(cut, last, "left").select("source", "low", "last_taken", (F.col("missing") - F.coalesce("filled", F.lit(0))).alias("rest"))


def _nearest_to_rest(ranked: DataFrame, cut: DataFrame) -> DataFrame:
    """Per source: the document not yet taken whose size brings the sum nearest to the target, if any brings it nearer."""
    off = F.abs(F.col("size") - F.col("rest"))
    left = _of_source(ranked, cut).where((F.col("rank") >= F.col("low")) & F.coalesce(_key() > F.col("last_taken"), F.lit(True)) & (off < F.col("rest")))
    nearest = left.groupBy("source").agg(F.min_by(_key(), F.struct(off, _key())).alias("nearest"))
    return _of_source(cut, nearest, "left").select("source", "low", "last_taken", "nearest")


def word_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2 and 1 in turn and share 150% of all words."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return mix_sources(spark, docs).select("doc_id", "size", "source_size", "target", "taken", "copies")
