"""Quality selection by importance resampling.

Two generative models write a text as a set of hashed n-grams (words, pairs of words, and
how often a word follows itself): one learned from texts labelled good, one from all raw
texts. A text's weight is the ratio of its two probabilities. Adding Gumbel noise to the
log weights and keeping the k highest draws k texts without replacement, in proportion to
their weights.

Most n-grams are too rare for their ratio to mean anything, and long texts hold thousands
of them. So only n-grams count whose number of good texts is far from what the corpus
lets expect. Log weights are multiplied by SHARPNESS, so that noise decides only between
texts that are about equally good. k is the number of texts above the weight that best
parts the labelled texts, where losing a good text counts as much as keeping
GOOD_IS_WORTH others.

The good model and the cut are fitted on at most LABELLED_ROWS labelled texts, chosen by a
hash of their ids. The raw model counts every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.words import mix, window_hashes, word_batches
from shopmarts.sources.store import materialize

LABELLED_ROWS = 40_000
FEATURES, PARTS = 1 << 20, 32
SIGNIFICANT = 3.0  # standard deviations
SHARPNESS, GOOD_IS_WORTH = 8.0, 10
KEY_BITS, STEP_BITS = 48, 12


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashed n-grams of each text, each once."""
    for batch in word_batches(texts, lower=True):
        pairs = window_hashes(batch.hashes, 2)
        for first, last in zip(batch.bounds[:-1].tolist(), batch.bounds[1:].tolist(), strict=True):
            words, two = batch.hashes[first:last], pairs[first : max(first, last - 1)]
            again = mix(np.array([int((words[1:] == words[:-1]).sum()).bit_length()], np.uint64))
            yield np.unique((np.concatenate([words, two, again]) % np.uint64(FEATURES)).astype(np.int64))


def _log_ratios(docs: DataFrame) -> np.ndarray:
    """For each feature, the log of good texts with it over those expected; 0 where the difference may be chance."""
    each = FEATURES // PARTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
        for batch in batches:
            for found, good in zip(features(batch.column(0)), batch.column(1).to_pylist(), strict=True):
                counts[0, found] += 1
                texts[0] += 1
                if good:
                    counts[1, found] += 1
                    texts[1] += 1
        if texts[0]:
            split = counts.astype(np.int32).reshape(2, PARTS, each)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()), *(pa.array([p.tobytes() for p in side], pa.binary()) for side in split), *(pa.array([int(n)] * PARTS) for n in texts)], ["part", "raw", "good", "n_raw", "n_good"]
            )

    def add(table: pa.Table) -> pa.Table:
        total = {}
        for name in ("raw", "good"):
            total[name] = np.zeros(each, np.int64)
            for packed in table.column(name):
                total[name] += np.frombuffer(packed.as_buffer(), np.int32)
        n_raw, n_good = (sum(table.column(c).to_pylist()) for c in ("n_raw", "n_good"))
        expected = total["raw"] * (n_good / n_raw)
        ratio = np.log((total["good"] + 1) / (expected + 1))
        ratio[np.abs(total["good"] - expected) <= SIGNIFICANT * np.sqrt(expected + 1)] = 0
        return pa.table({"part": table.column("part")[:1], "ratio": pa.array([ratio.astype(np.float32).tobytes()], pa.binary())})

    packed = docs.mapInArrow(count, "part int, raw binary, good binary, n_raw long, n_good long")
    ratios = np.zeros((PARTS, each), np.float32)
    for row in packed.groupBy("part").applyInArrow(add, "part int, ratio binary").collect():
        ratios[row["part"]] = np.frombuffer(row["ratio"], np.float32)
    return ratios.ravel()


def _cut(weights: np.ndarray, good: np.ndarray) -> float:
    """The log weight from which texts are kept."""
    if not good.any() or good.all():
        return -np.inf
    order = np.argsort(weights, kind="stable")
    gain = np.append(0, np.cumsum(np.where(good[order], -GOOD_IS_WORTH, 1)))  # of dropping the lowest ones
    same = np.append(False, np.append(np.diff(weights[order]) == 0, False))
    best = int(np.argmax(np.where(same, -np.inf, gain)))
    return float(weights[order][best]) if best < len(order) else np.inf


def _kth_highest(keys: DataFrame, k: int) -> int:
    """The k-th highest of whole numbers from 0 to 2**KEY_BITS, by counting them in ever smaller steps."""
    low, bits = 0, KEY_BITS
    while bits:
        bits -= STEP_BITS
        inside = keys.where((F.col("key") >= low) & (F.col("key") < low + (1 << (bits + STEP_BITS))))
        counts = inside.groupBy(F.floor((F.col("key") - low) / (1 << bits)).alias("step")).count().collect()  # at most 2**STEP_BITS rows
        for row in sorted(counts, key=lambda r: -r["step"]):
            if k <= row["count"]:
                low += row["step"] << bits
                break
            k -= row["count"]
    return low


def select_good(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep_text: bool = True) -> DataFrame:
    """The documents that importance resampling keeps, with their `log_weight`.

    `labels` has the ids with quality and toxic, 0 or 1; good is quality 1 and toxic 0, and null labels say nothing. Null
    and empty texts have no words and a weight near 1. Without labels of both sorts, all documents stay. Repeated rows are
    kept or dropped together. Without `keep_text` the text column is left out.
    """
    known = labels.where("quality is not null and toxic is not null").select(F.col(id_column).alias("_id"), (F.expr("quality = 1 and toxic = 0")).alias("_good")).dropDuplicates(["_id"])
    known = materialize(spark, known.orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_ROWS), "quality-labels")
    labelled = docs.join(F.broadcast(known), F.col(id_column) == F.col("_id"), "left")  # at most LABELLED_ROWS ids
    ratios = _log_ratios(labelled.select(text_column, "_good"))

    kept = [c for c in docs.columns if keep_text or c != text_column]
    schema = labelled.select(*kept, "_good").schema.add("log_weight", "double")

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights = [float(ratios[f].sum(dtype=np.float64)) for f in features(batch.column(0))]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(weights, pa.float64())], [f.name for f in schema])

    text = F.col(text_column).alias("_text")
    weighed = materialize(spark, labelled.select(text, *kept, "_good").mapInArrow(weigh, schema), "quality-weights")
    sample = weighed.where("_good is not null").select("log_weight", "_good").toPandas()
    cut = _cut(sample["log_weight"].to_numpy(), sample["_good"].to_numpy(bool))
    k = weighed.where(F.col("log_weight") >= cut).count()
    if not k:
        return weighed.limit(0).select(*kept, "log_weight")
    uniform = (F.pmod(F.xxhash64(F.col(id_column), F.lit(11)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = F.col("log_weight") * SHARPNESS - F.log(-F.log(uniform))
    whole = F.greatest(F.lit(0), F.least(F.lit((1 << KEY_BITS) - 1), F.floor((noisy + (1 << 20)) * (1 << (KEY_BITS - 21))))).cast("long")
    keyed = weighed.withColumn("key", whole)
    return keyed.where(F.col("key") >= _kth_highest(keyed.select("key"), k)).select(*kept, "log_weight")


def good_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids and log weights of the documents worth keeping, judged by the labelled ones."""
    docs, labels = (spark.read.parquet(f"{source_dir}/{name}.parquet") for name in ("documents", "labels"))
    return select_good(spark, docs.select("doc_id", "text"), labels, keep_text=False)
