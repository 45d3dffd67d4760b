"""Language-model scores from a hashed maximum-entropy model.

The probability of a token is that of its class, given the tokens before it, times that of
its part of the class, given the class and the tokens before it, times its share of the part:

* The class follows a softmax over weights of hashed features: the word before, the pair
  of words before, and the word before that pair's last, which skips one.
* A class is one very frequent word, or the words of one shape: how they begin and end.
* The words of a shape are dealt over 64 parts by their hash. The part follows a softmax of
  its own, over the same features joined with the class.
* The words of a part share it by their counts in all training texts, with one more for
  each, and one for words not seen. Here the tokens before a word have no say.

The weights follow the gradient of the training texts' log-likelihood. For a feature and a
choice, that is how often the two meet in the texts less how often the model expects them to.
Tasks send whole counts of both, which are added up in a tree, so the weights are the same
however the texts are split over tasks.

Counts are exact for every word. A table of bounded size with the most frequent words
goes to all tasks; other words are looked up by a join, packed by bucket. Each document's
score adds up what both give.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.words import LOWER, WordBatch, mix, word_batches
from shopmarts.sources.store import materialize

SHAPES, SINGLES = 32, 31  # classes by shape, the end of a text among them, and classes of one word
CLASSES = SHAPES + SINGLES + 1
SPLITS = CLASSES  # parts of a shape; as many as classes, so that both softmaxes have weights of one form
GROUPS = SHAPES * SPLITS  # a word's group, in the low bits of its id, is its part and its shape
FEATURES = 1 << 14
PER_SHAPE = FEATURES // SHAPES  # features that a shape has for its parts
TABLES = (2, 3, FEATURES, CLASSES)  # weights for the class and for the part, by kind of feature
PART_SIZE = 1 << 16  # counts of features and choices are added up in parts, where 16 bits tell the places apart
PARTS = math.prod(TABLES) // PART_SIZE
MOST_FREQUENT = 1 << 19
DOCS_PER_BUCKET = 50_000
STEP_TOKENS = 1024  # whose chances are worked out at once, so that they stay in the processor's cache
STEPS = ((0.5, 1.0), (0.3, 8.0))  # for each step along the gradient, its length, and what is added to counts to steady small ones
END = np.uint64(0)  # the token after the last word, of shape 0
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xA0761D6478BD642F], np.uint64)
_SHAPE_BITS, _GROUP_BITS = np.uint64(SHAPES - 1), np.uint64(GROUPS - 1)


def _tokens(batch: WordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words with an end after each text, and where each text's tokens begin. The low 5 bits are the shape."""
    shape = np.zeros(0, np.uint64)
    if len(batch.starts):
        start, end = (LOWER[batch.data[x]] for x in (batch.starts, batch.ends - 1))
        kind = (start >= 0x80).astype(np.uint64) + 2 * ((start >= 0x61) & (start <= 0x7A))
        shape = mix(end * np.uint64(4) + kind) % np.uint64(SHAPES - 1) + np.uint64(1)
    ids = batch.hashes & ~_SHAPE_BITS | shape
    bounds = batch.bounds + np.arange(len(batch.bounds))
    tokens = np.full(int(bounds[-1]), END)
    tokens[np.arange(len(ids)) + batch.text_of_word()] = ids
    return tokens, bounds


def _packed(bucket: np.ndarray, buckets: int, *values: np.ndarray) -> list[pa.Array]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
    return [pa.array(full, pa.int32()), *(pa.array([x[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()) for x in (v[order] for v in values))]


def _bucket(ids: np.ndarray, buckets: int) -> np.ndarray:
    return (mix(ids) % np.uint64(buckets)).astype(np.int64)


def _count_words(training: DataFrame, buckets: int) -> DataFrame:
    """Per bucket: its words' ids in order and their counts, and the most frequent of them."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = [np.unique(_tokens(words)[0], return_counts=True) for words in word_batches(batch.column(0), lower=True)]
            if tokens:
                ids, at = np.unique(np.concatenate([t[0] for t in tokens]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([t[1] for t in tokens])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(_packed(_bucket(ids, buckets), buckets, ids, counts), ["bucket", "ids", "counts"])

    def add(table: pa.Table) -> pa.Table:
        ids, at = np.unique(np.frombuffer(b"".join(table.column("ids").to_pylist()), np.uint64), return_inverse=True)
        counts = np.bincount(at, np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)).astype(np.int64)
        top = np.sort(np.lexsort((ids, -counts))[: MOST_FREQUENT // buckets])
        group = (ids & _GROUP_BITS).astype(int)
        sizes = {name: pa.array([np.bincount(group, weights, minlength=GROUPS).astype(np.int64)]) for name, weights in (("tokens", counts), ("words", None))}
        columns = {"ids": ids, "counts": counts, "top_ids": ids[top], "top_counts": counts[top]}
        return pa.table({"bucket": table.column("bucket")[:1], **{k: pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()}, **sizes})

    packed = training.select("text").mapInArrow(deal, "bucket int, ids binary, counts binary")
    return packed.groupBy("bucket").applyInArrow(add, "bucket int, ids binary, counts binary, top_ids binary, top_counts binary, tokens array<long>, words array<long>")


class Vocabulary:
    """The most frequent words with their counts, and the size of every class and group."""

    def __init__(self, rows: list, sizes: list):
        read = lambda name, kind: np.concatenate([np.zeros(0, kind), *(np.frombuffer(r[name], kind) for r in rows)])
        ids, counts = read("top_ids", np.uint64), read("top_counts", np.int64)
        order = np.argsort(ids)
        self.ids, self.counts = ids[order], counts[order]
        tokens, words = np.zeros(GROUPS + SINGLES + 1), np.zeros(GROUPS + SINGLES + 1)  # by group, then by single word
        for row in sizes:
            tokens[row["group"]], words[row["group"]] = row["tokens"], row["words"]
        self.tokens, self.words = int(tokens.sum()), int(words.sum())
        single = [i for i in np.lexsort((self.ids, -self.counts)).tolist() if self.ids[i] != END][:SINGLES]
        self.single_ids = np.sort(self.ids[single])
        at = np.searchsorted(self.ids, self.single_ids)
        for i, place in enumerate(at.tolist()):
            group = int(self.ids[place] & _GROUP_BITS)
            tokens[[group, GROUPS + i]] += np.array([-1, 1]) * self.counts[place]
            words[[group, GROUPS + i]] += np.array([-1, 1])
        self.log_sizes = np.log10(tokens + words + 1)
        by_shape = tokens[:GROUPS].reshape(SPLITS, SHAPES).T
        # Log shares without context: of the classes, then of the parts of each shape.
        shares = np.vstack([np.append(by_shape.sum(axis=1), tokens[GROUPS:]), by_shape]) + 0.5
        self.bias = np.log(shares / shares.sum(axis=1, keepdims=True)).astype(np.float32)

    def classes(self, tokens: np.ndarray) -> np.ndarray:
        found = (tokens & _SHAPE_BITS).astype(np.int64)
        if len(self.single_ids):
            at = np.minimum(np.searchsorted(self.single_ids, tokens), len(self.single_ids) - 1)
            found = np.where(self.single_ids[at] == tokens, SHAPES + at, found)
        return found

    def choices(self, tokens: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        """For the class and then the part: which places have to choose, their features, and what they chose."""
        classes, contexts = self.classes(tokens), _contexts(tokens, bounds)
        yield np.arange(len(tokens)), contexts, classes
        split = np.flatnonzero((classes > 0) & (classes < SHAPES))  # the end of a text and single words have no parts
        own = classes[split] * PER_SHAPE
        yield split, [own + f[split] // SHAPES for f in contexts], ((tokens[split] & _GROUP_BITS) // np.uint64(SHAPES)).astype(np.int64)

    def odds_without_context(self) -> np.ndarray:
        """Log shares of the choices, by table and feature."""
        return np.stack([np.broadcast_to(self.bias[0], TABLES[2:]), np.repeat(self.bias[1:], PER_SHAPE, axis=0)])

    def log_shares(self, tokens: np.ndarray) -> np.ndarray:
        """What to add to the log10 of a word's count for its share of its group, or of its class if it is a single word."""
        classes = self.classes(tokens)
        return -self.log_sizes[np.where(classes < SHAPES, (tokens & _GROUP_BITS).astype(np.int64), classes - SHAPES + GROUPS)]


def count_vocabulary(spark: SparkSession, training: DataFrame, buckets: int) -> tuple[DataFrame, Vocabulary]:
    """The stored counts of all words by bucket, and what all tasks need of them."""
    counts = materialize(spark, _count_words(training, buckets), "word-counts")
    sizes = counts.select(F.posexplode(F.arrays_zip("tokens", "words")).alias("group", "size")).groupBy("group").agg(F.sum("size.tokens").alias("tokens"), F.sum("size.words").alias("words"))
    return counts, Vocabulary(counts.select("top_ids", "top_counts").collect(), sizes.collect())  # one row for each group


def _contexts(tokens: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Features of each place: the token before, the two before, and the second before."""
    one = np.roll(tokens, 1)
    one[bounds[:-1]] = 1
    two = np.roll(one, 1)
    two[bounds[:-1]] = 1
    keys = one * _FACTORS[0], (one * _FACTORS[1] + two * _FACTORS[2]) * _FACTORS[0], two * _FACTORS[2]
    return [(k >> np.uint64(65 - FEATURES.bit_length())).astype(np.int64) for k in keys]


def _odds(weights: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """What to multiply for the odds of each choice: the factors of its three features."""
    factors = weights.copy()
    factors[:, 0] += vocabulary.odds_without_context()
    return np.exp(factors, out=factors)


def _chances(odds: np.ndarray, features: list[np.ndarray]) -> Iterator[tuple[slice, np.ndarray]]:
    """The odds of all choices, for some places after the other."""
    for first in range(0, len(features[0]), STEP_TOKENS):
        some = slice(first, first + STEP_TOKENS)
        product = odds[0].take(features[0][some], axis=0)
        product *= odds[1].take(features[1][some], axis=0)
        product *= odds[2].take(features[2][some], axis=0)
        yield some, product


def _pack(weights: np.ndarray) -> bytes:
    """Weights as they go to all tasks: in half precision, and most of those for features never seen take no room."""
    return zlib.compress(weights.astype(np.float16).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.float16).astype(np.float32).reshape(TABLES)


def _drawn(odds: np.ndarray, features: list[np.ndarray], at: np.ndarray) -> np.ndarray:
    """A choice for each place, drawn by the model's chances: the one in which the number `at`, from 0 to 1, falls."""
    up_to = np.triu(np.ones((8, 8), np.float32))  # first one of eight runs of choices is found, then the choice in it
    up_to_run = np.repeat(up_to, CLASSES // 8, axis=0)
    passed = lambda sums, left: np.minimum(np.bitwise_count(np.packbits(sums <= left[:, None])), 7).astype(np.int64)  # how many of eight
    drawn = np.empty(len(at), np.int64)
    for some, product in _chances(odds, features):
        row, sums = np.arange(len(product)), product @ up_to_run
        left = at[some] * sums[:, -1]
        run = passed(sums, left)
        left -= np.where(run > 0, sums[row, run - 1], 0)
        drawn[some] = run * 8 + passed(product.reshape(-1, 8, 8)[row, run] @ up_to, left)
    return drawn


def _count_choices(training: DataFrame, tasks: int, vocabulary: Vocabulary, weights: np.ndarray | None = None) -> np.ndarray:
    """How often each feature meets each choice at all places of the training texts.

    With weights, the choices are not those of the texts but drawn by the model, one for each place. The numbers that decide
    depend on the texts alone. Counts are added up for about the root of all tasks at a time, then the sums of those.
    """
    packed, bunches = None if weights is None else _pack(weights), math.isqrt(tasks) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds = None if packed is None else _odds(_unpack(packed), vocabulary)
        counts = np.zeros((*TABLES[:2], FEATURES * CLASSES), np.int64)
        for batch in batches:
            for words in word_batches(batch.column(0), lower=True):
                tokens, bounds = _tokens(words)
                if odds is not None:
                    place = np.arange(len(tokens)) - np.repeat(bounds[:-1], np.diff(bounds))
                    at = ((mix(tokens + place.astype(np.uint64) * _FACTORS[0]) >> np.uint64(40)) * 2.0**-24).astype(np.float32)
                for table, (places, features, chosen) in enumerate(vocabulary.choices(tokens, bounds)):
                    if odds is not None:
                        chosen = _drawn(odds[table], features, at[places])
                    for kind, feature in enumerate(features):
                        np.add.at(counts[table, kind], feature * CLASSES + chosen, 1)
        if counts.any():
            full = [np.flatnonzero(part) for part in counts.reshape(PARTS, -1)]
            values = [part[at].tobytes() for part, at in zip(counts.reshape(PARTS, -1), full, strict=True)]
            bunch = [TaskContext.get().partitionId() % bunches] * PARTS
            yield pa.RecordBatch.from_arrays(
                [pa.array(bunch, pa.int32()), pa.array(range(PARTS), pa.int32()), pa.array([at.astype(np.uint16).tobytes() for at in full], pa.binary()), pa.array(values, pa.binary())],
                ["bunch", "part", "places", "counts"],
            )

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(PART_SIZE, np.int64)
        for places, counts in zip(table.column("places"), table.column("counts"), strict=True):
            total[np.frombuffer(places.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.int64)
        full = np.flatnonzero(total)
        return pa.table({"part": table.column("part")[:1], "places": pa.array([full.astype(np.uint16).tobytes()], pa.binary()), "counts": pa.array([total[full].tobytes()], pa.binary())})

    schema = "part int, places binary, counts binary"
    sums = training.select("text").mapInArrow(count, f"bunch int, {schema}").groupBy("bunch", "part").applyInArrow(add, schema)
    found = np.zeros((PARTS, PART_SIZE), np.float32)
    for row in sums.groupBy("part").applyInArrow(add, schema).toLocalIterator():
        found[row["part"], np.frombuffer(row["places"], np.uint16)] = np.frombuffer(row["counts"], np.int64)
    return found.reshape(TABLES)


def _train(training: DataFrame, tasks: int, vocabulary: Vocabulary) -> np.ndarray:
    """Weights by feature and class, and by feature and part.

    A step moves each weight by the logarithm of how often its feature and choice meet over how often the model expects it,
    which is the gradient divided by a mean of the two. Before the first step, the model expects the same shares everywhere.
    """
    seen = _count_choices(training, tasks, vocabulary)
    expected = seen.sum(axis=-1, keepdims=True) * np.exp(vocabulary.odds_without_context())[:, None]
    weights = np.zeros(TABLES, np.float32)
    for number, (length, steady) in enumerate(STEPS):
        if number:
            expected = _count_choices(training, tasks, vocabulary, weights)
        weights += np.float32(length) * np.log((seen + np.float32(steady)) / (expected + np.float32(steady)))
    return weights


def _score(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, buckets: int) -> DataFrame:
    """A row for each document with what its frequent words give, and packed rows of the other words, by bucket."""
    names = ["id", "held_out", "row", "n_tokens", "n_known", "counted", "classed", "bucket", "ids", "rows"]
    logs, packed_weights = np.log10(vocabulary.counts + 1.0), _pack(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, ones = _odds(_unpack(packed_weights), vocabulary), np.ones(CLASSES, np.float32)
        numbers = np.random.default_rng()  # any numbers will do to tell the rows apart: they are stored with their words
        for batch in batches:
            for words in word_batches(batch.column(2), lower=True):
                tokens, bounds = _tokens(words)
                row = numbers.integers(-(2**63), 2**63 - 1, len(bounds) - 1)
                ids, at = np.unique(tokens, return_inverse=True)
                place = np.minimum(np.searchsorted(vocabulary.ids, ids), max(len(vocabulary.ids) - 1, 0))
                frequent = vocabulary.ids[place] == ids if len(vocabulary.ids) else np.zeros(len(ids), bool)
                counted = np.where(frequent, logs[place], 0.0)[at] if len(logs) else np.zeros(len(tokens))
                classed = vocabulary.log_shares(tokens)
                for table, (places, features, right) in zip(odds, vocabulary.choices(tokens, bounds), strict=True):
                    for some, product in _chances(table, features):
                        classed[places[some]] += np.log10(product[np.arange(len(product)), right[some]] / (product @ ones))
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                own = [batch.column(0)[words.rows], batch.column(1)[words.rows], row, np.diff(bounds), add(frequent[at].astype(np.int64)), add(counted), add(classed)]
                yield pa.RecordBatch.from_arrays([*(pa.array(x) if isinstance(x, np.ndarray) else x for x in own), pa.nulls(len(row), pa.int32()), *[pa.nulls(len(row), pa.binary())] * 2], names)
                rare = np.flatnonzero(~frequent[at])
                packed = _packed(_bucket(tokens[rare], buckets), buckets, tokens[rare], np.repeat(row, np.diff(bounds))[rare])
                empty = [pa.nulls(len(packed[0]), x.type) for x in (own[0], own[1])] + [pa.nulls(len(packed[0]), t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([*empty, *packed], names)

    kind = docs.schema["id"].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, row long, n_tokens long, n_known long, counted double, classed double, bucket int, ids binary, rows binary"
    return docs.select("id", "held_out", "text").mapInArrow(run, schema)


def _look_up(asked: pa.Table, counts: pa.Table) -> pa.Table:
    """Per document row: what the bucket's counts add for its words."""
    read = lambda table, name, kind: np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
    ids, rows = read(asked, "ids", np.uint64), read(asked, "rows", np.int64)
    known, times = read(counts, "ids", np.uint64), read(counts, "counts", np.int64)
    found = np.zeros(len(ids), np.int64)
    if len(known) and len(ids):
        place = np.minimum(np.searchsorted(known, ids), len(known) - 1)
        found = np.where(known[place] == ids, times[place], 0)
    row, at = np.unique(rows, return_inverse=True)
    more_known, more_counted = (np.bincount(at, x, minlength=len(row)) for x in (found > 0, np.log10(found + 1.0)))
    return pa.table({"row": row, "more_known": more_known.astype(np.int64), "more_counted": more_counted.astype(np.float64)})


def score_documents(spark: SparkSession, docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    The model learns from documents where `held_out` is false or null. `base_score` is the log10 probability by word counts
    alone, `score` that of the model. A null or empty text is one end token. Repeated rows count and score like any others.
    Without training texts every token is unknown.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = docs.select(F.spark_partition_id().alias("task")).agg(F.count("*").alias("rows"), F.max("task").alias("last_task")).first()
    training, buckets = docs.where(~F.col("held_out")), 64 + size["rows"] // DOCS_PER_BUCKET
    counts, vocabulary = count_vocabulary(spark, training, buckets)
    weights = _train(training, (size["last_task"] or 0) + 1, vocabulary)
    scored = materialize(spark, _score(docs, vocabulary, weights, buckets), "word-scores")
    asked = scored.where("bucket is not null").select("bucket", "ids", "rows")
    more = asked.groupBy("bucket").cogroup(counts.select("bucket", "ids", "counts").groupBy("bucket")).applyInArrow(_look_up, "row long, more_known long, more_counted double")
    more = materialize(spark, more.groupBy("row").agg(F.sum("more_known").alias("more_known"), F.sum("more_counted").alias("more_counted")), "word-scores")
    counted = F.col("counted") + F.coalesce("more_counted", F.lit(0.0))
    all_words = math.log10(vocabulary.tokens + vocabulary.words + 1)
    return scored.where("bucket is null").join(more, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (counted - F.col("n_tokens") * all_words).alias("base_score"), (counted + F.col("classed")).alias("score"),
    )


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of all documents by a model that learns from six in seven of them, chosen by a checksum of their ids."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(spark, spark.read.parquet(f"{source_dir}/documents.parquet"), held_out)
