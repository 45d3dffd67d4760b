"""Near-duplicate documents by an n-gram Jaccard join.

Documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.8. The join is exact and never compares all pairs:

* Documents with equal sets form one class, and classes are compared.
* Shingles have one order: rare ones first, then those that are frequent in the corpus.
  Two linked classes must share a shingle in a short prefix of that order. A shared rare
  shingle is proof enough to compare them. Frequent ones would bring together far too
  many, so they are indexed in combinations: they are dealt into small token classes, and
  every pair within one counts. The prefix is extended until a link would have to show as
  a shared rare shingle or a shared pair.
* Where few sets share an index entry, each two of them are compared. Where many do, they
  form clusters with all others that they hang together with by such entries.
  A large cluster is dealt into parts, and each part
  is compared within itself and with a few sets that all parts get. That connects groups of
  near copies, however large. Then the sets outside a cluster's largest group are compared
  with all others of the cluster. Only enough links to connect the sets come back, so a
  group of copies is never written out in pairs.

Texts stay where they are read. What is shuffled are hashes of prefixes, packed in
binary, and the shingle sets of candidates. Words, shingles and whole sets are told apart by
64-bit hashes; two candidates are compared by 32 bits of each shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.words import few_rows, mix, window_hashes, word_batches
from shopmarts.operators.clusters import connected_components
from shopmarts.sources.store import materialize

SHINGLE_WORDS = 5
PERCENT = 80
CROWDED = 8  # most sets of an index entry that are paired one by one; a shingle of more documents is frequent
MOST_FREQUENT = 1 << 20
BATCH_BYTES = 2 << 20  # of texts whose shingles are held at once
PART_SETS, PART_SHINGLES = 400, 1_000_000  # how much of a cluster is compared within one part
WIDER = 5  # how many parts are taken together when the rest of a cluster meets all others
SHARED_SETS = 16  # about how many sets of a large cluster go to all of its parts
BUCKET_ROWS = 500_000
FILTER_BITS = 25
SIZE_BITS = np.uint64(24)  # of a packed signature, for the size of its set


def shingle_sets(texts: pa.Array, words: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text, the sorted hashes of its distinct shingles; a text with fewer words is one shingle."""
    for batch in word_batches(texts, lower=True):
        hashes = window_hashes(batch.hashes, words)
        for first, last in zip(batch.bounds[:-1].tolist(), batch.bounds[1:].tolist(), strict=True):
            if last - first >= words:
                yield np.unique(hashes[first : last - words + 1])
            elif last > first:
                yield window_hashes(batch.hashes[first:last], last - first) ^ np.uint64(last - first)
            else:
                yield np.zeros(0, np.uint64)


def set_id(shingles: np.ndarray) -> int:
    """One number for the whole set, the same for equal sets."""
    return int(mix(mix(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def least_overlap(n: np.ndarray | int, percent: int = PERCENT) -> np.ndarray | int:
    """How many shingles a set of n shares at least with any set that it links to."""
    return -(-percent * n // 100)


def _size_step(n: np.ndarray | int, percent: int) -> np.ndarray:
    """The step of a set's size on a scale where sets that may link are at most one step apart."""
    return np.floor(np.log(np.maximum(n, 1)) / np.log(100 / percent) + 1e-9).astype(np.uint64)


def _schemes(n: int, percent: int) -> tuple[int, int]:
    """Numbers of token classes for a set's size, so that two sets that may link have one in common."""
    step = int(_size_step(n, percent))
    return tuple(max(1, int(0.3 * (100 / percent) ** s)) for s in (step, step + 1))


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The index entries of a set: rare shingles of its prefix, and pairs of frequent ones from one token class."""
    needed = len(shingles) - int(least_overlap(len(shingles), percent)) + 1
    if len(shingles) < 2:
        return shingles[:0]  # links only with equal sets
    often = is_frequent(shingles, frequent)
    rare = shingles[~often]
    if len(rare) >= needed:
        return rare[:needed]
    common, found = shingles[often], [rare]
    for classes in set(_schemes(len(shingles), percent)):
        # A class of m shingles in the prefix rules out m - 1 unshared ones: all but the first of each class count.
        kind = mix(common) % np.uint64(classes)
        order = np.argsort(kind, kind="stable")
        repeats = np.zeros(len(common), bool)
        repeats[order[1:]] = kind[order[1:]] == kind[order[:-1]]
        end = int(np.searchsorted(np.cumsum(repeats), needed - len(rare))) + 1
        order = order[order < end]
        kind, token = kind[order], common[order]
        for apart in range(1, len(token)):
            same = kind[apart:] == kind[:-apart]
            if not same.any():
                break
            found.append(mix(mix(token[:-apart][same]) + token[apart:][same] + np.uint64(classes)))
    return np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and class of each document's set."""
    for batch in few_rows(batches, most_bytes=BATCH_BYTES):
        sets = [(len(s), set_id(s)) for s in shingle_sets(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array([s[i] for s in sets], pa.int64()) for i in (0, 1)]], ["id", "n_shingles", "set_id"])


def _dealt(values: np.ndarray, bucket: np.ndarray, buckets: int, name: str) -> pa.RecordBatch:
    """The values packed by bucket, one row for each bucket that has any."""
    order = np.argsort(bucket, kind="stable")
    values, cuts = values[order], np.searchsorted(bucket[order], np.arange(buckets + 1)).tolist()
    full = [b for b in range(buckets) if cuts[b] < cuts[b + 1]]
    return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([values[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary())], ["bucket", name])


def _frequent_shingles(docs: DataFrame, buckets: int) -> np.ndarray:
    """The first 32 bits and more of shingles that more than CROWDED documents have, in order; see `is_frequent`.

    At most MOST_FREQUENT, those with the highest counts; the choice changes the work, never the result.
    """
    bits = max(6, (buckets - 1).bit_length())  # a bucket has the shingles that begin with its number

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, most_bytes=BATCH_BYTES):
            shingles = np.concatenate([*shingle_sets(batch.column(0)), np.zeros(0, np.uint64)])
            rest = (shingles << np.uint64(bits) >> np.uint64(32)).astype(np.uint32)
            yield _dealt(rest, (shingles >> np.uint64(64 - bits)).astype(np.int64), 1 << bits, "shingles")

    def count(table: pa.Table) -> pa.Table:
        values, counts = np.unique(np.concatenate([np.frombuffer(p, np.uint32) for p in table.column("shingles").to_pylist()]), return_counts=True)
        often = counts > CROWDED
        begins = np.uint64(table.column("bucket")[0].as_py()) << np.uint64(32) | values[often].astype(np.uint64)
        return pa.table({"begins": begins.astype(np.int64), "n": counts[often].astype(np.int64)})

    often = docs.mapInArrow(pack, "bucket int, shingles binary").groupBy("bucket").applyInArrow(count, "begins long, n long")
    chosen = often.orderBy(F.desc("n"), "begins").limit(MOST_FREQUENT).select("begins").toPandas()["begins"].to_numpy()
    return np.append(np.sort(chosen.astype(np.uint64)), np.uint64(32 - bits))


def is_frequent(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Which shingles begin like a frequent one; the last number of `frequent` tells how many bits to leave out."""
    if len(frequent) < 2:
        return np.zeros(len(shingles), bool)
    known, begins = frequent[:-1], shingles >> frequent[-1]
    return known[np.minimum(np.searchsorted(known, begins), len(known) - 1)] == begins


def _entries(docs: DataFrame, frequent: np.ndarray, buckets: int, percent: int) -> DataFrame:
    """Index entries of all sets as packed pairs of signature, with the set's size, and set id, dealt into buckets by signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, most_bytes=BATCH_BYTES):
            seen: dict[int, np.ndarray] = {}
            for shingles in shingle_sets(batch.column(0)):
                own = set_id(shingles)
                if own not in seen:
                    size = np.uint64(min(len(shingles), (1 << int(SIZE_BITS)) - 1))
                    seen[own] = signatures(shingles, frequent, percent) >> SIZE_BITS << SIZE_BITS | size
            marks = np.concatenate([*seen.values(), np.zeros(0, np.uint64)])
            owners = np.repeat(np.fromiter(seen.keys(), np.int64, len(seen)), [len(s) for s in seen.values()])
            yield _dealt(np.column_stack([marks.view(np.int64), owners]), (mix(marks >> SIZE_BITS) % np.uint64(buckets)).astype(np.int64), buckets, "entries")

    return docs.mapInArrow(run, "bucket int, entries binary")


def _grouped(mark: np.ndarray, *rest: np.ndarray) -> tuple[np.ndarray, ...]:
    """The rows in order of their mark, then of the other columns; with the number and the size of each row's group."""
    order = np.lexsort((*reversed(rest), mark))
    mark = mark[order]
    group = np.cumsum(np.append(True, mark[1:] != mark[:-1])[: len(mark)]) - 1
    return mark, *(r[order] for r in rest), group, np.bincount(group)[group] if len(group) else group


def _candidates(percent: int):
    """Pairs of sets in one bucket of the index: those to compare, and those that `tie` sets of crowded entries together."""

    def run(table: pa.Table) -> pa.Table:
        entries = np.unique(np.frombuffer(b"".join(table.column("entries").to_pylist()), np.uint64).reshape(-1, 2), axis=0)
        mark, size, owner = entries[:, 0] >> SIZE_BITS, (entries[:, 0] & ((np.uint64(1) << SIZE_BITS) - np.uint64(1))).astype(np.int64), entries[:, 1].view(np.int64)
        mark, size, owner, _, members = _grouped(mark, size, owner)
        # Only sets of similar size can link. A large entry is split by size, with every set in two neighbouring parts.
        large = members > CROWDED
        step = _size_step(size[large], percent)
        parts = [mix(mark[large] + mix(step + i)) for i in (np.uint64(0), np.uint64(1))]
        mark = np.concatenate([mark[~large], *parts])
        size, owner = (np.concatenate([x[~large], x[large], x[large]]) for x in (size, owner))
        mark, size, owner, group, members = _grouped(mark, size, owner)

        pairs = [np.zeros((0, 2), np.int64)]
        few = np.flatnonzero((members > 1) & (members <= CROWDED))
        for apart in range(1, CROWDED):
            a = few[few + apart < len(mark)]
            a = a[(group[a] == group[a + apart]) & (100 * size[a] >= percent * size[np.minimum(a + apart, len(size) - 1)])]
            pairs.append(np.column_stack([owner[a], owner[a + apart]]))
        # The sets of a crowded entry are only tied to one of them, its centre: that puts them in one cluster.
        many = np.flatnonzero(members > CROWDED)
        order = np.lexsort((owner[many], group[many]))
        first = np.append(True, np.diff(group[many][order]) != 0)[: len(many)]
        centre = many[order][np.flatnonzero(first)[np.cumsum(first) - 1]] if len(many) else many
        tables = []
        for found, tie in ((np.concatenate(pairs), False), (np.column_stack([owner[centre], owner[many[order]]]), True)):
            found = np.unique(np.sort(found[found[:, 0] != found[:, 1]], axis=1), axis=0)
            tables.append(pa.table({"u": found[:, 0], "v": found[:, 1], "tie": pa.array(np.full(len(found), tie))}))
        return pa.concat_tables(tables)

    return run


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Set id and packed shingles of the documents whose ids are listed, and of a few others that a small filter of bits lets pass."""
    bits = ids.select((F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS)) / 8).cast("int").alias("byte"), F.pmod(F.xxhash64("id"), F.lit(8)).cast("int").alias("bit"))
    filled = bits.groupBy("byte").agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("bits")).toPandas()  # at most 2**22 rows
    held = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    held[filled["byte"].to_numpy(int)] = filled["bits"].to_numpy(int)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches, most_bytes=BATCH_BYTES):
            at = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            texts = batch.column(0).filter(pa.array((held[at // 8] >> (at % 8)) & 1 == 1))
            sets = list(shingle_sets(texts))
            packed = [np.sort((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays([pa.array([set_id(s) for s in sets], pa.int64()), pa.array(packed, pa.binary())], ["set_id", "shingles"])

    return docs.select("text", F.pmod(F.xxhash64("id"), F.lit(1 << FILTER_BITS))).mapInArrow(run, "set_id long, shingles binary")


def _link_clusters(percent: int):
    """Connects the sets of each cluster in a bucket, comparing those that are not known to be in one group yet."""

    def run(table: pa.Table) -> pa.Table:
        ids, clusters, known = (table.column(c).to_numpy() for c in ("set_id", "cluster", "known"))
        packed = table.column("shingles").to_pylist()
        lengths = np.array([len(p) // 4 for p in packed], np.int64)
        order = np.lexsort((ids, lengths, clusters))
        found = ids.copy()
        for rows in np.split(order, np.flatnonzero(np.diff(clusters[order])) + 1):
            sizes = lengths[rows]
            values, tokens = np.unique(np.concatenate([np.frombuffer(packed[r], np.uint32) for r in rows]), return_inverse=True)
            tokens = np.split(tokens, np.cumsum(sizes)[:-1])
            root = np.unique(known[rows], return_inverse=True)[1]
            own = np.zeros(len(values), np.int32)
            for i in range(len(rows)):
                end = int(np.searchsorted(sizes, 100 * sizes[i] // percent, "right"))  # larger sets cannot link
                others = i + 1 + np.flatnonzero(root[i + 1 : end] != root[i])
                if len(others):
                    own[tokens[i]] = 1
                    shared = np.add.reduceat(own[np.concatenate([tokens[j] for j in others])], np.cumsum(sizes[others]) - sizes[others])
                    own[tokens[i]] = 0
                    near = others[100 * shared >= percent * (sizes[others] + sizes[i] - shared)]
                    root[np.isin(root, root[near])] = root[i]
            _, first, group = np.unique(root, return_index=True, return_inverse=True)
            found[rows] = ids[rows[first[group]]]
        return pa.table({"u": ids, "v": found}).filter(pa.array(ids != found))

    return run


def _compare(spark: SparkSession, docs: DataFrame, places: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Links within the clusters that `places` sends sets to; it has set_id, id, cluster and known, the group a set is in."""
    places = materialize(spark, places.select("set_id", "id", "cluster", "known").distinct(), "shingle-places")
    sets = _sets_of(docs, places.select("id").distinct()).join(places, "set_id").select("set_id", "shingles", "cluster", "known")
    linked = sets.withColumn("bucket", F.pmod("cluster", F.lit(4 * buckets))).groupBy("bucket").applyInArrow(_link_clusters(percent), "u long, v long")
    return materialize(spark, linked, "shingle-links")


def _connect_candidates(spark: SparkSession, docs: DataFrame, members: DataFrame, buckets: int, percent: int) -> DataFrame:
    """Enough links to connect all sets that links connect. `members` has each set's id, first document, size and cluster."""
    # Only sets of similar size can link, so a cluster is split by size, with every set in two neighbouring steps.
    step = F.floor(F.log(F.col("n").cast("double")) / float(np.log(100 / percent)) + 1e-9)
    stepped = members.withColumn("step", F.explode(F.array(step, step + 1)))
    parts = F.ceil(F.greatest(F.col("sets") / PART_SETS, F.col("shingles") / PART_SHINGLES)).cast("int")
    counted = stepped.groupBy("component", "step").agg(F.count("*").alias("sets"), F.sum("n").alias("shingles")).where("sets > 1")
    stepped = materialize(spark, stepped.join(counted.withColumn("parts", parts), ["component", "step"]), "shingle-members")

    own, every = F.pmod(F.xxhash64("set_id"), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    to_all = F.pmod(F.xxhash64("set_id", F.lit(1)), "sets") < SHARED_SETS
    placed = stepped.withColumn("part", F.explode(F.when(to_all, every).otherwise(F.array(own))))
    links = _compare(spark, docs, placed.withColumns({"cluster": F.xxhash64("component", "step", "part"), "known": F.col("set_id")}), buckets, percent)

    # Large clusters: what is not in the largest group yet meets all others.
    groups = connected_components(spark, links).select(F.col("node").alias("set_id"), F.col("component").alias("linked"))
    large = stepped.where("parts > 1").join(groups, "set_id", "left").withColumn("known", F.coalesce("linked", "set_id")).drop("linked")
    large = materialize(spark, large, "shingle-large")
    sizes = large.groupBy("component", "step", "known").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("component", "step").agg(F.max(F.struct("size", "known")).alias("top"), F.sum("size").alias("all"))
    open_clusters = largest.where("top.size < all").select("component", "step", F.col("top.known").alias("top"), F.ceil((F.col("all") - F.col("top.size")) / (WIDER * PART_SETS)).cast("int").alias("blocks"))
    wider = F.ceil(F.col("parts") / WIDER).cast("int")
    rest = materialize(spark, large.join(open_clusters, ["component", "step"]).withColumn("parts", wider), "shingle-rest")
    if rest.isEmpty():
        return links
    block = F.pmod(F.xxhash64("set_id", F.lit(2)), "blocks").cast("int")
    outside = rest.where("known != top").withColumn("block", block).withColumn("part", F.explode(every))
    everyone = rest.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("part", own)
    again = outside.unionByName(everyone).withColumn("cluster", F.xxhash64("component", "step", "part", "block"))
    return links.union(_compare(spark, docs, again, buckets, percent))


def group_near_documents(spark: SparkSession, docs: DataFrame, percent: int = PERCENT, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, n_shingles and component_id, the smallest id that links lead to, itself included.

    Null texts and texts without words have no shingles and link with nothing. Repeated rows have equal sets and link.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sizes = materialize(spark, docs.mapInArrow(_describe, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, set_id long"), "shingle-sets")
    classes = materialize(spark, sizes.where("n_shingles > 0").groupBy("set_id").agg(F.min("id").alias("first"), F.min("n_shingles").alias("n")), "shingle-classes")

    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 64 + total // 4 // BUCKET_ROWS
    entries = _entries(docs.select("text"), _frequent_shingles(docs.select("text"), buckets), buckets, percent)
    pairs = materialize(spark, entries.groupBy("bucket").applyInArrow(_candidates(percent), "u long, v long, tie boolean").distinct(), "shingle-pairs")

    # Sets that ties connect form clusters, and of the sets of crowded entries, only those of one cluster can link.
    clusters = materialize(spark, connected_components(spark, pairs.where("tie")), "shingle-clusters")
    members = classes.join(clusters, classes["set_id"] == clusters["node"]).select("set_id", F.col("first").alias("id"), "n", "component")
    links = _connect_candidates(spark, docs, members, buckets, percent)

    single = pairs.where("not tie").select(F.xxhash64("u", "v").alias("cluster"), F.explode(F.array("u", "v")).alias("set_id"))
    single = single.join(classes.select("set_id", F.col("first").alias("id")), "set_id").withColumn("known", F.col("set_id"))
    components = connected_components(spark, links.unionByName(_compare(spark, docs, single, buckets, percent)))

    placed = classes.join(components, classes["set_id"] == components["node"], "left").select("set_id", "first", F.coalesce("component", "set_id").alias("component"))
    placed = materialize(spark, placed, "shingle-placed")
    lowest = materialize(spark, placed.groupBy("component").agg(F.min("first").alias("component_id")), "shingle-components")
    named = materialize(spark, placed.join(lowest, "component").select(F.col("set_id").alias("_set"), "component_id"), "shingle-named")
    joined = sizes.join(named, (F.col("set_id") == F.col("_set")) & (F.col("n_shingles") > 0), "left")
    return joined.select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return group_near_documents(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))
