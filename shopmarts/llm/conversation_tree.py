"""The tree of all conversations by how they begin.

Conversations that start with the same turns share the nodes of those turns. The tree
tells how much work prefix caching saves, and which openings are common.

A turn's id is the digest of its role and text, so it has a fixed width, and a conversation
is a key: its turns' ids in a row. Equal conversations are counted first and give one key.
The keys are sorted and cut into shards, and each shard puts its keys into an adaptive
radix tree. Only depths at which a turn ends are nodes; forks inside an id are not.

A shard shares nodes with its neighbours only along its first and its last key. It knows
the key before and the key after it, so it counts each shared node where it comes first,
and all numbers of a node's parts add up.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopmarts.llm.radix_tree import Node, RadixTree
from shopmarts.sources.store import materialize

ID_BYTES = 16
SHARD_TURNS = 100_000
_PART = "node string, parent string, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long"


def _same_turns(a: bytes, b: bytes | None) -> int:
    """How many turns two conversations have in common from the start on."""
    if b is None:
        return -1
    n = min(len(a), len(b)) // ID_BYTES
    low = 0
    while low < n:  # the last depth at which both are equal
        middle = (low + n + 1) // 2
        low, n = (middle, n) if a[: middle * ID_BYTES] == b[: middle * ID_BYTES] else (low, middle - 1)
    return low


def _in_order(tree: RadixTree, keys: list[bytes]) -> Iterator[tuple[Node, int, int, list[str], int]]:
    """Each node before its children: with its parent's place in this order, the depth above it, and the digests of all beginnings that end in it."""
    waiting = [(tree.root, -1, 0, md5(usedforsecurity=False))]
    place = 0
    while waiting:
        node, parent, start, so_far = waiting.pop()
        key, end = keys[node.sample], start + len(node.path)
        digests = [] if parent >= 0 else [so_far.hexdigest()]
        so_far = so_far.copy()
        for depth in range(start // ID_BYTES + 1, end // ID_BYTES + 1):
            so_far.update(key[(depth - 1) * ID_BYTES : depth * ID_BYTES])
            digests.append(so_far.hexdigest())
        yield node, parent, end // ID_BYTES, digests, place
        waiting.extend((child, place, end, so_far) for child in node.each_child())
        place += 1


def shard_nodes(keys: list[bytes], firsts: list[int], counts: list[int], chars: list[list[int]], before: bytes | None, after: bytes | None) -> list[tuple]:
    """This shard's part of every node, as rows of `_PART`.

    For each key: the smallest conversation, how many there are, and the characters of each turn. `before` and `after` are the
    keys next to the shard in the order of all keys.
    """
    tree = RadixTree()
    for number, key in enumerate(keys):
        tree.add(key, number)
    shared_before = max(_same_turns(k, before) for k in (min(keys), max(keys)))
    shared_after = _same_turns(max(keys), after)
    nodes = list(_in_order(tree, keys))
    # Of all that is below a node: conversations, the smallest, leaves, saved characters; and its children, new ones and any.
    sums = [[0, None, 0, 0, 0, False] for _ in nodes]
    rows = []
    for node, parent, depth, digests, place in reversed(nodes):
        n, first, leaves, saved, new_children, has_children = sums[place]
        if node.key is not None:
            n += counts[node.key]
            first = firsts[node.key] if first is None else min(first, firsts[node.key])
        key = keys[node.sample]
        for at in range(len(digests) - 1, -1, -1):
            here = key[: depth * ID_BYTES] if depth <= max(shared_before, shared_after) else b""
            seen = before is not None and depth <= shared_before and before.startswith(here)
            goes_on = has_children or (after is not None and depth <= shared_after and len(after) > len(here) and after.startswith(here))
            leaves += not goes_on
            saved += (n - (not seen)) * (chars[node.sample][depth - 1] if depth else 0)
            above = digests[at - 1] if at else None  # else the last digest of the nearest node above that has one
            rows.append([digests[at], above, depth, first, n, new_children, leaves, saved, parent])
            new_children, has_children = int(not seen), True
            depth -= 1
        if parent >= 0:
            up = sums[parent]
            up[0] += n
            up[1] = first if up[1] is None else min(up[1], first)
            up[2] += leaves
            up[3] += saved
            up[4] += new_children
            up[5] |= has_children
    last_digest: list[str] = []
    for _, parent, _, digests, _ in nodes:
        last_digest.append(digests[-1] if digests else last_digest[parent])
    return [(node, above or (last_digest[parent] if parent >= 0 else None), *numbers) for node, above, *numbers, parent in rows]


def _shard(table: pa.Table, next_to: pa.Table) -> pa.Table:
    columns = [table[c].to_pylist() for c in ("key", "first", "count", "chars")]
    rows = shard_nodes(*columns, next_to["before"][0].as_py(), next_to["after"][0].as_py())
    names = [c.split()[0] for c in _PART.split(", ")]
    types = [pa.string() if c.endswith("string") else pa.int64() for c in _PART.split(", ")]
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of node and id: for each node in a batch, its ids with commas between them."""
    for batch in batches:
        runs: list[tuple[str, int, list[str]]] = []
        for node, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist(), strict=True):
            if not runs or runs[-1][0] != node:
                runs.append((node, conv_id, []))
            runs[-1][2].append(str(conv_id))
        yield pa.record_batch([pa.array([r[0] for r in runs], pa.string()), pa.array([r[1] for r in runs], pa.int64()), pa.array([",".join(r[2]) for r in runs], pa.string())], names=["node", "first", "ids"])


def _id_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in order of node and first id: the SHA-256 of each node's ids, which may come in many pieces."""
    node, digest = None, sha256()
    for batch in batches:
        done = []
        for of, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if of == node:
                digest.update(b",")
            else:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = of, sha256()
            digest.update(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string())], names=["node", "ends_sha256"])


def conversation_tree(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per node: `node`, `parent` and `depth`, and of the conversations that begin so `conv_id` (the smallest) and `n_convs`.

    Also `parent_conv_id`; `n_children`; `n_leaves`, childless nodes in the node's subtree; `saved_chars`, what a cache of
    prefixes saves there: for each node, the characters of its last text once for every conversation but one; and
    `ends_sha256`, a digest of the ids of conversations that end here, in order and with commas between them.

    `turns` has conv_id, turn, role and text. A null turn comes first, equal ones are in order of role and text digest, and a
    null role or text is empty. `conversations` may name, by conv_id, conversations without turns, which end at the root. Rows
    without a conv_id play no part, and without conversations there is no node. Repeated turns count each time. Other columns
    are not read. A conversation's ids, 16 bytes a turn, must fit into a row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", turn_id.alias("id"), F.length(text).alias("chars")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["turn"].dataType).alias("turn")))
    in_order = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    key = F.unhex(F.array_join(F.transform("turns", lambda t: t["id"]), ""))
    keys = materialize(spark, in_order.select("conv_id", key.alias("key"), F.transform("turns", lambda t: t["chars"]).alias("chars")), "conversation-keys")

    different = materialize(spark, keys.groupBy("key").agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("count"), F.first("chars").alias("chars")), "conversation-kinds")
    shards = 1 + (different.agg(F.sum(F.size("chars") + 1)).first()[0] or 0) // shard_turns
    dealt = materialize(spark, different.repartitionByRange(shards, "key").withColumn("shard", F.spark_partition_id()), "conversation-shards")
    by_shard = W.orderBy("shard")  # one row for each shard
    next_to = dealt.groupBy("shard").agg(F.min("key").alias("low"), F.max("key").alias("high")).select("shard", F.lag("high").over(by_shard).alias("before"), F.lead("low").over(by_shard).alias("after"))
    parts = dealt.groupBy("shard").cogroup(next_to.groupBy("shard")).applyInArrow(_shard, _PART)
    added = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_chars")]
    nodes = materialize(spark, parts.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *added), "conversation-nodes")

    ends = keys.select(F.md5("key").alias("node"), "conv_id")
    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(_joined_ids, "node string, first long, ids string")
    digests = pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(_id_digests, "node string, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(digests, "node", "left").join(parents, "parent", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
