"""A dataset's manifest: a Merkle tree over its documents, with a proof for each.

Every document has a digest. In each group (a language), documents stand in order of their
ids, and two neighbours' digests make that of their parent, up to the group's root. The
groups' roots make the root of the whole dataset in the same way. Who knows only that root
can check a single document by its proof: the digests of the siblings on its way up.

The tree is built by time-forward processing. Nodes are labelled so that children come
before their parents, and each digest is a message to the parent's label, held in a
priority queue until its turn. A second sweep, from the root down, sends each node the end
of its proof, which the node passes on to its children with the sibling added.

The queue is external: a task works through one block of neighbouring nodes with a
queue of its own, and messages to nodes above the block are rows of a stored table, which
Spark sorts by label and deals to the next blocks. So a task holds one block, however large
a group is, and a tree over all documents of a large corpus takes three or four rounds.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.places import number_rows
from shopmarts.sources.store import materialize

BLOCK_LEVELS = 10  # a block has 2 to the power of so many leaves
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEFT, RIGHT, ALONE = "l", "r", "-"
_NODE = "tree string, place long, group_size long, digest string"


def document_digest(*fields: Column) -> Column:
    """SHA-256 (lower-case hex) of the fields, each as its byte count, a colon and its value; a null field is a hyphen."""
    written = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return _sha256(F.concat(*written))


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def sweep_up(digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """Digest of every node of a block by its label: level, then place in that level."""
    queue = [(0, place, 0, digest) for place, digest in enumerate(digests)]  # level and place of the node it is for, child, digest
    nodes = {}
    while queue:
        level, place, _, digest = heapq.heappop(queue)
        if level:
            while queue and queue[0][:2] == (level, place):
                digest += heapq.heappop(queue)[3]
            digest = _hash(digest)
        nodes[level, place] = digest
        if level < levels:
            heapq.heappush(queue, (level + 1, place // 2, place % 2, digest))
    return nodes


def sweep_down(nodes: dict[tuple[int, int], str], levels: int, siblings: str, sides: str) -> list[tuple[str, str]]:
    """Proof of each leaf of a block, given that of its top node: the siblings' digests, and on which side each stands."""
    queue = [(-levels, 0, siblings, sides)]
    proofs = []
    while queue:
        level, place, siblings, sides = heapq.heappop(queue)
        if not level:
            proofs.append((siblings, sides))
            continue
        left, right = 2 * place, 2 * place + 1
        sibling = nodes.get((-level - 1, right))
        if sibling is None:
            heapq.heappush(queue, (level + 1, left, siblings, ALONE + sides))
            continue
        heapq.heappush(queue, (level + 1, left, sibling + siblings, RIGHT + sides))
        heapq.heappush(queue, (level + 1, right, nodes[-level - 1, left] + siblings, LEFT + sides))
    return proofs


def _block(table: pa.Table, most: int) -> tuple[pa.Table, int]:
    """The block's nodes in order, and how many levels it has: all up to the root, or as many as a block may have."""
    table = table.sort_by("place")
    return table, min((table["group_size"][0].as_py() - 1).bit_length(), most)


def _blocks(nodes: int, most: int) -> int:
    return -(-nodes >> most)


def _top_of_block(table: pa.Table, most: int) -> pa.Table:
    table, levels = _block(table, most)
    first = table.slice(0, 1)
    top = sweep_up(table["digest"].to_pylist(), levels)[levels, 0]
    return pa.table({"tree": first["tree"], "place": [first["place"][0].as_py() >> most], "group_size": [_blocks(first["group_size"][0].as_py(), most)], "digest": [top]})


def _proofs_of_block(table: pa.Table, above: pa.Table, most: int) -> pa.Table:
    table, levels = _block(table, most)
    nodes = sweep_up(table["digest"].to_pylist(), levels)
    proofs = sweep_down(nodes, levels, above["siblings"][0].as_py(), above["sides"][0].as_py())
    return table.append_column("siblings", pa.array([p[0] for p in proofs], pa.string())).append_column("sides", pa.array([p[1] for p in proofs], pa.string()))


def _up(spark: SparkSession, leaves: DataFrame, most: int) -> list[DataFrame]:
    """The leaves of all trees, the tops of their blocks, those of the blocks of tops, and so on up to the roots."""
    rounds = [leaves]
    size = leaves.agg(F.max("group_size")).first()[0] or 0
    while size > 1 or len(rounds) == 1:
        nodes = rounds[-1].select("tree", "place", "group_size", "digest")
        rounds.append(materialize(spark, nodes.groupBy("tree", F.shiftright("place", most)).applyInArrow(lambda block: _top_of_block(block, most), _NODE), "manifest-nodes"))
        size = _blocks(size, most)
    return rounds


def _down(spark: SparkSession, rounds: list[DataFrame], proofs: DataFrame, most: int) -> DataFrame:
    """The leaves with their proofs, given those of the roots."""
    for nodes in reversed(rounds[:-1]):
        blocks = nodes.groupBy("tree", F.shiftright("place", most))
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in nodes.schema)}, siblings string, sides string"
        proofs = blocks.cogroup(proofs.select("tree", "place", "siblings", "sides").groupBy("tree", "place")).applyInArrow(lambda block, above: _proofs_of_block(block, above, most), schema)
        if nodes is not rounds[0]:
            proofs = materialize(spark, proofs, "manifest-proofs")
    return proofs


def build_manifest(spark: SparkSession, docs: DataFrame, received: Column | None = None, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Per document: `doc_id`, `leaf` (its digest), `subroot` of its language, `root`, and its proof as `siblings` and `sides`.

    `siblings` are the digests on the way up, put together; `sides` has a letter for each level: whether the sibling stands
    left or right, or there is none. `received` may give, as `received`, the digest of a copy to check with
    :func:`folded_root`. Other columns than `FIELDS` play no part.

    Languages are in order of their bytes, null first; ids in ascending order, null first. Rows with the same id are in order
    of their digests, and equal rows each have a leaf and a proof. Without documents there is no tree and no row.
    """
    leaf = document_digest(*[F.col(f) for f in FIELDS])
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))  # keeps the order of languages, with null first
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf.alias("digest"), (F.lit(None).cast("string") if received is None else received).alias("received"))
    documents = _up(spark, materialize(spark, number_rows(spark, leaves, "tree", ["doc_id", "digest"]), "manifest-leaves"), block_levels)

    subroots = documents[-1].select(F.lit("").alias("tree"), F.col("tree").alias("of"), "digest")
    languages = _up(spark, materialize(spark, number_rows(spark, subroots, "tree", ["of"]), "manifest-subroots"), block_levels)
    root = languages[-1].select("tree", "place", F.lit("").alias("siblings"), F.lit("").alias("sides"), F.col("digest").alias("root"))
    of_subroots = materialize(spark, _down(spark, languages, root, block_levels), "manifest-subroot-proofs")

    proofs = _down(spark, documents, of_subroots.select(F.col("of").alias("tree"), F.lit(0).cast("long").alias("place"), "siblings", "sides"), block_levels)
    roots = of_subroots.join(root.select("tree", "root"), "tree").select(F.col("of").alias("tree"), F.col("digest").alias("subroot"), "root")
    return proofs.join(roots, "tree").select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "siblings", "sides", "received")


def folded_root(leaf: Column, siblings: Column, sides: Column) -> Column:
    """The root that a document's digest and its proof lead to; another one than the dataset's if the document was changed."""
    start = F.struct(leaf.alias("digest"), siblings.alias("rest"))

    def parent(node: Column, side: Column) -> Column:
        sibling = F.substring(node["rest"], 1, 64)
        both = F.when(side == LEFT, F.concat(sibling, node["digest"])).when(side == RIGHT, F.concat(node["digest"], sibling)).otherwise(node["digest"])
        return F.struct(_sha256(both).alias("digest"), F.when(side == ALONE, node["rest"]).otherwise(F.substring(node["rest"], 65, 1 << 30)).alias("rest"))

    return F.aggregate(F.filter(F.split(sides, ""), lambda s: s != ""), start, parent, lambda node: node["digest"])
