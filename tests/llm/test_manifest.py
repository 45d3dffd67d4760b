"""Manifest trees against a plain recursive tree, with blocks small enough to need several rounds."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopmarts.llm import manifest

DOCS = "text string, doc_id long, source string, lang string, n_chars long, tree string, place int"  # the last two clash with names in use


def plain_hash(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(digests):
    """Root, and for each leaf the siblings on its way up: (digest or '', stands left)."""
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([plain_hash("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    proofs = [[(level[i >> k ^ 1] if (i >> k ^ 1) < len(level) else "", bool(i >> k & 1)) for k, level in enumerate(levels[:-1])] for i in range(len(digests))]
    return levels[-1][0], proofs


@pytest.mark.parametrize("levels, n", [(2, 45), (10, 45), (1, 9), (2, 1)])
def test_equals_plain_tree(spark, levels, n):
    rows = [(None if i % 7 == 0 else "é猫" * i, i * 5 % 46, "s", [None, "de", "", "en", "en", "en"][i % 6], None if i % 4 == 0 else i) for i in range(n)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    folded = manifest.folded_root(F.col("leaf"), F.col("siblings"), F.col("sides"))
    other = manifest.folded_root(F.sha2(F.col("leaf").cast("binary"), 256), F.col("siblings"), F.col("sides"))
    found = {r.doc_id: r for r in manifest.build_manifest(spark, docs, block_levels=levels).withColumn("folded", folded).withColumn("other", other).collect()}

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = {r[1]: plain_hash("".join(map(field, (r[1], r[2], r[3], r[4], r[0])))) for r in rows}
    langs = sorted({r[3] for r in rows}, key=lambda lang: (lang is not None, lang))
    ids = [sorted(r[1] for r in rows if r[3] == lang) for lang in langs]
    trees = [plain_tree([leaf[i] for i in of]) for of in ids]
    root, above = plain_tree([t[0] for t in trees])
    assert len(found) == n
    for of, (subroot, proofs), rest in zip(ids, trees, above, strict=True):
        for i, proof in zip(of, proofs, strict=True):
            row = found[i]
            assert (row.leaf, row.subroot, row.root, row.folded) == (leaf[i], subroot, root, root)
            assert row.siblings == "".join(s for s, _ in proof + rest)
            assert row.other != root


def test_repeated_null_and_no_rows(spark):
    docs = spark.createDataFrame([("a", 1, "s", "en", 1, "x", 1)] * 3 + [(None,) * 7] * 2, DOCS)
    rows = manifest.build_manifest(spark, docs).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 1, 1, 1]
    assert len({r.root for r in rows}) == 1
    assert len({(r.siblings, r.sides) for r in rows}) == 5  # each row has its own place in the tree
    assert manifest.build_manifest(spark, docs.limit(0)).collect() == []
