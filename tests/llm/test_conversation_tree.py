"""The conversation tree against a plain one, in many small shards. The turns are made up for the test."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

from shopmarts.llm.conversation_tree import conversation_tree
from shopmarts.llm.radix_tree import RadixTree

TURNS = "text string, conv_id long, turn int, role string, node int, first string"  # the last two clash with names in use
COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends_sha256")


def plain_tree(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved = Counter(), Counter()
    for node in members:
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
    ids = lambda node: sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
    return Counter((min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n], ids(n)) for n, m in members.items())


def found(spark, conversations, **options):
    rows = [(text or None, c, None if t == 0 else t, role, 1, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    nodes = conversation_tree(spark, spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"), **options)
    return Counter(nodes.select(*COLUMNS).collect())


def test_equals_plain_tree_however_it_is_cut(spark):
    pick = random.Random(3)
    turns = [("user", "a"), ("user", "猫 b"), ("assistant", "a"), ("user", "")]
    conversations = {c: tuple(pick.choices(turns, weights=(6, 2, 1, 1), k=pick.choice((0, 1, 2, 3, 5, 9)))) for c in range(200)}
    conversations[200] = tuple(pick.choices(turns, k=700))
    conversations[201] = (*conversations[200][:650], turns[1])
    for shard_turns in (60, 100_000):
        assert found(spark, conversations, shard_turns=shard_turns) == plain_tree(conversations)


def test_null_ids_equal_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([("a", None, 1, "user", 1, "x"), ("b", 1, None, None, 1, "x"), ("b", 1, None, None, 1, "x"), (None, 2, 1, None, 1, "x")], TURNS)
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in conversation_tree(spark, turns).collect()) == [(1, 0, 2), (1, 1, 1), (1, 2, 1), (2, 1, 1)]
    assert conversation_tree(spark, turns.limit(0)).collect() == []


def test_radix_tree_keeps_every_key_in_each_layout():
    pick = random.Random(1)
    keys = sorted({bytes(pick.choices(range(width), k=pick.randrange(5))) for width in (2, 10, 40, 200, 256) for _ in range(900)})
    tree = RadixTree()
    for number in pick.sample(range(len(keys)), len(keys)):
        tree.add(keys[number], number)
    sizes, kept, waiting = set(), {}, [(tree.root, b"")]
    while waiting:
        node, above = waiting.pop()
        here = above + node.path
        below = list(node.each_child())
        assert keys[node.sample].startswith(here) or not here
        assert node.key is not None or len(below) > 1 or not here  # a run without a branch is one node
        assert all(node.child(c.path[0]) is c for c in below)
        sizes.add((len(node.slots), len(node.children) == 256))
        if node.key is not None:
            kept[here] = node.key
        waiting += [(c, here) for c in below]
    assert kept == {k: n for n, k in enumerate(keys)}
    assert {(256, False), (0, True)} <= sizes
