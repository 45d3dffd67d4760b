"""Each operator against a brute-force version, on small made-up rows with odd ones among them."""

import collections
import math
import random
import re
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shopmarts.llm import kd_search, language_model, main_text, mixing, near_embeddings, quality, repeated_passages, secrets, shingle_join
from shopmarts.llm.words import word_batches

DOCS = "doc_id long, text string"
ODD = [(9000, None), (9001, ""), (9002, " \n"), (9003, "x"), (9004, "X")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def made_up(seed, n, edits, vocabulary=300):
    """Copies of a few random texts with some words changed."""
    rng = random.Random(seed)
    some = [f"w{i}" for i in range(vocabulary)]
    base = [[rng.choice(some) for _ in range(rng.choice([4, 6, 9, 40, 120]))] for _ in range(15)]
    rows = []
    for i in range(n):
        text = list(rng.choice(base))
        for _ in range(rng.choice(edits)):
            text[rng.randrange(len(text))] = rng.choice(some)
        rows.append((i, " ".join(text)))
    return rows + ODD


def components(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_near_documents(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART_SETS", 20)
    rows = made_up(1, 400, [0, 0, 1, 2, 4])
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in ((i, words((t or "").lower())) for i, t in rows)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = {i: (len(sets[i]), c) for i, c in components(sets, links).items()}
    found = shingle_join.group_near_documents(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_repeated_passages(spark):
    rows = made_up(2, 60, [0, 1, 3]) + [(9100, "y " * 36), (9101, "z " * 35)]
    windows = collections.Counter(tuple(w[k : k + 35]) for _, t in rows for w in [words(t)] for k in range(len(w) - 34))
    want = {}
    for i, text in rows:
        own = words(text)
        gone = {k + j for k in range(len(own) - 34) if windows[tuple(own[k : k + 35])] > 1 for j in range(35)}
        want[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    found = repeated_passages.remove_repeated_passages(spark, spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in found} == want


def test_near_embeddings(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(20, 16))
    rows = [(i, [float(x) for x in base[i % 20] + rng.normal(size=16) * rng.uniform(0, 0.5)], i % 3) for i in range(300)]
    rows += [(900, rows[0][1], 0), (901, None, 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, rows[0][1], None), (905, [], 1)]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if v and label is not None and np.linalg.norm(v) > 0}
    label = {i: x for i, _, x in rows}
    links = [(a, b) for a in usable for b in usable if a < b and label[a] == label[b] and usable[a] @ usable[b] >= 0.93]
    number = collections.Counter(i for pair in links for i in pair)
    want = {i: (number[i], c) for i, c in components(label, links).items()}
    found = near_embeddings.group_near_embeddings(spark, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want


def test_top_k_search(spark, monkeypatch):
    monkeypatch.setattr(kd_search, "SHARD_ROWS", 100)
    monkeypatch.setattr(kd_search, "QUERY_ROWS", 10)
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (250, 4))  # few values, so many ties
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(999, None)], "id long, vector array<long>")
    found = kd_search.top_k(spark, table, table.where("id % 20 = 0"), 7).collect()
    want = set()
    for q in range(0, 250, 20):
        best = sorted((-int(vectors[q] @ v), i) for i, v in enumerate(vectors) if i != q)[:7]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(best)}
    assert {(r.query_id, r.rank, r.id, r.score) for r in found} == want


def test_secrets(spark):
    rng = random.Random(5)
    key = lambda n, letters=string.ascii_letters + string.digits: "".join(rng.choice(letters) for _ in range(n))
    # All keys are made up for this test.
    rows = [(0, f'é password="{key(14)}" AKIA{"Q7" * 8}'), (1, "token: token: abcdefghijklmnop"), (2, "a1" * 10), (3, None), (4, "Path2/To_some/Long_directory/With_words")]
    rows += [(10 + i, f"x {key(40)} y") for i in range(60)]
    found = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in secrets.scan_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0] == [("assign", 2, 26), ("access", 28, 48)]
    assert (found[1], found[2], found[3], found[4]) == ([], [("hex", 0, 20)], [], [])
    assert sum(found[10 + i] == [("random", 2, 42)] for i in range(60)) > 50
    hidden = {r.doc_id: r.text for r in secrets.redact_secrets(spark.createDataFrame(rows[:4], DOCS)).collect()}
    assert hidden == {0: 'é [secret]" [secret]', 1: rows[1][1], 2: "[secret]", 3: None}


def test_secrets_in_one_case(spark):
    rng = random.Random(10)
    # All keys are made up for this test.
    letters = [string.ascii_lowercase + string.digits, string.ascii_lowercase + "234567", string.ascii_uppercase + string.digits]
    rows = [(i, f"x {''.join(rng.choice(letters[i % 3]) for _ in range(40))} y") for i in range(180)]
    rows += [(1000 + i, f"x {w} y") for i, w in enumerate(["donaudampfschifffahrtsgesellschaft", "some/long/path/to/a/file/v2/of/text", "1" * 15, "a1" * 20])]
    found = {r.doc_id: [(secrets.KINDS[s.kind], s.start, s.end) for s in r.secrets] for r in secrets.scan_secrets(spark.createDataFrame(rows, DOCS)).collect()}
    for kind in range(3):
        assert sum(found[i] == [("random", 2, 42)] for i in range(kind, 180, 3)) > 50
    assert [found[1000 + i] for i in range(4)] == [[], [], [], [("hex", 2, 42)]]


def test_mix(spark):
    rng = random.Random(6)
    rows = [(i, "a " * rng.randrange(1, 60), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(900)] + [(9000, None, "a"), (9001, "", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    once, again = ({r.doc_id: r for r in mixing.mix_sources(spark, d).collect()} for d in (docs, docs.repartition(5)))
    assert once == again
    assert len(once) == len(rows)
    source = {i: s for i, _, s in rows}
    for name in ("a", "b", "c", None):
        own = [r for i, r in once.items() if source[i] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
        assert own[0].target <= 2 * own[0].source_size
    targets = {source[i]: r.target for i, r in once.items()}
    assert math.isclose(sum(targets.values()), 1.5 * sum(r.size for r in once.values()))


def test_quality(spark):
    rng = random.Random(7)
    good = lambda: " ".join(rng.choice("red green blue one two three".split()) for _ in range(30))
    rows = [(i, good() if i % 3 else good() + " vile") for i in range(900)] + ODD[:3]
    labels = spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(600)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.select_good(spark, spark.createDataFrame(rows, DOCS), labels).collect()}
    clean = {i for i in range(900) if i % 3}
    assert len(kept & clean) > 0.99 * len(clean)
    assert len(kept - clean) <= 3


def test_language_model(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(["The cat sat"] * rng.randrange(1, 9)) + f" u{i}") for i in range(600)] + ODD[:3]
    docs = spark.createDataFrame(rows, DOCS)
    found = language_model.score_documents(spark, docs, F.col("doc_id") % 5 == 2).collect()
    tokens = {i: [*words((t or "").lower()), None] for i, t in rows}
    counts = collections.Counter(t for i in tokens if i % 5 != 2 for t in tokens[i])
    total = counts.total()
    for row in found:
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens[row.doc_id])
        assert math.isclose(row.base_score, base, rel_tol=1e-9)
        assert (row.n_known, row.train_tokens) == (sum(counts[t] > 0 for t in tokens[row.doc_id]), total)
    held = [r for r in found if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_language_model_learns_from_every_place(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(40)) for _ in range(20)]
    training = spark.createDataFrame([(t,) for t in texts], "text string")
    vocabulary = language_model.count_vocabulary(spark, training, 4)[1]
    weights = language_model._train(training, 8, vocabulary)
    for words in word_batches(pa.array(texts), lower=True):
        for i, features in enumerate(language_model._contexts(*language_model._tokens(words))):
            assert weights[0][i][features].any(axis=1).all()


def test_language_model_learns_the_same_from_few_and_many_tasks(spark):
    rng = random.Random(10)
    rows = [(i, " ".join(rng.choice(["the cat sat", "a dog ran off", f"w{rng.randrange(90)}"]) for _ in range(30))) for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    one, many = (
        {r.doc_id: r for r in language_model.score_documents(spark, docs.repartition(n, "doc_id"), F.col("doc_id") % 5 == 2).collect()} for n in (1, 16)
    )
    gain = sum(r.score - r.base_score for r in one.values() if r.held_out)
    assert gain > 500
    assert all(math.isclose(r.score, many[i].score, rel_tol=1e-3) for i, r in one.items())


def test_language_model_tells_rare_words_of_one_shape_apart(spark):
    frequent = " ".join(f"f{i}" for i in range(40))
    rows = [(i, f"{frequent} {frequent} k{i % 20}y v{i % 20}x") for i in range(800)]
    rows += [(1000 + i, f"k{i}y v{i}x") for i in range(20)] + [(2000 + i, f"k{i}y v{(i + 7) % 20}x") for i in range(20)]
    found = language_model.score_documents(spark, spark.createDataFrame(rows, DOCS), F.col("doc_id") >= 1000).collect()
    seen, swapped = (sum(r.score for r in found if r.doc_id // 1000 == k) / 20 for k in (1, 2))
    assert seen > swapped + 0.6, (seen, swapped)


def test_main_text():
    long = "lorem ipsum " * 20
    # Made-up pages: one with semantic tags and unclosed paragraphs, one known only by names and density.
    first = f"<head><title>no</title></head><nav><a href=x>Home</a></nav><article><h1>A &amp; b</h1><p>{long}<p>One.<div class=comments>Nice!</div></article><footer>no"
    second = f"<body><div class='cookie-notice'>We use cookies</div><div><h2>Title</h2><p>{long}<p>Short.<p>{long}</div><div id=sidebar>foo</div>"
    text = " ".join(long.split())
    assert main_text.main_texts([first, second, None, "", "<a " * 1000]) == [f"A & b {text} One.", f"Title {text} Short. {text}", "", "", ""]


def test_main_text_keeps_headings_and_reads_loose_quotes():
    # Made-up pages: class names that only partly name a side part, and quotes that don't enclose a value.
    pages = [
        "<article><h2 class='section-header'>Part one</h2><p>Text.</p><div class='cookie-notice'>Accept?</div><div class='wide ad'>Buy</div></article>",
        "<div title=it's><article data-id=footer><p class=a'b>Whole text.</p></article></div><footer>End isn't near</footer>",
        """<article><p title = "a > b">One.</p><p title='"'>Two.</p><p title="open>Three.</p></article>""",
    ]
    assert main_text.main_texts(pages) == ["Part one Text.", "Whole text.", "One. Two. Three."]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert shingle_join.group_near_documents(spark, docs).count() == 0
    assert repeated_passages.remove_repeated_passages(spark, docs).count() == 0
    assert mixing.mix_sources(spark, docs.withColumn("source", F.lit("a"))).count() == 0
    assert secrets.scan_secrets(docs).count() == 0
    assert language_model.score_documents(spark, docs, F.lit(False)).count() == 0
