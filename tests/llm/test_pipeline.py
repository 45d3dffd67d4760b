"""Stages of the corpus pipeline on rows whose ids repeat or are null."""

import collections

import corpus_pipeline
from shopmarts.llm import byte_bpe
from shopmarts.sources.store import materialize

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def stored(spark, rows):
    return materialize(spark, spark.createDataFrame([(i, t, "en", "a", len(t)) for i, t in rows], DOCS), "test-documents")


def test_one_row_of_each_group_stays(spark):
    copied, other = ("".join(f"{w}{k} " for k in range(30)) for w in "xy")
    docs = stored(spark, [(1, copied)] * 3 + [(2, copied), (None, copied), (None, other), (None, other), (2, "alone"), (None, "apart")])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert collections.Counter((r.doc_id, r.text) for r in kept.collect()) == {(1, copied): 1, (None, other): 1, (2, "alone"): 1, (None, "apart"): 1}


def test_mix_takes_no_row_more_than_twice(spark):
    rows = [(1, "same words here")] * 40 + [(None, f"null {i} id") for i in range(40)] + [(i, f"own {i} id") for i in range(100, 120)]
    mixed = corpus_pipeline.mix(spark, stored(spark, rows), "").collect()
    taken, there = collections.Counter((r.doc_id, r.text) for r in mixed), collections.Counter(rows)
    assert len(mixed) == 150  # one source, which is asked for one and a half times its words
    assert all(there[row] <= n <= 2 * there[row] for row, n in taken.items())
    assert taken.keys() == there.keys()


def test_last_stage_returns_tokens_that_decode_to_the_texts(spark):
    texts = ["The cat sat.", "naïve 猫 🙂", ""]
    encoded = dict(corpus_pipeline.STAGES)["encoding"](spark, stored(spark, list(enumerate(texts))), "")
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded).collect()} == dict(enumerate(texts))
    for row in encoded.collect():
        assert row.n_tokens == len(row.token_ids) == len(row.starts) == len(row.ends)
        assert max(row.ends, default=0) == len(texts[row.doc_id])
