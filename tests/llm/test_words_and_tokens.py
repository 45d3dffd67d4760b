"""Words, byte-level BPE and the FM-index against plain versions."""

import base64
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import tiktoken

from shopmarts.llm import byte_bpe
from shopmarts.llm.fm_index import FmIndex
from shopmarts.llm.words import mix, word_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up texts: mixed scripts, odd white space, characters that tokens split.
PARTS = ["aA bB'std ll\n\t .,01", "ab", "éèaà  　中文字🙂\u0085\x1c​     \n", "the and ing"]


def texts(n):
    rng = random.Random(4)
    return [None, "", " ", "x" * 5000] + ["".join(rng.choice(rng.choice(PARTS)) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_words_match_the_pattern():
    sample = texts(500)
    seen: dict[int, str] = {}
    at = 0
    for batch in word_batches(pa.array(sample)):
        for i in range(len(batch.counts)):
            words = re.findall(r"[^\x20\x09-\x0D]+", sample[at] or "")
            hashes = batch.hashes[batch.bounds[i] : batch.bounds[i + 1]].tolist()
            assert len(words) == len(hashes)
            assert all(seen.setdefault(h, w) == w for h, w in zip(hashes, words, strict=True))
            at += 1
    assert at == len(sample)


def test_encoding_equals_tiktoken_and_decodes_to_the_same_bytes(spark):
    with open(byte_bpe.default_ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    sample = texts(2000)
    docs = spark.createDataFrame(list(enumerate(sample)), "doc_id long, text string")
    for row in byte_bpe.round_trip_digests(docs).collect():
        text = sample[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    encoded = byte_bpe.encode(docs)
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded).collect()} == {i: t or "" for i, t in enumerate(sample)}
    for row in encoded.collect():
        text = sample[row.doc_id] or ""
        assert not row.token_ids or (row.starts[0], row.ends[-1]) == (0, len(text))


def test_fm_index_finds_repeated_patterns():
    rng = np.random.default_rng(2)
    words = mix(rng.integers(0, 2, 3000).astype(np.uint64))
    bounds = np.array([0, 4, 700, 701, 1900, 3000])
    weights = np.array([1, 1, 5, 1, 2])
    index = FmIndex(words, bounds, weights, 12, 3)
    counts: dict[bytes, int] = {}
    for i in index.starts:
        key = words[i : i + 12].tobytes()
        counts[key] = counts.get(key, 0) + int(weights[np.searchsorted(bounds, i, "right") - 1])
    assert index.repeated().tolist() == [counts[words[i : i + 12].tobytes()] > 1 for i in index.starts]
