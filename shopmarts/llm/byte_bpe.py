"""Byte-level BPE encoding and decoding of whole texts.

The vocabulary is a file of ranks: on each line a token's bytes in base64 and its
id. The `tokenizers` library works on printable characters instead of bytes, so
every byte is written as one character by the usual byte-level table, and decoding
turns that table round.

Most of a corpus repeats the same words. Each Arrow batch is therefore cut, on its
bytes, before white space that follows something else, where the split pattern
always ends a match. Each distinct piece is encoded once and its ids are copied to
all its places by numpy; a worker remembers what it has encoded. Nothing is shuffled.

A null or empty text has no tokens. Repeated rows are encoded like any others.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from shopmarts.llm.words import chunks_of_text, span_hashes

RANKS_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_PIECES = 1_000_000


def default_ranks_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where it prints, else one from 256 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class ByteBpe:
    """A vocabulary ready to encode and decode Arrow batches."""

    def __init__(self, ranks: dict[bytes, int]):
        characters = byte_characters()
        written = {token: "".join(characters[b] for b in token) for token in ranks}
        # Any two tokens that join to a third may merge, in the order of the third's rank.
        merges = [
            (written[token[:i]], written[token[i:]])
            for token in sorted(ranks, key=ranks.__getitem__)
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        vocabulary = {written[token]: rank for token, rank in ranks.items()}
        self.tokenizer = Tokenizer(models.BPE(vocab=vocabulary, merges=merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
        # Decoding: each token's characters back to bytes, all in one array.
        byte_of = {c: b for b, c in enumerate(characters)}
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for text, rank in vocabulary.items():
            tokens[rank] = bytes(byte_of[c] for c in text)
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._forget()

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and where each text's ids begin and end."""
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        hashes, first, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        self._learn(hashes, data.tobytes(), starts[first], ends[first])
        slots = self.slots[np.searchsorted(self.known, hashes)][which]
        ids = self.flat[ranges(self.first[slots], self.counts[slots])]
        before = np.append(0, np.cumsum(self.counts[slots]))
        return ids, before[np.searchsorted(starts, offsets)]

    def _forget(self) -> None:
        """Pieces encoded so far: sorted hashes with their slots; by slot, the place and number of ids in `flat`."""
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.counts, self.flat = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, hashes: np.ndarray, raw: bytes, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encodes the pieces that are not known yet. A full memory starts anew, which costs only time."""
        if len(self.known) > REMEMBERED_PIECES:
            self._forget()
        new = ~np.isin(hashes, self.known, assume_unique=True)
        pieces = [raw[a:b].decode("utf-8") for a, b in zip(starts[new].tolist(), ends[new].tolist(), strict=True)]
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        at = np.searchsorted(self.known, hashes[new])
        self.known = np.insert(self.known, at, hashes[new])
        self.slots = np.insert(self.slots, at, len(self.counts) + np.arange(len(counts)))
        self.first = np.append(self.first, len(self.flat) + np.cumsum(counts) - counts)
        self.counts = np.append(self.counts, counts)
        self.flat = np.append(self.flat, np.fromiter(chain.from_iterable(encoded), np.int64, int(counts.sum())))

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that the ids stand for; a character split between tokens is whole again."""
        return self.token_bytes[ranges(self.begins[ids], self.lengths[ids])]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenates start, start + 1, … for `length` numbers each."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """First bytes of pieces that the split pattern never joins: white space after anything else begins one.

    White space outside ASCII belongs to the run that it stands in, so no cut is made after its last byte.
    """
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    wide = np.isin(data[1:], [0x80, *range(0x81, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]) & np.isin(data[:-1], [0xC2, 0x9A, 0x80, 0x81])
    cut = np.zeros(len(data), dtype=bool)
    cut[1:] = space[1:] & ~space[:-1] & (data[:-1] > 0x20)
    cut[2:] &= ~wide[:-1]
    cut[offsets[offsets < len(data)]] = True
    return np.flatnonzero(cut)


def character_offsets(data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the first character it touches and the one after its last, counted from its text's start."""
    character = np.cumsum((data & 0xC0) != 0x80) - 1  # which character each byte belongs to
    ends = np.cumsum(lengths)
    base = np.repeat(np.append(character, len(character))[offsets[:-1]], np.diff(bounds))
    return character[ends - lengths] - base, character[ends - 1] + 1 - base


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> ByteBpe:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return ByteBpe.from_file(path)


def _int_lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def _digests(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    view, marks = memoryview(values), bounds.tolist()
    return pa.array([hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(marks, marks[1:])], pa.string())


def encode(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks_path: str | None = None) -> DataFrame:
    """Per row: its id, `token_ids`, for each token `starts` and `ends` in characters of the text, and digests.

    A token that holds part of a character counts as touching all of it. `n_tokens` counts the ids, `ids_sha256` is of the
    ids as little-endian unsigned 32-bit integers, and `decoded_sha256` of the bytes that they decode to.
    """
    path = ranks_path or default_ranks_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(path)
        for batch in batches:
            for rows, data, offsets in chunks_of_text(batch.column(1)):
                ids, bounds = bpe.encode(data, offsets)
                starts, ends = character_offsets(data, offsets, bpe.lengths[ids], bounds)
                at = np.append(0, np.cumsum(bpe.lengths[ids]))[bounds]
                digests = [_digests(ids.astype("<u4"), bounds), _digests(bpe.decode(ids), at)]
                columns = [batch.column(0)[rows], *(_int_lists(x, bounds) for x in (ids, starts, ends)), pa.array(np.diff(bounds)), *digests]
                yield pa.RecordBatch.from_arrays(columns, [id_column, "token_ids", "starts", "ends", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, token_ids array<int>, starts array<int>, ends array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(id_column, text_column).mapInArrow(run, schema)


def decode(encoded: DataFrame, id_column: str = "doc_id", ids_column: str = "token_ids", ranks_path: str | None = None) -> DataFrame:
    """Per row: its id and `text`, the text that its token ids spell; null ids spell an empty text.

    Ids that end inside a character give the replacement character there.
    """
    path = ranks_path or default_ranks_path()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _vocabulary(path)
        for batch in batches:
            texts = [bpe.decode(np.array(x.as_py() or [], np.int64)).tobytes().decode("utf-8", "replace") for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], [id_column, "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    return encoded.select(id_column, ids_column).mapInArrow(run, f"`{id_column}` {kind}, text string")


def round_trip_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks_path: str | None = None) -> DataFrame:
    """The counts and digests that `encode` gives, without the tokens, to compare corpora or tokenizers."""
    return encode(docs, id_column, text_column, ranks_path).select(id_column, "n_tokens", "ids_sha256", "decoded_sha256")


def token_digests(spark, source_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every document."""
    return round_trip_digests(spark.read.parquet(f"{source_dir}/documents.parquet"))
