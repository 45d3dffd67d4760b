"""Removes passages that repeat word for word, within a document or across the corpus.

A word goes if it lies in a window of 35 words that also starts elsewhere. Each document
is searched in FM-indexes by backward search, shard by shard. Equal windows must meet in
one shard, so documents are cut where their content says so:

* Each window has an anchor: the group of 12 words in it that comes first in a random
  order. Windows in a row that share an anchor make up a segment, about 46 words long.
  Equal windows have equal anchors, so a segment goes to the shard of its anchor.
* A first pass counts anchors. Segments whose anchor occurs once cannot repeat and are
  not moved. A fixed number of bits remembers the others; if it fills up, more segments
  are moved and the result stays the same.
* A segment that many documents share is indexed once, with its number of occurrences.

Words in segments are compared by 32 bits of their hash each, 35 in a row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.fm_index import FmIndex
from shopmarts.llm.words import WordBatch, mix, sequence_hashes, window_hashes, word_batches
from shopmarts.sources.store import materialize

WINDOW_WORDS, ANCHOR_WORDS, BLOCK_WORDS = 35, 12, 7
FILTER_BITS, FILTER_PARTS = 27, 128
SHARD_WORDS = 1_000_000


@dataclass
class Segments:
    """Runs of windows with one anchor: first word, number of words, text, and the anchor's hash."""

    first: np.ndarray
    words: np.ndarray
    text: np.ndarray
    anchor: np.ndarray


def segments(batch: WordBatch, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS) -> Segments:
    """Cuts the batch's texts into segments; texts shorter than a window have none."""
    groups = window_hashes(batch.hashes, anchor)
    span = window - anchor + 1  # groups in a window
    n = len(groups) - span + 1
    if n <= 0:
        return Segments(*[np.zeros(0, np.int64)] * 3, np.zeros(0, np.uint64))
    bits = np.uint64(len(groups).bit_length())
    # The place in the low bits makes the first of equal groups win, and says which one it was.
    least, width = (mix(groups) >> bits << bits) | np.arange(len(groups), dtype=np.uint64), 1
    while width * 2 <= span:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    least = np.minimum(least[:n], least[span - width : span - width + n])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = batch.text_of_word()
    inside = np.flatnonzero(text[:n] == text[window - 1 : window - 1 + n])
    new = np.ones(len(inside), bool)
    new[1:] = (np.diff(inside) > 1) | (np.diff(place[inside]) != 0)
    starts = np.flatnonzero(new)
    lengths = np.diff(np.append(starts, len(inside))) + window - 1
    first = inside[starts]
    return Segments(first, lengths, text[first], groups[place[first]])


def _packed(part: np.ndarray, parts: int, values: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Rows of (part, bytes of its values)."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
    full = [p for p in range(parts) if cuts[p] < cuts[p + 1]]
    values = values[order]
    return pa.array(full, pa.int32()), pa.array([values[cuts[p] : cuts[p + 1]].tobytes() for p in full], pa.binary())


def _anchor_bits(anchors: np.ndarray) -> np.ndarray:
    return (mix(anchors) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _repeated_anchors(docs: DataFrame) -> tuple[np.ndarray, int]:
    """A filter of bits for anchors that occur more than once, and how many words their segments have."""
    each = (1 << FILTER_BITS) // FILTER_PARTS

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *(segments(b).anchor for b in word_batches(batch.column(0)))])
            yield pa.RecordBatch.from_arrays([*_packed(_anchor_bits(found) // each, FILTER_PARTS, found)], ["part", "anchors"])

    def count(table: pa.Table) -> pa.Table:
        values, counts = np.unique(np.frombuffer(b"".join(table.column("anchors").to_pylist()), np.uint64), return_counts=True)
        bits = np.zeros(each, bool)
        bits[_anchor_bits(values[counts > 1]) % each] = True
        return pa.table({"part": table.column("part")[:1], "bits": pa.array([np.packbits(bits).tobytes()], pa.binary()), "n": pa.array([int(counts[counts > 1].sum())])})

    rows = docs.select("text").mapInArrow(deal, "part int, anchors binary").groupBy("part").applyInArrow(count, "part int, bits binary, n long").collect()
    held = np.zeros((FILTER_PARTS, each // 8), np.uint8)
    for row in rows:
        held[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return held.ravel(), sum(row["n"] for row in rows) * (WINDOW_WORDS + ANCHOR_WORDS)


def _cut(docs: DataFrame, held: np.ndarray, shards: int) -> DataFrame:
    """Segments that may repeat. Rows with a shard hold contents; the others say where each content occurs."""
    names = ["shard", "contents", "key", "segment", "first"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_batches(batch.column(1)):
                found = segments(words)
                bit = _anchor_bits(found.anchor)
                keep = np.flatnonzero((held[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1)
                if not len(keep):
                    continue
                first, length = found.first[keep], found.words[keep]
                content = sequence_hashes(words.hashes, first, first + length)
                key = batch.column(0)[words.rows].to_numpy()[found.text[keep]]
                at = first - words.bounds[found.text[keep]]
                nulls = [pa.nulls(len(keep), pa.int32()), pa.nulls(len(keep), pa.binary())]
                yield pa.RecordBatch.from_arrays([*nulls, pa.array(key), pa.array(content.view(np.int64)), pa.array(at)], names)

                content, one, times = np.unique(content, return_index=True, return_counts=True)
                short = (words.hashes >> np.uint64(32)).astype(np.uint32)
                shard = (mix(found.anchor[keep][one]) % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                rows: dict[int, list[bytes]] = {}
                for s, c, a, n, t in zip(*(x[order].tolist() for x in (shard, content, first[one], length[one], times)), strict=True):
                    rows.setdefault(s, []).append(np.array([c, n | t << 32], np.uint64).tobytes() + short[a : a + n].tobytes())
                nulls = [pa.nulls(len(rows), pa.int64())] * 3
                yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.int32()), pa.array([b"".join(r) for r in rows.values()], pa.binary()), *nulls], names)

    return docs.select("key", "text").mapInArrow(run, "shard int, contents binary, key long, segment long, first long")


def _search(table: pa.Table) -> pa.Table:
    """The repeated passages in one shard's segments: segment, first word and number of words."""
    seen: dict[int, list] = {}
    for packed in table.column("contents").to_pylist():
        raw, at = np.frombuffer(packed, np.uint32), 0
        while at < len(raw):
            content, (length, times) = int(raw[at]) | int(raw[at + 1]) << 32, raw[at + 2 : at + 4].tolist()
            if content in seen:
                seen[content][1] += times
            else:
                seen[content] = [raw[at + 4 : at + 4 + length], times]
            at += 4 + length
    ids = np.fromiter(seen, np.uint64, len(seen)).view(np.int64)
    bounds = np.append(0, np.cumsum([len(words) for words, _ in seen.values()]))
    words = mix(np.concatenate([words for words, _ in seen.values()]).astype(np.uint64))
    index = FmIndex(words, bounds, np.array([times for _, times in seen.values()]), WINDOW_WORDS, BLOCK_WORDS)
    starts = index.starts[index.repeated()]
    owner = np.searchsorted(bounds, starts, "right") - 1
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(starts) > 1) | (np.diff(owner) != 0)
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(starts))) + WINDOW_WORDS - 1
    return pa.table({"segment": ids[owner[first]], "offset": starts[first] - bounds[owner[first]], "words": length})


def _keep_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: its words, how many are covered by the given passages, and the others joined by spaces."""
    for batch in batches:
        for words in word_batches(batch.column(1)):
            spans = batch.column(2)[words.rows]
            text = np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
            first, length = (spans.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            change = np.zeros(len(words.hashes) + 1, np.int64)
            np.add.at(change, words.bounds[text] + first, 1)
            np.add.at(change, words.bounds[text] + first + length, -1)
            kept = np.cumsum(change)[:-1] == 0
            before = np.append(0, np.cumsum(kept))[words.bounds]
            starts, ends = words.starts[kept], words.ends[kept]
            owner = words.text_of_word()[kept]
            followed = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
            edge = np.zeros(len(words.data) + 2, np.int32)
            np.add.at(edge, starts, 1)
            np.add.at(edge, ends + followed, -1)
            stays = np.cumsum(edge)[: len(words.data)] > 0
            data = words.data.copy()
            data[ends[followed]] = 0x20
            offsets = np.zeros(len(spans) + 1, np.int64)
            sizes = np.add.reduceat(np.append(ends - starts + followed, 0), np.minimum(before[:-1], len(starts))) * (np.diff(before) > 0)
            np.cumsum(sizes, out=offsets[1:])
            texts = pa.LargeStringArray.from_buffers(len(spans), pa.py_buffer(offsets), pa.py_buffer(data[stays])).cast(pa.string())
            columns = [batch.column(0)[words.rows], pa.array(words.counts), pa.array(words.counts - np.diff(before)), texts]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_removed", "text"])


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: its id, n_words, n_removed, and the text of the words that stay, joined by single spaces.

    Windows are judged on the input, so every copy of a repeated passage goes, also the first. Null texts have no words.
    Repeated rows repeat all their windows.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("key"))
    held, moved = _repeated_anchors(docs)
    found = materialize(spark, _cut(docs, held, 64 + moved // SHARD_WORDS), "passage-segments")
    repeated = found.where("shard is not null").select("shard", "contents").groupBy("shard").applyInArrow(_search, "segment long, offset long, words long")
    repeated = materialize(spark, repeated, "passages")
    places = found.where("shard is null").select("key", "segment", "first").join(repeated, "segment")
    spans = places.select("key", F.struct((F.col("first") + F.col("offset")).alias("first"), "words").alias("span")).groupBy("key").agg(F.collect_set("span").alias("spans"))
    spans = materialize(spark, spans, "passage-spans")
    joined = docs.join(spans, "key", "left").select("id", "text", "spans")
    kind = docs.schema["id"].dataType.simpleString()
    return joined.mapInArrow(_keep_others, f"id {kind}, n_words long, n_removed long, text string").withColumnRenamed("id", id_column)


def passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every document."""
    kept = remove_repeated_passages(spark, spark.read.parquet(f"{source_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
