"""Removal of word sequences that repeat across a corpus, with a count-min sketch as prefilter.

A window is 20 consecutive words. Most windows occur once, and grouping them all would move many times
the corpus. Two passes avoid that:

1. Each pack of neighbouring documents counts its windows in a sketch of two rows of counters. The
   packs' sketches are merged, which can only overestimate a count, and every pack gets back which of
   its own counters stand at two or more. The sketch is dealt out by ranges of counters, so it grows
   with the corpus and no task holds all of it.
2. Windows whose smaller counter says that they repeat are grouped exactly, by 128 bits of hash, to
   find where each starts first. A unique window that got here by mistake is its own first.

A window is counted under a piece of 12 words that it picks from its own content. Equal windows pick
alike, so its counters never fall below its own count, and neighbours share a piece and its counters.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import mix, slices, staged, words_of
from tidewell.sources.tables import read_table

WINDOW, PIECE = 20, 12
#: Text bytes of documents that share one sketch; a longer document has its own.
PACK_BYTES = 32 << 20
#: Rows of counters, and counters in a row for each byte of text (a piece comes every 30 bytes or so).
ROWS, COUNTERS = 2, 0.25
_ROW = np.random.default_rng(7).integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)
_A, _B = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_INDEX = np.uint64((1 << 28) - 1)
#: Bits of a place that number the words of a pack.
_WORD_BITS = 32
_PART = "pack long, kind int, number long, doc_id long, data binary, firsts array<int>"


def rolling(hashes: np.ndarray, size: int, base: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring hashes, from blocks that double in length."""
    total, length, block, width = None, 0, hashes, 1
    while size:
        power = np.uint64(pow(base, width, 1 << 64))
        if size & 1:
            if total is None:
                total = block
            else:
                n = max(0, len(hashes) - length - width + 1)
                total = total[:n] * power + block[length:length + n]
            length += width
        block = block[:-width] * power + block[width:] if len(block) > width else block[:0]
        size, width = size >> 1, width * 2
    return total


def _within(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of the values stand in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


class Windows:
    """The windows of a run of texts that lie in one text each: first word, and picked piece."""

    def __init__(self, texts: pa.Array):
        words = words_of(texts)
        self.hash, self.first = words.hash, words.first
        n = max(0, len(self.hash) - WINDOW + 1)
        self.at = np.flatnonzero(words.doc[:n] == words.doc[len(words.doc) - n:])
        pieces = rolling(self.hash, PIECE, _A)
        low = (mix(pieces) & ~_INDEX) | np.arange(len(pieces), dtype=np.uint64)
        reach, width = WINDOW - PIECE + 1, 1
        while 2 * width <= reach:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:n], low[reach - width:reach - width + n])
        self.pick = (low[self.at] & _INDEX).astype(np.int64)
        new = np.ones(len(self.pick), bool)
        new[1:] = self.pick[1:] != self.pick[:-1]
        self.run = np.cumsum(new) - 1
        self.piece = pieces[self.pick[new]]

    def counters(self, width: int) -> np.ndarray:
        """The counter of every run of windows in each row of the sketch."""
        return np.stack([mix(self.piece * odd) % np.uint64(width) + np.uint64(k * width) for k, odd in enumerate(_ROW)])

    def keys(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two hashes of each chosen window."""
        at = self.at[chosen]
        return mix(rolling(self.hash, WINDOW, _A)[at]), mix(rolling(mix(self.hash), WINDOW, _B)[at])


def _packs(docs: DataFrame) -> DataFrame:
    """Compressed texts in ascending doc_id order, numbered in packs of neighbours."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches, "text"):
            raw = [(t.as_py() or "").encode() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(x) for x in raw], pa.int64()),
                 pa.array([int.from_bytes(sha256(x).digest()[:7]) for x in raw], pa.int64()),
                 pa.array([press.compress(x) for x in raw], pa.binary())], names=["doc_id", "size", "tie", "data"])

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack, held = TaskContext.get().partitionId() << 14, 0
        for batch in batches:
            packs = []
            for size in batch.column("size").to_pylist():
                if held and held + size > PACK_BYTES:
                    pack, held = pack + 1, 0
                held += size
                packs.append(pack)
            yield pa.RecordBatch.from_arrays([pa.array(packs, pa.int64()), *(batch.column(c) for c in ("doc_id", "tie", "size", "data"))],
                                             names=["pack", "doc_id", "tie", "size", "data"])

    pressed = docs.select("doc_id", "text").mapInArrow(compress, "doc_id long, size long, tie long, data binary")
    placed = pressed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    return staged(placed.mapInArrow(number, "pack long, doc_id long, tie long, size long, data binary"), "packs")


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of documents with their texts."""
    unpack = zstandard.ZstdDecompressor()
    for batch in slices(batches, "data", 1 << 19):
        yield batch, pa.array([unpack.decompress(x) for x in batch.column("data").to_pylist()], pa.large_binary()).cast(pa.large_string())


def _sketches(packs: DataFrame, width: int, ranges: int) -> DataFrame:
    """Each pack's counters as (range, pack, counters); one that stands at two or more comes twice."""
    span = -(-ROWS * width // ranges)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            counter, count = np.unique(np.concatenate(held), return_counts=True)
            counter = np.repeat(counter, np.minimum(count, 2))
            cuts = np.searchsorted(counter, np.arange(ranges + 1, dtype=np.uint64) * np.uint64(span))
            full = np.flatnonzero(np.diff(cuts))
            data = [(counter[cuts[k]:cuts[k + 1]] - np.uint64(k * span)).astype("<u4").tobytes() for k in full]
            return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array([pack] * len(full), pa.int64()), pa.array(data, pa.binary())],
                                              names=["range", "pack", "counters"])

        pack, held = None, []
        for batch, texts in _unpacked(batches):
            of, counters = batch.column("pack").to_numpy(), None
            for k in np.unique(of):
                some = texts.filter(pa.array(of == k)) if of[0] != of[-1] else texts
                if k != pack and held:
                    yield closed()
                    held = []
                pack = int(k)
                held.append(Windows(some).counters(width).ravel())
        if held:
            yield closed()

    return packs.select("pack", "data").mapInArrow(run, "range int, pack long, counters binary")


def _repeated(sketches: DataFrame) -> DataFrame:
    """Merge the packs' sketches and return to each pack its counters that stand at two or more in all."""

    def merge(part: pa.Table) -> pa.Table:
        each = [np.frombuffer(x, "<u4") for x in part.column("counters").to_pylist()]
        counter, count = np.unique(np.concatenate(each), return_counts=True)
        high = counter[count > 1]
        data = []
        for own in each:
            own = np.unique(own)
            data.append(own[np.isin(own, high, assume_unique=True)].tobytes())
        return pa.table({"pack": part.column("pack"), "kind": pa.array([0] * len(data), pa.int32()),
                         "number": part.column("range").cast(pa.int64()), "doc_id": pa.nulls(len(data), pa.int64()),
                         "data": pa.array(data, pa.binary()), "firsts": pa.nulls(len(data), pa.list_(pa.int32()))})

    return sketches.groupBy("range").applyInArrow(merge, _PART)


def _beside(packs: DataFrame, *notes: DataFrame) -> DataFrame:
    """Deal out texts by pack, each pack preceded by what is known about it."""
    texts = packs.selectExpr("pack", "2 AS kind", "tie AS number", "doc_id", "data", "cast(NULL AS array<int>) AS firsts")
    for note in notes:
        texts = texts.union(note)
    return texts.repartition("pack").sortWithinPartitions("pack", "kind", "doc_id", "number")


def _estimated(batches: Iterator[pa.RecordBatch], width: int, span: int) -> Iterator[tuple]:
    """Per slice of a pack: rows, texts, windows, which of them the sketch calls repeated, the pack's words before, its firsts."""
    pack, high, firsts, before = None, [], [], 0
    for batch in batches:
        packs, kinds = batch.column("pack").to_numpy(), batch.column("kind").to_numpy()
        cuts = np.flatnonzero((np.diff(packs) != 0) | (np.diff(kinds) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(packs)]):
            part = batch.slice(a, b - a)
            if packs[a] != pack:
                pack, high, firsts, before = packs[a], [], [], 0
            if kinds[a] == 0:
                high += [np.frombuffer(x, "<u4").astype(np.uint64) + np.uint64(k * span)
                         for k, x in zip(part.column("number").to_pylist(), part.column("data").to_pylist())]
            elif kinds[a] == 1:
                firsts.append(part.column("firsts").flatten().to_numpy())
            else:
                high, firsts = ([np.sort(np.concatenate(x))] if x else x for x in (high, firsts))
                for rows, texts in _unpacked([part]):
                    windows = Windows(texts)
                    maybe = np.ones(len(windows.piece), bool)
                    for counter in windows.counters(width):
                        maybe &= _within(counter, high[0]) if high else False
                    yield rows, texts, windows, np.flatnonzero(maybe[windows.run]), before, firsts[0] if firsts else np.zeros(0, np.int32)
                    before += len(windows.hash)


def _candidates(beside: DataFrame, width: int, span: int) -> DataFrame:
    """Hashes and first place of every window that the sketch calls repeated, once a slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, windows, chosen, before, _ in _estimated(batches, width, span):
            a, b = windows.keys(chosen)
            order = np.lexsort((b, a))
            new = np.ones(len(order), bool)
            new[1:] = (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])
            # The sort is stable: the first of equal windows is the earliest.
            keep = order[new]
            place = (int(rows.column("pack")[0].as_py()) << _WORD_BITS) + before + windows.at[chosen[keep]]
            yield pa.RecordBatch.from_arrays([pa.array(a[keep].view(np.int64)), pa.array(b[keep].view(np.int64)), pa.array(place)],
                                             names=["a", "b", "place"])

    return beside.mapInArrow(run, "a long, b long, place long")


def remove_long_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Cut every word covered by a window of 20 words that also starts earlier in ``docs`` (doc_id, text).

    Words are divided by ASCII white space and compared unchanged. Earlier means a smaller doc_id, or an
    earlier start in the same text; windows are judged on the input and never cross texts. Returns
    doc_id, n_words, n_removed, kept_sha256 (over the kept words joined by single spaces) and, with
    ``keep_text``, kept, these words. A null text has no words. A null doc_id comes before all others.
    Different texts with one doc_id are ordered by checksum, and of repeated rows the later ones are
    copies, which lose all windows.
    """
    spark = docs.sparkSession
    packs = _packs(docs)
    size = packs.agg(F.sum("size")).first()[0] or 0
    width = max(1024, int(size * COUNTERS))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), (ROWS * width >> 32) + 1)
    span = -(-ROWS * width // ranges)
    high = staged(_repeated(_sketches(packs, width, ranges)), "repeated-counters")
    found = _candidates(_beside(packs, high), width, span).groupBy("a", "b").agg(F.min("place").alias("place"))
    word = F.expr(f"place & {(1 << _WORD_BITS) - 1}")
    firsts = found.select(F.shiftright("place", _WORD_BITS).alias("pack"), word.alias("word")).groupBy(
        "pack", F.expr("word div 65536").alias("number")).agg(F.collect_list(F.col("word").cast("int")).alias("firsts"))
    firsts = firsts.selectExpr("pack", "1 AS kind", "number", "cast(NULL AS long) AS doc_id", "cast(NULL AS binary) AS data", "firsts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts, windows, chosen, before, first in _estimated(batches, width, span):
            start = windows.at[chosen]
            start = start[~_within(start + before, first)]
            step = np.zeros(len(windows.hash) + 1, np.int32)
            step[start] += 1
            step[start + WINDOW] -= 1
            gone = np.cumsum(step[:-1]) > 0
            total = np.concatenate([[0], np.cumsum(gone)])
            out = []
            for text, a, b in zip(texts.cast(pa.large_binary()).to_pylist(), windows.first, windows.first[1:]):
                words, removed = text.split(), int(total[b] - total[a])
                if removed:
                    words = [w for w, g in zip(words, gone[a:b].tolist()) if not g]
                kept = b" ".join(words)
                out.append((int(b - a), removed, sha256(kept).hexdigest(), kept.decode() if keep_text else None))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))],
                                             names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    out = _beside(packs, high, firsts).mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
    return out if keep_text else out.drop("kept")


def long_repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What repeated word sequences take from every document of the table."""
    return remove_long_repeats(read_table(spark, root, "documents"))
