"""Removal of repeated passages, found by a depth-limited radix sort of suffixes.

Every text position starts a suffix, of which only the first ``WINDOW`` bytes matter. The sort runs
from the most significant digit down and drops a suffix as soon as nothing shares its digits:

1. The leading digit is a 32-byte piece that each window picks from its own content, so equal
   windows pick alike and all neighbouring windows with one pick travel as a single run.
2. The next digit is the whole run. A run that equals an earlier one is repeated in full.
3. Runs that share the leading digit but differ are opened into windows, whose bytes are sorted in
   8-byte digits down to the last. The groups left at the end are exactly the repeated windows.

Runs that repeat within a task are settled there, so common passages reach the shuffle once a task.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import Spans, slices, staged, text_bytes
from tidewell.sources.tables import read_table

WINDOW = 100
PIECE = 32
_SEGMENT = 8 << 20
_HELD_RUNS = 500_000
_NO_ID = -(1 << 63)


def window_runs(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Runs of windows that pick the same piece: text index, first window, windows, piece, content.

    A window belongs to one run and never crosses the bounds of its text. Hashes stand for the
    piece and for the bytes that the run's windows cover.
    """
    found = []
    last = np.maximum(bounds[:-1], bounds[1:] - (WINDOW - 1))
    for base in range(0, len(data), _SEGMENT):
        part = data[base:base + _SEGMENT + WINDOW - 1]
        n = len(part) - WINDOW + 1
        if n <= 0:
            continue
        spans = Spans(part)
        low = spans.pieces(PIECE)
        low &= np.uint64(0xFFFFFFFFFF000000)
        low |= np.arange(len(low), dtype=np.uint64)
        reach, width = WINDOW - PIECE + 1, 1
        while 2 * width <= reach:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[:n], low[reach - width:reach - width + n])
        pick = (low & np.uint64(0xFFFFFF)).astype(np.int32)
        turn = np.ones(n + 1, bool)
        np.not_equal(pick[1:], pick[:-1], out=turn[1:n])
        for edge in (bounds, last):
            edge = edge - base
            turn[edge[(edge >= 0) & (edge < n)]] = True
        cuts = np.flatnonzero(turn)
        start, end = cuts[:-1], cuts[1:]
        text = np.searchsorted(bounds, start + base, side="right") - 1
        inside = start + base < last[text]
        start, end, text = start[inside], end[inside], text[inside]
        at = pick[start]
        found.append([text, start + base - bounds[text], end - start, spans.hash(at, at + PIECE),
                      spans.hash(start, end + WINDOW - 1)])
    return [np.concatenate(x) for x in zip(*found)] if found else []


def _settle(held: list[list[np.ndarray]]) -> pa.RecordBatch:
    """First occurrences among the held runs, and the repeated ones merged into ranges."""
    ids, tag, start, count, piece, content = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort((start, tag, ids, content, piece))
    head = np.ones(len(order), bool)
    head[1:] = (content[order][1:] != content[order][:-1]) | (piece[order][1:] != piece[order][:-1])
    first = order[np.flatnonzero(head)[np.cumsum(head) - 1]]
    repeated = np.zeros(len(order), bool)
    repeated[order] = (ids[order] != ids[first]) | (tag[order] != tag[first]) | (start[order] != start[first])
    end = start + count
    joins = np.zeros(len(order), bool)
    joins[1:] = (repeated[1:] & repeated[:-1] & (ids[1:] == ids[:-1]) & (tag[1:] == tag[:-1]) & (start[1:] == end[:-1]))
    begins = np.flatnonzero(~joins)
    end = end[np.append(begins[1:], len(order)) - 1]
    ids, tag, start, piece, content, repeated = (x[begins] for x in (ids, tag, start, piece, content, repeated))
    piece = np.where(repeated, content, piece)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(tag), pa.array(start.astype(np.int32)), pa.array((end - start).astype(np.int32)),
         pa.array(piece.view(np.int64)), pa.array(content.view(np.int64)), pa.array(repeated)],
        names=["doc_id", "tag", "start", "windows", "piece", "content", "repeated"])


def _runs(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in slices(batches, "text", 1 << 19):
            found = window_runs(*text_bytes(batch.column("text")))
            if found:
                text, *rest = found
                ids = batch.column("doc_id").to_numpy()
                held.append([ids[text], _tags(batch.column("text"))[text], *rest])
                size += len(text)
            if size >= _HELD_RUNS:
                yield _settle(held)
                held, size = [], 0
        if held:
            yield _settle(held)

    return docs.mapInArrow(run, "doc_id long, tag int, start int, windows int, piece long, content long, repeated boolean")


def _tags(texts: pa.Array) -> np.ndarray:
    """Checksums that tell apart rows with one id."""
    return np.array([zlib.crc32((t.as_py() or "").encode()) for t in texts], np.uint32).view(np.int32)


def _packed(docs: DataFrame) -> DataFrame:
    """Each text compressed, with its size and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches, "text"):
            raw = [(t.as_py() or "").encode() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(_tags(batch.column("text"))), pa.array([len(x) for x in raw], pa.int64()),
                 pa.array([hashlib.sha256(x).hexdigest() for x in raw], pa.string()),
                 pa.array([press.compress(x) for x in raw], pa.binary())],
                names=["doc_id", "tag", "n_bytes", "sha256", "body"])

    return docs.mapInArrow(run, "doc_id long, tag int, n_bytes long, sha256 string, body binary")


def _opened(texts: DataFrame) -> DataFrame:
    """The bytes under each run that is still open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in slices(batches, "body"):
            rows = []
            for doc_id, tag, body, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "tag", "body", "open"))):
                raw = unpack.decompress(body)
                rows += [(r["piece"], doc_id, tag, r["start"], raw[r["start"]:r["start"] + r["windows"] + WINDOW - 1])
                         for r in runs]
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["piece", "doc_id", "tag", "start", "bytes"])

    return (texts.where("size(open) > 0").select("doc_id", "tag", "body", "open")
            .mapInArrow(run, "piece long, doc_id long, tag int, start int, bytes binary"))


def equal_windows(windows: np.ndarray, group: np.ndarray) -> Iterator[np.ndarray]:
    """Sort rows of ``windows`` by most-significant-digit passes within ``group``.

    Yields the index arrays of all sets of two or more equal rows, each in ascending order, as one
    array of indexes and one of set numbers.
    """
    pad = -windows.shape[1] % 8
    digits = np.pad(windows, ((0, 0), (0, pad))).view(">u8").astype(np.uint64)
    alive = np.arange(len(windows))
    for k in range(digits.shape[1]):
        digit = digits[alive, k]
        order = np.lexsort((alive, digit, group))
        alive, group, digit = alive[order], group[order], digit[order]
        new = np.ones(len(alive), bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        group = np.cumsum(new)
        shared = np.bincount(group)[group] > 1
        alive, group = alive[shared], group[shared]
        if not len(alive):
            break
    return alive, group


def _repeated_windows(opened: DataFrame) -> DataFrame:
    """Windows of open runs that equal an earlier one, as (doc_id, tag, start, windows)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, seen_piece = np.zeros((0, WINDOW), np.uint8), None
        for batch in slices(batches, "bytes", 1 << 19):
            data, bounds = text_bytes(batch.column("bytes"))
            piece = batch.column("piece").to_numpy()
            count = np.diff(bounds) - WINDOW + 1
            row = np.repeat(np.arange(len(count)), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            fresh = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[bounds[row] + offset]
            if piece[0] != seen_piece:
                seen = seen[:0]
            old = len(seen)
            windows = np.concatenate([seen, fresh])
            group = np.concatenate([np.full(old, piece[0]), piece[row]])
            alive, sets = equal_windows(windows, group)
            later = np.zeros(len(windows), bool)
            later[alive[1:][sets[1:] == sets[:-1]]] = True
            seen_piece = piece[-1]
            seen = windows[(group == seen_piece) & ~later]
            hit = np.flatnonzero(later[old:])
            ids, tag, start = (batch.column(c).to_numpy() for c in ("doc_id", "tag", "start"))
            new = np.ones(len(hit), bool)
            new[1:] = (hit[1:] != hit[:-1] + 1) | (row[hit[1:]] != row[hit[:-1]])
            head = np.flatnonzero(new)
            size = np.diff(np.append(head, len(hit)))
            at = row[hit[head]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[at]), pa.array(tag[at]), pa.array((start[at] + offset[hit[head]]).astype(np.int32)),
                 pa.array(size.astype(np.int32))], names=["doc_id", "tag", "start", "windows"])

    dealt = opened.repartition("piece").sortWithinPartitions("piece", "doc_id", "tag", "start")
    return dealt.mapInArrow(run, "doc_id long, tag int, start int, windows int")


def _cut(texts: DataFrame) -> DataFrame:
    """Remove the repeated ranges from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
        for batch in slices(batches, "body"):
            out = []
            for doc_id, n, digest, body, *ranges in zip(*(batch.column(c).to_pylist() for c in (
                    "doc_id", "n_bytes", "sha256", "body", "closed", "late"))):
                ranges = [r for some in ranges for r in some or ()]
                if not ranges:
                    out.append((doc_id, n, 0, 0, digest, None))
                    continue
                step = np.zeros(n + 1, np.int32)
                np.add.at(step, [r["start"] for r in ranges], 1)
                np.add.at(step, [r["start"] + r["windows"] + WINDOW - 1 for r in ranges], -1)
                gone = np.cumsum(step[:-1]) > 0
                kept = np.frombuffer(unpack.decompress(body), np.uint8)[~gone].tobytes()
                spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                out.append((doc_id, n, int(gone.sum()), spans, hashlib.sha256(kept).hexdigest(), kept))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)

    return texts.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a 100-byte string that also starts earlier in ``docs`` (doc_id, text).

    Earlier means a smaller doc_id, or an earlier start in the same text; strings are judged on the
    input and never cross texts. Returns doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept,
    the remaining bytes, which is null where nothing was removed. A null text is empty. A null
    doc_id comes before all others. Different texts with one doc_id are ordered by checksum; rows
    equal in both columns count as one document and are returned each.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "text")
    same = Window.partitionBy("piece", "content")
    place = F.struct("doc_id", "tag", "start")
    runs = (_runs(docs).repartition("piece")
            .withColumn("earliest", F.min(F.when(~F.col("repeated"), place)).over(same))
            .withColumn("low", F.min(F.when(~F.col("repeated"), F.col("content"))).over(Window.partitionBy("piece")))
            .withColumn("high", F.max(F.when(~F.col("repeated"), F.col("content"))).over(Window.partitionBy("piece")))
            .withColumn("closed", F.col("repeated") | (place > F.col("earliest")))
            .where("closed OR low <> high").select("doc_id", "tag", "start", "windows", "piece", "closed"))
    spot = F.struct("start", "windows")
    runs = runs.groupBy("doc_id", "tag").agg(
        F.collect_list(F.when(F.col("closed"), spot)).alias("closed"),
        F.collect_list(F.when(~F.col("closed"), F.struct("piece", "start", "windows"))).alias("open"))
    texts = _packed(docs).join(runs, ["doc_id", "tag"], "left")
    texts = staged(texts.withColumn("body", F.expr("CASE WHEN closed IS NOT NULL THEN body END")), "repeat-texts")
    late = (_repeated_windows(_opened(texts.dropDuplicates(["doc_id", "tag"]))).groupBy("doc_id", "tag")
            .agg(F.collect_list(spot).alias("late")))
    return _cut(texts.join(late, ["doc_id", "tag"], "left")).withColumn(
        "doc_id", F.nullif("doc_id", F.lit(_NO_ID)))


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from every document of the table."""
    return remove_repeats(read_table(spark, root, "documents")).drop("kept")
