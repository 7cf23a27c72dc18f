"""Staged tables, Arrow batch slicing and vectorised word hashing for the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from tidewell.session import shared_dir

#: Bytes of text that one vectorised step looks at; a longer text makes a step of its own.
STEP_BYTES = 2 << 20
SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_random = np.random.default_rng(20240607)
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = _random.integers(1, 1 << 63, 8, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def stage_path(spark: SparkSession, name: str) -> str:
    """A new folder below the folder that the whole cluster shares."""
    return f"{shared_dir(spark)}/stages/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage.

    Later steps survive the loss of an executor without computing ``df`` again, and Spark plans
    their joins by the size of the files.
    """
    spark = df.sparkSession
    path = stage_path(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each piece."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(size) - size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(size)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins; a null text is empty."""
    flat = pa.array(texts.fill_null("").cast(pa.binary()).cast(pa.large_binary()))
    bounds = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, STEP_BYTES + 1), base, np.uint64)
        steps[:1] = 1
        _powers[base] = have = np.cumprod(steps)
        if len(have) > 8 * STEP_BYTES:
            del _powers[base]
    return have[:n]


class Spans:
    """Hashes of any byte ranges of a buffer, from one prefix sum of a polynomial."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _power(_BASE, len(data)), out=self.sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _power(_INVERSE, len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * back[start])

    def pieces(self, size: int) -> np.ndarray:
        """Hashes, less mixed, of the ``size`` bytes at every position."""
        n = len(self.sums) - size
        return (self.sums[size:] - self.sums[:n]) * _power(_INVERSE, n)


class Words(NamedTuple):
    """The words of a run of texts; ``first`` has where each text's words begin."""

    data: np.ndarray
    bounds: np.ndarray
    spans: Spans
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split texts at ASCII white space and hash every word."""
    data, bounds = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edge = bounds[(bounds > 0) & (bounds < len(data))]
    edge = edge[inside[edge] & inside[edge + 1]]
    begins[edge] = ends[edge] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    first = np.searchsorted(start, bounds)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    spans = Spans(data)
    return Words(data, bounds, spans, spans.hash(start, end), doc, first)


def shingles_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word's index of every window of five words, in text order."""
    n = max(0, len(words.hash) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total += words.hash[k:k + n] * _PLACE[k]
    at = np.flatnonzero(words.doc[:n] == words.doc[len(words.doc) - n:])
    return mix(total[at]), at


def short_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """One hash of the whole word sequence for each text of one to four words, and its index."""
    count = np.diff(words.first)
    docs = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    total = count[docs].astype(np.uint64) * _PLACE[7]
    for k in range(SHINGLE_WORDS - 1):
        has = count[docs] > k
        total[has] += words.hash[words.first[docs[has]] + k] * _PLACE[k]
    return mix(total), docs
