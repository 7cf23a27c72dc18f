"""Token ids of a corpus in wavelet matrices, one compressed Parquet file per shard.

A shard holds the ids of consecutive documents as bit planes, most significant bit first; every
plane moves the ids with a zero before those with a one and keeps their order. With counts of ones
before each 64-bit word, single ids are read, counted and found without unpacking the shard.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, repeat
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import slices, stage_path
from tidewell.sources.tables import read_table

END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: A shard is closed once it holds so many ids; a document stays whole.
SHARD_TOKENS = 1 << 20
#: Distinct words whose ids a Python worker remembers.
_KNOWN_WORDS = 500_000
#: New words encoded at once; the library's results take far more memory than the ids.
_NEW_WORDS = 20_000
#: A control character that no ordinary word has.
_MARK = "\x01"
#: Signs after a letter or digit begin a word of their own; an apostrophe may belong to the letters. Only
#: Latin and Cyrillic letters that stay one letter in lower case and in composed form; any others keep
#: their signs, and the tokenizer splits them.
_BEFORE_SIGNS = r"([A-Za-z0-9À-ÖØ-öø-įı-ſА-џ])([!-&(-/:-@\[-`{-~])"

_ACCENTED = r"[A-Z]\p{M}"

_SHARD = "part int, shard int, doc_ids array<long>, sizes array<long>, zeros array<long>, planes array<binary>"


class WaveletMatrix:
    """Ids as bit planes with rank and select."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros = n, zeros
        self.planes = [np.frombuffer(p, "<u8") for p in planes]
        self._ones: list[np.ndarray | None] = [None] * len(planes)

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        zeros, planes = [], []
        for k in reversed(range(bits)):
            one = (ids >> k) & 1 == 1
            packed = np.packbits(one, bitorder="little")
            planes.append(np.pad(packed, (0, -len(packed) % 8)).tobytes())
            low = ids[~one]
            zeros.append(len(low))
            ids = np.concatenate([low, ids[one]])
        return cls(len(ids), zeros, planes)

    def _before(self, k: int) -> np.ndarray:
        """Ones before each word of plane ``k``."""
        if self._ones[k] is None:
            self._ones[k] = np.concatenate([[0], np.cumsum(np.bitwise_count(self.planes[k]), dtype=np.int64)])
        return self._ones[k]

    def rank(self, k: int, i: int) -> int:
        """Ones among the first ``i`` bits of plane ``k``."""
        ones = int(self._before(k)[i >> 6])
        return ones + (int(self.planes[k][i >> 6]) & ((1 << (i & 63)) - 1)).bit_count() if i & 63 else ones

    def select(self, k: int, bit: int, j: np.ndarray) -> np.ndarray:
        """Positions in plane ``k`` of the ``j``-th bits (from 0) equal to ``bit``."""
        before = self._before(k)
        words = self.planes[k]
        if not bit:
            before, words = np.arange(len(before)) * 64 - before, ~words
        word = np.searchsorted(before, j, side="right") - 1
        inside = (words[word][:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)
        return word * 64 + np.argmax(np.cumsum(inside, axis=1) > (j - before[word])[:, None], axis=1)

    def access(self, i: int) -> int:
        """The id at position ``i``."""
        value = 0
        for k, zeros in enumerate(self.zeros):
            ones = self.rank(k, i)
            bit = (int(self.planes[k][i >> 6]) >> (i & 63)) & 1
            i = zeros + ones if bit else i - ones
            value = 2 * value + bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for k, zeros in enumerate(self.zeros):
            a, b = self.rank(k, start), self.rank(k, end)
            one = (token >> (len(self.zeros) - 1 - k)) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in [start, end)."""
        a, b = self._range(token, start, self.n if end is None else end)
        return b - a

    def locate(self, token: int) -> np.ndarray:
        """All positions of ``token``, ascending."""
        at = np.arange(*self._range(token, 0, self.n))
        for k in reversed(range(len(self.zeros))):
            one = (token >> (len(self.zeros) - 1 - k)) & 1
            at = self.select(k, one, at - self.zeros[k] if one else at)
        return at

    def decode(self) -> np.ndarray:
        """All ids in order."""
        ids = np.zeros(self.n, np.uint32)
        for k in reversed(range(len(self.zeros))):
            one = np.unpackbits(self.planes[k].view(np.uint8), count=self.n, bitorder="little").view(bool)
            above = np.empty_like(ids)
            above[~one] = ids[:self.zeros[k]]
            above[one] = ids[self.zeros[k]:] | np.uint32(1 << (len(self.zeros) - 1 - k))
            ids = above
        return ids


class Encoder:
    """Ids of whole texts. A tokenizer that drops white space and letter case sees each word once.

    Words of plain letters go to its model without the expressions that cut other words.
    Texts with the string of an added token, such as an end marker, are always encoded whole, and so are
    those with an accent of its own after a letter, which may compose differently in lower case.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        whole, *parts = self._plain(["\tAb, \nb's.\rc\x0b3)\x0cD  ", "ab", ",", "b's", ".", "c", "3", ")", "d"])
        self.mark = self._plain([_MARK])[0]
        self.apart = whole == sum(parts, []) and len(self.mark) == 1
        self.model = self.tokenizer.model
        pairs = [a + b for a in ascii_lowercase for b in ascii_lowercase]
        self.direct = self._plain(pairs) == [self._letters(w) for w in pairs]
        added = (re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.kept_whole = "|".join([*added, _ACCENTED])
        self._forget()

    def _forget(self) -> None:
        self.code: dict[str, int] = {}
        self.size, self.table = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self.model.tokenize(word)]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; those of other signs than plain letters many in one text with a mark after each."""
        letters, plain, odd = [], [], []
        for w in words:
            (letters if self.direct and w.isascii() and w.isalpha() else odd if _MARK in w else plain).append(w)
        ids, sizes = [self.table], [self.size]
        for k in range(0, len(plain), _NEW_WORDS):
            some = plain[k:k + _NEW_WORDS]
            lines = [f" {_MARK} ".join([*some[i:i + 1000], ""]) for i in range(0, len(some), 1000)]
            marked = np.array([i for line in self._plain(lines) for i in line], np.uint32)
            marks = np.flatnonzero(marked == self.mark[0])
            ids.append(np.delete(marked, marks))
            sizes.append(np.diff(marks, prepend=-1) - 1)
        for rest in (map(self._letters, letters), self._plain(odd)):
            counts, flat = array("q"), array("I")
            for some in rest:
                counts.append(len(some))
                flat.extend(some)
            ids.append(np.array(flat, np.uint32))
            sizes.append(np.array(counts, np.int64))
        self.table, self.size = np.concatenate(ids), np.concatenate(sizes)
        self.code.update(zip([*plain, *letters, *odd], range(len(self.code), len(self.size))))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each has; a null text has none."""
        texts = texts.fill_null("")
        if not self.apart:
            return self._whole(texts)
        marked = pc.match_substring_regex(texts, self.kept_whole, ignore_case=True)
        if pc.any(marked).as_py():
            ids, sizes = self._by_word(pc.if_else(marked, "", texts))
            more, counts = self._whole(texts.filter(marked))
            at = np.flatnonzero(marked.to_numpy(zero_copy_only=False))
            ids = np.insert(ids, np.repeat(np.cumsum(sizes)[at], counts), more)
            sizes[at] = counts
            return ids, sizes
        return self._by_word(texts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = self._plain(texts.to_pylist())
        return np.array([i for some in ids for i in some], np.uint32), np.array([len(i) for i in ids], np.int64)

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), _BEFORE_SIGNS, r"\1 \2"))
        per_text = pc.list_value_length(words).to_numpy()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        if len(self.code) > _KNOWN_WORDS:
            self._forget()
        code = np.fromiter(map(self.code.get, distinct, repeat(-1)), np.int64, len(distinct))
        if len(new := np.flatnonzero(code < 0)):
            self._learn(distinct[new].tolist())
            code[new] = [self.code[w] for w in distinct[new]]
        word = code[coded.indices.to_numpy()]
        count, start = self.size[word], (np.cumsum(self.size) - self.size)[word]
        ends = np.cumsum(count)
        ids = self.table[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)]
        total = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(per_text)])]
        return ids, np.diff(total)


_encoders: dict[str, Encoder] = {}


def _with_end(ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.insert(ids, np.cumsum(sizes), END_ID)


def write_shards(docs: DataFrame, path: str, tokenizer: str, order: list[Column | str]) -> None:
    """Encode every whole text of ``docs`` (doc_id, text) and write the shards below ``path``.

    Documents follow each other in ascending ``order``, nulls first; each ends with id 1, and a
    null or empty text has this id only. ``path`` must be new.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoders.get(tokenizer) or _encoders.setdefault(tokenizer, Encoder(tokenizer))
        part, shard, held, full = TaskContext.get().partitionId(), 0, [], 0

        def closed() -> pa.RecordBatch:
            names, sizes, ids = zip(*held)
            matrix = WaveletMatrix.build(np.concatenate(ids), encoder.bits)
            row = {"part": part, "shard": shard, "doc_ids": [i for some in names for i in some],
                   "sizes": np.concatenate(sizes).tolist(), "zeros": matrix.zeros,
                   "planes": [p.tobytes() for p in matrix.planes]}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                ("sizes", pa.list_(pa.int64())), ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary()))]))

        for batch in slices(batches, "text"):
            ids, sizes = encoder.encode(batch.column("text"))
            held.append((batch.column("doc_id").to_pylist(), sizes + 1, _with_end(ids, sizes)))
            full += len(ids) + len(sizes)
            if full >= SHARD_TOKENS:
                yield closed()
                shard, held, full = shard + 1, [], 0
        if held:
            yield closed()

    keys = [F.col(c) if isinstance(c, str) else c for c in order] + [F.xxhash64("text")]
    names = [f"order_{i}" for i in range(len(keys))]
    placed = docs.select("doc_id", "text", *(k.alias(n) for k, n in zip(keys, names)))
    placed = placed.repartitionByRange(*names).sortWithinPartitions(*names).select("doc_id", "text")
    (placed.mapInArrow(run, _SHARD).write.option("compression", "zstd").option("maxRecordsPerFile", 1).parquet(path))


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens, ids_crc32 and part of every document, decoded from the shards.

    ``start`` counts the ids of all documents before it. Only one total per written partition
    passes through the driver.
    """
    shards = spark.read.schema(_SHARD).parquet(path)
    sizes = shards.groupBy("part").agg(F.sum(F.expr("aggregate(sizes, 0L, (a, n) -> a + n)")).alias("n")).collect()
    sizes = sorted((r.part, r.n) for r in sizes)
    starts = dict(zip((p for p, _ in sizes), accumulate((n for _, n in sizes), initial=0)))
    within = shards.select("part", "shard", F.expr("aggregate(sizes, 0L, (a, n) -> a + n)").alias("n")).groupBy("part").agg(
        F.expr("array_sort(collect_list(struct(shard, n)))").alias("before"))
    first = spark.createDataFrame([*starts.items()][:len(sizes)], "part int, first long")
    shards = shards.join(within.join(F.broadcast(first), "part"), "part").withColumn("base", F.expr(
        "first + aggregate(filter(before, b -> b.shard < shard), 0L, (a, b) -> a + b.n)"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, base, doc_ids, sizes, zeros, planes = (
                    batch.column(c)[row].as_py() for c in ("part", "base", "doc_ids", "sizes", "zeros", "planes"))
                sizes = np.array(sizes, np.int64)
                ids = WaveletMatrix(int(sizes.sum()), zeros, planes).decode().astype("<u4")
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(base + ends - sizes), pa.array(sizes),
                     pa.array(sums, pa.int64()), pa.array([part] * len(sizes), pa.int32())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32", "part"])

    return (shards.select("part", "base", "doc_ids", "sizes", "zeros", "planes")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long, part int"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the table's documents in ascending doc_id order and report each from the files."""
    path = stage_path(spark, "tokens")
    write_shards(read_table(spark, root, "documents"), path, tokenizer_path(), ["doc_id"])
    return read_shards(spark, path)


def pack_in_stored_order(docs: DataFrame) -> DataFrame:
    """Write documents read from Parquet files in the order of these files and their rows."""
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    order = [file.alias("file"), F.col("_metadata.file_name"), F.col("_metadata.row_index")]
    path = stage_path(docs.sparkSession, "tokens")
    write_shards(docs, path, tokenizer_path(), order)
    return read_shards(docs.sparkSession, path)
