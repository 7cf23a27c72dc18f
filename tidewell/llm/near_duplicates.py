"""Exact set-similarity join of documents on their five-word shingles.

Two documents link when the Jaccard similarity of their distinct shingles reaches a threshold.
Similar sets must agree in a prefix of any common order of shingles. The order here puts rare
shingles first, judged by a fixed-size count of hashed shingles:

* rare shingles are indexed singly, over the usual prefix of a set;
* where the prefix runs into frequent shingles, it is extended, and neighbouring frequent shingles
  are indexed as pairs. Of two similar sets that share no rare shingle, more than half of the
  neighbours in their union are shared, so one such pair lies in both extended prefixes.

Equal sets are one node from the start. Within an index entry every node is first compared with
one pivot, the node with the most widely shared content; further pairs are compared only where an
entry still holds nodes of different components, and only if three bounds leave room for similarity:

* at the first shingle that two similar sets share, enough of both must follow in the common order;
* without a shared rare shingle, all rare ones count as differences;
* sets differ in at least as many shingles as their parity sketches differ in bits.

Each candidate is verified on the whole texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import mix, shingles_of, short_hashes, slices, staged, words_of
from tidewell.llm.components import connected_components
from tidewell.sources.tables import read_table

#: log2 of the number of counters that tell rare from frequent shingles. More counters make the
#: index more selective on larger corpora; they never change the result.
COUNTER_BITS = 22
_BLOCKS = 64
#: Bits of a set's parity sketch: each tells whether an odd number of shingles falls on it. Half of them
#: differ between unlike sets, which rules out pairs of up to about a thousand shingles together.
PARITY_BITS = 320
_PARITY = [f"parity{k}" for k in range(PARITY_BITS // 64)]
#: An index entry expected to hold more nodes than this is split over several tasks.
SPLIT_ROWS = 20_000
#: Bytes of text that are hashed at once, which takes some 60 times as much memory.
_HASHED_BYTES = 1 << 20


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    However many bytes the texts have, as when unpacked from compressed rows, memory is that of one step.
    """
    steps = slices(iter([pa.record_batch([texts], ["text"])]), "text", _HASHED_BYTES)
    return [found for step in steps for found in _sets(step.column("text"))]


def _sets(texts: pa.Array) -> list[np.ndarray]:
    words = words_of(texts, lower=True)
    value, at = shingles_of(words)
    cuts = np.searchsorted(words.doc[at], np.arange(1, len(texts)))
    sets = [np.unique(x) for x in np.split(value, cuts)]
    for h, d in zip(*short_hashes(words)):
        sets[d] = np.array([h], np.uint64)
    return sets


def _node(tokens: np.ndarray) -> int:
    """One id for equal sets; sums of mixed hashes do not depend on order."""
    with np.errstate(over="ignore"):
        return int((mix(tokens).sum(dtype=np.uint64) + np.uint64(len(tokens))).astype(np.int64))


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """The parity sketch of every set, as one row of words."""
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    bit = (np.concatenate(sets) % np.uint64(PARITY_BITS)).astype(np.int64)
    odd = np.bincount(row * PARITY_BITS + bit, minlength=len(sets) * PARITY_BITS) % 2 == 1
    return np.packbits(odd).view(np.int64).reshape(len(sets), -1)


def _profile(docs: DataFrame) -> DataFrame:
    """A row per document (doc_id, text_hash, n_shingles, node, parity) and rows of shingle counters per task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << COUNTER_BITS, np.uint32)
        names = ["doc_id", "text_hash", "n_shingles", "node", *_PARITY, "block", "counts"]
        kinds = [pa.int64()] * (4 + len(_PARITY)) + [pa.int32(), pa.binary()]
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"))
            slots = np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS)
            np.add.at(counters, slots.astype(np.int64), 1)
            n = len(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_node(s) if len(s) else None for s in sets], pa.int64()), *map(pa.array, parities(sets).T),
                 pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names=names)
        packed = [zlib.compress(part.tobytes(), 1) for part in np.split(counters, _BLOCKS)]
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(_BLOCKS, k) for k in kinds[:-2]), pa.array(range(_BLOCKS), kinds[-2]),
             pa.array(packed, kinds[-1])], names=names)

    parity = "".join(f"{name} long, " for name in _PARITY)
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, f"doc_id long, text_hash long, n_shingles long, node long, {parity}block int, counts binary")


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    total = np.zeros((1 << COUNTER_BITS) // _BLOCKS, np.uint64)
    for counts in parts["counts"]:
        total += np.frombuffer(zlib.decompress(counts), np.uint32)
    return pd.DataFrame({"block": parts["block"][:1],
                         "counts": [zlib.compress(np.minimum(total, 2**32 - 1).astype(np.uint32).tobytes(), 1)]})


def _frequencies(profile: DataFrame) -> np.ndarray:
    """The summed counters, whose size does not depend on the corpus."""
    rows = (profile.where("block IS NOT NULL").select("block", "counts")
            .groupBy("block").applyInPandas(_add_up, "block int, counts binary").collect())
    table = np.zeros((_BLOCKS, (1 << COUNTER_BITS) // _BLOCKS), np.uint32)
    for row in rows:
        table[row.block] = np.frombuffer(zlib.decompress(row.counts), np.uint32)
    return table.ravel()


def signatures(tokens: np.ndarray, count: np.ndarray, frequent: float, percent: int) -> tuple[np.ndarray, ...]:
    """Index keys of one set, the number of sets each may be expected in, and what its bound needs.

    That is how many tokens the order has from a single key on, or -1 less the number of rare tokens for a
    pair.

    ``count`` has the corpus count of each token; above ``frequent`` it belongs to the frequent
    class.
    """
    n = len(tokens)
    spare = n - -(-percent * n // 100)  # tokens that a similar set may lack
    order = np.lexsort((tokens, count))
    n_rare = int((count <= frequent).sum())
    single = order[:min(n_rare, spare + 1)]
    keys, sizes = tokens[single], count[single]
    room = n - np.arange(len(single))
    if n_rare <= spare:
        reach = 2 * (n * (100 - percent) // percent - n_rare) + 2
        common = order[n_rare:][:reach]
        a, b = common[:-1], common[1:]
        keys = np.concatenate([keys, mix(tokens[a] + np.uint64(3) * mix(tokens[b]))])
        sizes = np.concatenate([sizes, np.minimum(count[a], count[b])])
        room = np.concatenate([room, np.full(len(a), -1 - n_rare)])
    return keys, sizes, room


def _index(docs: DataFrame, counters: np.ndarray, percent: int) -> DataFrame:
    """Index rows (key, room, parts, part, node, n, rank); a lower rank means more widely shared content.

    What differs between the rows of a set comes first, so that the rest compresses to a few bytes.
    """
    held = docs.sparkSession.sparkContext.broadcast(counters)
    frequent = 50 + 4 * float(counters.mean())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held.value
        for batch in slices(batches, "text"):
            out = []
            for tokens in shingle_sets(batch.column("text")):
                if not len(tokens):
                    continue
                count = table[(tokens >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
                keys, sizes, room = signatures(tokens, count, frequent, percent)
                node = _node(tokens)
                parts = sizes.astype(np.int64) // SPLIT_ROWS + 1
                rank = -int(1000 * np.log2(count + 1.0).mean())
                out.append((keys.view(np.int64), room, parts, node % parts,
                            *(np.full(len(keys), v) for v in (node, len(tokens), rank))))
            if out:
                cols = [np.concatenate(c) for c in zip(*out)]
                kinds = [np.int64, np.int32, np.int32, np.int32, np.int64, np.int32, np.int32]
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(k)) for c, k in zip(cols, kinds)],
                                                 names=["key", "room", "parts", "part", "node", "n", "rank"])

    return docs.select("text").mapInArrow(run, "key long, room int, parts int, part int, node long, n int, rank int")


def _packed(docs: DataFrame) -> DataFrame:
    """Compressed texts, so that moving them costs less."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        press = zstandard.ZstdCompressor(level=3)
        for batch in slices(batches, "text"):
            body = [press.compress((t.as_py() or "").encode()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(body, pa.binary())],
                                             names=["doc_id", "text_hash", "body"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        run, "doc_id long, text_hash long, body binary")


def _similar(pairs: DataFrame, bodies: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole texts reach the threshold."""
    rows = (pairs.join(bodies.toDF("a", "body_a"), "a").join(bodies.toDF("b", "body_b"), "b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()

        def sets(column: pa.Array) -> list[np.ndarray]:
            distinct = column.dictionary_encode()
            found = shingle_sets(pa.array([unpack.decompress(x.as_py()).decode() for x in distinct.dictionary],
                                          pa.large_string()))
            return [found[i] for i in distinct.indices.to_pylist()]

        for batch in slices(batches, "body_a", 1 << 19):
            keep = []
            for x, y in zip(sets(batch.column("body_a")), sets(batch.column("body_b"))):
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return rows.select("a", "b", "body_a", "body_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Shingle count and component of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_shingles and component_id, the smallest doc_id that links lead to. A text
    without words, or null, has no shingles and is its own component. Rows that repeat a doc_id
    are compared like any others and returned each.
    """
    profile = staged(_profile(docs), "shingle-profile")
    nodes = profile.where("block IS NULL").drop("block", "counts")
    entry = Window.partitionBy("key", "part")
    index = (_index(docs, _frequencies(profile), percent)
             .withColumn("pivot", F.min(F.struct("rank", "node", "n")).over(entry))
             .withColumn("last", F.max("node").over(entry)).withColumn("first", F.min("node").over(entry))
             .where("first <> last OR parts > 1")
             .select("key", "parts", "node", "n", "room", F.col("pivot.node").alias("pivot"), F.col("pivot.n").alias("pivot_n"),
                     F.col("pivot.rank").alias("rank")))
    index = staged(index, "shingle-index")

    fits = f"node <> pivot AND 100 * least(n, pivot_n) >= {percent} * greatest(n, pivot_n)"
    heads = index.where("parts > 1").select("key", F.col("pivot").alias("node"), F.col("pivot_n").alias("n"), "rank").distinct()
    heads = heads.withColumn("pivot", F.min(F.struct("rank", "node", "n")).over(Window.partitionBy("key")))
    heads = heads.select("node", "n", F.col("pivot.node").alias("pivot"), F.col("pivot.n").alias("pivot_n"), F.col("pivot.rank").alias("rank"))
    pairs = index.select(heads.columns).union(heads).where(fits).select("node", "pivot", "rank")
    pairs = staged(pairs.distinct(), "pairs")

    shown = nodes.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash")).alias("shown"))
    wanted = index.select("node").distinct().join(shown, "node").select("node", "shown.*")
    # Rows that agree in this key have the same text, so a missing id may stand for any number. Repeated rows
    # are dropped by it too, as the join has already dealt them out that way.
    row = ["doc_id", "text_hash"]
    packed, wanted = (x.withColumn("doc_id", F.coalesce("doc_id", F.lit(0))) for x in (_packed(docs), wanted))
    bodies = staged(packed.join(wanted, row).dropDuplicates(row).select("node", "body"), "bodies")
    # The most central pivot of a node settles nearly all of a large group with one comparison each.
    best = pairs.groupBy("node").agg(F.min(F.struct("rank", "pivot")).alias("best")).select("node", "best.pivot")
    links = staged(_similar(best.select(F.col("pivot").alias("a"), F.col("node").alias("b")), bodies, percent), "similar")
    labels = staged(connected_components(links), "labels")
    open_pairs = (pairs.join(labels, "node", "left").join(labels.toDF("pivot", "pivot_label"), "pivot", "left")
                  .where("coalesce(label, node) <> coalesce(pivot_label, pivot)").select("pivot", "node")
                  .join(best, ["pivot", "node"], "left_anti"))
    links = links.union(staged(_similar(open_pairs.toDF("a", "b"), bodies, percent), "similar"))
    labels = staged(connected_components(links), "labels")

    rest = (index.select("key", "node", "n", "room").join(labels, "node", "left")
            .withColumn("label", F.coalesce("label", "node")))
    mixed = rest.groupBy("key").agg(F.min("label").alias("x"), F.max("label").alias("y")).where("x <> y").select("key")
    rest = rest.join(mixed, "key").join(nodes.select("node", *_PARITY).dropDuplicates(["node"]), "node")
    rest = staged(rest.select("key", "node", "n", "label", "room", *_PARITY), "unsettled")
    left, right = (rest.toDF("key", *(f"{c}_{side}" for c in rest.columns[1:])) for side in "ab")
    both, apart = f"{percent} * (n_a + n_b)", f"{100 - percent} * (n_a + n_b)"
    differ = " + ".join(f"bit_count({p}_a ^ {p}_b)" for p in _PARITY)
    more = (left.join(right, "key").where(
        f"node_a < node_b AND label_a <> label_b AND {100 + percent} * ({differ}) <= {apart} AND "
        f"CASE WHEN room_a >= 0 THEN {100 + percent} * least(room_a, room_b) >= {both} "
        f"ELSE {100 + percent} * (-2 - room_a - room_b) <= {apart} END")
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct())
    found = staged(_similar(more, bodies, percent), "similar")
    labels = staged(connected_components(links.union(found)), "labels")

    named = nodes.select("doc_id", "n_shingles", "node").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    smallest = named.where("label IS NOT NULL").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return (named.join(smallest, "label", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document of the table with its group of near copies."""
    return near_duplicates(read_table(spark, root, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
