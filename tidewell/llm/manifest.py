"""Merkle manifest of a dataset, with a proof for every record.

Records are leaves, in ascending order of id within their source. Every three neighbouring nodes are
hashed into one until a source has a single node, and the sources' nodes are hashed likewise into one
root. A record is proved by its siblings on the way up.

No task sees a whole tree. Leaves are dealt out as chunks of neighbours. A chunk hashes what lies
wholly within it and hands on only the nodes at its edges, from which the upper levels are built. To
prove its records, a chunk works out the smallest set of nodes that it lacks for all of them, fetches
these once, derives everything between and reads each record's siblings off the shared levels.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.common import staged

ARITY = 3
#: Neighbouring leaves that are hashed and proved together.
CHUNK = 4096
#: Levels that one task builds from the edges of chunks, or half as many from whole levels; more take another pass.
SPAN = 16
#: The tree over the sources' roots.
_TOP = -1
_NODE = "tree long, size long, level int, position long, digest string, root boolean"


def record_digest(*columns: Column | str) -> Column:
    """Lowercase hex sha256 over the values: a null is ``-``, others are preceded by their size and a colon."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)).cast("binary"), 256)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add each row's ``place`` from 0 in ascending order of columns, nulls first, without a global sort in one task."""
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = staged(dealt.withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    # One row for each partition: a table as short as the list of tasks.
    sizes = dealt.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    starts = sizes.withColumn("_start", F.sum("_n").over(Window.orderBy("_part")) - F.col("_n") - F.col("_first")).drop("_n", "_first")
    return (dealt.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn("place", F.col("_at") + F.col("_start")).drop("_at", "_part", "_start"))


def _hash(nodes: list[str]) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _parents(nodes: list[str]) -> list[str]:
    return [_hash(nodes[k:k + ARITY]) for k in range(0, len(nodes), ARITY)]


def edge_nodes(first: int, nodes: list[str], size: int) -> Iterator[tuple[int, int, str, bool]]:
    """What neighbouring leaves of a tree of ``size`` hand on: (level, position, digest, is the root).

    These are the nodes whose parent also covers leaves elsewhere.
    """
    level = 0
    while nodes and size > 1:
        end = first + len(nodes)
        left = min(-first % ARITY, len(nodes))
        right = 0 if end == size else min(end % ARITY, len(nodes) - left)
        for k in [*range(left), *range(len(nodes) - right, len(nodes))]:
            yield level, first + k, nodes[k], False
        nodes = _parents(nodes[left:len(nodes) - right])
        first, size, level = (first + left) // ARITY, -(-size // ARITY), level + 1
    if nodes:
        yield level, 0, nodes[0], True


def missing_nodes(first: int, last: int, size: int) -> Iterator[tuple[int, int]]:
    """The fewest (level, position) that prove all of the leaves ``first`` to ``last`` together."""
    level = 0
    while size > 1:
        start, end = first - first % ARITY, min(size, last - last % ARITY + ARITY)
        for position in [*range(start, first), *range(last + 1, end)]:
            yield level, position
        first, last, size, level = first // ARITY, last // ARITY, -(-size // ARITY), level + 1


class Climb:
    """All levels above neighbouring leaves, derived once from these and the fetched nodes."""

    def __init__(self, first: int, nodes: list[str], size: int, fetched: dict[tuple[int, int], str]):
        self.levels = []
        while size > 1:
            start, end = first - first % ARITY, first + len(nodes)
            stop = min(size, -(-end // ARITY) * ARITY)
            level = len(self.levels)
            nodes = [*(fetched[level, p] for p in range(start, first)), *nodes, *(fetched[level, p] for p in range(end, stop))]
            self.levels.append((start, nodes))
            nodes, first, size = _parents(nodes), start // ARITY, -(-size // ARITY)
        self.root = nodes[0]

    def siblings(self, position: int) -> Iterator[tuple[list[str], list[str]]]:
        """The digests left and right of the path from a leaf to the root, level by level."""
        for start, nodes in self.levels:
            at = position - start
            run = at - at % ARITY
            yield nodes[run:at], nodes[at + 1:run + ARITY]
            position //= ARITY


def _edges(leaves: DataFrame) -> DataFrame:
    """The nodes that chunks hand on, from (chunk, tree, size, position, leaf)."""

    def edges(chunk: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (tree, size), run in chunk.sort_values(["tree", "position"]).groupby(["tree", "size"], sort=False):
            out += [(tree, size, *node) for node in edge_nodes(int(run["position"].iloc[0]), run["leaf"].tolist(), int(size))]
        return pd.DataFrame(out, columns=["tree", "size", "level", "position", "digest", "root"])

    return leaves.groupBy("chunk").applyInPandas(edges, _NODE)


def _build(nodes: DataFrame, span: int) -> DataFrame:
    """Add all nodes that follow from ``nodes``, ``span`` levels at a time."""

    def joined(part: pd.DataFrame) -> pd.DataFrame:
        tree, size = int(part["tree"].iloc[0]), int(part["size"].iloc[0])
        low, high = part["level"].min(), part["stop"].iloc[0]
        levels: dict[int, list] = {}
        for level, position, digest in zip(part["level"], part["position"], part["digest"]):
            levels.setdefault(level, []).append((position, digest))
        out = []
        for level in range(low, high):
            if not (nodes := levels.get(level)):
                continue
            root = -(-size // ARITY ** (level + 1)) == 1
            made = [(p, _hash([d for _, d in run])) for p, run in groupby(sorted(nodes), lambda node: node[0] // ARITY)]
            out += [(tree, size, level + 1, p, digest, root) for p, digest in made]
            if root:
                break
            levels.setdefault(level + 1, []).extend(made)
        return pd.DataFrame(out, columns=["tree", "size", "level", "position", "digest", "root"])

    nodes = staged(nodes, "nodes")
    largest, low = nodes.agg(F.max("size")).first()[0] or 0, 0
    while ARITY ** low < largest:
        stop = low + span
        below = nodes.where(~F.col("root") & F.col("level").between(low, stop - 1)).withColumn("stop", F.lit(stop))
        under = F.expr(f"position div cast(power({ARITY}, stop - level) as long)")
        made = below.groupBy("tree", under.alias("under")).applyInPandas(joined, _NODE)
        nodes, low = nodes.union(staged(made, "nodes")), stop
    return nodes


def dataset_proofs(records: DataFrame, keep_proofs: bool = False) -> DataFrame:
    """Prove every record against the root of all, from (doc_id, source, leaf, claimed).

    ``leaf`` is the record's digest and ``claimed`` that of the copy to check, null where it is the same.
    Returns doc_id, leaf, subroot (its source's), root, proof_sha256 (over the siblings from the leaf
    up), folded_root (from the claimed digest and the siblings), verified, and with ``keep_proofs`` also
    proof, the siblings themselves. A missing source is a source of its own and comes first, as does a
    missing id within its source. Repeated ids are ordered by digest and repeated rows are leaves of
    their own. An empty dataset has no root and gives no rows.
    """
    leaves = numbered(records.select("source", "doc_id", "leaf", "claimed"), "source", "doc_id", "leaf")
    sources = numbered(leaves.groupBy("source").agg(F.min("place").alias("first"), F.count("*").alias("size")), "source")
    sources = sources.select(F.col("source").alias("of"), "first", "size", F.col("place").alias("tree"))
    leaves = leaves.join(sources, F.col("source").eqNullSafe(F.col("of"))).select(
        F.expr(f"place div {CHUNK}").alias("chunk"), "tree", "size", (F.col("place") - F.col("first")).alias("position"),
        "doc_id", "leaf", "claimed")
    leaves = staged(leaves, "leaves")
    below = _build(_edges(leaves), SPAN)
    count = sources.count()
    above = _build(below.where("root").select(
        F.lit(_TOP).cast("long").alias("tree"), F.lit(count).cast("long").alias("size"), F.lit(0).alias("level"),
        F.col("tree").alias("position"), "digest", F.lit(count == 1).alias("root")), SPAN // 2)
    root = above.where("root").select("digest").first()
    nodes = below.union(above).drop("size", "root")

    runs = leaves.groupBy("chunk", "tree", "size").agg(F.min("position").alias("first"), F.max("position").alias("last"))
    tops = leaves.groupBy("chunk").agg(F.min("tree").alias("first"), F.max("tree").alias("last")).select(
        "chunk", F.lit(_TOP).cast("long"), F.lit(count).cast("long"), "first", "last")

    def lacking(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(r.chunk, r.tree, *node) for r in batch.itertuples()
                                for node in missing_nodes(r.first, r.last, r.size)],
                               columns=["chunk", "tree", "level", "position"])

    wanted = runs.union(tops).mapInPandas(lacking, "chunk long, tree long, level int, position long")
    fetched = wanted.join(nodes, ["tree", "level", "position"])

    def prove(chunk: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        known: dict[int, dict] = {}
        for tree, level, position, digest in zip(nodes["tree"], nodes["level"], nodes["position"], nodes["digest"]):
            known.setdefault(tree, {})[level, position] = digest
        chunk = chunk.sort_values(["tree", "position"])
        climbs = {tree: Climb(int(run["position"].iloc[0]), run["leaf"].tolist(), int(run["size"].iloc[0]), known.get(tree, {}))
                  for tree, run in chunk.groupby("tree", sort=False)}
        top = Climb(min(climbs), [climb.root for climb in climbs.values()], count, known.get(_TOP, {}))
        shared = {tree: [*top.siblings(tree)] for tree in climbs}
        out = []
        for tree, position, doc_id, leaf, claimed in zip(*(chunk[c] for c in ("tree", "position", "doc_id", "leaf", "claimed"))):
            path = [*climbs[tree].siblings(position), *shared[tree]]
            proof = [digest for left, right in path for digest in (*left, *right)]
            folded = top.root
            if claimed is not None and claimed != leaf:
                folded = claimed
                for left, right in path:
                    folded = _hash([*left, folded, *right])
            out.append((doc_id, leaf, climbs[tree].root, _hash(proof), folded, proof if keep_proofs else None))
        out = pd.DataFrame(out, columns=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root", "proof"])
        return out.astype({"doc_id": "Int64"})

    proved = leaves.groupBy("chunk").cogroup(fetched.groupBy("chunk")).applyInPandas(
        prove, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string, proof array<string>")
    proved = proved.withColumn("root", F.lit(root and root.digest).cast("string"))
    columns = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
    return proved.select(*columns, F.col("folded_root").eqNullSafe(F.col("root")).alias("verified"), *["proof"] * keep_proofs)
