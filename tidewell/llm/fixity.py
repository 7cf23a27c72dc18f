"""Fixity audit of web archive replicas with Merkle trees.

Each record is hashed where it lies. Records of one offset range of a file are hashed together,
ranges of these again, and so on up to one root per file. Two replicas are compared from the roots
down, and only below nodes that differ, so an intact file costs one comparison. Below them records are
matched by digest and order, so what a lost or longer record has merely moved is not reported.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.common import staged

#: Bytes of a file under one lowest node, and nodes under one higher node.
RANGE_BYTES = 1 << 20
FANOUT = 16
_TREE = "file string, level int, node long, digest binary"


def warc_record(url: Column, body: Column, kind: str = "resource") -> Column:
    """One archive record as bytes: version line, header fields, blank line, body, two line ends."""
    head = F.concat(F.lit(f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.coalesce(F.octet_length(body), F.lit(0)).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, F.coalesce(body, F.lit("")), F.lit("\r\n\r\n")).cast("binary")


def hashed_records(records: DataFrame) -> DataFrame:
    """file, position, length and digest of every record (file, position, record); a null is empty."""
    record = F.coalesce("record", F.lit(b""))
    return records.select("file", "position", F.octet_length(record).cast("long").alias("length"),
                          F.unhex(F.sha2(record, 256)).alias("digest"))


def with_offsets(hashed: DataFrame) -> DataFrame:
    """Lay the records of each file end to end in the order of ``position``."""
    order = Window.partitionBy("file").orderBy("position", "digest")
    return hashed.withColumn("offset", F.sum("length").over(order) - F.col("length"))


def merkle_tree(leaves: DataFrame) -> DataFrame:
    """All nodes (file, level, node, digest) over records (file, offset, digest).

    Level 0 holds the records by offset. The number of levels follows from the largest offset, so
    trees of two replicas are compared from the higher top.
    """
    level = leaves.select("file", F.lit(0).alias("level"), F.col("offset").alias("node"), "digest")
    nodes = level = staged(level, "records")
    top = level.agg(F.max("node")).first()[0] or 0
    depth, width = 0, RANGE_BYTES
    while True:
        depth += 1
        level = level.groupBy("file", F.expr(f"node div {width}").alias("up")).agg(
            F.array_sort(F.collect_list(F.struct("node", "digest"))).alias("below"))
        text = F.expr("array_join(transform(below, b -> concat(b.node, ':', hex(b.digest))), ',')")
        level = level.select("file", F.lit(depth).alias("level"), F.col("up").alias("node"),
                             F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
        level = staged(level, "ranges")
        nodes = nodes.union(level)
        top, width = top // width, FANOUT
        if top == 0:
            return nodes


def _differences(records: pd.DataFrame) -> pd.DataFrame:
    """Changed, missing and extra records of one file, from those (node, digest, ours) of both replicas."""
    records = records.sort_values("node", kind="stable")
    (a, x), (b, y) = ((part["node"].tolist(), part["digest"].map(bytes).tolist())
                      for part in (records[records["ours"]], records[~records["ours"]]))
    found = []
    for kind, i, j, k, l in SequenceMatcher(None, x, y, autojunk=False).get_opcodes():
        if kind == "equal":
            continue
        both = min(j - i, l - k)
        # Changed records are paired from the side on which they kept their length.
        if j < len(a) and l < len(b) and both and a[j] - a[j - 1] == b[l] - b[l - 1]:
            changed, missing, extra = a[j - both:j], a[i:j - both], b[k:l - both]
        else:
            changed, missing, extra = a[i:i + both], a[i + both:j], b[k + both:l]
        found += [(at, what) for some, what in ((changed, "changed"), (missing, "missing"), (extra, "extra")) for at in some]
    return pd.DataFrame({"file": records["file"].iloc[0], "offset": [at for at, _ in found], "problem": [what for _, what in found]})


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Where two trees differ, as (file, offset, problem).

    ``problem`` is ``changed``, ``missing`` (in the replica) or ``extra``; the offset of an extra record
    is that in the replica. Intact records that lie elsewhere in the file are no difference. Where one tree is lower, as
    its files are shorter, the walk starts at its top.
    """
    start = min(tree.agg(F.max("level")).first()[0] or 0 for tree in (primary, replica))
    suspects = None
    for level in range(start, -1, -1):
        a, b = (t.where(F.col("level") == level).select("file", "node", F.col("digest").alias(d))
                for t, d in ((primary, "ours"), (replica, "theirs")))
        if suspects is not None:
            width = RANGE_BYTES if level == 0 else FANOUT
            a, b = (t.withColumn("up", F.expr(f"node div {width}")).join(suspects, ["file", "up"], "left_semi").drop("up")
                    for t in (a, b))
        if level:
            differ = a.join(b, ["file", "node"], "full").where("NOT ours <=> theirs")
            suspects = staged(differ.select("file", F.col("node").alias("up")), "suspects")
    both = a.select("file", "node", F.col("ours").alias("digest"), F.lit(True).alias("ours")).union(
        b.select("file", "node", "theirs", F.lit(False)))
    return both.groupBy("file").applyInPandas(_differences, "file string, offset long, problem string")
