"""Interleaving of sources so that every stretch of the corpus follows target weights.

Each source is cut into blocks of equal text size. A block gets a release time and a deadline from
its source's weight, as in proportionate-fair scheduling, and time slots go to the released block
with the earliest deadline. Every source then stays within one block of its ideal share at any
time. With whole-number weights the schedule repeats, so one period places a corpus of any size.
"""

from __future__ import annotations

import heapq
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.llm.common import staged
from tidewell.sources.tables import read_table

BLOCK_BYTES = 64 << 10
#: Slots of one period at least.
PERIOD = 1000
#: Slots that the lightest source gets in a period, which grows for it.
LEAST_SLOTS = 4


def whole_slots(weights: dict[str | None, float], period: int = PERIOD) -> dict[str | None, int]:
    """Split a period by weight, largest remainders first.

    The period is as long as the lightest source needs, so rounding moves no weight by more than a
    quarter, and most by far less.
    """
    total = sum(weights.values())
    period = max(period, math.ceil(LEAST_SLOTS * total / min(weights.values())))
    exact = {s: period * w / total for s, w in weights.items()}
    slots = {s: int(x) for s, x in exact.items()}
    left = period - sum(slots.values())
    for s in sorted(exact, key=lambda s: (int(exact[s]) - exact[s], s or ""))[:left]:
        slots[s] += 1
    return slots


def one_period(slots: dict[str | None, int]) -> dict[str | None, list[int]]:
    """The time slots of each source's blocks by earliest deadline first."""
    period, names, quota = sum(slots.values()), list(slots), list(slots.values())
    waiting, ready, out = [(0, i) for i in range(len(names))], [], [[] for _ in names]
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            i = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(out[i]) + 1) * period // quota[i]), i))
        i = heapq.heappop(ready)[1]
        out[i].append(now)
        if len(out[i]) < quota[i]:
            heapq.heappush(waiting, (len(out[i]) * period // quota[i], i))
    return dict(zip(names, out))


def mixed_order(docs: DataFrame, power: float = 0.5, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The place of every document (doc_id, text, source) in the mix.

    A source's target weight is its text size to the ``power``, which lifts small sources; one that
    does not fill a block counts as a block, which bounds the period by the root of the number of blocks
    times that of sources. A missing source is one of its own. Returns doc_id, text_hash, source, weight, block, slot (the block's
    place in the mix), release, deadline and place (bytes of the source before the document). Rows
    equal in id, text and source take one place. Once a source has ended its slots stay empty, and
    the rest keep their order; nothing is dropped or repeated.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    sizes = staged(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", size.alias("size")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    if not totals:
        return sizes.selectExpr("doc_id", "text_hash", "source", "1D AS weight", "0L AS block", "0L AS slot",
                                "0L AS release", "0L AS deadline", "0L AS place")
    slots = whole_slots({r.source: float(max(r["size"], block_bytes)) ** power for r in totals})
    period, plan = sum(slots.values()), one_period(slots)
    plan = spark.createDataFrame([(s, slots[s], plan[s]) for s in slots], "of string, quota int, times array<int>",
                                 verifySchema=False)

    # A source is summed up in parts, whose number and size both grow with the root of the corpus.
    parts = max(1, round(sum(r.n for r in totals) ** 0.5))
    rows = sizes.distinct().withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)))
    part = Window.partitionBy("source", "part")
    rows = rows.withColumn("inner", F.sum("size").over(part.orderBy("doc_id", "text_hash")) - F.col("size"))
    before = rows.groupBy("source", "part").agg(F.sum("size").alias("total"))
    before = before.select(F.col("source").alias("s"), F.col("part").alias("p"), (F.sum("total").over(
        Window.partitionBy("source").orderBy("part")) - F.col("total")).alias("before"))
    placed = (rows.join(before, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
              .join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("place", F.col("before") + F.col("inner"))
              .withColumn("block", F.expr(f"place div {block_bytes}")))
    return placed.select(
        "doc_id", "text_hash", "source", (F.col("quota") / period).alias("weight"), "block",
        F.expr(f"block div quota * {period} + times[int(block % quota)]").alias("slot"),
        F.expr(f"block * {period} div quota").alias("release"),
        F.expr(f"((block + 1) * {period} + quota - 1) div quota").alias("deadline"), "place")


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document of the table."""
    return mixed_order(read_table(spark, root, "documents"))


def mixed(docs: DataFrame) -> DataFrame:
    """The documents with their columns unchanged, in partitions and rows that follow the mix."""
    docs, order = docs.alias("d"), mixed_order(docs).alias("o")
    joined = docs.join(order, F.col("d.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.xxhash64("d.text") == F.col("o.text_hash"))
                       & F.col("d.source").eqNullSafe(F.col("o.source")))
    mix = ["o.slot", "o.place"]
    return joined.repartitionByRange(*mix).sortWithinPartitions(*mix).select("d.*")
