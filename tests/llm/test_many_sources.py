"""Target weights of very many and very different sources, and tables with clashing column names."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.sql import functions as F

from tidewell.llm import mixing, url_lists


def test_weights_of_many_sources_are_kept():
    dice = random.Random(3)
    weights = {f"s{i}": 10 ** dice.uniform(0, 3) for i in range(1500)}
    slots = mixing.whole_slots(weights)
    period, total = sum(slots.values()), sum(weights.values())
    assert all(abs(slots[s] / period - w / total) <= 0.25 * w / total for s, w in weights.items())
    placed = mixing.one_period(slots)
    assert sorted(t for times in placed.values() for t in times) == list(range(period))
    for s, times in placed.items():
        share = slots[s] / period
        assert all(k - t * share > -1 and k + 1 - (t + 1) * share < 1 for k, t in enumerate(times))


def test_mix_and_url_lists_take_tables_with_clashing_columns(spark):
    docs = spark.range(60).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), F.col("id").cast("int")).alias("text"),
                                  F.concat(F.lit("s"), F.col("id") % 3).alias("source"), F.lit(1).alias("slot"),
                                  F.lit("x").alias("place"), F.lit(2).alias("text_hash"))
    out = mixing.mixed(docs)
    assert out.columns == docs.columns and sorted(out.collect()) == sorted(docs.collect())

    day = datetime(2024, 1, 2)
    captures = spark.createDataFrame([(1, "http://a.example/x", day, "mine", 7)],
                                     "page_id long, url string, fetched_at timestamp, entry string, n int")
    events = spark.createDataFrame([("a.example", "add", datetime(2024, 1, 1))], "entry string, action string, listed_at timestamp")
    assert url_lists.blocked_captures(captures, events).collect() == [(1, "http://a.example/x", day, True, 1, "a.example")]
