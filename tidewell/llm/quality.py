"""Quality rules whose cutoffs adapt to each language and source.

Every text is measured once. Fixed base rules reject what is too short or repeats itself. For the
rest, mergeable quantile sketches of each measure are built per language and source; a cutoff lies
far outside the group's own spread, so it follows what is usual there. The spread is taken below the
median, where bad texts cannot widen it, and no source is allowed more than both its language and the
corpus allow, so a source of mostly bad texts does not set its own standard. Groups too small to show
their spread take the merged sketches of their language, then of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import SHINGLE_WORDS, _SPACE, shingles_of, slices, staged, words_of
from tidewell.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in SYMBOLS]] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _repeated(owner: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Which values occur again under the same owner."""
    key = value + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.sort(key)
    twice = np.unique(order[1:][order[1:] == order[:-1]])
    if not len(twice):
        return np.zeros(len(key), bool)
    return twice[np.minimum(np.searchsorted(twice, key), len(twice) - 1)] == key


def measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Word, character, symbol, line and repetition counts of every text."""
    words = words_of(texts)
    data, bounds, n = words.data, words.bounds, len(texts)

    def per_text(flag: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flag, dtype=np.int64)])
        return total[bounds[1:]] - total[bounds[:-1]]

    in_word = ((data & 0xC0) != 0x80) & ~_SPACE[data]
    so_far = np.concatenate([[0], np.cumsum(in_word, dtype=np.int64)])
    breaks = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate([bounds[:-1], breaks + 1]))
    end = np.minimum(np.append(start[1:], len(data)), len(data))
    start = np.minimum(start, len(data))
    end = end - ((end > start) & (data[np.maximum(end, 1) - 1] == 10) if len(data) else 0)
    full = so_far[end] > so_far[start]
    start, end = start[full], end[full]
    owner = np.searchsorted(bounds, start, side="right") - 1
    line = words.spans.hash(start, end)
    distinct = np.unique(line + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    n_lines = np.bincount(owner, minlength=n)

    window, at = shingles_of(words)
    again = at[_repeated(words.doc[at], window)]
    covered = np.zeros(len(words.hash), bool)
    for k in range(SHINGLE_WORDS):
        covered[again + k] = True
    return {
        "n_words": np.diff(words.first),
        "word_chars": per_text(in_word),
        "n_symbols": per_text(_SYMBOL[data]),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - np.bincount(owner[distinct], minlength=n),
        "n_repeat_words": np.bincount(words.doc[covered], minlength=n),
    }


def measured(docs: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of every document with its counts; whole texts, a null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keys), *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS)],
                names=[*keys, *_COUNTS])

    source = docs.select(*keys, "text")
    schema = ", ".join([*(f"`{k}` {source.schema[k].dataType.simpleString()}" for k in keys),
                        *(f"{c} long" for c in _COUNTS)])
    return source.mapInArrow(run, schema)


#: measure -> (expression over the counts, smallest distance of a cutoff from the median)
RATES = {
    "symbol_rate": ("n_symbols / word_chars", 0.05),
    "dup_line_rate": ("n_dup_lines / n_lines", 0.5),
    "repeat_rate": ("n_repeat_words / n_words", 0.1),
    "word_length": ("word_chars / n_words", 3.0),
}


def judge(stats: DataFrame, spread: float = 6.0, min_rows: int = 100) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents.

    A document is rejected when a rate exceeds median + ``spread`` * (median - 10th percentile) of
    its language and source, where the distance is at least the measure's own smallest one, or when it
    exceeds the same cutoffs of both the language and the corpus.
    ``stats`` is read several times, so hand in a stored table. Missing languages and sources form
    groups of their own.
    """
    stats = stats.withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"))
    for name, (rate, _) in RATES.items():
        stats = stats.withColumn(name, F.expr(f"CASE WHEN base_failed THEN NULL ELSE CAST({rate} AS DOUBLE) END"))
    group = (stats.where("NOT base_failed").groupBy("lang", "source")
             .agg(*(F.kll_sketch_agg_double(name).alias(name) for name in RATES)))
    group = staged(group, "quality-sketches")
    merged = [F.kll_merge_agg_double(name).alias(name) for name in RATES]

    def cutoffs(sketches: DataFrame, prefix: str) -> list:
        cut = []
        for name, (_, least) in RATES.items():
            q = F.kll_sketch_get_quantile_double(name, F.array(F.lit(0.1), F.lit(0.5)))
            cut.append((q[1] + F.greatest(F.lit(spread) * (q[1] - q[0]), F.lit(least))).alias(prefix + name))
        return [F.kll_sketch_get_n_double("word_length").alias(prefix + "n"), *cut]

    by_group = group.select("lang", "source", *cutoffs(group, "g_"))
    by_lang = group.groupBy("lang").agg(*merged)
    by_lang = by_lang.select(F.col("lang").alias("l_lang"), *cutoffs(by_lang, "l_"))
    overall = group.agg(*merged).where("word_length IS NOT NULL")
    overall = overall.select(*cutoffs(overall, "a_"))
    limits = by_group.join(by_lang, F.col("lang").eqNullSafe(F.col("l_lang"))).join(F.broadcast(overall))
    limits = limits.select(F.col("lang").alias("l"), F.col("source").alias("s"), *(
        F.expr(f"CASE WHEN g_n >= {min_rows} THEN least(g_{name}, greatest(l_{name}, a_{name})) WHEN l_n >= {min_rows} THEN l_{name} "
               f"ELSE a_{name} END").alias("max_" + name) for name in RATES))
    judged = stats.join(staged(limits, "quality-cutoffs"),
                        F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s")), "left")
    within = " AND ".join(f"{name} <= max_{name}" for name in RATES)
    return judged.withColumn("kept", F.expr(f"NOT base_failed AND coalesce({within}, true)")).drop("l", "s")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of every document of the table."""
    docs = read_table(spark, root, "documents")
    stats = staged(measured(docs, ["doc_id", "lang", "source"]), "quality-counts")
    return judge(stats).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "lang", "source", *RATES)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged."""
    keys = ["doc_id", "lang", "source"]
    kept = judge(staged(measured(docs, keys), "quality-counts")).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi")
