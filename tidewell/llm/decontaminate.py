"""Benchmark passages in training documents, found with a positional inverted index.

Only the rarest terms of each benchmark window are looked up. A posting holds where a document has
the term and the words around it; laid over the same place of the benchmark item, its neighbours
agree on exactly the phrase that both texts share. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import staged
from tidewell.sources.tables import read_table

WINDOW = 13
#: ASCII characters that separate words; upper case counts as letters here and is lowered later.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Looked-up terms in one pass over the documents, which bounds what is broadcast.
_BLOCK = 20_000
#: Terms looked up for each window: a copy with two words replaced still has one of them.
_TERMS = 3
#: Words of a document that are looked up together.
_PASSAGE = 64


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _BETWEEN), "")


def _ascii_lower(word: Column) -> Column:
    return F.translate(word, string.ascii_uppercase, string.ascii_lowercase)


def _before(words: str, at: str) -> str:
    """Up to twelve words before position ``at``, nearest first."""
    return f"reverse(slice({words}, greatest(1, {at} - {WINDOW} + 2), least({at}, {WINDOW} - 1)))"


def _agreeing(x: str, y: str) -> str:
    """How many leading words two lists share."""
    same = f"zip_with({x}, {y}, (p, q) -> p <=> q)"
    return f"CASE WHEN array_position({same}, false) = 0 THEN size({x}) ELSE array_position({same}, false) - 1 END"


def lookup_terms(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rarest terms that ``docs`` has of every window of every item, with the words around it.

    ``docs`` gives the counts. Rows: item_id, term, start (words before it in the item), rest
    (words after it), before, after.
    """
    items = items.where("item_id IS NOT NULL").select(
        "item_id", F.transform(_words("text"), _ascii_lower).alias("words")).where("size(words) > 0").distinct()
    terms = staged(items.select(F.explode("words").alias("word")).select(F.lower("word").alias("term")).distinct(), "terms")
    counts = (docs.select(F.explode(_words("text")).alias("word")).select(F.lower("word").alias("term"))
              .join(terms, "term").groupBy("term").count())
    placed = items.select("item_id", "words", F.posexplode("words").alias("at", "word"))
    ranked = (placed.withColumn("term", F.lower("word")).join(staged(counts, "term-counts"), "term", "left")
              .groupBy("item_id", "words").agg(F.array_sort(F.collect_list(F.struct(
                  "at", F.coalesce("count", F.lit(0)).alias("count"), "term"))).alias("terms")))
    rarest = ranked.withColumn("pick", F.explode(F.array_distinct(F.flatten(F.expr(
        f"transform(sequence(1, greatest(1, size(words) - {WINDOW} + 1)), s -> "
        f"slice(array_sort(transform(filter(slice(terms, s, {WINDOW}), t -> t.count > 0), "
        f"t -> struct(t.count, t.at, t.term))), 1, {_TERMS}))")))))
    return rarest.select(
        "item_id", F.col("pick.term").alias("term"), F.col("pick.at").alias("start"),
        F.expr("size(words) - pick.at - 1").alias("rest"),
        F.expr(_before("words", "pick.at")).alias("before"),
        F.expr(f"slice(words, pick.at + 1, {WINDOW})").alias("after"))


def _passages(docs: DataFrame) -> DataFrame:
    """Every text in passages of words that overlap by what a match may need on either side.

    Rows: doc_id, text_hash, k (number of the passage), from (position of its first word), words.
    Looking words up then carries a short passage along, however long the text is.
    """
    side = WINDOW - 1
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words("text").alias("all_words"))
    cut = F.expr(f"""transform(sequence(0, (size(all_words) - 1) div {_PASSAGE}), k -> struct(
        int(k) AS k, int(greatest(0, {_PASSAGE} * k - {side})) AS from,
        slice(all_words, int(greatest(0, {_PASSAGE} * k - {side})) + 1, {_PASSAGE + 2 * side}) AS words))""")
    return words.where("size(all_words) > 0").select("doc_id", "text_hash", F.inline(cut))


def phrase_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places where documents hold at least a window of an item, or most of its words close by.

    Returns doc_id, text_hash, item_id, first and last (positions of the shared words), exact (the
    words agree over a whole window) and near (at least four fifths of the item's words around the
    term lie within twelve words of it, in any order).
    """
    wanted = staged(lookup_terms(docs, items), "lookup-terms")
    blocks = -(-wanted.count() // _BLOCK)
    postings = _passages(docs).select("*", F.posexplode("words").alias("j", "word")).where(
        f"from + j BETWEEN {_PASSAGE} * k AND {_PASSAGE} * k + {_PASSAGE - 1}")
    found = []
    for k in range(max(1, blocks)):
        block = wanted.where(F.pmod(F.xxhash64("item_id", "start"), F.lit(max(1, blocks))) == k)
        hits = postings.join(F.broadcast(block.withColumnsRenamed({"before": "item_before", "after": "item_after"})),
                             F.lower("word") == F.col("term"))
        hits = hits.select("doc_id", "text_hash", "item_id", F.expr("from + j").alias("at"), "start", "rest",
                           "item_before", "item_after", F.expr(_before("words", "j")).alias("before"),
                           F.expr(f"slice(words, j + 1, {WINDOW})").alias("after"))
        hits = (hits.withColumn("before", F.transform("before", _ascii_lower))
                .withColumn("after", F.transform("after", _ascii_lower))
                .withColumn("left", F.expr(_agreeing("before", "item_before")))
                .withColumn("right", F.expr(_agreeing("after", "item_after"))))
        around = "array_distinct(concat(item_before, item_after))"
        found.append(hits.select(
            "doc_id", "text_hash", "item_id", F.expr("at - left").alias("first"), F.expr("at + right - 1").alias("last"),
            F.expr(f"right > 0 AND left + right >= least({WINDOW}, start + rest + 1)").alias("exact"),
            F.expr(f"5 * size(array_intersect({around}, concat(before, after))) >= 4 * size({around})").alias("near"))
            .where("exact OR near"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each document (doc_id, text) occurs in the benchmark ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside an occurrence of 13 consecutive words of an item,
    or of a whole shorter item), n_items, items_sha256, contaminated (hits are at least a twentieth
    of the words), item_ids and n_near_items (items met only in loose order). Null texts have no
    words. Items without an id or words are passed over; equal items count once an id. Rows that
    repeat a doc_id are judged each by its own text.
    """
    covered = "CAST(size(array_distinct(flatten(transform(spans, x -> sequence(x.first, x.last))))) AS LONG)"
    matches = phrase_matches(docs, items).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.when(F.col("exact"), F.struct("first", "last"))).alias("spans"),
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("item_ids"),
        F.collect_set(F.col("item_id").cast("string")).alias("all_ids"))
    sizes = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(_words("text")).cast("long").alias("n_words"))
    a, b = sizes.alias("a"), matches.alias("b")
    joined = a.join(b, F.expr("a.doc_id <=> b.doc_id AND a.text_hash = b.text_hash"), "left")
    out = joined.select(
        "a.doc_id", "n_words", F.expr(f"CASE WHEN spans IS NULL THEN 0L ELSE {covered} END").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.size(F.array_except("all_ids", "item_ids")), F.lit(0)).cast("long").alias("n_near_items"))
    return out.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        F.expr("n_hit > 0 AND 20 * n_hit >= n_words").alias("contaminated"), "item_ids",
        F.greatest("n_near_items", F.lit(0)).alias("n_near_items"))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark overlap of every document of the table."""
    return contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their columns unchanged."""
    bad = contamination(docs, items).where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti")
