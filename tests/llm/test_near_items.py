"""Benchmark items whose rarest word a training copy has replaced."""

from __future__ import annotations

from tidewell.llm import decontaminate


def test_copies_without_the_rarest_words_are_near(spark):
    # Invented item and copies; "zanzibar" is rare in one item and absent from the corpus in the other.
    words = "the old ship sailed from zanzibar with nine chests of cloves and tea".split()
    copy = " ".join(words).replace("zanzibar", "lisbon")
    docs = [(1, copy), (2, "something else entirely")]
    for more, want in (([], {1: 1, 2: 0}), ([(3, "zanzibar")], {1: 1, 2: 0, 3: 0})):
        out = decontaminate.contamination(spark.createDataFrame(docs + more, "doc_id long, text string"),
                                          spark.createDataFrame([(7, " ".join(words))], "item_id long, text string"))
        assert {r.doc_id: r.n_near_items for r in out.collect()} == want
