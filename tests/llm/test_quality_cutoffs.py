"""Quality cutoffs of sources in which many texts are bad."""

from __future__ import annotations

from tidewell.llm import quality


def test_bad_texts_do_not_widen_their_own_cutoff(spark):
    # Invented counts: 300 letters a text, and 90 symbols among them in a bad one.
    bad_share = {"clean": 0, "fifth": 30, "most": 120}
    rows = [(1000 * k + i, "en", source, 60, 300, 90 if i < n_bad else i % 3, 5, 0, 0)
            for k, (source, n_bad) in enumerate(bad_share.items()) for i in range(150)]
    rows += [(9000 + i, "en", "large", 60, 300, i % 3, 5, 0, 0) for i in range(300)]
    stats = spark.createDataFrame(rows, "doc_id long, lang string, source string, n_words long, word_chars long, "
                                        "n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    kept = {r.doc_id for r in quality.judge(stats).where("kept").collect()}
    assert kept == {r[0] for r in rows if r[5] < 90}
