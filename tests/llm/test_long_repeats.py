"""Repeated word sequences against a scan of all windows."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from tidewell.llm import long_repeats


def scan(rows):
    """doc_id -> (words, removed words, digest, kept text), in order of doc_id."""
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        out[i] = (len(words), sum(gone), sha256(kept).hexdigest(), kept.decode())
    return out


@pytest.mark.parametrize("pack_bytes", [2000, 32 << 20])
def test_removal_matches_a_scan_of_all_windows(spark, monkeypatch, pack_bytes):
    monkeypatch.setattr(long_repeats, "PACK_BYTES", pack_bytes)
    rng = random.Random(11)
    words = lambda n: [rng.choice(["ab", "Ab", "c", "dé", "e f", "g,", "hij"]) + str(rng.randint(0, 60)) for _ in range(n)]
    shared, long = words(33), words(4000)
    texts = [" ".join(long), " ".join(long[500:900]), None, "", " \n", "x " * 70, "x " * 30, " ".join(words(19)), "\t".join(shared[:19])]
    texts += [f"{' '.join(words(rng.randint(0, 40)))}\n{' '.join(shared)}  {' '.join(words(rng.randint(0, 40)))}" for _ in range(30)]
    texts += [" ".join(words(rng.randint(1, 90))) for _ in range(40)] + [" ".join(long).upper(), " ".join(long)]
    rows = [(i * 3 if i else None, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256, r.kept) for r in long_repeats.remove_long_repeats(docs, keep_text=True).collect()}
    assert got == scan(rows)


def test_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, text, 0), (1, text, 0), (2, text + " end", 0)], "doc_id long, text string, pack int")
    assert sorted((r.doc_id, r.n_words, r.n_removed) for r in long_repeats.remove_long_repeats(docs).collect()) == [(1, 50, 0), (1, 50, 50), (2, 51, 50)]
    assert long_repeats.remove_long_repeats(docs.limit(0)).collect() == []
