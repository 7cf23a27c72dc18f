"""Shingle sets of many long texts, made a few texts at a time."""

from __future__ import annotations

import pyarrow as pa

from tidewell.llm import near_duplicates


def test_long_texts_are_hashed_in_steps(monkeypatch):
    texts = [f"row {k} of the same long table " * 10_000 for k in range(12)] + [None, "", "two words"]
    alone = [near_duplicates.shingle_sets(pa.array([t], pa.string()))[0].tolist() for t in texts]
    whole, steps = near_duplicates.words_of, []
    monkeypatch.setattr(near_duplicates, "words_of", lambda part, **how: steps.append(part) or whole(part, **how))
    assert [s.tolist() for s in near_duplicates.shingle_sets(pa.array(texts))] == alone
    assert max(sum(len(t or "") for t in part.to_pylist()) for part in steps) < 2 << 20
    assert near_duplicates.shingle_sets(pa.array([], pa.string())) == []
