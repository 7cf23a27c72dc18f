"""Audit of a replica whose records have moved."""

from __future__ import annotations

from tidewell.llm import fixity


def test_lost_and_longer_records_are_reported_once(spark):
    # Invented records; the replica has lost one, and others are damaged, one of them with a new length.
    ours = [("f", i, bytes([i]) * 300_000) for i in range(40)]
    theirs = [(f, i, {9: b"?" + r[1:], 20: r + b"more"}.get(i, r)) for f, i, r in ours if i != 8]
    trees = [fixity.merkle_tree(fixity.with_offsets(fixity.hashed_records(
        spark.createDataFrame(x, "file string, position long, record binary")))) for x in (ours, theirs)]
    assert sorted(tuple(r) for r in fixity.audit(*trees).collect()) == [
        ("f", 8 * 300_000, "missing"), ("f", 9 * 300_000, "changed"), ("f", 20 * 300_000, "changed")]
