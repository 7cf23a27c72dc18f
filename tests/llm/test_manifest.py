"""Merkle proofs against trees built whole in memory."""

from __future__ import annotations

from hashlib import sha256

import pytest

from tidewell.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root over ``nodes`` and each node's siblings on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, p in enumerate(at):
            run = p - p % 3
            paths[k].append((nodes[run:p], nodes[p + 1:run + 3]))
            at[k] = p // 3
        nodes = [h(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows):
    """(doc_id, leaf, subroot, root, proof digest, folded root) of rows (doc_id, source, leaf, claimed)."""
    first = lambda x: (x is not None, x if not isinstance(x, str) else x.encode())
    by = {}
    for row in sorted(rows, key=lambda r: (first(r[1]), first(r[0]), r[2])):
        by.setdefault(row[1], []).append(row)
    below = {s: tree([r[2] for r in some]) for s, some in by.items()}
    root, above = tree([below[s][0] for s in by])
    out = []
    for s, top in zip(by, above):
        for row, path in zip(by[s], below[s][1]):
            folded = row[3] or row[2]
            for left, right in [*path, *top]:
                folded = h(*left, folded, *right)
            proof = h(*(d for left, right in [*path, *top] for d in (*left, *right)))
            out.append((row[0], row[2], below[s][0], root, proof, folded))
    return out


def key(row):
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("chunk", [1, 4, 50, 4096])
@pytest.mark.parametrize("span", [2, 16])
def test_proofs_match_whole_trees(spark, monkeypatch, chunk, span):
    if span == 2 and chunk != 4:
        pytest.skip("several passes are tested with one size of chunk")
    monkeypatch.setattr(manifest, "CHUNK", chunk)
    monkeypatch.setattr(manifest, "SPAN", span)
    rows = [(i * 7 % 101, "hot", h(f"a{i}"), h("other") if i % 5 == 0 else None) for i in range(101)]
    rows += [(i, None, h(f"n{i}"), None) for i in range(7)] + [(i, f"s{i % 6}", h(f"b{i}"), h(f"b{i}")) for i in range(20)]
    rows += [(3, "é", h("x"), None), (3, "é", h("x"), None), (3, "é", h("y"), None), (None, "é", h("z"), h("w")), (8, "", h("e"), None)]
    records = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string").repartition(6)
    got = manifest.dataset_proofs(records, keep_proofs=True).collect()
    want = expected(rows)
    assert sorted(map(key, ((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got))) == sorted(map(key, want))
    assert all(r.verified == (r.folded_root == r.root) and h(*r.proof) == r.proof_sha256 for r in got)


def test_one_record_and_none(spark):
    one = spark.createDataFrame([(1, "a", h("x"), None)], "doc_id long, source string, leaf string, claimed string")
    row = manifest.dataset_proofs(one).first()
    assert (row.subroot, row.root, row.folded_root, row.proof_sha256, row.verified) == (h("x"), h("x"), h("x"), h(), True)
    assert manifest.dataset_proofs(one.limit(0)).collect() == []


def test_digest_tells_nulls_and_sizes(spark):
    rows = spark.createDataFrame([(1, "é\n", None), (2, None, "-"), (3, "", "")], "n long, a string, b string")
    got = [r.d for r in rows.orderBy("n").select(manifest.record_digest("n", "a", "b").alias("d")).collect()]
    assert got == [h("1:1", "3:é\n", "-"), h("1:2", "-", "1:-"), h("1:3", "0:", "0:")]


def test_missing_nodes_are_fewer_than_single_proofs():
    together = {*manifest.missing_nodes(4, 9, 40)}
    single = {node for leaf in range(4, 10) for node in manifest.missing_nodes(leaf, leaf, 40)}
    assert together < single and together == {(0, 3), (0, 10), (0, 11), (1, 0), (1, 4), (1, 5), (2, 2), (3, 1)}
