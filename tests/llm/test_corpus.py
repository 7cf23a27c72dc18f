"""Corpus operators against brute force on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from datetime import datetime

import numpy as np
import pytest

from tidewell.llm import decontaminate, fixity, licences, mixing, near_duplicates, page_text, quality, repeats, tokens, url_lists
from tidewell.llm.common import stage_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: copies, near copies, shared passages, short, empty, null and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, shared = words(120), " ".join(words(40))
    texts = [" ".join(base), " ".join(base), " ".join([*base[:60], "new", *base[61:]]), " ".join(base).upper(), None, "", " \n\t",
             "one two", "One  two", " ".join(words(3000)), "ééé " * 60, f"{' '.join(words(30))}\n{shared}", f"{shared} {' '.join(words(90))}"]
    texts += [" ".join(words(rng.randint(1, 150))) for _ in range(40)]
    return [(i * 3, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_all_pairs(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if all(label[label[a]] == label[a] for a in label):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_repeats_match_a_scan_of_all_strings(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for p in range(len(raw) - 99):
            if raw[p:p + 100] in seen:
                gone[p:p + 100] = True
            seen.add(raw[p:p + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_contamination_matches_a_scan_of_all_windows(spark, docs, rows):
    long = rows[9][1].split()
    items = [(1, " ".join(long[100:130]).upper()), (2, "one two"), (3, None), (4, "..."), (5, " ".join(long[500:512]) + " absent")]
    windows = {}
    for i, text in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        for k in range(max(1, len(w) - 12)) if w else ():
            windows[tuple(w[k:k + 13])] = i
    want = {}
    for i, text, *_ in rows:
        w, hit, found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text)), set(), set()
        for size in {len(x) for x in windows}:
            for p in range(len(w) - size + 1):
                if tuple(w[p:p + size]) in windows:
                    hit |= set(range(p, p + size))
                    found.add(windows[tuple(w[p:p + size])])
        want[i] = (len(w), len(hit), len(found), len(hit) > 0 and 20 * len(hit) >= len(w))
    out = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in out} == want


def test_token_shards_round_trip(spark, docs, rows):
    path = stage_path(spark, "tokens-test")
    tokens.write_shards(docs, path, tokens.tokenizer_path(), ["doc_id"])
    plain = tokens.Encoder(tokens.tokenizer_path())._plain([t or "" for _, t, *_ in rows])
    start, want = 0, []
    for (i, *_), ids in zip(rows, plain):
        want.append((i, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4"))))
        start += len(ids) + 1
    got = tokens.read_shards(spark, path).orderBy("doc_id").collect()
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got] == want


def test_wavelet_matrix_finds_and_counts():
    ids = np.random.default_rng(0).integers(0, 300, 5000).astype(np.uint32)
    matrix = tokens.WaveletMatrix.build(ids, 9)
    assert (matrix.decode() == ids).all()
    assert [matrix.access(i) for i in range(0, 5000, 61)] == ids[::61].tolist()
    for value in range(0, 310, 9):
        assert (matrix.locate(value) == np.flatnonzero(ids == value)).all()
        assert matrix.count(value, 10, 900) == (ids[10:900] == value).sum()


def test_quality_counts_and_base_rules(spark):
    texts = ["a b\na b\n\n#x", None, "one two three four five " * 4, "é ü " + " ".join(f"w{i}" for i in range(20))]
    df = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: r for r in quality.judge(quality.measured(df, ["doc_id", "lang", "source"])).collect()}
    pick = lambda r: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
    assert pick(got[0]) == (5, 6, 1, 1, 0, True)
    assert pick(got[1]) == (0, 0, 0, 0, 0, True)
    assert got[2].n_repeat_words == 20 and not got[2].kept
    assert got[3].n_words == 22 and got[3].kept


def test_mix_keeps_every_source_within_one_block(docs, rows):
    placed = mixing.mixed_order(docs, block_bytes=200).collect()
    assert sorted(r.doc_id for r in placed) == [r[0] for r in rows]
    assert all(r.release <= r.slot < r.deadline for r in placed)
    slots = mixing.whole_slots({"a": 5, "b": 3, None: 1}, 90)
    plan = mixing.one_period(slots)
    assert sorted(t for times in plan.values() for t in times) == list(range(90))
    for source, times in plan.items():
        for now in range(91):
            assert abs(sum(t < now for t in times) - now * slots[source] / 90) < 1


def test_mixed_returns_all_rows_unchanged(docs, rows):
    assert sorted(mixing.mixed(docs).select("doc_id", "text").collect()) == sorted(docs.select("doc_id", "text").collect())


def test_licences_by_exact_wording(spark):
    texts = ["Intro.\nLicensed under CC BY-NC 4.0.\nMore.", "Licensed under the Apache License, Version 2.0.", "A driving licence is needed.", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.licence_notices(df).collect()}
    assert got == {0: ["CC-BY-NC-4.0"], 1: ["Apache-2.0"], 2: [], 3: []}


def test_page_text_leaves_furniture_out(spark):
    page = ("<html><head><title>T</title><script>var a='<p>';</script></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
            "<{0}><h1>Title {1}</h1><p>First &amp; <b>bold</b>\n text {1}.<p>Second {1} paragraph.</{0}><footer>&copy; x</footer></body></html>")
    rows = [(i, f"http://{t}.example/{i}", page.format(t, w)) for t in ("article", "div") for i, w in enumerate(["one", "two", "three", "four"])]
    rows += [(8, None, None), (9, "http://x.example", "")]
    got = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.url: r.text for r in got}
    assert texts["http://article.example/0"] == texts["http://div.example/0"] == "Title one\nFirst & bold text one.\nSecond one paragraph."
    assert texts[None] == texts["http://x.example"] == "" and len(got) == 10


def test_url_list_as_of_fetch_time(spark):
    day = lambda d: datetime(2024, 1, d)
    events = [("Bad.example", "add", day(5)), ("bad.example", "remove", day(10)), ("ok.example/x/", "add", day(1)), (None, "add", day(1))]
    visits = [(1, "http://www.bad.example/a", day(4)), (2, "http://www.bad.example/a", day(5)), (3, "http://BAD.example:80", day(10)),
              (4, "https://ok.example/x/y?q#z", day(2)), (5, "https://ok.example/xy", day(2)), (6, None, day(2)), (7, "http://bad.example", None)]
    got = url_lists.blocked_captures(spark.createDataFrame(visits, "page_id long, url string, fetched_at timestamp"),
                                     spark.createDataFrame(events, "entry string, action string, listed_at timestamp"))
    assert {r.page_id for r in got.collect() if r.blocked} == {2, 4} and got.count() == 7


def test_audit_finds_changed_missing_and_extra_records(spark):
    ours = [("f1", i * 400_000, bytes([i])) for i in range(60)] + [("f2", 0, b"x")]
    theirs = [r for r in ours if r[1] != 800_000] + [("f2", 900, b"new")]
    theirs[40] = (*theirs[40][:2], b"damaged")
    trees = [fixity.merkle_tree(spark.createDataFrame(x, "file string, offset long, digest binary")) for x in (ours, theirs)]
    assert {tuple(r) for r in fixity.audit(*trees).collect()} == {
        ("f1", 800_000, "missing"), (*theirs[40][:2], "changed"), ("f2", 900, "extra")}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    assert near_duplicates.near_duplicates(empty).count() == 0
    assert repeats.remove_repeats(empty).count() == 0
    assert mixing.mixed(empty).count() == 0
    assert quality.keep_good(empty).count() == 0


def test_near_copies_of_texts_that_share_an_id(spark):
    words = [f"w{i}" for i in range(60)]
    one, other = " ".join(words), " ".join(words[::-1])
    rows = [(1, one), (1, other), (5, other + " end"), (7, one + " end"), (None, one), (9, "")]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got if r.doc_id != 1) == [
        ("5", 57, "1"), ("7", 57, "1"), ("9", 0, "9"), ("None", 56, "1")]


def test_parity_sketches_never_differ_more_than_sets():
    rng = np.random.default_rng(0)
    tokens = rng.integers(0, 1 << 63, 600, dtype=np.uint64)
    sets = [np.unique(rng.choice(tokens, size)) for size in (1, 5, 90, 300, 300, 500)]
    bits = near_duplicates.parities(sets)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)).sum() <= len(np.setxor1d(a, b))
