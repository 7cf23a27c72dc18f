"""Pages whose article looks like text that never changes."""

from __future__ import annotations

from tidewell.llm import page_text


def test_bodies_with_one_opening_are_kept_whole(spark):
    # Invented bulletins: the same 300 characters, then a line of their own; and a host of equal pages.
    opening = "Bulletin of the harbour office. " * 10
    bodies = [f"{opening}Tide {w} today." for w in ("one", "two", "three", "four")]
    rows = [(i, f"http://a.example/{i}", f"<body><div>Harbour</div><pre>{b}</pre></body>") for i, b in enumerate(bodies)]
    rows += [(10 + i, f"http://b.example/{i}", "<body><div>Closed</div><p>Back <b>soon</b></p></body>") for i in range(4)]
    rows += [(20 + i, f"http://c.example/{i}", f"<body><p>{w} <i>and</i> {w} <i>or</i> the end.</p></body>") for i, w in enumerate("xyz")]
    got = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(4)] == bodies
    assert {got[10 + i] for i in range(4)} == {"Closed\nBack soon"}
    assert [got[20 + i] for i in range(3)] == [f"{w} and {w} or the end." for w in "xyz"]
