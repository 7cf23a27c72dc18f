"""Main text of web pages through wrappers inferred from each host's own pages.

A wrapper is a union-free regular expression over the tags of a host's pages: tags in sequence, with
optional and repeated groups, and text slots. It starts as the first page and is aligned with
one page after another. What only one side has becomes optional, runs of one tag become a repeated
group, and a text that differs becomes an open slot. Wrappers merge like pages, so every task folds
its own pages and one small wrapper per host and task is shuffled.

The wrapper then says which parts hold the article: by the names of its tags where they tell, else
by where open slots gather most text. Text that never changes outside the article is furniture, unless
a page has no other.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.common import slices, staged
from tidewell.sources.tables import read_table

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_RAW = {t: re.compile(rf"</{t}\s*(?:>|$)", re.I) for t in ("script", "style", "textarea", "title", "noscript", "iframe", "template")}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags that run within a line of text.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
             "small span strike strong sub sup time tt u var wbr".split())
#: Tags and names (in class, id or role) of page furniture.
FURNITURE = set("head script style noscript template nav header footer aside form button select textarea iframe svg "
                "object dialog menu title".split())
_FURNITURE_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav|navigation|navbar|menu|breadcrumbs?|header|footer|sidebar|"
    r"complementary|comments?|disqus|replies|reply|cookies?|consent|notice|gdpr|popup|modal|newsletter|subscribe|signup|"
    r"share|sharing|social|related|recommended|widget|pagination|pager|search|login)(?:$|[\s_-])", re.I)
_ARTICLE_NAME = re.compile(r"(?:^|[\s_-])(?:article|post|entry|story|main)(?:[\s_-](?:body|content|text))?(?:$|\s)", re.I)
#: A tag that ends the open tags beside it which HTML lets authors leave open.
_CLOSES = {**dict.fromkeys(("p", "div", "ul", "ol", "dl", "table", "section", "article", "h1", "h2", "h3", "h4", "h5", "h6",
                            "blockquote", "pre", "hr", "nav", "header", "footer", "aside", "form", "figure", "main"), {"p"}),
           "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
           "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}


def read_page(page: str) -> Iterator[tuple[tuple[str, ...], str, bool]]:
    """Texts of a page with the labels of the open tags, and whether a new block begins there."""
    path, at, fresh = [], 0, True
    end = len(page)
    while at < end:
        token = _TOKEN.search(page, at)
        text = page[at:token.start() if token else end]
        if text:
            if "&" in text:
                text = html.unescape(text)
            yield tuple(path), text, fresh
            fresh = False
        if not token:
            return
        at = token.end()
        tag = (token[2] or "").lower()
        if not tag:
            continue
        fresh = fresh or tag not in INLINE
        if token[1]:
            for k in range(len(path) - 1, -1, -1):
                if path[k].split(" ", 1)[0] == tag:
                    del path[k:]
                    break
            continue
        while path and (last := path[-1].split(" ", 1)[0]) != tag and last in INLINE and tag in _CLOSES:
            path.pop()  # an inline tag left open ends with its block
        while path and path[-1].split(" ", 1)[0] in _CLOSES.get(tag, ()):
            path.pop()
        if tag in VOID or token[3].endswith("/"):
            continue
        names = " ".join(next(filter(None, m.groups()[1:]), "") for m in _NAMES.finditer(token[3]))
        label = f"{tag} {names}".strip()
        if tag in _RAW:
            stop = _RAW[tag].search(page, at)
            at = stop.end() if stop else end
            continue
        path.append(label)


def _digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()


def first_wrapper(texts: list[tuple[tuple[str, ...], str, bool]]) -> dict:
    """The wrapper of one page: nested groups, where neighbours with one label are one repeated group.

    A group has ``tag``, ``inner`` (groups in order), ``text`` (digest of the one text seen, or None
    for an open slot), ``size`` (characters seen), and ``optional`` and ``repeated``.
    """
    root = {"tag": "", "inner": [], "text": "", "size": 0, "optional": False, "repeated": False}
    for path, text, fresh in texts:
        text = " ".join(text.split())
        if not text:
            continue
        group = root
        for label in path:
            label = re.sub(r"\d+", "#", label)
            inner = group["inner"]
            if inner and inner[-1]["tag"] == label:
                inner[-1]["repeated"] |= fresh
            else:
                inner.append({"tag": label, "inner": [], "text": "", "size": 0, "optional": False, "repeated": False})
            group = inner[-1]
        group["size"] += len(text)
        group["text"] = _digest(text) if group["text"] == "" else None
    return root


def align(a: dict, b: dict) -> dict:
    """The most specific wrapper that covers both."""
    x, y, inner = a["inner"], b["inner"], []
    steps = SequenceMatcher(None, [g["tag"] for g in x], [g["tag"] for g in y], autojunk=False).get_opcodes()
    for kind, i, j, k, l in steps:
        if kind == "equal":
            inner += [align(p, q) for p, q in zip(x[i:j], y[k:l])]
        else:
            inner += [{**g, "optional": True} for g in x[i:j] + y[k:l]]
    merged = []
    for group in inner:
        same = next((k for k in range(len(merged)) if merged[k]["tag"] == group["tag"]), None) if group["optional"] else None
        if same is None:
            merged.append(group)
        else:  # an optional group met before in this place is a repeated one
            merged[same] = {**align(merged[same], group), "repeated": True}
    return {"tag": a["tag"], "inner": merged, "text": a["text"] if a["text"] == b["text"] else None, "size": a["size"] + b["size"],
            "optional": a["optional"] or b["optional"], "repeated": a["repeated"] or b["repeated"]}


def _is_furniture(label: str) -> bool:
    tag, _, names = label.partition(" ")
    return tag in FURNITURE or bool(names and _FURNITURE_NAME.search(names) and not _ARTICLE_NAME.search(names))


def article_paths(wrapper: dict, pages: int) -> dict:
    """Where the article lies: paths of groups that hold it, and texts to leave out below them."""
    named, open_text, fixed = [], {}, []

    def walk(group: dict, path: tuple[str, ...]) -> int:
        own = group["size"] if group["text"] is None or pages < 3 else 0
        if group["text"] and pages >= 3 and not group["optional"] and group["tag"].split(" ")[0] not in INLINE:
            fixed.append(["\t".join(path), group["text"]])
        for inner in group["inner"]:
            if not _is_furniture(inner["tag"]):
                below = (*path, inner["tag"])
                size = walk(inner, below)
                tag, _, names = inner["tag"].partition(" ")
                if size and (tag in ("article", "main") or _ARTICLE_NAME.search(names)):
                    named.append((tag != "article", len(below), "\t".join(below)))
                own += size
        open_text["\t".join(path)] = own
        return own

    total = walk(wrapper, ())
    if named:
        best = min(named)[0]
        return {"roots": sorted({p for kind, _, p in named if kind == best}), "fixed": []}
    if not total:  # nothing changes from page to page, so nothing tells furniture from article
        return {"roots": [""], "fixed": []}
    # Without a telling name: the deepest group that holds nearly all open text.
    root = max((p for p, size in open_text.items() if size >= 0.9 * total), key=lambda p: p.count("\t") + bool(p), default="")
    return {"roots": [root], "fixed": fixed}


def article_text(texts: list[tuple[tuple[str, ...], str, bool]], rules: dict) -> str:
    """The article of one page, one line per block."""
    roots = tuple(r + "\t" if r else "" for r in rules["roots"])
    fixed = {tuple(x) for x in rules["fixed"]}
    places = {place for place, _ in fixed}

    def collect(below: tuple[str, ...], every: bool = False) -> str:
        blocks, fresh, known = [], True, {}
        for path, text, new in texts:
            fresh = fresh or new
            if path not in known:
                place = re.sub(r"\d+", "#", "\t".join(path))
                known[path] = place, (place + "\t").startswith(below) and not any(map(_is_furniture, path))
            place, inside = known[path]
            if not inside or (not every and place in places and (place, _digest(" ".join(text.split()))) in fixed):
                continue
            if fresh or not blocks:
                blocks.append([])
            blocks[-1].append(text)
            fresh = False
        lines = (" ".join("".join(b).split()) for b in blocks)
        return "\n".join(line for line in lines if line)

    return collect(roots) or collect(("",)) or collect(("",), every=True)


def _host() -> Column:
    return F.lower(F.coalesce(F.regexp_extract("url", r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]*)", 1), F.lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """host and rules (JSON, see ``article_paths``) from all pages (host, html)."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {}
        for batch in slices(batches, "html"):
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html")):
                wrapper = first_wrapper(list(read_page(page.as_py() or "")))
                if wrapper["inner"] or wrapper["size"]:
                    known, n = held.get(host, (None, 0))
                    held[host] = align(known, wrapper) if known else wrapper, n + 1
        yield pa.RecordBatch.from_pylist([{"host": h, "n": n, "wrapper": json.dumps(w)} for h, (w, n) in held.items()],
                                         pa.schema([("host", pa.string()), ("n", pa.int64()), ("wrapper", pa.string())]))

    def merge(parts: pd.DataFrame) -> pd.DataFrame:
        wrapper = reduce(align, map(json.loads, parts["wrapper"]))
        return pd.DataFrame({"host": parts["host"][:1], "rules": [json.dumps(article_paths(wrapper, int(parts["n"].sum())))]})

    parts = pages.select("host", "html").mapInArrow(fold, "host string, n long, wrapper string")
    return parts.groupBy("host").applyInPandas(merge, "host string, rules string")


def main_text(pages: DataFrame) -> DataFrame:
    """The article of every page (page_id, url, html) as page_id, url, text and n_chars.

    Blocks are joined by line ends and white space in a block becomes one space. A page without
    article, or null, has an empty text. Pages without a host share one wrapper.
    """
    pages = pages.select("page_id", "url", "html", _host().alias("host"))
    rules = staged(infer_wrappers(pages), "wrappers")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parsed = {}
        for batch in slices(batches, "html"):
            out = []
            for page, rule in zip(batch.column("html"), batch.column("rules").to_pylist()):
                if rule and rule not in parsed:
                    parsed = {**parsed, rule: json.loads(rule)} if len(parsed) < 1000 else {rule: json.loads(rule)}
                out.append(article_text(list(read_page(page.as_py() or "")), parsed[rule]) if rule else "")
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(out, pa.string()), pa.array([len(t) for t in out], pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.join(rules, "host", "left").select("page_id", "url", "html", "rules").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_report(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page of the table."""
    return main_text(read_table(spark, root, "pages"))
