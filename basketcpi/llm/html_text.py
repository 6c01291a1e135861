"""Main text of web pages, through wrappers inferred from the pages of each host.

A page is read as a stream of tokens: opening tags with their class and id,
closing tags, and text slots. A wrapper is a union-free regular expression over
such tokens, made of plain tokens, optional groups and repeated groups. It is
inferred by aligning the streams of all pages of a host one after the other:
text against text becomes a slot, a part that repeats becomes a repeated group,
and a part that only some pages have becomes an optional group.

Every page is then matched to its host's wrapper, and its text is taken from the
wrapper's slots. Two things decide which slots count. The layouts show which
regions hold main text, from articles down to containers by name; a page is read
in the best kind that it has. And a container whose slots say the same on all
pages of a host, while the pages differ, is template, whatever its name is.

Pages of one host mostly share a handful of streams once repetitions are
folded, so only distinct folded streams are shuffled and aligned.
"""

from __future__ import annotations

import functools
import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcpi.llm.common import stored

# Elements without content of their own, which never close.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
# Elements that end a block of text where they open or close.
BLOCK = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Regions that never hold main text: by element, and by a word of the class or id.
OTHER_TAGS = frozenset(
    "head nav header footer aside form button select script style noscript template iframe svg menu dialog "
    "textarea title object canvas".split()
)
OTHER_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs header masthead footer foot sidebar side aside widget related recommended share sharing "
    "social cookie cookies consent notice notices alert popup modal newsletter subscribe subscription signup login "
    "search form comment comments reply replies disqus discussion respond pagination pager copyright toolbar".split()
)
OTHER_ROLES = frozenset("navigation banner contentinfo complementary search form alert dialog".split())
MAIN_TAGS = frozenset(("article", "main"))
MAIN_WORDS = frozenset("article content post entry story main body text".split())

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>?", re.S)
ATTRIBUTE = re.compile(r"([A-Za-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))")
WORD = re.compile(r"[A-Za-z]+")
SPACE = re.compile(r"\s+")
TEXT = "#"
# Longest repetition that folding looks for, in tokens.
MAX_FOLD = 24
# Containers that are template if their text never changes on a host, and how many
# different main texts the host's pages must have before that can be told.
CONTAINERS = frozenset("details div dl figure ol section table ul".split())
TEMPLATE_TEXTS = 5
# Parts of a host whose layouts are aligned side by side.
HOST_PARTS = 16


def tokens(page: str) -> Iterator[tuple[str, str]]:
    """``(token, text)`` of a page; text has white space and character references as written."""
    at = 0
    while at < len(page):
        m = TOKEN.search(page, at)
        if m is None:
            yield TEXT, page[at:]
            return
        if m.start() > at:
            yield TEXT, page[at:m.start()]
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if m[1]:
            yield f"/{name}", ""
            continue
        marks = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(m[3])} if m[3] else {}
        words = sorted({w.lower() for k in ("class", "id") for w in WORD.findall(marks.get(k, ""))})
        role = marks.get("role", "").lower()
        hidden = "hidden" in m[3].lower().split()
        yield " ".join([name, *words, *(f"role={role}",) * bool(role), *("hidden",) * hidden]), ""
        if name in RAW and not m[3].endswith("/"):
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            yield f"/{name}", ""


def _open_tags(stream: list[str]) -> list[tuple[int, ...]]:
    """Places of the tags that are open at every token, outermost first; unclosed paragraphs are closed."""
    open_tags: list[int] = []
    out = []
    for i, token in enumerate(stream):
        name = token.partition(" ")[0]
        if name.startswith("/"):
            names = [stream[t].partition(" ")[0] for t in open_tags]
            if name[1:] in names:
                del open_tags[len(names) - 1 - names[::-1].index(name[1:]):]
        elif token != TEXT and name not in VOID:
            if name in BLOCK and open_tags and stream[open_tags[-1]] == "p":
                open_tags.pop()
            open_tags.append(i)
        out.append(tuple(open_tags))
    return out


def _regions(stream: list[str], places: list[tuple[int, ...]] | None = None) -> list[tuple[str, ...]]:
    """The open regions at every token, outermost first."""
    return [tuple(stream[i] for i in path) for path in places or _open_tags(stream)]


def fold(stream: list[str]) -> tuple[list[str], list[int]]:
    """The stream with adjacent repetitions written once, and each token's place in it."""
    out: list[str] = []
    place = []
    for token in stream:
        out.append(token)
        place.append(len(out) - 1)
        for n in range(1, min(MAX_FOLD, len(out) // 2) + 1):
            if out[-n] == out[-2 * n] and out[-n:] == out[-2 * n:-n]:
                for i in range(len(place) - 1, -1, -1):
                    if place[i] < len(out) - n:
                        break
                    place[i] -= n
                del out[-n:]
                break
    return out, place


def layout(page: str) -> list[list]:
    """A page's layout as wrapper nodes ``[token, optional, repeated]``, repetitions folded.

    Inline markup belongs to the text around it, and comments to nothing.
    """
    return fold_nodes([[token, False, False] for token, _ in tokens(page) if _shapes(token)])


def _shapes(token: str) -> bool:
    """Whether a token is part of layouts."""
    name = token.lstrip("/").partition(" ")[0]
    return token == TEXT or name in BLOCK or name in OTHER_TAGS


def fold_nodes(nodes: list[list]) -> list[list]:
    """Nodes with adjacent repetitions written once and marked as repeated."""
    kept, place = fold([node[0] for node in nodes])
    out = [[token, True, False] for token in kept]
    seen: set[int] = set()
    for i, (_, optional, repeated) in zip(place, nodes, strict=True):
        out[i][1] &= optional
        out[i][2] |= repeated or i in seen
        seen.add(i)
    return out


def align(wrapper: list[list], other: list[list]) -> list[list]:
    """The wrapper widened to cover ``other`` too.

    Tokens that both have stay, and what only one of them has becomes
    optional. Repetitions that this brings together are folded.
    """
    out = []
    matcher = SequenceMatcher(None, [n[0] for n in wrapper], [n[0] for n in other], autojunk=False)
    for how, a, b, c, d in matcher.get_opcodes():
        if how == "equal":
            out += [[x[0], x[1] or y[1], x[2] or y[2]] for x, y in zip(wrapper[a:b], other[c:d], strict=True)]
        else:
            out += [[token, True, repeated] for token, _, repeated in wrapper[a:b] + other[c:d]]
    return fold_nodes(out)


def _words(token: str) -> tuple[str, list[str]]:
    name, *words = token.split(" ")
    return name, words


@functools.cache
def is_other(region: str) -> bool:
    name, words = _words(region)
    return name in OTHER_TAGS or "hidden" in words or any(
        w in OTHER_WORDS or w.removeprefix("role=") in OTHER_ROLES and w.startswith("role=") for w in words
    ) and name not in ("html", "body", *MAIN_TAGS)


def open_paths(paths: Iterable[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """The region paths that are no other content.

    An article inside an article is other content if its class says so, such as a
    reader's comment. Where a layout would shut out every article and main region,
    what wraps them is taken for mere layout.
    """
    paths = set(paths)

    def start(path: tuple[str, ...]) -> int | None:
        return next((i for i, r in enumerate(path) if _words(r)[0] in MAIN_TAGS), None)

    def nested_other(path: tuple[str, ...]) -> bool:
        articles = [words for name, words in map(_words, path) if name == "article"]
        return any(not OTHER_WORDS.isdisjoint(words) for words in articles[1:])

    own = {path for path in paths if not any(map(is_other, path)) and not nested_other(path)}
    if all(start(path) is None for path in own):
        own |= {
            path for path in paths
            if (i := start(path)) is not None and not any(map(is_other, path[i:])) and not nested_other(path)
        }
    return own


def main_regions(nodes: list[list]) -> list[list[str]]:
    """The region tokens of a layout that hold main text, by kind, the best kind first."""
    regions = _regions([node[0] for node in nodes])
    own = open_paths(regions)
    held = {r for node, path in zip(nodes, regions, strict=True) if node[0] == TEXT and path in own for r in path}
    kinds = (
        lambda name, words: name == "article",
        lambda name, words: name == "main" or "role=main" in words,
        lambda name, words: name in ("div", "section", "td") and bool(MAIN_WORDS & set(words)),
    )
    return [sorted(r for r in held if test(*_words(r))) for test in kinds]


@functools.lru_cache(maxsize=128)
def match(wrapper: str, folded: tuple[str, ...]) -> list[int]:
    """The wrapper's node for every token of a folded page, or -1 where it has none.

    ``wrapper`` is the wrapper's tokens, one a line.
    """
    nodes = [-1] * len(folded)
    for a, b, n in SequenceMatcher(None, wrapper.split("\n"), folded, autojunk=False).get_matching_blocks():
        nodes[b:b + n] = range(a, a + n)
    return nodes


def read_page(page: str, main: list[list[str]], wrapper: str = "") -> list[tuple[str, list[int]]]:
    """Blocks of a page's text, each with the wrapper's containers that it lies in.

    Text counts in ``main`` regions and in no other-content region. The first kind
    of region in which the page has text is read. A page that has none of the
    regions is read as a whole.
    """
    parts = list(tokens(page))
    stream = [token for token, _ in parts]
    places = _open_tags(stream)
    paths = _regions(stream, places)
    own = open_paths(paths)
    written = {path for (token, text), path in zip(parts, paths, strict=True) if token == TEXT and path in own and text.strip()}
    inside = ({path for path in where if not set(kind).isdisjoint(path)} for where in (written, own) for kind in main)
    read = next(filter(None, inside), own)

    shaping = [i for i, token in enumerate(stream) if _shapes(token)]
    folded, place = fold([stream[i] for i in shaping])
    nodes = match(wrapper, tuple(folded))
    container = {
        i: nodes[at] for i, at in zip(shaping, place, strict=True)
        if nodes[at] >= 0 and stream[i].partition(" ")[0] in CONTAINERS
    }
    blocks: list[tuple[list[str], list[int]]] = [([], [])]
    for (token, text), path, tags in zip(parts, paths, places, strict=True):
        if token == TEXT:
            if path in read:
                if not blocks[-1][0]:
                    blocks[-1] = ([], [container[i] for i in tags if i in container])
                blocks[-1][0].append(text)
        elif token.lstrip("/").partition(" ")[0] in BLOCK:
            blocks.append(([], []))
        elif token == "br":
            blocks[-1][0].append(" ")
    joined = ((SPACE.sub(" ", html.unescape("".join(b))).strip(), within) for b, within in blocks if b)
    return [(b, within) for b, within in joined if b]


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host, wrapper, nodes, main``: each host's wrapper as an expression and as tokens,
    one a line, and the regions of its main text by kind.

    Distinct layouts are aligned in two steps, first in parts of a host and
    then over the parts' wrappers, so a host with many layouts is shared out.
    """

    def layouts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [json.dumps(layout(p)) for p in frame["html"]]
            distinct = pd.DataFrame({"host": frame["host"], "nodes": found}).drop_duplicates()
            # Regions are told from single layouts, since a wrapper of several need not nest.
            yield distinct.assign(main=[json.dumps(main_regions(json.loads(n))) for n in distinct["nodes"]])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        first, *rest = (json.loads(n) for n in sorted(frame["nodes"], key=lambda n: (len(n), n)))
        kinds = zip(*map(json.loads, frame["main"].unique()), strict=True)
        return pd.DataFrame({
            "host": frame["host"].iloc[:1], "nodes": [json.dumps(functools.reduce(align, rest, first))],
            "main": [json.dumps([sorted(set().union(*kind)) for kind in kinds])],
        })

    def label(frame: pd.DataFrame) -> pd.DataFrame:
        merged = merge(frame)
        nodes = json.loads(merged["nodes"].iloc[0])
        return pd.DataFrame({
            "host": merged["host"],
            "wrapper": [" ".join(f"({t}){'*' if o and r else '?' if o else '+' if r else ''}" for t, o, r in nodes)],
            "nodes": ["\n".join(t for t, _, _ in nodes)], "main": [json.loads(merged["main"].iloc[0])],
        })

    distinct = (
        pages.select(_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
        .mapInPandas(layouts, "host string, nodes string, main string").distinct()
    )
    return (
        distinct.groupBy("host", F.pmod(F.xxhash64("nodes"), F.lit(HOST_PARTS))).applyInPandas(merge, "host string, nodes string, main string")
        .groupBy("host").applyInPandas(label, "host string, wrapper string, nodes string, main array<array<string>>")
    )


def template_containers(read: DataFrame) -> DataFrame:
    """``_host, template``: the containers of each host's wrapper that hold no page's own text.

    ``read`` has the ``blocks`` of pages by ``_host``. A container is template if it
    says the same on every page that has it, and those pages have at least
    ``TEMPLATE_TEXTS`` different main texts. Copies of one page thus prove nothing.
    """

    def said(node: Column) -> Column:
        return F.xxhash64(F.transform(F.filter("blocks", lambda b: F.array_contains(b["within"], node)), lambda b: b["text"]))

    nodes = F.array_distinct(F.flatten(F.col("blocks.within")))
    return (
        read.select(
            "_host", F.xxhash64("blocks.text").alias("page"),
            F.explode(F.transform(nodes, lambda n: F.struct(n.alias("node"), said(n).alias("said")))).alias("found"),
        )
        .groupBy("_host", "found.node")
        .agg(
            (F.min("found.said") == F.max("found.said")).alias("constant"),
            F.approx_count_distinct("page", 0.02).alias("texts"),
        )
        .where(F.col("constant") & (F.col("texts") >= TEMPLATE_TEXTS))
        .groupBy("_host").agg(F.collect_list("node").alias("template"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, blocks``: the main text of every page, block by block.

    A null page is an empty one. Pages without a readable host form one group.
    Repeated rows stay; other columns are ignored.
    """
    wrappers = stored(infer_wrappers(pages), "wrappers").select(F.col("host").alias("_host"), "nodes", "main")

    def read(html_: pd.Series, main: pd.Series, nodes: pd.Series) -> pd.Series:
        found = (read_page(p, [list(kind) for kind in m], w) for p, m, w in zip(html_, main, nodes, strict=True))
        return pd.Series([[{"text": t, "within": within} for t, within in blocks] for blocks in found], dtype=object)

    blocks = F.pandas_udf(read, "array<struct<text string, within array<int>>>")(F.coalesce("html", F.lit("")), "main", "nodes")
    found = stored(
        pages.select("page_id", "url", "html", _host(F.col("url")).alias("_host"))
        .join(wrappers, "_host").select("page_id", "url", "_host", blocks.alias("blocks")),
        "page-blocks",
    )
    # Written first, so that Spark knows its size and need not shuffle the texts to join it.
    templates = stored(template_containers(found), "templates")
    template = F.coalesce("template", F.array().cast("array<int>"))
    own = F.filter("blocks", lambda b: ~F.arrays_overlap(b["within"], template))
    return (
        found.join(templates, "_host", "left")
        .select("page_id", "url", F.transform(own, lambda b: b["text"]).alias("blocks"))
    )
