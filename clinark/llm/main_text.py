"""Main text of web pages by composite text density.

Every element gets a density: its characters per tag, lowered where much of
them stands in links.  The element whose blocks have the greatest sum of
densities holds the article; an article or main element around it tells where it
begins and ends.  The least density on the way from there up to the body is the
threshold for other parts of the page that belong to it.
"""

from __future__ import annotations

import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame

from clinark.llm.scan import scan_text

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup: only their own end tag ends them.
RAW = frozenset("script style noscript iframe textarea title".split())
#: Elements from within which no paragraph around them is ended.
FENCES = frozenset("template svg math object canvas audio video button select".split())
#: Elements that never hold article text.
NOISE = FENCES | frozenset("nav header footer aside form dialog menu head".split())
BLOCKS = frozenset("""address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3
    h4 h5 h6 hgroup hr html legend li main ol p pre section summary table tbody tfoot thead tr ul""".split())
HELD = frozenset(("article", "main"))
#: Elements whose end tag is often left out, and the ones that end them.
_ROWS = {"tr", "thead", "tbody", "tfoot"}
CLOSED_BY = {"p": BLOCKS - {"html", "body"} | NOISE - FENCES, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
             "td": {"td", "th"} | _ROWS, "th": {"td", "th"} | _ROWS, "tr": _ROWS, "option": {"option"}}
#: What a head may hold; anything else ends it.
IN_HEAD = frozenset("base link meta script style noscript template title".split())
#: The share of the threshold that other parts need: density grows with length, so a short part of a story lies below the whole.
PART = 0.5
#: Words of class names, ids and roles that mark menus, notices, adverts and reader comments.
NOISE_WORDS = frozenset("""ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment comments complementary consent contentinfo cookie cookies disqus footer gdpr
    masthead menu modal nav navbar navigation newsletter pager pagination popup promo promoted
    sidebar signup skyscraper sponsor sponsored subscribe""".split())
#: Words that mark such parts too, but also stories: a share price, a search for survivors, any part made by a site builder.
DOUBTFUL_WORDS = frozenset("""alert copyright disclaimer discussion header notice promotion related replies respond search share
    sharing social subscription toolbar widget widgets""".split())
#: Words that say nothing about what a part holds.
LAYOUT_WORDS = frozenset("""area bar block bottom box btn button buttons col column container danger error fixed icon icons info inner item
    items left link links list message mobile outer panel primary right row section secondary site sticky success text top warning
    wrap wrapper""".split())
#: How sure it is that an element is noise: doubtful words among others, only such words, beyond doubt.
MIXED, DOUBTFUL, CERTAIN = 1, 2, 3
#: What a doubtful element's densities count for when the densest part is chosen.
DOUBT = 0.5
#: Those of them that can lie in one another, by way of a list or table.
NESTED = frozenset(("li", "dt", "dd", "td", "th", "tr"))
_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_PLAIN_TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)([^>]*+)>")
_MARKS = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden)\s*(?:=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=\s|/|$)""", re.I)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _noise(tag: str, attributes: str) -> int:
    """How surely an element is no part of the article, 0 if nothing says so."""
    if tag in NOISE:
        return CERTAIN
    if not attributes or tag in ("html", "body") or tag in HELD:
        return 0
    found = 0
    for name, *values in _MARKS.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or name == "aria-hidden" and value.lower() == "true":
            return CERTAIN
        if name in ("class", "id", "role"):
            for part in value.split():
                words = {w.lower(): None for w in _WORDS.findall(part)}
                if not words or next(iter(words)) in ("has", "with", "no", "without"):
                    continue
                if not NOISE_WORDS.isdisjoint(words):
                    return CERTAIN
                if not DOUBTFUL_WORDS.isdisjoint(words):
                    found = max(found, DOUBTFUL if words.keys() <= DOUBTFUL_WORDS | LAYOUT_WORDS else MIXED)
    return found


class _Element:
    __slots__ = ("tag", "parent", "doubt", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, tag: str, parent: int, doubt: int = 0):
        self.tag, self.parent, self.doubt = tag, parent, doubt
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _parse(page: str) -> tuple[list[_Element], list[tuple[int, int, str]]]:
    """Block elements, parents first, and text pieces: (element, number of its block, text)."""
    nodes, pieces = [_Element("html", -1)], []
    # Tags, the block element that they lie in, whether they start noise, and the paragraphs open outside a fence.
    open_: list[tuple[str, int, bool, int]] = []
    counts: dict[str, int] = {}
    at, block, links, noise, node, size = 0, 0, 0, 0, 0, len(page)
    tags = _TAG

    def close(tag: str) -> str | None:
        """End the innermost such element with all that is open in it."""
        nonlocal node, links, noise, block
        while open_:
            last, outer, noisy, paragraphs = open_.pop()
            counts[last] -= 1
            links -= last == "a"
            noise -= noisy
            if last in FENCES:
                counts["p"] = paragraphs
            if last in BLOCKS and not noise:
                block += 1
            node = outer
            if last == tag:
                return last
        return None

    def skip(tag: str, start: int) -> int:
        """The place after the end of an element whose content is no markup."""
        end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(page, start)
        return end.end() if end else size

    while at < size:
        low = page.find("<", at)
        low = size if low < 0 else low
        if low > at and noise and open_[-1][0] == "head" and page[at:low].strip():
            close("head")
        if low > at and not noise:
            pieces.append((node, block, page[at:low]))
            n = len(page[at:low].strip())
            nodes[node].chars += n
            nodes[node].link_chars += n if links else 0
        if low == size:
            break
        if page.startswith("<!--", low):
            end = page.find("-->", low + 4)
            at = size if end < 0 else end + 3
            continue
        if page.startswith(("<!", "<?"), low):
            end = page.find(">", low)
            at = size if end < 0 else end + 1
            continue
        m = tags.match(page, low)
        if not m and tags is _TAG and page[low + 1:low + 2].strip("/").isalpha():
            tags = _PLAIN_TAG  # a quote is never closed: don't look for its end again
            m = tags.match(page, low)
        if not m:
            if not noise:
                pieces.append((node, block, "<"))
            at = low + 1
            continue
        at, tag = m.end(), m[2].lower()
        if m[1]:
            if counts.get(tag):
                close(tag)
            elif tag in BLOCKS and not noise:
                block += 1
            continue
        if counts.get("head") and tag not in IN_HEAD and open_[-1][0] == "head":
            close("head")
        for inner, ends in CLOSED_BY.items():
            if tag in ends and counts.get(inner) and not (inner in NESTED and _nested(open_, inner)):
                close(inner)
        if tag in RAW:
            block += tag in BLOCKS
            at = skip(tag, at)
            continue
        if tag in VOID:
            if noise:
                continue
            pieces.append((node, block, " ") if tag == "br" else (node, block, ""))
            nodes[node].tags += 1
            block += tag == "hr"
            continue
        doubt = 0 if noise else _noise(tag, m[3])
        noisy = doubt == CERTAIN or doubt == DOUBTFUL and tag not in BLOCKS
        if noisy:
            block += tag in BLOCKS or tag in NOISE
        if m[3].endswith("/") and tag in ("svg", "math"):
            continue
        open_.append((tag, node, noisy, counts.get("p", 0)))
        counts[tag] = counts.get(tag, 0) + 1
        links += tag == "a"
        noise += noisy
        if tag in FENCES:
            counts["p"] = 0
        if noise:
            continue
        nodes[node].tags += 1
        if tag == "a":
            nodes[node].link_tags += 1
        if tag in BLOCKS:
            block += 1
            nodes.append(_Element(tag, node, doubt))
            node = len(nodes) - 1
    return nodes, pieces


def _nested(open_: list[tuple[str, int, bool, int]], tag: str) -> bool:
    """Whether a list or table was opened since the last such element."""
    for last, *_ in reversed(open_):
        if last == tag:
            return False
        if last in ("ul", "ol", "dl", "menu", "table"):
            return True
    return False


def _measure(nodes: list[_Element]) -> None:
    for n in reversed(nodes[1:]):
        up = nodes[n.parent]
        up.chars, up.tags = up.chars + n.chars, up.tags + n.tags
        up.link_chars, up.link_tags = up.link_chars + n.link_chars, up.link_tags + n.link_tags
    page = nodes[0]
    share = page.link_chars / max(1, page.chars)
    for n in reversed(nodes):
        if n.chars:
            c, t, lc, lt = n.chars, max(1, n.tags), max(1, n.link_chars), max(1, n.link_tags)
            base = math.log(c / max(1, c - n.link_chars) * n.link_chars + share * c + math.e)
            n.density = c / t * max(0.0, math.log(max(1.0, c / lc * t / lt)) / max(1.0, base))
        if n.parent >= 0 and n.doubt != DOUBTFUL:
            nodes[n.parent].total += n.density


def main_text(page: str | None) -> str:
    """The article of a page: its blocks with single spaces, joined by blank lines; empty if there is none."""
    if not page:
        return ""
    nodes, pieces = _parse(page)
    _measure(nodes)
    filled = [k for k, n in enumerate(nodes) if n.chars]
    if not filled:
        return ""
    weight = [1.0] * len(nodes)
    for k, n in enumerate(nodes[1:], 1):
        weight[k] = min(weight[n.parent], DOUBT if n.doubt == DOUBTFUL else 1.0)
    best = max(filled, key=lambda k: (nodes[k].total * weight[k], nodes[k].density * weight[k], -k))
    threshold, at, path = nodes[best].density, best, [best]
    while (at := nodes[at].parent) >= 0:
        path.append(at)
        if nodes[at].density:
            threshold = min(threshold, nodes[at].density)
    edge, above = next((k for k in path if nodes[k].tag in HELD), best), set(path)
    # Of what lies beside the densest part within its article or main element, further articles have to be dense themselves.
    # A doubtful element stays if it holds the densest part, or if other words name it as well and it is dense.
    whole, taken, dropped = [False] * len(nodes), [False] * len(nodes), [False] * len(nodes)
    for k, n in enumerate(nodes):
        dense = k not in above and n.density >= PART * threshold > 0 and 2 * n.link_chars < n.chars
        dropped[k] = n.parent >= 0 and dropped[n.parent] or k not in above and n.doubt > (MIXED if dense else 0)
        whole[k] = k == best or dense or n.parent >= 0 and whole[n.parent]
        taken[k] = not dropped[k] and (whole[k] or k == edge or n.parent >= 0 and taken[n.parent] and n.tag not in HELD)
    blocks: dict[int, list[str]] = {}
    for node, block, text in pieces:
        if taken[node]:
            blocks.setdefault(block, []).append(html.unescape(text))
    texts = (" ".join("".join(b).split()) for b in blocks.values())
    return "\n\n".join(t for t in texts if t)


def extract_main_text(pages: DataFrame, keep: list[str], markup: str = "html") -> DataFrame:
    """The ``keep`` columns with text, the main text of each page, and n_chars, its length in code points.

    The whole page is read.  Menus, headers, footers, sidebars, notices,
    adverts, forms, scripts, styles and reader comments are left out.  A class
    name that may also belong to a story, such as ``widget``, only counts
    against parts beside the densest text.  A NULL or empty page has an empty text.
    """

    def build(column: pa.Array) -> list[pa.Array]:
        texts = [main_text(page.as_py()) for page in column]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return scan_text(pages, markup, keep, "text string, n_chars long", build)
