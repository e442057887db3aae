"""Main text of web pages, from the container that the pages of a host agree on.

Each page proposes the smallest container that holds most of its prose, widened to the whole article around it. The
proposals are counted per host in Spark as tag-class paths, and every page is then read again at its host's winning path.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm.tables import lookup, pack, unpack
from barflow.session import cut_lineage

COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+(?:>|\Z)"
# A tag is read as browsers do: a quote opens a value only right after "=", anywhere else it is part of a name or value.
# A value whose quote is never closed ends at the next space. No part gives back what it has taken.
ATTRIBUTES = r"""(?:[\s/]++|(?:[^\s/>=]++|=[^\s/>=]*+)(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++)?+)?+)*+"""
MARKUP = re.compile(rf"{COMMENT}|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>{ATTRIBUTES})>", re.S)
# The same for a page with a tag that never ends: each tag then ends before the next one, finished or not.
BROKEN_MARKUP = re.compile(rf"{COMMENT}|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/<>]*+)(?P<attributes>[^<>]*+)(?P<finish>>?)", re.S)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")

# Elements whose content is no text of the page; it ends at their own end tag only.
RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "svg", "object", "annotation", "annotation-xml"}
# Of these, drawings and notes to formulas hold nothing if their tag ends with a slash.
CLOSED_BY_SLASH = {"svg", "annotation", "annotation-xml"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that begin a block. All others, unknown ones included, stand inside a line and split no words.
BLOCKS = set(
    "address article aside blockquote br caption center dd details dialog dir div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hgroup hr html body legend li listing main menu nav ol optgroup option p plaintext pre search"
    " section summary table tbody td tfoot th thead title tr ul xmp button select script style noscript template iframe"
    " textarea object".split()
)
# Elements deeper than this become siblings, as in browsers. Their text stays.
DEEPEST = 512
# An open element that a sibling of the same kind closes.
SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
BOILERPLATE_TAGS = {"head", "title", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu"}
# Words of a class, id or role that name a part beside the article.
BOILERPLATE_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|banner\w*|promo\w*|sidebar\w*|cookie\w*|consent\w*|notices?|notification\w*|alerts?"
    r"|newsletter\w*|subscri\w*|related\w*|recommend\w*|shar(?:e(?!d)|ing)\w*|social(?!is)\w*|menus?|nav(?!y|al)\w*|breadcrumbs?"
    r"|footer\w*|masthead\w*|popups?|modals?|pagination|pager|search|complementary|contentinfo"
)
COMMENT_WORDS = re.compile(r"comment(?!ar)\w*|disqus\w*|repl(?:y|ies)")
# With one of these words, a name tells the state, layout or topic of an element, not its role.
NO_ROLE = set("has no not non with without is tag tags category cat topic open opened closed enabled disabled layout".split())
ARTICLE_WORDS = {"entry", "post", "article", "story", "content"}

# Elements that can hold an article; others are its parts.
ARTICLE_TAGS = {"", "article", "main", "section", "div", "td", "center"}

# Why an element is no part of the article: its tag or state, or only its names.
BY_STATE, BY_NAME, BY_COMMENT_NAME = "state", "name", "comment name"

# A page proposes the smallest container that holds at least this part of its prose.
PROSE_SHARE = 0.8


@dataclass
class Container:
    """An open or closed element: its place in the page, and how much prose it holds."""

    tag: str
    path: str
    parent: Container | None
    depth: int = 0
    excluded: str = ""
    in_article: bool = False
    prose: int = 0
    linked: int = 0

    def widened(self) -> Container:
        """The whole article around this container, with a headline, lead or closing part that stands beside it.

        That is the article or main element around it, and any ancestor that adds a smaller part of prose, not links.
        """
        widest, in_article = self, self.tag in ("article", "main")
        for outer in ancestry(self.parent):
            prose, linked = outer.prose - widest.prose, outer.linked - widest.linked
            if outer.tag in ("article", "main") and not in_article:
                widest, in_article = outer, True
            elif linked > prose or widest.prose < PROSE_SHARE * outer.prose:
                break
            elif prose:
                widest = outer
        return widest


@dataclass
class Page:
    """Containers in page order, and the text blocks with the container that each stands in and their letters in links."""

    containers: list[Container] = field(default_factory=list)
    blocks: list[tuple[Container, str, int]] = field(default_factory=list)

    def drop_boilerplate(self) -> None:
        """Keep the blocks that stand in no excluded container.

        Names alone don't exclude a container with more than half of the prose. Readers' comments often outgrow the
        article, so they are kept only if they are all there is.
        """
        self._keep({BY_STATE})
        total = self.containers[0].prose
        for container in self.containers:
            if container.excluded == BY_NAME and 2 * container.prose > total:
                container.excluded = ""
            if container.excluded == BY_COMMENT_NAME and container.prose == total:
                container.excluded = ""
        self._keep({BY_STATE, BY_NAME, BY_COMMENT_NAME})

    def _keep(self, reasons: set[str]) -> None:
        """Drop the blocks in containers that are excluded for these reasons, and measure all containers."""
        dropped = set()
        for container in self.containers:
            container.prose = container.linked = 0
            if container.excluded in reasons or id(container.parent) in dropped:
                dropped.add(id(container))
        self.blocks = [block for block in self.blocks if id(block[0]) not in dropped]
        for container, text, linked in self.blocks:
            container.prose += max(0, len(text) - linked)
            container.linked += min(len(text), linked)
        for container in reversed(self.containers[1:]):
            container.parent.prose += container.prose
            container.parent.linked += container.linked

    def proposal(self) -> str:
        """Path of the article around the smallest container with most of the prose; of such containers, the innermost."""
        enough = PROSE_SHARE * self.containers[0].prose
        holders = (c for c in self.containers if c.tag in ARTICLE_TAGS and c.prose >= enough)
        return min(holders, key=lambda c: (c.prose, -len(c.path))).widened().path

    def text(self, path: str | None) -> str:
        """The blocks of the articles around the path, or around the page's own proposal if it has no prose there."""
        if path is None or all(c.path != path or not c.prose for c in self.containers):
            path = self.proposal()
        chosen = {id(c.widened()) for c in self.containers if c.path == path and c.prose + c.linked}
        return " ".join(text for container, text, _ in self.blocks if any(id(c) in chosen for c in ancestry(container)))


def ancestry(container: Container | None) -> Iterator[Container]:
    while container:
        yield container
        container = container.parent


@lru_cache(10_000)
def excluded_by(names: str, in_article: bool) -> str:
    """Whether one of these classes, ids and roles names a part beside the article, such as a sidebar or comments."""
    reason = ""
    for name in names.split():
        words = re.findall(r"[^\W\d_]+", name.replace("side-bar", "sidebar"))
        if not words or NO_ROLE.intersection(words):
            continue
        if any(map(COMMENT_WORDS.fullmatch, words)):
            return BY_COMMENT_NAME
        is_header = "header" in words and not in_article and not ARTICLE_WORDS.intersection(words)
        if is_header or words[0] in ("widget", "widgets") or any(map(BOILERPLATE_WORDS.fullmatch, words)):
            reason = BY_NAME
    return reason


def describe(tag: str, attributes: str, in_article: bool) -> tuple[str, str]:
    """A path step (tag and classes, with numbers as #), and why the element's names or state exclude it, if they do."""
    found = {name.lower(): value.strip("\"'") for name, value in ATTRIBUTE.findall(attributes)} if attributes.strip() else {}
    classes = sorted(set(re.sub(r"\d+", "#", found.get("class", "").lower()).split()))
    step = ".".join([tag, *classes])
    if "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", ""):
        return step, BY_STATE
    # Inside an article, the id of a section is a mark to link to, made from its headline.
    named_by = ("class", "role") if in_article and tag == "section" else ("class", "id", "role")
    names = " ".join(found.get(name, "") for name in named_by).lower()
    return step, "" if tag in ("article", "main") or names.isspace() else excluded_by(names, in_article)


def read_page(html: str) -> Page:
    """Split a page into blocks of text. Broken markup is read like a browser would, as far as that matters here."""
    top = Container("", "", None)
    page, open_, links, pieces, linked = Page([top]), top, 0, [], 0

    def finish_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        if text:
            page.blocks.append((open_, text, linked))
        pieces.clear()
        linked = 0

    def leave() -> None:
        nonlocal open_
        open_tags[open_.tag] -= 1
        open_ = open_.parent

    at, markup, unclosed, open_tags = 0, MARKUP, set(), Counter()
    paths: dict[str, str] = {}  # equal paths are kept once
    while at < len(html):
        start = html.find("<", at)
        text = html[at : start if start >= 0 else len(html)]
        found = markup.match(html, start) if start >= 0 else None
        if start >= 0 and not found and markup is MARKUP and BROKEN_MARKUP.match(html, start):
            markup = BROKEN_MARKUP
            found = markup.match(html, start)
        if start >= 0 and not found:
            text += "<"
        pieces.append(text)
        linked += len(text) if links else 0
        if start < 0:
            break
        at = found.end() if found else start + 1
        if not found or not (tag := (found["tag"] or "").lower()) or markup is BROKEN_MARKUP and not found["finish"]:
            continue
        if tag in BLOCKS:
            finish_block()
        if tag == "a":
            links = 0 if found["end"] else 1
        if found["end"]:
            if open_tags[tag]:
                finish_block()
                while open_.tag != tag:
                    leave()
                leave()
        elif tag in RAW:
            if tag in CLOSED_BY_SLASH and found["attributes"].endswith("/"):
                continue
            end = None if tag in unclosed else re.compile(rf"</{tag}[\s/>]", re.I).search(html, at)
            unclosed.update(() if end else (tag,))
            at = end.start() if end else at if tag in CLOSED_BY_SLASH or tag == "object" else len(html)
        elif tag not in EMPTY and tag not in ("html", "body"):
            in_article = open_.in_article
            step, excluded = describe(tag, found["attributes"], in_article)
            if tag not in BLOCKS and not excluded:
                continue
            finish_block()
            if open_.tag == "p" and tag in BLOCKS or open_.tag == tag and tag in SELF_CLOSING or open_.depth == DEEPEST:
                leave()
            of_article = in_article or ARTICLE_WORDS.intersection(re.split(r"[.-]", step))
            if tag in BOILERPLATE_TAGS or tag == "header" and not of_article:
                excluded = BY_STATE
            is_in_article = in_article or tag in ("article", "main")
            path = f"{open_.path}>{step}"
            open_ = Container(tag, paths.setdefault(path, path), open_, open_.depth + 1, excluded, is_in_article)
            open_tags[tag] += 1
            page.containers.append(open_)
    finish_block()
    page.drop_boilerplate()
    return page


def host(url: Column) -> Column:
    """Host of a URL in lower case; empty if it has none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.lower(F.coalesce(found, F.lit("")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with their main ``text``: the blocks of the article in page order, joined by one space.

    A page without the path that won at its host, or without a host, is read at its own best container. Null or empty
    html gives an empty text. Rows that repeat a page are all returned. ``pages`` needs ``url`` and ``html``.
    """

    @F.arrow_udf("string")
    def propose(html: pa.Array) -> pa.Array:
        return pa.array([read_page(page.as_py() or "").proposal() for page in html], pa.string())

    @F.arrow_udf("string")
    def extract(html: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([read_page(page.as_py() or "").text(path.as_py()) for page, path in zip(html, paths)], pa.string())

    rows = pack(pages, page_host=host(pages["url"]), html=pages["html"])
    proposals = rows.select("page_host", propose("html").alias("path")).filter("page_host != ''")
    votes = proposals.groupBy("page_host", "path").agg(F.count("*").alias("votes"))
    winners = votes.groupBy("page_host").agg(
        F.max_by("path", F.struct("votes", "path")).alias("winning_path"), F.sum("votes").alias("n_rows")
    )
    located = lookup(rows, cut_lineage(winners), "page_host", how="left")
    return unpack(located, text=extract("html", "winning_path"))
