"""Main text of web pages by tag-path ratios.

Every piece of text has a path of tags from the root of its page.  The text and the
punctuation on each path are added up over the page, as shares of the richest path,
and fused to one ratio: paragraphs of an article score high, lone lines low.  The
ratios are smoothed over the blocks of each container, so that an article's short
lines and headings count like its prose.  Containers above a threshold are the main
text.  Where the richest one lies in an ``article`` or ``main`` element, the page says
itself where its text begins and ends, and that whole element is taken.

Elements that a page declares to be menus, footers, adverts, comments and the like
take no part.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Comments, elements whose content is no text, tags, and text between them.
_PIECES = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|select|textarea|button|object|canvas|title)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
                     r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|([^<]+|<)", re.S | re.I)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_CLASS = re.compile(r"(?:^|\s)class\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_DIGITS = re.compile(r"\d+")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)
_SPACE = re.compile(r"\s+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、；：！？،؛؟۔।]")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Containers may hold an article; other blocks are parts of one.
CONTAINERS = set("html body main article section div table tbody tr td center".split())
FURNITURE_TAGS = set("nav footer aside form menu dialog head".split())
LANDMARKS = ("article", "main")
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Things that class, id and role attributes call page furniture.
FURNITURE_WORDS = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies consent footer header masthead menu nav navbar navigation newsletter "
                      "notice notices pagination popup promo promoted reactions related replies reply responses share sharing sidebar signup social sponsor sponsored subscribe toolbar widget disqus complementary contentinfo modal alert".split())
#: Words that say nothing about the thing named before them, as in "comment-list".
_VAGUE = set("area bar block body bottom box button buttons container content form group holder icons inner item items left link links list outer panel right section slot text thread title top unit wrap wrapper".split())
#: A start tag ends an open element of the same group.
_CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_ENDS_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul p".split())
#: Smoothed ratio from which a container belongs to the main text.
THRESHOLD = 0.15


def _named_thing(name: str) -> str:
    """What a name is about: its last telling word, "report" in "share-holder-report"."""
    words = [w.lower() for w in _NAME_WORDS.findall(name)]
    while len(words) > 1 and (words[-1] in _VAGUE or len(words[-1]) == 1):
        words.pop()
    return words[-1] if words else ""


def _furniture(tag: str, attributes: str, inside: list[str]) -> bool:
    if tag in FURNITURE_TAGS or _HIDDEN.search(attributes):
        return True
    if tag in LANDMARKS:
        return tag == "article" and "article" in inside  # an article in an article is a reader's comment
    things = {_named_thing(name) for m in _NAMED.finditer(attributes) for name in m[1].strip("\"'").split()} | {tag}
    if "article" in inside:
        things.discard("header")  # of the article, not of the page
    return tag not in ("html", "body") and bool(things & FURNITURE_WORDS)


class Element(NamedTuple):
    tag: str
    kind: str  # the tag, with the class names of a container
    number: int  # tells the containers of a page apart


class Block(NamedTuple):
    path: tuple[Element, ...]
    text: str
    linked: int  # characters inside links


def blocks(html: str) -> list[Block]:
    """The blocks of text outside page furniture, in page order."""
    out, path, dead, words, linked = [], [], 0, [], 0  # dead: open elements from the first that is furniture
    containers = 0

    def flush():
        nonlocal words, linked
        text = _SPACE.sub(" ", unescape("".join(words))).strip()
        if text:
            out.append(Block(tuple(x for x in path if x.tag not in INLINE), text, min(linked, len(text))))
        words, linked = [], 0

    def cut(to: int):
        nonlocal dead
        del path[to:]
        dead = dead if dead <= to else 0

    for m in _PIECES.finditer(html):
        _, end, tag, attributes, text = m.groups()
        if text is not None:
            if not dead:
                words.append(text)
                linked += len(text) if any(x.tag == "a" for x in path) else 0
            continue
        if not tag:
            continue
        tag = tag.lower()
        names = [x.tag for x in path]
        if tag not in INLINE:
            flush()
        elif tag == "br" and not dead:
            words.append(" ")
        if end:
            if tag in names:
                at = len(names) - 1 - names[::-1].index(tag)
                if tag not in INLINE or all(x in INLINE for x in names[at:]):
                    cut(at)
            continue
        closes = _CLOSES.get(tag, set()) | ({"p"} if tag in _ENDS_P else set())
        for at in range(len(names) - 1, -1, -1):
            if names[at] in closes:
                cut(at)
                break
            if names[at] not in INLINE and names[at] != "p":
                break
        if tag in VOID or attributes.endswith("/") and tag not in CONTAINERS:
            continue
        if tag in CONTAINERS:
            containers += 1
            classes = _CLASS.search(attributes)
            path.append(Element(tag, tag + _DIGITS.sub("", classes[1]) if classes else tag, containers))
        else:
            path.append(Element(tag, tag, 0))
        if not dead and _furniture(tag, attributes, [x.tag for x in path[:-1]]):
            dead = len(path)
    flush()
    return out


def _around(path: tuple[Element, ...], tags) -> tuple[Element, ...]:
    """The path down to its innermost element among ``tags``; empty if there is none."""
    return next((path[:k] for k in range(len(path), 0, -1) if path[k - 1].tag in tags), ())


def path_ratios(found: list[Block]) -> dict[tuple[str, ...], float]:
    """Text and punctuation of each tag path, as shares of the richest path's, fused to their mean."""
    length, marks = Counter(), Counter()
    for path, text, linked in found:
        kinds = tuple(x.kind for x in path)
        length[kinds] += len(text) - linked
        marks[kinds] += len(_PUNCTUATION.findall(text)) if 2 * linked <= len(text) else 0
    longest, most = max(length.values(), default=0) or 1, max(marks.values(), default=0)
    return {kinds: (n / longest + marks[kinds] / most) / 2 if most else n / longest for kinds, n in length.items()}


def _menus(found: list[Block]) -> set[tuple[str, ...]]:
    """Paths of list items and the like that hold short links and nothing else."""
    on_path = defaultdict(list)
    for b in found:
        if b.path and b.path[-1].tag not in ("p", *HEADINGS):
            on_path[tuple(x.kind for x in b.path)].append(b)
    return {kinds for kinds, own in on_path.items() if len(own) > 2 and all(b.linked >= 0.8 * len(b.text) and len(b.text) < 40 and not _PUNCTUATION.search(b.text[:-1]) for b in own)}


def main_text(html: str | None) -> str:
    """The blocks of the page's main text, joined by empty lines."""
    found = blocks(html or "")
    ratios, menus = path_ratios(found), _menus(found)
    found = [b for b in found if tuple(x.kind for x in b.path) not in menus]
    weighed, sizes = Counter(), Counter()
    for path, text, _ in found:
        container = _around(path, CONTAINERS)
        weighed[container] += len(text) * ratios[tuple(x.kind for x in path)]
        sizes[container] += len(text)
    smooth = {c: weighed[c] / n for c, n in sizes.items()}
    chosen = {c for c, ratio in smooth.items() if ratio >= THRESHOLD}
    if chosen and _around(max(chosen, key=lambda c: (smooth[c], sizes[c])), LANDMARKS):
        chosen = {_around(c, LANDMARKS) for c in chosen} - {()}
        inside = [any(b.path[:k] in chosen for k in range(1, len(b.path) + 1)) for b in found]
    else:
        inside = [_around(b.path, CONTAINERS) in chosen for b in found]
    for k in range(len(found) - 2, -1, -1):  # a heading belongs to the text that it opens
        inside[k] = inside[k] or inside[k + 1] and bool(found[k].path) and found[k].path[-1].tag in HEADINGS
    return "\n\n".join(b.text for b, kept in zip(found, inside) if kept)


@F.pandas_udf(StringType())
def _main_texts(html: pd.Series) -> pd.Series:
    return html.map(main_text)


def extract_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` and ``n_chars`` (its code points) to ``pages (html, ...)``.

    A null or empty page, or one of markup alone, has an empty text.  Rows are
    treated one by one: repeated rows stay, and so do other columns but for any
    called ``text`` or ``n_chars``, which are replaced.
    """
    return pages.withColumn("text", _main_texts("html")).withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).select("page_id", "url", "text", "n_chars")
