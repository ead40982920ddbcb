"""The main text of web pages.

Markup is stripped into lines, one for each block of text. Lines of menus,
adverts, forms and the like count nothing. The text lengths of a few
neighbouring lines are summed at every line; the article starts where that
sum first surges and ends where it last dives, and all text between is kept.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlake.llm.tables import on_columns, read

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?:svg|math)\b[^<>]*/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|math|iframe|object|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attrs>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements, roles and names (of a class or an id) of what surrounds an article.
AROUND = frozenset("nav footer aside form head dialog button menu".split())
AROUND_ROLES = frozenset("navigation banner contentinfo complementary search alert dialog form menu".split())
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer header masthead menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar "
    "social sponsor sponsored subscribe toolbar widget".split()
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
ARTICLE = frozenset(("article", "main"))
SPACE = re.compile(r"\s+")

WINDOW = 3  # lines summed
SURGE = 120  # characters in a window of an article on pages that mark none


@dataclass
class Line:
    text: str
    linked: int  # characters inside links
    marked: bool  # inside an element that marks the article


def surrounds(tag: str, attrs: str, in_article: bool) -> bool:
    if tag in AROUND or tag == "header" and not in_article:
        return True
    if tag in ARTICLE and not in_article or tag in ("html", "body") or "=" not in attrs:
        return False
    for name, *values in NAMES.findall(attrs):
        words = re.split(r"[^a-z0-9]+", "".join(values).lower())
        if in_article:  # its own header holds the title
            words = [word for word in words if word != "header"]
        if not (AROUND_ROLES if name.lower() == "role" else AROUND_NAMES).isdisjoint(words):
            return True
    return False


def lines(page: str) -> list[Line]:
    """Blocks of text in page order, without what surrounds the article."""
    out: list[Line] = []
    parts: list[str] = []
    linked = depth = in_link = article = 0
    skipped = ""  # the element being left out, with depth open ones of its name

    def end_block() -> None:
        nonlocal linked
        text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            out.append(Line(text, min(linked, len(text)), article > 0))
        parts.clear()
        linked = 0

    at = 0
    for m in TOKEN.finditer(page):
        if not skipped and m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * (in_link > 0)
        at = m.end()
        if not m["tag"]:
            continue
        tag, closes = m["tag"].lower(), bool(m["close"])
        if skipped:
            depth += (tag == skipped) * (-1 if closes else 1)
            # An element left open ends with the page's next article.
            if depth == 0 or tag in ARTICLE and not closes and skipped not in ARTICLE and not article:
                skipped = ""
            if skipped or closes:
                continue
        if tag in INLINE and not surrounds(tag, m["attrs"], article > 0):
            in_link = max(0, in_link + (tag == "a") * (-1 if closes else 1))
            parts.extend(" " * (tag == "br"))
            continue
        end_block()
        if closes:
            article = max(0, article - (tag in ARTICLE))
        elif surrounds(tag, m["attrs"], article > 0) and tag not in ("img", "input"):
            skipped, depth = tag, 1
        else:
            article += tag in ARTICLE
    if not skipped:
        parts.append(page[at:])
    end_block()
    return out


def main_text(page: str | None) -> str:
    """The article of a page, a line for each block; '' if there is none."""
    found = lines(page or "")
    marked = any(line.marked for line in found)
    weights = np.array([(len(x.text) if x.marked else 0) if marked else len(x.text) - x.linked for x in found])
    if not weights.any():
        return ""
    sums = np.convolve(weights, np.ones(WINDOW, dtype=int))[WINDOW - 1 :]  # of each line and those after it
    high = np.concatenate(([False], sums >= (1 if marked else min(SURGE, sums.max())), [False]))
    surges, dives = np.flatnonzero(high[1:] & ~high[:-1]), np.flatnonzero(~high[1:] & high[:-1])
    if not marked:  # short lines, such as a list, can stand amid an article
        surges, dives = surges[:1], dives[-1:]
    kept = dict.fromkeys(i for a, b in zip(surges, dives, strict=True) for i in range(a, min(b + WINDOW - 1, len(found))) if weights[i] > 0)
    return "\n".join(found[i].text for i in kept)


@on_columns("string")
def extract(pages: pd.Series) -> pd.Series:
    """Main text of each page; '' for null, empty and text-free pages."""
    return pages.map(main_text, na_action=None)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text and its length for every stored page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", extract("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))
