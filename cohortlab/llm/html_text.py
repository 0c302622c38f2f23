"""Main text of web pages by two passes over their blocks.

The first pass decides blocks by where the markup puts them and by length, link
density and share of stop words. The second gives each short block that is still
open the label of the nearest decided one.
"""

from __future__ import annotations

import re
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Frequent words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a about all an and are as at be been but by for from had has have he her his if in is it its not of on or she
that the their there they this to was we were which who will with would you
au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour
que qui sa se ses son sont sur un une vous
als am auch auf aus bei das dem den der die durch ein eine einem einen einer er es für hat ich im ist mit nach
nicht noch sein sich sie sind und von war wie wird zu zum zur
al como con del el ella era esta este fue ha hay las lo los más muy no nos para pero por sin sobre su sus también
y ya
""".split())
#: Elements whose whole content is no text of the page.
HIDDEN = r"script|style|noscript|template|head|svg|math|iframe|object|canvas|textarea|select|button"
#: Elements that hold menus, notices, forms and the like. A header inside an article holds its title.
ASIDE = frozenset(["nav", "footer", "aside", "form", "menu", "dialog"])
MAIN = frozenset(["article", "main"])
BLOCKS = frozenset("""
address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul
""".split())
#: Containers that are closed with their own end tag, so that what they hold is known.
HOLDERS = BLOCKS - frozenset("p li dd dt hr option tr td th tbody thead tfoot h1 h2 h3 h4 h5 h6 body html".split())
#: What the last telling part of a class, id or role calls such places.
ASIDE_NAMES = frozenset("""
ad ads advert adverts advertisement advertising sponsor sponsors sponsored promo promos promotion banner cookie cookies
consent notice newsletter subscribe subscription popup modal nav navbar navigation menu breadcrumb breadcrumbs sidebar
widget widgets footer share sharing social related recommended recommendations pagination pager login signup search
copyright legal toolbar complementary contentinfo
""".split())
HEADER_NAMES = frozenset(["header", "masthead"])
COMMENT_NAMES = frozenset("comment comments commentlist commentary reply replies respond disqus".split())
#: Parts of names that say nothing about the content, so the part before them counts.
PLAIN_PARTS = frozenset("""
area bar block body box buttons button col column container content group holder inner item items layer left links list
outer panel post posts right row section slot text top unit wrap wrapper
""".split())
#: From one of these parts on, a name says what else is on the page, as in "has-sidebar".
ELSEWHERE = frozenset("has with without no hide show".split())
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^'">]|"[^"]*"|'[^']*')*+)>""", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _kind(element: str, attributes: str) -> str | None:
    """What an element holds by its name, class, id and role: "main", "aside", "header", "comments" or None."""
    if element in MAIN:
        kind = "main"
    else:
        kind = "aside" if element in ASIDE else "header" if element == "header" else None
    for found in _NAMES.findall(attributes):
        for name in "".join(found).split():
            parts = [part.lower() for part in _PARTS.findall(name)]
            parts = parts[: next((i for i, part in enumerate(parts) if part in ELSEWHERE), None)]
            while len(parts) > 1 and parts[-1] in PLAIN_PARTS:
                parts.pop()
            last = parts[-1] if parts else ""
            if last in COMMENT_NAMES:
                return "comments"
            if last in ASIDE_NAMES:
                kind = "aside"
            elif last in HEADER_NAMES:
                kind = kind or "header"
    return kind


def _places(holders: list[tuple[int, str | None]], open_to_all: frozenset[int] = frozenset()) -> list[str | None]:
    """For each holder (its parent, its kind) "main", "aside" or None; the kinds of ``open_to_all`` don't count."""
    places: list[str | None] = []
    for i, (parent, kind) in enumerate(holders):
        place = places[parent] if i else None
        if kind is None or i in open_to_all or place == "aside":
            places.append(place)
        elif kind == "header":
            places.append(place or "aside")
        else:
            places.append("main" if kind == "main" else "aside")
    return places


def blocks(html: str) -> list[tuple[str, int, str | None, bool]]:
    """(text, characters inside links, place: "main", "aside" or None, heading) of every block that has text.

    If no text lies in an article, an aside with most of the page's running text is none.
    """
    found: list[tuple[str, int, int, bool]] = []
    parts: list[str] = []
    holders: list[tuple[int, str | None]] = [(0, None)]
    inside: list[tuple[str, int]] = [("", 0)]  # open holders
    own = 0  # the holder of the present block
    linked, in_link, heading, at = 0, False, False, 0

    def close() -> None:
        nonlocal linked, heading
        if text := " ".join(unescape("".join(parts)).split()):
            found.append((text, linked, own, heading))
        parts.clear()
        linked, heading = 0, False

    for tag in _TOKEN.finditer(html):
        if tag.start() > at:
            parts.append(html[at:tag.start()])
            linked += in_link * len(parts[-1])
        at = tag.end()
        if not (name := (tag[3] or "").lower()):
            continue
        if name == "a":
            in_link = not tag[2]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCKS:
            close()
            own = inside[-1][1]
            heading = not tag[2] and name[0] == "h" and name[1:].isdigit()
            if tag[2]:
                for i in range(len(inside) - 1, 0, -1) if name in HOLDERS else ():
                    if inside[i][0] == name:
                        del inside[i:]
                        own = inside[-1][1]
                        break
            elif name not in ("html", "body"):
                kind = _kind(name, tag[4])
                if kind or name in HOLDERS:
                    holders.append((own, kind))
                    own = len(holders) - 1
                if name in HOLDERS:
                    inside.append((name, own))
    parts.append(html[at:])
    close()

    places = _places(holders)
    if not any(places[holder] == "main" for _, _, holder, _ in found):
        running = [0] * len(holders)
        for text, links, holder, _ in found:
            running[holder] += max(len(text) - links, 0)
        for i in range(len(holders) - 1, 0, -1):
            running[holders[i][0]] += running[i]
        places = _places(holders, frozenset(i for i, (_, kind) in enumerate(holders) if kind not in (
            None, "main", "comments") and 2 * running[i] > running[0]))
    return [(text, links, places[holder], heading) for text, links, holder, heading in found]


def _stop_share(text: str) -> float:
    words = text.lower().split()
    return sum(word.strip(".,;:!?\"'()") in STOP_WORDS for word in words) / len(words)


def _label(text: str, linked: int, place: str | None, known: bool) -> bool | None:
    """Whether a block is main text; None if it is too short to say. ``known``: the page's language has stop words here."""
    if place == "main":
        return True
    if place == "aside" or 2 * linked > len(text):
        return False
    words = len(text.split())
    if not known:
        return True if len(text) >= 60 else None
    if words < 8:
        return None
    share = _stop_share(text)
    return True if share >= 0.2 or share >= 0.1 and words >= 20 else None if words < 20 else False


def main_text(html: str | None) -> str:
    """The main text: its blocks in page order, joined by two line feeds; empty if there is none."""
    found = blocks(html or "")
    known = any(_stop_share(text) >= 0.1 for text, _, _, _ in found if len(text) >= 60)
    first = [_label(text, linked, place, known) for text, linked, place, _ in found]
    before, after = [None] * len(found), [None] * len(found)
    for near, order in ((before, range(len(found))), (after, range(len(found) - 1, -1, -1))):
        last = None
        for i in order:
            near[i] = last
            last = i if first[i] is not None else last
    keep = []
    for i, (text, _, _, heading) in enumerate(found):
        label = first[i]
        if label is None:
            b, a = before[i], after[i]
            if heading and a is not None or b is None:
                label = a is None or first[a]
            else:
                label = first[b] if a is None or i - b < a - i else first[a] or i - b == a - i and first[b]
        if label:
            keep.append(text)
    return "\n\n".join(keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """Adds the column text, the main text of html, to every row of ``pages``. A null page has an empty text."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn("text", extract("html"))
