"""The text blocks of a web page, in order, each with the elements around it."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

#: Elements whose content is never text of the page.  The head is not one of them, as its end tag may be left
#: out; all that it holds is hidden by itself.
_HIDDEN = "script|style|noscript|template|svg|iframe|title|select|textarea|object"
_MARKUP = re.compile(
    r"<svg(?=[\s/])(?:[^>\"'/]++|/(?!>)|\"[^\"]*+\"|'[^']*+')*+/>"  # closed at once: empty
    rf"|<!--.*?(?:-->|\Z)|<({_HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?/][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

#: Elements that run on inside a line of text; every other one starts a block.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a further one of their kind ends.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: Elements around the whole page: their classes say nothing about a block.
WHOLE_PAGE = frozenset(("html", "body"))


class Block(NamedTuple):
    """A run of text: ``path`` has the element names and class words around it, ``linked`` its characters in links."""

    path: tuple[str, ...]
    text: str
    linked: int


def page_blocks(page: str | None) -> list[Block]:
    """Every non-empty block of ``page``, with references decoded and white space made single."""
    blocks: list[Block] = []
    open_: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            path = tuple(word for _, words in open_ for word in words)
            blocks.append(Block(path, text, linked))
        parts.clear()
        linked = 0

    def close(name: str) -> None:
        for place in range(len(open_) - 1, -1, -1):
            if open_[place][0] == name:
                del open_[place:]
                return

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(name == "a" for name, _ in open_):
            linked += len(text)

    page, at = page or "", 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            end_block()
        elif name == "br":
            parts.append(" ")
        if found[2]:
            close(name)
        elif name not in VOID and name != "head":
            if name in SELF_CLOSING and any(n == name for n, _ in open_[-4:]):
                close(name)
            named = "=" in found[4] and name not in WHOLE_PAGE
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(found[4])).lower() if named else ""
            open_.append((name, (name, *_WORD.findall(names)) if name not in INLINE else ()))
    add(page[at:])
    end_block()
    return blocks
