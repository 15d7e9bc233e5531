"""HTML as a balanced stream of block elements and their texts.

Elements that only format text are left out of the stream.  Missing end tags are supplied
where HTML implies them.  Scripts, styles and page titles are skipped with their contents.
"""

from __future__ import annotations

import html
import re
import string
from collections.abc import Callable, Iterator
from functools import lru_cache

#: Elements below this depth count as part of the one around them; their text is kept.
DEPTH = 64
_TAG = re.compile(r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>""")
_ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role|hidden)\b(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s"'>]++))?""", re.I)
_LETTERS = frozenset(string.ascii_letters)
# Their contents are no markup.
_RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.I)
        for name in ("script", "style", "title", "textarea", "iframe", "noembed", "noframes", "xmp")}
_INLINE = frozenset("""a abbr acronym b bdi bdo big blink cite code data del dfn em font i img ins kbd label mark q rb rp
rt ruby s samp small span strike strong sub sup time tt u var wbr""".split())
_VOID = frozenset("area base basefont br col embed hr img input link meta param source track wbr".split())
# An element of the first kind is closed by a new one of the second, inside the third.
_CLOSED_BY = [
    (frozenset(["p"]), frozenset("""address article aside blockquote center details dialog dir div dl dd dt fieldset
     figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section summary table ul""".split()),
     frozenset(["button"])),
    (frozenset(["li"]), frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    (frozenset(["dt", "dd"]), frozenset(["dt", "dd"]), frozenset(["dl"])),
    (frozenset(["option", "optgroup"]), frozenset(["option", "optgroup"]), frozenset(["select"])),
    (frozenset(["td", "th"]), frozenset(["td", "th", "tr", "tbody", "thead", "tfoot"]), frozenset(["table"])),
    (frozenset(["tr"]), frozenset(["tr", "tbody", "thead", "tfoot"]), frozenset(["table"])),
    (frozenset(["tbody", "thead", "tfoot"]), frozenset(["tbody", "thead", "tfoot"]), frozenset(["table"])),
]
_IN_HEAD = frozenset("head base link meta noscript template".split())


@lru_cache(20_000)
def described(name: str, attributes: str) -> str:
    """An element's name with the words of its class, id and role: ``div.main.text``.

    Parts with digits, which number elements or are made up, and ``no-``, ``has-`` and
    ``with-`` parts, which tell of other elements, are left out.
    """
    words = set()
    for kind, value in _ATTRIBUTE.findall(attributes):
        if kind.lower() == "hidden":
            words.add("hidden")
        for part in html.unescape(value).strip("\"'").split():
            split = re.sub(r"([a-z])([A-Z])", r"\1-\2", part).lower()
            found = re.split(r"[^0-9a-z]+", split)
            if not {"no", "has", "with"} & set(found):
                words.update(word for word in found if word.isalpha())
    return ".".join([name, *sorted(words)])


class Stream:
    """Calls ``opened(element)``, ``closed()`` and ``text(words, link_chars)`` for one page, in order.

    ``is_block`` names elements that split texts although they usually only format them.
    """

    def __init__(self, opened: Callable[[str], None], closed: Callable[[], None], text: Callable[[str, int], None],
                 is_block: Callable[[str], bool] = lambda element: False):
        self._opened, self._closed, self._text, self._is_block = opened, closed, text, is_block
        self._open: list[str] = []
        self._deeper: dict[str, int] = {}
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False

    def _end_block(self) -> None:
        if self._pieces:
            words = " ".join("".join(self._pieces).split())
            if words:
                self._text(words, min(self._linked, len(words)))
            self._pieces, self._linked = [], 0

    def _add(self, piece: str) -> None:
        plain = html.unescape(piece) if "&" in piece else piece
        self._pieces.append(plain)
        if self._in_link:
            self._linked += len(plain)

    def _close(self, names: frozenset[str], within: frozenset[str] = frozenset()) -> None:
        """Close the innermost open element of these names, and all inside it, but none outside ``within``."""
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at] in names:
                self._end_block()
                for _ in range(len(self._open) - at):
                    self._open.pop()
                    self._closed()
                return
            if self._open[at] in within:
                return

    def _start(self, name: str, attributes: str) -> None:
        if name == "a":
            self._in_link = True
        elif name == "br":
            self._pieces.append(" ")
        elif name == "hr":
            self._end_block()
        for closed, by, within in _CLOSED_BY:
            if name in by:
                self._close(closed, within)
        if self._open[-1:] == ["head"] and name not in _IN_HEAD:
            self._close(frozenset(["head"]))
        if name in _VOID:
            return
        element = described(name, attributes)
        if name in _INLINE and name not in self._open and not self._is_block(element):
            return
        if len(self._open) >= DEPTH:
            self._deeper[name] = self._deeper.get(name, 0) + 1
            self._pieces.append(" ")
            return
        self._end_block()
        self._open.append(name)
        self._opened(element)

    def _end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        if self._deeper.get(name):
            self._deeper[name] -= 1
            self._pieces.append(" ")
        elif name not in _VOID:
            if name == "p":
                self._end_block()
            self._close(frozenset([name]))

    def read(self, page: str) -> None:
        for piece, closing, name, attributes in _tokens(page):
            if piece:
                self._add(piece)
            elif closing:
                self._end(name)
            else:
                self._start(name, attributes)
        self._end_block()
        for _ in self._open:
            self._closed()


def _tokens(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """(text, closing, name, attributes) of each text or tag; what an unfinished tag or comment begins is no text."""
    at = 0
    while at < len(page):
        tag = page.find("<", at)
        if tag != at:
            yield page[at:tag if tag >= 0 else None], False, "", ""
            if tag < 0:
                return
        mark, after = page[tag + 1:tag + 2], page[tag + 2:tag + 3]
        named = (after if mark == "/" else mark) in _LETTERS
        if page.startswith("<!--", tag):
            end = page.find("-->", tag + 2) + 3
            if end == 2:
                return
            at = end
        elif not named and mark in ("!", "?", "/"):
            at = page.find(">", tag) + 1
            if not at:
                return
        elif named:
            found = _TAG.match(page, tag)
            if not found:
                return
            closing, name, attributes = found.groups()
            at, name = found.end(), name.lower()
            if not closing and name in _RAW:
                end = _RAW[name].search(page, at)
                if not end:
                    return
                at = end.start()
            elif name not in _RAW:
                yield "", bool(closing), name, attributes
        else:
            yield "<", False, "", ""
            at = tag + 1
