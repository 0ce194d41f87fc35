"""The leaf blocks of a web page: runs of text between block elements, with the tags around them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content holds no tags. Only that of a text field is shown in the page.
RAW_ENDS = {tag: re.compile(f"</{tag}(?=[\\s/>])", re.IGNORECASE) for tag in ("script", "style", "title", "textarea", "iframe", "noframes")}
VALUE = r"""\"[^"]*(?:"|\Z)|'[^']*(?:'|\Z)|[^\s>"'][^\s>]*"""
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[\s/]++|=\s*+(?:{VALUE})|[^\s/>=]++|=)*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.DOTALL
)
DESCRIBED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)
# Elements that a new one of the same kind ends when their own end tag is missing.
REPEATED = frozenset("p li dt dd tr td th option".split())
# Blocks further out than this are left out of a path.
PATH_DEPTH = 16


@dataclass
class Block:
    """``text`` has single blanks for white space; ``linked`` of its characters stand in links."""

    text: str
    path: tuple[str, ...]
    linked: int


@lru_cache(maxsize=1 << 14)
def _names(tag: str, described: tuple[str, ...]) -> tuple[str, ...]:
    """An element as words: its tag, and the parts of its class, id and role."""
    parts = re.findall(r"[A-Z]?[a-z]+", " ".join(described))
    return (f"<{tag}>", *dict.fromkeys(part.lower() for part in parts))


class _Blocks:
    """Collects text, and ends a block at each start or end of a block element."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.open: list[tuple[str, tuple[str, ...]]] = []
        self.counts: Counter[str] = Counter()
        self.texts: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.texts).split())
        if text:
            path = [name for _, names in self.open[-PATH_DEPTH:] for name in names]
            self.blocks.append(Block(text, tuple(path), min(self.linked, len(text))))
        self.texts, self.linked = [], 0

    def text(self, data: str) -> None:
        data = unescape(data)
        self.texts.append(data)
        if self.counts["a"]:
            self.linked += len(data)

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.texts.append(" ")
        if tag not in INLINE:
            self.end_block()
            innermost = next((name for name, _ in reversed(self.open) if name != "a"), None)
            if innermost == "p" or tag in REPEATED and innermost == tag:
                self.leave(innermost)
        if tag == "a" or tag not in INLINE and tag not in VOID:
            described = tuple(a or b or c for a, b, c in DESCRIBED.findall(attributes)) if attributes else ()
            self.open.append((tag, _names(tag, described)))
            self.counts[tag] += 1

    def end(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.counts[tag] and (tag != "a" or self.open[-1][0] == "a"):
            self.leave(tag)

    def leave(self, tag: str) -> None:
        """Close elements up to the innermost one of this tag."""
        name = None
        while name != tag:
            name, _ = self.open.pop()
            self.counts[name] -= 1


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without scripts, styles, comments and markup; character references are decoded.

    Tags, comments and quoted values without an end reach to the end of the
    page. The time taken is linear in its length.
    """
    found, at = _Blocks(), 0
    while markup := MARKUP.search(html, at):
        if markup.start() > at:
            found.text(html[at : markup.start()])
        at = markup.end()
        closing, tag, attributes = markup.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            found.end(tag)
            continue
        found.start(tag, attributes)
        if tag in RAW_ENDS:
            end = RAW_ENDS[tag].search(html, at)
            to = end.start() if end else len(html)
            if tag == "textarea":
                found.text(html[at:to])
            at = to
    found.text(html[at:])
    found.end_block()
    return found.blocks
