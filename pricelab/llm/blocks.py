"""Text blocks of web pages in page order, each with the open tags around it."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

#: Elements whose content is no text of the page.
SKIPPED = frozenset("script style template noscript title desc metadata annotation iframe object select textarea button canvas video audio".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img map "
    # Parts of formulas.
    "math semantics mrow mi mn mo ms mtext mspace msub msup msubsup munder mover munderover mfrac msqrt mroot mstyle mpadded mfenced mtable mtr mtd".split())
#: Elements that an opening tag of the same kind closes.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/><]*)((?:[^>"'<]++|"[^"<]*+"|'[^'<]*+')*+)>""")
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_PART = re.compile(r"[a-z]+")


class Element:
    """An open element: its tag name with the words of its class, id and role, and the element around it."""

    __slots__ = ("names", "around", "depth")

    def __init__(self, names: tuple[str, ...] = (), around: Element | None = None):
        self.names, self.around, self.depth = names, around, around.depth + 1 if around else 0


class Block(NamedTuple):
    text: str
    inside: Element
    linked: int  # characters inside links

    @property
    def path(self) -> tuple[str, ...]:
        """Names of all elements around the block, from the outside in."""
        parts, element = [], self.inside
        while element:
            parts.append(element.names)
            element = element.around
        return tuple(name for names in reversed(parts) for name in names)


def page_blocks(html: str | None) -> list[Block]:
    """All blocks with text.  Inline tags do not end a block; markup left open ends where the next block starts."""
    out: list[Block] = []
    page = Element()
    stack: list[tuple[str, Element]] = []
    opened: Counter = Counter()  # elements in the stack by name
    held: list[str] = []
    linked = at = 0
    html = html or ""

    def close() -> None:
        nonlocal linked
        text = " ".join("".join(held).split())
        if text:
            out.append(Block(text, stack[-1][1] if stack else page, min(linked, len(text))))
        held.clear()
        linked = 0

    def leave(k: int) -> None:
        """Close all elements from place ``k`` of the stack on."""
        opened.subtract(name for name, _ in stack[k:])
        del stack[k:]

    def take(text: str) -> None:
        nonlocal linked
        if text:
            text = unescape(text)
            held.append(text)
            if any(tag == "a" for tag, _ in stack[-4:]):
                linked += len(text.strip())

    while at < len(html):
        start = html.find("<", at)
        if start < 0:
            take(html[at:])
            break
        take(html[at:start])
        if html.startswith("<!--", start):
            end = html.find("-->", start + 4)
            at = len(html) if end < 0 else end + 3
            continue
        found = _TAG.match(html, start)
        if not found:
            if html[start + 1 : start + 2] in ("!", "?", "/") or html[start + 1 : start + 2].isalpha():
                end = html.find(">", start)
                at = len(html) if end < 0 else end + 1
            else:
                take("<")
                at = start + 1
            continue
        at, name = found.end(), found[2].lower()
        if name == "br":
            held.append(" ")
            continue
        if name not in _INLINE:
            close()
        if found[1]:
            if opened[name] > 0:
                leave(next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == name))
        elif name in SKIPPED:
            end = re.compile(f"</{re.escape(name)}\\b", re.IGNORECASE).search(html, at)
            at = len(html) if not end else end.start()
            if end:
                at = html.find(">", at) + 1 or len(html)
        elif name not in _VOID and not found[3].endswith("/"):
            if name not in _INLINE:
                # An open paragraph, with what is open in it, ends where a block starts; items end their likes.
                ends = _CLOSES.get(name, set()) | {"p"}
                for k in range(len(stack) - 1, max(-1, len(stack) - 8), -1):
                    if stack[k][0] in ends:
                        leave(k)
                        break
                    if stack[k][0] not in _INLINE:
                        break
            words = [w for m in _NAMES.findall(found[3]) for w in _PART.findall("".join(m).lower())] if found[3] else []
            opened[name] += 1
            stack.append((name, Element((name, *(f".{w}" for w in words)), stack[-1][1] if stack else page)))
    close()
    return out
