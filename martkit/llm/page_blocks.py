"""Cut HTML into text blocks, each with the path of block elements around it."""

from __future__ import annotations

import html
import re

# Content of these elements is never running text.
_UNSEEN = "script|style|noscript|template|textarea|svg|iframe|title"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<({_UNSEEN})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)>|<[!?][^>]*>""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_PART = re.compile(r"[a-z]+")
# Elements within a line; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr link meta param source track".split())
# Elements that end, if they are open, where one of these begins.
UNCLOSED = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "td": "td th", "th": "td th", "tr": "td th tr", "option": "option"}
# Deeper elements take the place of the one above, so that pages of unclosed tags stay cheap.
DEEPEST = 64
# A paragraph goes on after these.
CONTROLS = frozenset("button select datalist optgroup option object".split())


def blocks(page: str | None) -> list[tuple[tuple[str, ...], str]]:
    """The text blocks of a page in order: names on the path (elements, classes, ids and roles,
    outermost first) and the text, with references decoded and white space made single."""
    out: list[tuple[tuple[str, ...], str]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    pieces: list[str] = []
    page, at = page or "", 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            out.append((tuple(name for _, names in stack for name in names), text))
        pieces.clear()

    for token in _TOKEN.finditer(page):
        pieces.append(page[at : token.start()])
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in INLINE:
            continue
        close_block()
        if tag in VOID:
            continue
        if token[2]:
            if any(tag == open_tag for open_tag, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            continue
        if stack and (stack[-1][0] == "p" and tag not in CONTROLS or len(stack) == DEEPEST):
            stack.pop()
        while stack and stack[-1][0] in UNCLOSED.get(tag, "").split():
            stack.pop()
        names = [p for m in _NAMES.finditer(token[4]) for p in _PART.findall((m[1] or m[2] or m[3] or "").lower())]
        stack.append((tag, (f"<{tag}>", *names)))
    pieces.append(page[at:])
    close_block()
    return out
