"""Made-up web pages with known main text, to train the block labeller.

Layouts combine the elements, classes and ids that sites commonly use around articles, menus,
notices, adverts, comments and so on. The words are random syllables."""

from __future__ import annotations

import numpy as np

PLAIN = ["div", "div class=wrapper", "div id=page", "div class='container row'", "section", "div class=inner", "td"]
MAIN = [
    "article", "main", "article", "div class=content", "div id=main-content", "div class='post-body'", "div class=entry-content",
    "div class=story", "section class=article-text", "div role=main", "div class='article body'", "div id=content", "div class=post",
]
TEXT = ["p"] * 8 + ["h1", "h2", "h3", "blockquote", "pre", "div", "ul><li", "figcaption", "table><tr><td"]
MENUS = ["nav", "div class=menu", "ul class=navigation", "div id=navbar", "div class=breadcrumbs", "div role=navigation", "div class=toolbar"]
TOPS = ["header", "div id=header", "div class='site-header'", "div class=masthead", "div class=banner"]
NOTICES = ["div class=cookie-notice", "div id=consent", "div class='alert notice'", "div class=popup", "div class=subscribe", "div class=newsletter"]
ADVERTS = ["div class=ad", "div class=advert", "div class=sponsored", "aside class=promo", "div id=ads", "div class=advertisement"]
SIDES = ["aside", "div class=sidebar", "div id=sidebar", "div class=widget", "div class=related", "div class='share social'", "section class=recommended"]
COMMENTS = ["section id=comments", "div class=comments", "ol class='comment-list'", "div id=disqus", "div class='comment reply'", "div class=reviews"]
ENDS = ["footer", "div id=footer", "div class='site-footer'", "div class=copyright", "div class=legal"]
FORMS = ["form", "form id=form", "form method=post", "form class=page-form"]
CONTROLS = ["button", "form class=search><button", "form class=login><p", "object", "select><option"]
LISTS = ["select", "datalist", "form><select", "datalist id=list"]
SYLLABLES = "ba do ri ne ku la mo si ta ve an er on st un el".split()


def _wrapped(opening: str, inside: str) -> str:
    parts = opening.split("><")
    return "".join(f"<{p}>" for p in parts) + inside + "".join(f"</{p.split()[0]}>" for p in reversed(parts))


def page(r: np.random.Generator) -> tuple[str, list[bool]]:
    """A page and, for each of its text blocks, whether it belongs to the main text."""
    labels: list[bool] = []

    def pick(choices: list[str]) -> str:
        return choices[r.integers(len(choices))]

    def words(least: int, most: int) -> str:
        return " ".join("".join(r.choice(SYLLABLES, r.integers(1, 5))) for _ in range(r.integers(least, most)))

    def text(main: bool, kind: str, least: int, most: int) -> str:
        labels.append(main)
        return _wrapped(kind, words(least, most))

    def part(kinds: list[str], most_blocks: int, most_words: int) -> str:
        inner = pick(["p", "ul><li><a href=x", "div", "li", "p", "span"])
        if inner == "span" or r.random() < 0.4:
            labels.append(False)
            return _wrapped(pick(kinds), words(1, most_words))
        return _wrapped(pick(kinds), "".join(text(False, inner, 1, most_words) for _ in range(r.integers(1, most_blocks))))

    def maybe(chance: float, *args) -> str:
        return part(*args) if r.random() < chance else ""

    def controls() -> str:
        """Buttons and small forms, or a list of options without end tags."""
        if r.random() < 0.6:
            return "".join(text(False, pick(CONTROLS), 1, 8) for _ in range(r.integers(1, 4)))
        options = r.integers(1, 12)
        labels.extend([False] * options)
        return _wrapped(pick(LISTS), "".join(f"<option>{words(1, 4)}" for _ in range(options)))

    before = controls() if r.random() < 0.2 else ""
    before += maybe(0.5, TOPS, 4, 12) + maybe(0.8, MENUS, 12, 4) + maybe(0.3, NOTICES, 3, 40) + maybe(0.5, ADVERTS, 3, 30)
    side = maybe(0.3, SIDES, 8, 25)
    body = text(True, "h1", 2, 15) if r.random() < 0.8 else ""
    for _ in range(r.integers(1, 14 if r.random() < 0.9 else 70)):
        if r.random() < 0.03:  # a line that repeats, as in tables or damaged pages
            times = r.integers(2, 30)
            labels.extend([True] * times)
            body += f"<p>{words(1, 6)}</p>" * times
        body += text(True, pick(TEXT), 1, 90) + maybe(0.06, ADVERTS, 3, 30) + maybe(0.03, SIDES + NOTICES, 4, 25)
        body += controls() if r.random() < 0.03 else ""
    main = _wrapped(pick(MAIN if r.random() < 0.9 else PLAIN), body)
    after = maybe(0.35, SIDES, 8, 25) + maybe(0.4, COMMENTS, 8, 70) + maybe(0.2, ADVERTS, 3, 30) + maybe(0.8, ENDS, 5, 25)
    whole = before + side + main + after
    for _ in range(r.integers(0, 3)):
        whole = _wrapped(pick(PLAIN), whole)
    if r.random() < 0.2:  # one form around the whole page, with or without its end
        whole = _wrapped(pick(FORMS), whole) if r.random() < 0.7 else f"<{pick(FORMS)}>{whole}"
    return f"<html><body>{whole}</body></html>", labels
