"""Labelled web pages to learn text extraction from, made up from common page layouts.

A page is a run of regions.  Each region has the marks (element, class or id names) that sites use
for it, and is the article's text or not.  The prose in them is random, so that a model has to
learn from structure and from the shape of texts, not from words.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

#: Elements and names around an article's text.  "" is none: the text lies in the body itself.
ARTICLE = (
    "article", "article", "article .post", "main", "main #content", "div .content",
    "div .entry-content", "div .post-content", "div .article-body", "div #article", "div .story",
    "section .post", "div .text", "",
)
#: Elements and names of what is not the article's text, by kind.
OTHER = {
    "menu": ("nav", "div .menu", "div #navigation", "ul .nav", "div .breadcrumbs", "div .navbar", "div .pagination", "div .toc"),
    "header": ("header", "div #header", "div .masthead", "div .site-header", "div .logo", "div .topbar"),
    "footer": ("footer", "div #footer", "div .copyright", "div .site-footer", "div .legal"),
    "sidebar": ("aside", "div .sidebar", "div #sidebar", "div .widget", "div .related", "div .recommended", "div .popular", "section .trending"),
    "notice": ("div .notice", "div .cookie-banner", "div .cookies", "div .alert", "div .consent", "div .newsletter", "div .subscribe", "div .popup", "div .modal", "div .warning"),
    "advert": ("div .ad", "div .ads", "div .advert", "div .advertisement", "aside .sponsored", "div .promo", "div .banner"),
    "form": ("form", "form .search", "div .login", "form #signup"),
    "comments": ("section .comments", "div #comments", "div .comment", "ol .comment-list", "div .replies", "div .discussion"),
    "sharing": ("div .share", "div .social", "div .tags", "div .byline-links"),
}
_SYLLABLES = "an be co de er fi ga ho in ka lo me no or pa re si to un ve".split()


def labelled_pages(count: int, seed: int = 11) -> Iterator[tuple[str, list[bool]]]:
    """``count`` pages with, for each text block in page order, whether it is article text."""
    rng = random.Random(seed)
    for _ in range(count):
        yield _page(rng)


def _prose(rng: random.Random, words: int) -> str:
    text = " ".join("".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))
    return text.capitalize() + rng.choice(("." * 3 + " " * 2).split() + [".", ".", "", "!", "?"])


def _length(rng: random.Random) -> int:
    return rng.choice((1, 2, 5, 8, 15, 30, 60, 100))


def _wrapped(mark: str, inner: str) -> str:
    if not mark:
        return inner
    tag, _, name = mark.partition(" ")
    attribute = f' {"id" if name[0] == "#" else "class"}="{name[1:]}"' if name else ""
    return f"<{tag}{attribute}>{inner}</{tag}>"


def _other(rng: random.Random, kinds: list[str]) -> tuple[str, list[bool]]:
    """A region that is not the article: links, plain text, paragraphs or a list."""
    mark = rng.choice(OTHER[rng.choice(kinds)])
    style, blocks = rng.randrange(4), rng.randint(1, 6)
    texts = [_prose(rng, _length(rng) if style else rng.randint(1, 3)) for _ in range(blocks)]
    if style == 0:
        inner = "<ul>" + "".join(f'<li><a href="/x">{t}</a></li>' for t in texts) + "</ul>"
    elif style == 1:
        inner, texts = " ".join(texts), texts[:1]
    elif style == 2:
        inner = "".join(f"<p>{t}</p>" for t in texts)
    else:
        inner = "".join(f"<div>{t}</div>" for t in texts)
    return _wrapped(mark, inner), [False] * len(texts)


def _page(rng: random.Random) -> tuple[str, list[bool]]:
    before, inside, after, labels = [], [], [], []
    for _ in range(rng.randint(0, 4)):
        html, own = _other(rng, ["menu", "header", "notice", "advert", "sidebar", "form"])
        before.append(html)
        labels += own
    for k in range(rng.randint(1, 12)):
        if k and rng.random() < 0.12:
            html, own = _other(rng, ["advert", "sharing", "sidebar", "notice", "form", "comments"])
        else:
            tag = "h1" if k == 0 else rng.choice(("p",) * 8 + ("h2", "h3", "li", "blockquote", "pre", "td", "div"))
            text = _prose(rng, rng.randint(2, 10) if tag[0] == "h" else _length(rng))
            if rng.random() < 0.2:
                text += f' <a href="/y">{_prose(rng, 2)}</a>'
            html, own = _wrapped(tag, text), [True]
        inside.append(html)
        labels += own
    for _ in range(rng.randint(0, 4)):
        html, own = _other(rng, ["comments", "sidebar", "footer", "advert", "sharing", "form", "footer"])
        after.append(html)
        labels += own
    article = _wrapped(rng.choice(ARTICLE), "".join(inside))
    page = "".join(before) + article + "".join(after)
    if rng.random() < 0.5:
        page = _wrapped(rng.choice(("div .container", "div #page", "div .wrapper")), page)
    return f"<html><body>{page}</body></html>", labels
