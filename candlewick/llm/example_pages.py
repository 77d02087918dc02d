"""Labelled example pages: common page parts in common markup, put together by a seeded rule.

Every part says whether readers want it. Words are made up, so only markup, length and links can be learned.
"""

from __future__ import annotations

import itertools
import random
from collections.abc import Callable

from candlewick.llm.page_trees import MARK

# Where an article stands: opening tags from the outside in.
ARTICLES = [
    ["<article>"], ['<main>', "<article>"], ['<main id="main">', '<div class="content">'], ['<div class="post-content">'], ["<div>"],
    ['<div id="content">', '<div class="entry">'], ['<section itemprop="articleBody">'], ['<div class="story body">'], ["<main>"],
    ['<table>', "<tr>", '<td class="text">'], ['<div class="page wrapper">', '<div class="article-body">'], ['<div role="main">'],
    ['<form id="page">', '<div class="main-column">', '<div class="text">'], ['<div class="container">', "<section>", '<article class="post">'],
]
# Other parts of pages, and what they hold.
PARTS = {
    "links": [
        "<nav>", '<nav class="main-menu">', '<ul class="menu">', '<div id="navigation">', '<div class="breadcrumbs">', '<ul class="share social">',
        '<div class="related posts">', '<aside class="sidebar">', '<div id="sidebar">', '<div class="tags">', '<div class="pagination">',
        '<section class="recommended more">', '<div class="topbar">', '<div class="widget recent">', '<div role="navigation">', "<aside>",
        '<ul class="nav toolbar">', '<div class="trending popular">', '<div class="skip">', '<div class="toc">', '<div class="category list">',
    ],
    "sentence": [
        '<div class="ad">', '<div class="advertisement">', '<div class="ads banner">', '<div class="sponsored promo">', '<div id="cookie-banner">',
        '<div class="cookie consent" role="dialog">', '<div class="notice">', '<div class="alert warning" role="alert">', "<footer>",
        '<div id="footer">', '<div class="copyright legal">', '<header class="site-header">', "<header>", '<div id="header">',
        '<p class="notice">', '<div class="popup modal overlay">', '<div class="subscribe paywall">', '<div class="advert">', '<div class="gdpr privacy">',
        '<div class="disclaimer">', '<div class="byline meta">', '<div class="teaser">', '<div role="banner">', '<div role="contentinfo">', '<dialog>',
        '<div class="sponsor">', '<aside class="ad">', '<div class="announcement">', '<div class="masthead logo">', '<div style="display:none">',
    ],
    "paragraphs": [
        '<section class="comments">', '<div id="comments">', '<ol class="comment-list">', '<div class="reader discussion">', '<div class="responses replies">',
        '<aside class="sidebar">', '<div class="author bio">', '<div id="disqus thread">', '<section id="respond">', '<div class="reviews">',
        '<aside class="about">', "<footer>", '<div class="user feedback">',
    ],
    "form": ["<form>", '<form class="newsletter">', '<form class="search">', '<div class="newsletter signup">', '<form class="login contact">', '<form class="comment-form">'],
}


WORDS = ["".join(parts) for parts in itertools.product(("", "st", "r", "l", "n"), "aeiou", ("", "n", "r", "s", "ll", "th"), ("", "a", "er", "ing", "ous"))]


def closing(opening: str) -> str:
    return "</" + opening[1:].split()[0].rstrip(">") + ">"


def example_page(number: int) -> str:
    """A page whose main text is marked; each number gives another one."""
    rng = random.Random(number)
    plain = rng.random() < 0.25  # a page without names: only tags, lengths and links tell its parts

    def words(low: int, high: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(low, high))).capitalize()

    def sentences(most: int) -> str:
        return " ".join(words(1 if rng.random() < 0.1 else 4, 18) + "." for _ in range(rng.randint(1, most)))

    def links() -> str:
        return "".join(f'<li><a href="/x">{words(1, 4)}</a></li>' for _ in range(rng.randint(2, 9)))

    def comment() -> str:
        own = rng.choice(["<p>", '<div class="comment">', '<article class="comment">', "<li>"])
        return f"{own}{rng.choice(['', f'<b>{words(1, 2)}</b> '])}{sentences(5)}{closing(own)}"

    fill: dict[str, Callable[[], str]] = {
        "links": lambda: f"<ul>{links()}</ul>" if rng.random() < 0.7 else "".join(f'<a href="/x">{words(1, 4)}</a> ' for _ in range(rng.randint(2, 9))),
        "sentence": lambda: rng.choice([sentences(2), f"<p>{sentences(2)}</p>", f'&copy; {words(1, 4)}', f'{words(2, 9)} <a href="/x">{words(1, 3)}</a>']),
        "paragraphs": lambda: f"<h3>{words(1, 3)}</h3>" + "".join(comment() for _ in range(rng.randint(1, 6))),
        "form": lambda: f"<label>{words(1, 5)}</label><input><p>{words(3, 12)}</p>",
    }

    def part() -> str:
        kind = rng.choices(list(PARTS), weights=[4, 5, 2, 1])[0]
        opening = rng.choice(PARTS[kind])
        shown = opening.split()[0].rstrip(">") + ">" if plain and not opening.startswith(("<div", "<p")) else opening
        return f'{shown[:-1]} {MARK}="no">{fill[kind]()}{closing(opening)}'

    def block() -> str:
        text = sentences(7)
        return rng.choices(
            [f"<p>{text}</p>", f"<h2>{words(1, 8)}</h2>", f"<ul><li>{words(1, 9)}<li>{sentences(2)}</ul>", f"<blockquote>{text}</blockquote>",
             f'<p>{words(3, 9)} <a href="/x">{words(1, 4)}</a> {text}</p>', f"<table><tr><td>{words(1, 2)}<td>{words(1, 3)}</table>", f"<div>{text}</div>",
             f"<pre>{words(2, 20)}</pre>", f"<figure><img><figcaption>{words(3, 12)}.</figcaption></figure>", f"{text}<br><br>"],
            weights=[30, 4, 2, 2, 3, 1, 3, 1, 1, 2],
        )[0]

    article = rng.choice(ARTICLES)
    inner = [f"<h1>{words(1, 10)}</h1>"] if rng.random() < 0.8 else []
    inner += [block() for _ in range(rng.randint(1, 14))]
    for _ in range(rng.choice([0, 0, 1, 2])):
        inner.insert(rng.randint(0, len(inner)), part())
    marked = "".join(article[:-1]) + f'{article[-1][:-1]} {MARK}="yes">' + "".join(inner) + "".join(map(closing, reversed(article)))
    before, after = ("".join(part() for _ in range(rng.randint(1, 4))) for _ in range(2))
    return f"<html><body>{before}{marked}{after}</body></html>"
