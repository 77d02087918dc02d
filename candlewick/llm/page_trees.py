"""Web pages as trees of blocks: elements that start a new block, and the runs of text between them.

The parser forgives what browsers forgive: missing and stray end tags, unquoted attributes, pages that break off. It
passes over a page once. What can never be read, such as scripts, styles and buttons, is left out here; whether a run of
text belongs to the article is left to the caller, which gets a few features of each node.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

FEATURES = 1 << 16
# The attribute that marks elements of labelled pages: "yes" for the main text, "no" for what isn't part of it.
MARK = "data-main"

_TAG = re.compile(
    r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+)(?:>|\Z)""", re.S
)
_ATTRIBUTE = re.compile(r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Elements whose content is not markup, and elements whose content nobody reads as text.
RAW = {"iframe", "noembed", "noframes", "script", "style", "textarea", "title", "xmp"}
UNREAD = {"audio", "button", "canvas", "datalist", "noscript", "object", "select", "svg", "template", "video"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "dir", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hgroup", "legend", "li",
    "main", "menu", "nav", "ol", "p", "pre", "search", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID_BREAKS = {"br", "hr"}
# An element of the first kind ends an open one of its group unless one of the last kind lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
}


class Tree(NamedTuple):
    """Nodes in page order, parents first: parent, depth, features, text (null for elements) and mark (null without one)."""

    parents: list[int]
    depths: list[int]
    features: list[tuple[int, ...]]
    texts: list[str | None]
    marks: list[bool | None]


@lru_cache(maxsize=1 << 16)
def feature(context: str, value: str) -> int:
    """The number of a value among those that nodes of the same context can have; the context is in the upper bits.

    Places in the tree, which are given and not evidence, have the empty context, whose number is 0.
    """
    return crc32(context.encode()) % FEATURES * FEATURES + crc32(f"{context} {value}".encode()) % FEATURES


@lru_cache(maxsize=1 << 16)
def element_features(above: str, tag: str, attributes: str) -> tuple[tuple[int, ...], bool | None]:
    """Features of an element, from its parent's tag, its own, and the words of its names and roles; and its mark."""
    names, mark = set(), None
    for name, *values in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values)
        if name == MARK:
            mark = value == "yes"
        elif name in ("class", "id", "role", "itemprop", "aria-label"):
            words = [word.lower() for word in _WORD.findall(value)]
            names.update(f"word {word}" for word in words)
            names.update(f"start {word[:5]}" for word in words if len(word) > 5)  # comments and commentary, sponsor and sponsored
        elif name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "style" and re.search(r"display\s*:\s*none", value)):
            names.add("hidden")
    return (feature("", f"{tag} below {above}"), *sorted(feature("element", name) for name in names)), mark


def text_features(tag: str, text: str, linked: int) -> tuple[int, ...]:
    """Features of a run of text: its block, its length, how much of it is linked, and how it ends."""
    length, share = min(len(text).bit_length(), 10), min(int(4 * linked / len(text)), 3)
    ends = text[-1] in ".!?…:;。！？”\"'"
    return feature("", f"text below {tag}"), feature(f"text of {tag}", f"linked {share}"), feature(f"text linked {share}", f"length {length} {ends}")


def page_tree(page: str) -> Tree:
    """Parse one page. An empty page has a root alone."""
    tree = Tree([-1], [0], [(feature("", "page"),)], [None], [None])
    stack, open_ = [("", 0)], {}
    run: list[str] = []
    linked, link, place, unclosed = 0, 0, 0, set()

    def add(features: tuple[int, ...], text: str | None, mark: bool | None) -> int:
        above = stack[-1][1]
        for values, value in zip(tree, (above, tree.depths[above] + 1, features, text, mark)):
            values.append(value)
        return len(tree.parents) - 1

    def end_run() -> None:
        nonlocal linked
        if run:
            text = " ".join("".join(run).split())
            if text:
                add(text_features(stack[-1][0], text, linked), text, None)
            run.clear()
        linked = 0

    def pop() -> None:
        nonlocal link
        tag, node = stack.pop()
        open_[tag] -= 1
        if link == len(stack) + 1:
            link = 0

    def take(text: str) -> None:
        nonlocal linked
        text = html.unescape(text) if "&" in text else text
        run.append(text)
        if link:
            linked += len(text)

    while match := _TAG.search(page, place):
        if match.start() > place:
            take(page[place : match.start()])
        place, (closing, name, attributes) = match.end(), match.groups()
        if name is None:
            continue
        tag = name.lower()
        if tag in RAW or tag in UNREAD:
            if closing or tag in unclosed:
                continue
            end = re.compile(f"</{tag}(?=[\\s/>])[^>]*>?", re.I).search(page, place)
            if end:
                place = end.end()
            elif tag in RAW:
                place = len(page)
            else:
                unclosed.add(tag)
        elif tag == "a":
            link = 0 if closing else len(stack)
        elif tag in VOID_BREAKS:
            run.append(" ")
        elif tag not in BLOCKS:
            continue
        elif closing:
            if open_.get(tag):
                end_run()
                while stack[-1][0] != tag:
                    pop()
                pop()
        else:
            end_run()
            if tag in ENDS:
                ended, outside = ENDS[tag]
                for k in range(len(stack) - 1, 0, -1):
                    if stack[k][0] in outside:
                        break
                    if stack[k][0] in ended:
                        while len(stack) > k:
                            pop()
                        break
            elif stack[-1][0] == "p":
                pop()
            features, mark = element_features(stack[-1][0], tag, attributes)
            stack.append((tag, add(features, None, mark)))
            open_[tag] = open_.get(tag, 0) + 1
    take(page[place:])
    end_run()
    return tree
