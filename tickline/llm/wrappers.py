"""Wrappers of web pages: union-free regular expressions over their tags.

The tags of a page are folded into levels.  A level is a sequence of groups, and
each kind of element stands in one place of it; a kind that comes again makes its
group a repeated one.  Two pages are aligned level by level: what only one has
becomes optional, what comes in another order a repeated group, and texts become
slots.  Folding pages one by one gives the wrapper of a site."""

from __future__ import annotations

import re
from collections.abc import Iterator

# Elements whose content is no text of the page.
RAW = ("script", "style", "noscript", "template", "iframe", "svg", "textarea", "title")
VOID = {"area", "base", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
# Elements within a line of text; they don't shape a page.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
# A new element of these ends an open one of the listed kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
        "option": ("option",)}
PARAGRAPH_SAFE = {"td", "th", "button", "object", "caption"}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|iframe|svg|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


def element_kind(tag: str, attributes: str) -> str:
    """The tag with the names of its class, id and role, without numbers; words of a name are joined by hyphens."""
    names = {"-".join(re.findall(r"[a-z]+", name)) for found in _NAMED.findall(attributes) for name in "".join(found).lower().split()}
    return ".".join([tag, *sorted(names - {""})])


def page_parts(html: str) -> Iterator[tuple[str, tuple[str, ...], str]]:
    """('open', path, '') for every element that shapes the page, and ('text', path,
    raw text) or ('link', path, raw text); the path names the open elements."""
    open_kinds: list[str] = []
    tags: list[str] = []
    path: tuple[str, ...] = ()
    at, linked = 0, False
    for token in _TOKEN.finditer(html):
        if token.start() > at:
            yield ("link" if linked else "text"), path, html[at:token.start()]
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            linked = tag == "a" and not token[2] or linked and tag != "a"
            if tag == "br":
                yield "text", path, " "
            continue
        if token[2]:
            if tag in tags:
                while tags.pop() != tag:
                    open_kinds.pop()
                open_kinds.pop()
        else:
            while tags and (tags[-1] in ENDS.get(tag, ()) or tags[-1] == "p"):
                tags.pop()
                open_kinds.pop()
            kind = element_kind(tag, token[4]) if token[4] else tag
            if tag not in VOID:
                tags.append(tag)
                open_kinds.append(kind)
                yield "open", tuple(open_kinds), ""
        path, linked = tuple(open_kinds), False
        yield "break", path, ""
    if at < len(html):
        yield "text", path, html[at:]


# A level is a list of groups [repeated, {kind: [optional, level]}]; texts are the kinds #text and #link.

def _place(level: list, kind: str) -> int | None:
    return next((n for n, (_, items) in enumerate(level) if kind in items), None)


def _join(level: list, low: int, high: int) -> None:
    """The groups from low to high become one repeated group of optional items."""
    items = {}
    for _, part in level[low:high + 1]:
        items.update(part)
    if len(items) > 1:
        for item in items.values():
            item[0] = True
    level[low:high + 1] = [[True, items]]


def page_wrapper(html: str) -> list:
    """The folded tags of one page."""
    top: list = []
    last: dict[int, str] = {}
    levels: list[tuple[tuple[str, ...], list]] = [((), top)]

    def enter(level: list, kind: str) -> list:
        place = _place(level, kind)
        if place is None:
            level.append([False, {kind: [False, []]}])
            return level[-1][1][kind][1]
        _join(level, place, len(level) - 1)
        return level[place][1][kind][1]

    for what, path, text in page_parts(html):
        while len(levels) > 1 and (len(levels[-1][0]) > len(path) or levels[-1][0] != path[:len(levels[-1][0])]):
            levels.pop()
        if what == "open":
            while len(levels) > 1 and len(levels[-1][0]) >= len(path):
                levels.pop()
            levels.append((path, enter(levels[-1][1], path[-1])))
        elif what in ("text", "link") and text.strip():
            kind = f"#{what}"
            if last.get(id(levels[-1][1])) != kind or _place(levels[-1][1], kind) is None:
                enter(levels[-1][1], kind)
                last[id(levels[-1][1])] = kind
    return top


def align(wrapper: list, other: list) -> list:
    """The wrapper that covers both; changes and returns ``wrapper``."""
    known = {kind for _, items in wrapper for kind in items}
    fresh = {kind for _, items in other for kind in items}
    for _, items in wrapper:
        for kind, item in items.items():
            item[0] = item[0] or kind not in fresh
    at = 0
    for repeated, items in other:
        places = sorted({p for kind in items if (p := _place(wrapper, kind)) is not None})
        for kind, (optional, level) in items.items():
            if kind in known:
                mine = wrapper[_place(wrapper, kind)][1][kind]
                mine[0] = mine[0] or optional
                align(mine[1], level)
        new = {kind: [True, level] for kind, (_, level) in items.items() if kind not in known}
        if not places:
            wrapper.insert(at, [repeated, new])
            at += 1
            continue
        low, high = min(places[0], max(at - 1, 0)) if places[0] < at else places[0], places[-1]
        if low < high or places[0] < at - 1:
            high = max(high, at - 1)
            _join(wrapper, low, high)
        wrapper[low][1].update(new)
        wrapper[low][0] = wrapper[low][0] or repeated or bool(new)
        at = low + 1
    return wrapper
