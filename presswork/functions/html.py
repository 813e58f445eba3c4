"""Lenient HTML reading and the XPath subset that site rules use.

This is the per-row helper of the extraction jobs: it runs inside Arrow
batches on the executors, one parse per page. Pages are rarely well-formed
XML, so Spark's ``xpath`` functions do not apply; the standard library's
``html.parser`` tokenises instead, and a tree is built with these rules:

* void elements (``img``, ``br``, ...) never take children;
* an end tag closes the nearest open element of that name, and any element
  still open inside it ends there too; an end tag with no open element is
  ignored;
* an unclosed ``li`` ends where the next one of its list opens, an unclosed
  ``p`` where the next ``p`` opens, unless that stands in a box of its own
  (``div``, ``td``, ...) inside the first;
* script and style text is raw text, never markup;
* every element keeps its start and end offsets in the source, so its outer
  HTML is a slice of the page exactly as it stands.

Supported paths: steps joined by ``/`` or ``//``, optionally starting with
``.``; node tests ``name``, ``*``, ``text()``, ``@attr``, ``..`` and ``.``;
predicates ``[@a='v']`` (whole-attribute equality), ``[contains(@a,'v')]``
(the attribute holds that text), ``[@a]`` and ``[n]`` (1-based position
among the step's matches under one parent).
"""

from __future__ import annotations

import re
from functools import lru_cache
from html import unescape
from html.parser import HTMLParser

# Elements that never have content or an end tag (HTML living standard).
VOID_TAGS = frozenset(
    ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"]
)

#: What keeps an element open though another of its name begins inside.
LISTS = frozenset(["ul", "ol", "menu"])
BOXES = LISTS | frozenset(
    ["article", "aside", "blockquote", "button", "dd", "div", "dl", "dt", "fieldset", "figure", "footer", "form", "header", "li", "main", "nav", "object", "section", "table", "td", "th"]
)


class Node:
    __slots__ = ("order", "parent")


class Text(Node):
    __slots__ = ("value",)

    def __init__(self, value: str, parent: "Element", order: int):
        self.value = value
        self.parent = parent
        self.order = order


class Element(Node):
    __slots__ = ("tag", "attrs", "children", "start", "end")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None", order: int, start: int):
        self.tag = tag
        self.attrs = attrs
        self.parent = parent
        self.order = order
        self.children: list[Node] = []
        self.start = start
        self.end = start

    def elements(self) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element)]

    def descendants(self) -> list[Node]:
        out: list[Node] = []
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            out.append(node)
            if isinstance(node, Element):
                stack.extend(reversed(node.children))
        return out


class _TreeBuilder(HTMLParser):
    """Builds the tree; every step costs the same however deep the tree is or long a text."""

    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0] + [m.end() for m in re.finditer("\n", source)]
        self.order = 0
        self.root = Element("#document", {}, None, 0, 0)
        self.root.end = len(source)
        self.stack = [self.root]
        self.open: dict[str, list[int]] = {}  # places in the stack by tag, and those of all lists and boxes
        self.text: Text | None = None  # the latest text node; its pieces are joined when the next one begins
        self.pieces: list[str] = []

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def _next(self) -> int:
        self.order += 1
        return self.order

    def _groups(self, tag: str) -> list[str]:
        return [tag] + ["#lists"] * (tag in LISTS) + ["#boxes"] * (tag in BOXES)

    def _close(self, place: int, start: int, end: int) -> None:
        """End the open element at ``place`` of the stack at ``end``, and all inside it at ``start``."""
        for el in self.stack[place:]:
            el.end = start
            for group in self._groups(el.tag):
                self.open[group].pop()
        self.stack[place].end = end
        del self.stack[place:]

    def _last(self, group: str) -> int:
        places = self.open.get(group)
        return places[-1] if places else 0

    def _add(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        start = self._offset()
        for name, around in (("li", "#lists"), ("p", "#boxes")):
            if tag == name and self._last(name) > self._last(around):
                self._close(self._last(name), start, start)
        attributes: dict[str, str] = {}
        for name, value in attrs:
            attributes.setdefault(name, "" if value is None else value)
        parent = self.stack[-1]
        el = Element(tag, attributes, parent, self._next(), start)
        el.end = start + len(self.get_starttag_text() or "")
        parent.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        el = self._add(tag, attrs)
        if tag not in VOID_TAGS:
            for group in self._groups(tag):
                self.open.setdefault(group, []).append(len(self.stack))
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._add(tag, attrs)

    def handle_endtag(self, tag):
        place = self._last(tag)
        if place:
            start = self._offset()
            close = self.source.find(">", start)
            self._close(place, start, len(self.source) if close < 0 else close + 1)

    def handle_data(self, data):
        parent = self.stack[-1]
        if not data:
            return
        if not (parent.children and parent.children[-1] is self.text):
            self._join_text()
            self.text = Text("", parent, self._next())
            parent.children.append(self.text)
        self.pieces.append(data)

    def _join_text(self) -> None:
        if self.text is not None:
            self.text.value = "".join(self.pieces)
        self.pieces = []

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...`` up to its ``>``, as browsers do, whatever it says."""
        return self.rawdata.find(">", i) + 1 or -1

    def finish(self) -> Element:
        self.close()
        self._join_text()
        for open_el in self.stack[1:]:
            open_el.end = len(self.source)
        return self.root


def parse_html(source: str) -> Element:
    """Build the lenient tree of ``source``; the root is a ``#document`` element."""
    builder = _TreeBuilder(source)
    # No tag can end after the last ">": what follows is text, and the tokeniser would search it anew from every "<".
    last = source.rfind(">") + 1
    builder.feed(source[:last])
    if builder.cdata_elem:
        builder.feed(source[last:])
    elif last < len(source):
        builder.close()
        builder.handle_data(unescape(source[last:].partition("<!--")[0]))
    return builder.finish()


_STEP = re.compile(r"(//|/)?([^/\[]+)((?:\[[^\]]*\])*)")
_PRED = re.compile(r"\[([^\]]*)\]")
_ATTR_EQ = re.compile(r"""^@([\w:-]+)\s*=\s*(?:'([^']*)'|"([^"]*)")$""")
_CONTAINS = re.compile(r"""^contains\(\s*@([\w:-]+)\s*,\s*(?:'([^']*)'|"([^"]*)")\s*\)$""")


@lru_cache(maxsize=4096)
def compile_path(path: str) -> tuple:
    """Split a path into ``(relative, steps)``; each step is ``(axis, test, predicates)``."""
    p = path.strip()
    relative = p.startswith(".") and not p.startswith("..")
    if relative:
        p = p[1:]
    steps = []
    pos = 0
    while pos < len(p):
        m = _STEP.match(p, pos)
        if not m or m.end() == pos:
            raise ValueError(f"unsupported path: {path!r}")
        axis = m.group(1) or "/"
        test = m.group(2).strip()
        preds = []
        for pred in _PRED.findall(m.group(3) or ""):
            pred = pred.strip()
            if pred.isdigit():
                preds.append(("pos", int(pred)))
                continue
            test_found = next(((kind, t) for kind, t in (("eq", _ATTR_EQ.match(pred)), ("contains", _CONTAINS.match(pred))) if t), None)
            if test_found:
                kind, t = test_found
                preds.append((kind, t.group(1), t.group(2) if t.group(2) is not None else t.group(3)))
            elif re.fullmatch(r"@[\w:-]+", pred):
                preds.append(("has", pred[1:]))
            else:
                raise ValueError(f"unsupported predicate [{pred}] in {path!r}")
        steps.append((axis, test, tuple(preds)))
        pos = m.end()
    return relative, tuple(steps)


def _matches(node: Node, test: str) -> bool:
    if test == "text()":
        return isinstance(node, Text)
    if test == "node()":
        return True
    if not isinstance(node, Element):
        return False
    return test == "*" or node.tag == test.lower()


def _filter(nodes: list[Node], preds: tuple) -> list[Node]:
    for pred in preds:
        if pred[0] == "eq":
            nodes = [n for n in nodes if isinstance(n, Element) and n.attrs.get(pred[1]) == pred[2]]
        elif pred[0] == "contains":
            nodes = [n for n in nodes if isinstance(n, Element) and pred[2] in n.attrs.get(pred[1], "")]
        elif pred[0] == "has":
            nodes = [n for n in nodes if isinstance(n, Element) and pred[1] in n.attrs]
        else:
            nodes = [n for i, n in enumerate(nodes, 1) if i == pred[1]]
    return nodes


def select(context: Element, path: str) -> list:
    """Evaluate ``path`` from ``context``: nodes in document order, or attribute strings."""
    relative, steps = compile_path(path)
    current: list = [context]
    if not relative:
        root = context
        while root.parent is not None:
            root = root.parent
        current = [root]
    for axis, test, preds in steps:
        nxt: dict[int, object] = {}
        if test.startswith("@"):
            name = test[1:]
            values = []
            for node in current:
                if isinstance(node, Element):
                    pool = node.descendants() if axis == "//" else []
                    for el in [node] + [d for d in pool if isinstance(d, Element)] if axis == "//" else [node]:
                        if name in el.attrs:
                            values.append((el.order, el.attrs[name]))
            seen = set()
            out = []
            for order, value in sorted(values, key=lambda x: x[0]):
                if order not in seen:
                    seen.add(order)
                    out.append(value)
            return out
        walked: set[int] = set()  # elements whose children were looked at for this step
        for node in current:
            if not isinstance(node, Element):
                continue
            if test == "..":
                if node.parent is not None:
                    nxt[node.parent.order] = node.parent
                continue
            if test == ".":
                nxt[node.order] = node
                continue
            if axis == "//":
                if node.order in walked:
                    continue  # inside an element that was walked
                holders = [node] + [d for d in node.descendants() if isinstance(d, Element)]
                walked.update(h.order for h in holders)
            else:
                holders = [node]
            for holder in holders:
                kids = [c for c in holder.children if _matches(c, test)]
                for kid in _filter(kids, preds):
                    nxt[kid.order] = kid
        current = [nxt[k] for k in sorted(nxt)]
    return current


def text_of(node) -> str:
    """String value of a selected item: text node, attribute or element's descendant text."""
    if isinstance(node, str):
        return node
    if isinstance(node, Text):
        return node.value
    return "".join(n.value for n in node.descendants() if isinstance(n, Text))


def outer_html(source: str, node) -> str | None:
    """The element's markup as it stands in ``source``."""
    if isinstance(node, Element):
        return source[node.start : node.end]
    return text_of(node)
