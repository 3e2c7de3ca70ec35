"""Per-page HTML walk for listing and detail pages.

Spark has no HTML tree reader, and the page rules depend on structure
("direct li children of the first ul.hsdn"), so this small helper builds a
tree with the standard library's ``html.parser`` and pulls out the entries.
It runs inside Arrow-batched tasks (see ``bizdir.operators.parse``); all
field rules are applied afterwards as Spark expressions.

Tree rules follow the usual lenient reading of HTML: no end tag is implied,
void elements close at once, an end tag closes the nearest open element of
that name, a stray end tag is ignored, entities are decoded, and comments,
scripts and styles carry no text.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link menuitem meta param source "
    "track wbr basefont bgsound command frame image isindex nextid spacer".split()
)
# Elements whose content is raw text that does not count as page text.
RAW_TEXT_ELEMENTS = frozenset(("script", "style"))

_TEXT, _RAW, _COMMENT, _DECL = "text", "raw", "comment", "decl"
_ASCII_SPACE = " \t\n\r\f"


class Node:
    """An element: name, attributes, children (nodes or text pieces)."""

    __slots__ = ("name", "attrs", "children", "parent")

    def __init__(self, name: str, attrs: dict, parent: "Node | None"):
        self.name = name
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                yield node
                stack.extend(reversed(node.children))

    def find(self, pred):
        for node in self.iter():
            if pred(node):
                return node
        return None

    def strings(self):
        """Text pieces in document order, without comments or raw text."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, Node):
                stack.extend(reversed(node.children))
            elif node[0] == _TEXT:
                yield node[1]

    def text(self, sep: str) -> str:
        """Non-blank text pieces, each stripped, joined by ``sep``."""
        return sep.join(s for s in (p.strip() for p in self.strings()) if s)

    def detach(self) -> None:
        if self.parent is not None:
            self.parent.children = [c for c in self.parent.children if c is not self]
            self.parent = None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.open = [self.root]
        self.pending: list[str] = []

    def _flush(self):
        if self.pending:
            data = "".join(self.pending)
            self.pending = []
            parent = self.open[-1]
            kind = _RAW if parent.name in RAW_TEXT_ELEMENTS else _TEXT
            parent.children.append((kind, data))

    def handle_starttag(self, tag, attrs):
        self._flush()
        values = {}
        for key, value in attrs:
            values[key] = "" if value is None else value
        node = Node(tag, values, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_ELEMENTS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].name == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.pending.append(data)

    def handle_comment(self, data):
        self._flush()
        self.open[-1].children.append((_COMMENT, data))

    def handle_decl(self, decl):
        self._flush()
        self.open[-1].children.append((_DECL, decl))

    def parse_marked_section(self, i, report=1):
        """Sections like ``<![foo bar]>``, which the parser refuses, read as comments."""
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def unknown_decl(self, data):
        self.handle_decl(data)

    def handle_pi(self, data):
        self.handle_decl(data)

    def close(self):
        super().close()
        self._flush()


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _escape(value: str) -> str:
    return value.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def _quote(value: str) -> str:
    value = _escape(value)
    if '"' in value:
        if "'" in value:
            return '"' + value.replace('"', "&quot;") + '"'
        return "'" + value + "'"
    return '"' + value + '"'


def outer_html(node: Node) -> str:
    """Serialise an element back to markup."""
    out: list[str] = []
    # What is still to be written, last first: closing tags as text, or a child
    # and whether its parent holds raw text.  Pages nest deeper than calls can.
    waiting: list = [(node, False)]
    while waiting:
        item = waiting.pop()
        if isinstance(item, str):
            out.append(item)
            continue
        n, raw_parent = item
        if isinstance(n, Node):
            attrs = ""
            for key, value in n.attrs.items():
                if key == "class":
                    value = " ".join(value.split())
                attrs += f" {key}={_quote(value)}"
            if n.name in VOID_ELEMENTS:
                out.append(f"<{n.name}{attrs}/>")
                continue
            out.append(f"<{n.name}{attrs}>")
            waiting.append(f"</{n.name}>")
            waiting += [(child, n.name in RAW_TEXT_ELEMENTS) for child in reversed(n.children)]
            continue
        kind, data = n
        if kind == _COMMENT:
            out.append(f"<!--{data}-->")
        elif kind == _DECL:
            out.append(f"<!{data}>")
        elif kind == _RAW or raw_parent:
            out.append(data)
        else:
            if data.strip(_ASCII_SPACE) == "":
                data = "\n" if "\n" in data else " "
            out.append(_escape(data))
    return "".join(out)


def listing_entries(html: str) -> list[tuple[str, str, str, str]]:
    """Entries of a listing page as (href, title, name, address_text).

    Only the first ``ul`` with class ``hsdn`` counts, and only its direct
    ``li`` children; an entry needs an ``h3`` holding an ``a`` with an href.
    """
    root = parse_html(html)
    listing = root.find(lambda n: n.name == "ul" and "hsdn" in n.classes())
    if listing is None:
        return []
    entries = []
    for li in listing.children:
        if not isinstance(li, Node) or li.name != "li":
            continue
        h3 = li.find(lambda n: n.name == "h3")
        if h3 is None:
            continue
        link = h3.find(lambda n: n.name == "a" and "href" in n.attrs)
        if link is None:
            continue
        div = li.find(lambda n: n.name == "div")
        entries.append(
            (
                link.attrs["href"],
                link.attrs.get("title", ""),
                link.text(""),
                div.text(" ") if div is not None else "",
            )
        )
    return entries


def detail_entries(html: str) -> list[tuple[str, str, str]]:
    """Information items of a detail page as (markup, text, encoded_email).

    The scope is the first ``div`` whose class mentions ``detail``, else the
    whole page.  Every ``li`` of every ``ul.hsct`` in scope is an item; its
    markup is taken first, then its ``i`` icons are removed with their
    content (so a nested item has already lost its icons to its parent).
    """
    root = parse_html(html)
    scope = root.find(
        lambda n: n.name == "div" and any("detail" in c for c in n.classes())
    ) or root
    lists = [n for n in scope.iter() if n.name == "ul" and "hsct" in n.classes()]
    items = []
    for ul in lists:
        for li in [n for n in ul.iter() if n.name == "li"]:
            markup = outer_html(li)
            for icon in [n for n in li.iter() if n.name == "i"]:
                icon.detach()
            tag = li.find(lambda n: "__cf_email__" in n.classes())
            encoded = tag.attrs.get("data-cfemail", "") if tag is not None else ""
            items.append((markup, li.text(" "), encoded))
    return items
