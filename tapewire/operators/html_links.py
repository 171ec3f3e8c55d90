"""Thread links of a forum list page, by the two layout rules.

Rule A takes ``a`` elements that are direct children of a ``div`` whose
class contains ``tit_01``; only when rule A finds nothing, rule B takes
``a`` elements that are direct children of a ``td`` and whose href holds
``tid``.  A link's text is the text before its first child element, or
None when there is none.

The page is read forgivingly with the standard library's ``html.parser``:
void elements need no end tag, stray end tags are ignored, an end tag
closes everything opened after its start tag, and a few elements close
their open siblings implicitly (``li``, ``tr``, ``td``/``th``, ``p``).
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS_CLOSING_P = frozenset("address div dl fieldset form h1 h2 h3 h4 h5 h6 hr ol p pre table ul".split())


class _Node:
    __slots__ = ("tag", "attrs", "link")

    def __init__(self, tag, attrs, link=None):
        self.tag = tag
        self.attrs = attrs
        self.link = link


class _Link:
    __slots__ = ("rule", "parts", "open", "seen_text")

    def __init__(self, rule):
        self.rule = rule
        self.parts = []
        self.open = True
        self.seen_text = False

    @property
    def text(self):
        return "".join(self.parts) if self.seen_text else None


class _LinkParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[_Node] = []
        self.links: list[_Link] = []

    def _close_text(self):
        if self.stack and self.stack[-1].link is not None:
            self.stack[-1].link.open = False

    def _implicit_close(self, tag):
        names = {"li": ("li",), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}.get(tag)
        if tag in _BLOCKS_CLOSING_P:
            names = ("p",)
        if not names:
            return
        while self.stack and self.stack[-1].tag in names:
            self.stack.pop()
            if tag not in ("tr",) or not self.stack or self.stack[-1].tag not in ("td", "th", "tr"):
                break

    def handle_starttag(self, tag, attrs):
        self._close_text()
        self._implicit_close(tag)
        if tag == "a" and any(node.tag == "a" for node in self.stack):
            self.handle_endtag("a")
        a = {}
        for k, v in attrs:
            a.setdefault(k, v if v is not None else "")
        link = None
        if tag == "a" and self.stack:
            parent = self.stack[-1]
            if parent.tag == "div" and "tit_01" in parent.attrs.get("class", ""):
                link = _Link("A")
            elif parent.tag == "td" and "tid" in a.get("href", ""):
                link = _Link("B")
            if link is not None:
                self.links.append(link)
        if tag not in VOID_ELEMENTS:
            self.stack.append(_Node(tag, a, link))

    def handle_startendtag(self, tag, attrs):
        # Only void elements end with their own tag; a browser reads <a/> as <a>.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if self.stack:
            link = self.stack[-1].link
            if link is not None and link.open:
                link.parts.append(data)
                link.seen_text = True

    def handle_comment(self, data):
        self._close_text()


def page_links(html_text: str) -> list:
    """Texts of the page's thread links in document order (None for a link without leading text)."""
    p = _LinkParser()
    try:
        p.feed(html_text)
        p.close()
    except Exception:
        pass
    rule_a = [ln.text for ln in p.links if ln.rule == "A"]
    if rule_a:
        return rule_a
    return [ln.text for ln in p.links if ln.rule == "B"]


def decode_page(body: bytes, charset: str = "gbk") -> str:
    """Decode a page body; undecodable bytes become U+FFFD."""
    return bytes(body).decode(charset, errors="replace")
