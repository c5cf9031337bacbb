"""Parse an HTML page into a tree of block elements, with the text runs between them as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache

from paytally.llm.web import markup

# In labelled pages, "1" marks main content and "0" marks boilerplate. Descendants inherit the label.
LABEL_ATTRIBUTE = "data-main"

Kind = IntEnum(
    "Kind",
    "TEXT PAGE BOX MAIN ARTICLE PARAGRAPH TITLE HEADING GROUP ITEM CELL",
    start=0,
)

# An element's semantic role, inferred from its markup. All roles after CONTENT are boilerplate.
Role = IntEnum(
    "Role",
    "NONE CONTENT HEADER FOOTER MENU SIDEBAR FORM NOTICE SHARING ADVERT COMMENTS",
    start=0,
)

_KIND_TAGS = {
    Kind.BOX: "div section center details hgroup",
    Kind.MAIN: "main",
    Kind.ARTICLE: "article",
    Kind.PARAGRAPH: "p pre address figcaption caption summary legend",
    Kind.TITLE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6",
    Kind.GROUP: "ul ol dl table tr blockquote figure",
    Kind.ITEM: "li dt dd",
    Kind.CELL: "td th",
}

# Tag names that imply a role.
ROLE_TAGS = {
    Role.HEADER: "header",
    Role.FOOTER: "footer",
    Role.MENU: "nav menu",
    Role.SIDEBAR: "aside",
    Role.FORM: "form fieldset",
    Role.NOTICE: "dialog",
}

# Keywords that imply a role when found in a class, id, ARIA role or label, or custom element name.
ROLE_WORDS = {
    Role.CONTENT: "article content entry main post story prose",
    Role.HEADER: "header masthead logo topbar",
    Role.FOOTER: "footer foot copyright colophon legal",
    Role.MENU: "nav navbar navigation topnav menu menubar breadcrumb crumb pagination toolbar",
    Role.SIDEBAR: "sidebar aside side widget related recommended popular trending complementary",
    Role.FORM: "form search login signup newsletter subscribe",
    Role.NOTICE: "notice cookie consent gdpr alert popup modal dialog overlay paywall disclaimer",
    Role.SHARING: "share sharing social",
    Role.ADVERT: "ad advert advertisement advertising sponsor sponsored promo banner adsbygoogle",
    Role.COMMENTS: "comment reply replies respond response discussion disqus",
}


def _invert_word_table[T](table: dict[T, str]) -> dict[str, T]:
    return {word: key for key, words in table.items() for word in words.split()}


_TAG_ROLES = _invert_word_table(ROLE_TAGS)
_WORD_ROLES = _invert_word_table(ROLE_WORDS) | {"contentinfo": Role.FOOTER}
_TAG_KINDS = _invert_word_table(_KIND_TAGS) | dict.fromkeys(_TAG_ROLES, Kind.BOX)

# Elements whose content is not rendered as text.
_SKIPPED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas audio video select textarea"
    " button".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})

# Open elements that a start tag implicitly closes, innermost first. Any block closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names such as "no-ads" or "tag-social" describe an element's state or topic, not its role.
_STATE_NAME = re.compile(r"(?<!\S)(no|has|with|without|tag|category)[-_]\S*")
# Suffixes allowed after a role keyword, as in "ads" or "commentlist".
_NAME_SUFFIX = re.compile(
    r"s?(area|bar|block|box|container|list|section|slot|unit|wrap(per)?)?$"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Tree:
    """A parsed page with nodes in document order (preorder). Node 0 is the root, with parent -1.

    Attributes:
        nodes: One ``(parent, kind, role, chars, link_chars, label)`` tuple per node. Character
            counts cover only the node's own text. The label is 1, 0, or -1 if unlabelled.
        texts: Text of each leaf, keyed by node index, with whitespace collapsed to single spaces.
    """

    nodes: list[tuple[int, int, int, int, int, int]]
    texts: dict[int, str] = field(default_factory=dict)
    title: str = ""


@lru_cache(maxsize=10_000)
def _infer_role(names: str) -> Role:
    words = (word.lower() for word in _NAME_WORD.findall(_STATE_NAME.sub("", names)))
    roles = (
        _WORD_ROLES.get(word) or _WORD_ROLES.get(_NAME_SUFFIX.sub("", word))
        for word in words
    )
    return max(filter(None, roles), default=Role.NONE)


def _is_role_attribute(tag: str, attribute: str, value: str) -> bool:
    """Return whether an attribute describes the element's role rather than its topic."""
    if attribute == "id":
        return _TAG_KINDS.get(tag) not in (Kind.TITLE, Kind.HEADING)
    if attribute == "aria-label":
        return value.count(" ") < 2
    return attribute in ("class", "role")


@dataclass(slots=True)
class _OpenElement:
    """An element awaiting its end tag. ``inner`` counts nested same-tag elements not on the stack."""

    tag: str
    node: int
    shown: bool
    inner: int = 0


class _TreeBuilder:
    def __init__(self):
        self._tree = Tree([(-1, Kind.PAGE, Role.NONE, 0, 0, -1)])
        self._open = [_OpenElement("", 0, True)]
        self._open_tags = Counter()
        self._text = []
        self._link_chars = 0
        self._link_depth = 0

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr"):
                self.text(" ")
            return
        kind = _TAG_KINDS.get(tag)
        role = self._role_by_tag(tag)
        is_visible = tag not in _SKIPPED_TAGS or attributes.endswith("/")
        label = None
        for name, value in markup.parse_attributes(attributes):
            if _is_role_attribute(tag, name, value):
                role = max(role, _infer_role(value))
            elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
                is_visible = False
            elif name == "href" and tag == "a":
                self._link_depth = len(self._open)
            elif name == LABEL_ATTRIBUTE:
                label = int(value != "0")

        if kind:
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._open[-1].tag == implied_tag:
                    self._close()
        if kind or not is_visible or role == Role.ADVERT or role and "-" in tag:
            self._start(tag, kind or Kind.BOX, role, is_visible, label)
        elif tag == self._open[-1].tag:
            self._open[-1].inner += 1

    def end_tag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open[-1].inner and tag == self._open[-1].tag:
            self._open[-1].inner -= 1
        elif self._open_tags.get(tag):
            while self._close() != tag:
                pass
        elif tag in ("p", "br"):
            self.text(" ")

    def text(self, text: str) -> None:
        if self._open[-1].shown:
            self._text.append(text)
            if self._link_depth:
                self._link_chars += len(text)
        elif self._open[-1].tag == "title" and not self._tree.title:
            self._tree.title = " ".join(text.split())

    def finish(self) -> Tree:
        self._end_text()
        return self._tree

    def _role_by_tag(self, tag: str) -> Role:
        # The HTML standard represents user comments as articles nested in the parent article.
        if tag == "article" and self._open_tags[tag]:
            return Role.COMMENTS
        return _infer_role(tag) if "-" in tag else _TAG_ROLES.get(tag, Role.NONE)

    def _add(
        self, kind: int, role: int, chars: int, link_chars: int, label: int | None
    ) -> int:
        nodes = self._tree.nodes
        parent = self._open[-1].node
        label = nodes[parent][-1] if label is None else label
        nodes.append((parent, kind, role, chars, link_chars, label))
        return len(nodes) - 1

    def _start(
        self, tag: str, kind: int, role: int, is_visible: bool, label: int | None
    ) -> None:
        node = self._open[-1].node
        if is_visible := is_visible and self._open[-1].shown:
            self._end_text()
            node = self._add(kind, role, 0, 0, label)
        self._open.append(_OpenElement(tag, node, is_visible))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        if self._open[-1].shown:
            self._end_text()
        tag = self._open.pop().tag
        self._open_tags[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_text(self) -> None:
        if not self._text:
            return
        if text := " ".join("".join(self._text).split()):
            link_chars = min(self._link_chars, len(text))
            self._tree.texts[
                self._add(Kind.TEXT, Role.NONE, len(text), link_chars, None)
            ] = text
        self._text, self._link_chars = [], 0


def parse(html: str) -> Tree:
    """Parse HTML into a ``Tree`` without recursion, tolerating any malformed markup."""
    builder = _TreeBuilder()
    markup.scan_html(html, builder)
    return builder.finish()
