"""Tokenize HTML into tags and text.

The standard library parser can raise or take quadratic time on malformed markup, and it differs
between patch releases. Crawled pages hit all of these cases, so this module uses a single regex.
"""

import re
from html import unescape
from typing import Protocol

_MARKUP = re.compile(
    r"""<(?:
        (/?) ([a-zA-Z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
        | !-- (?: -?> | .*? (?: --!?> | \Z) )
        | [!?/] [^>]*+ >?
    )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")

# The content of these elements is raw text up to the matching end tag.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea")
}

# Out-of-range character references decode to U+FFFD, but int() rejects thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Handler(Protocol):
    """Callbacks that receive HTML tokens in document order. Tag names are lowercase."""

    def start_tag(self, tag: str, attributes: str) -> None:
        """Handle a start tag and its unparsed attribute string."""

    def end_tag(self, tag: str) -> None:
        """Handle an end tag, which might not match an open element."""

    def text(self, text: str) -> None:
        """Handle text whose character references have been decoded."""


def parse_attributes(raw_attributes: str) -> list[tuple[str, str]]:
    """Parse a start tag's attributes into (lowercase name, value) pairs."""
    return [
        (name.lower(), value.strip("\"'"))
        for name, value in _ATTRIBUTE.findall(raw_attributes)
    ]


def scan_html(html: str, handler: Handler) -> None:
    """Pass tags and text to ``handler``, skipping comments and declarations."""
    html = _OVERLONG_REFERENCE.sub(
        "\N{REPLACEMENT CHARACTER}", html.removeprefix("\N{BOM}")
    )
    pos = 0
    while match := _MARKUP.search(html, pos):
        if match.start() > pos:
            handler.text(unescape(html[pos : match.start()]))
        pos, (closing, tag, raw_attributes) = match.end(), match.groups()
        if closing:
            handler.end_tag(tag.lower())
        elif tag:
            handler.start_tag(tag := tag.lower(), raw_attributes)
            if tag in _RAW_TEXT_ENDS and not raw_attributes.endswith("/"):
                end = _RAW_TEXT_ENDS[tag].search(html, pos).start()
                handler.text(unescape(html[pos:end]))
                pos = end
    handler.text(unescape(html[pos:]))
