"""Extract visible text, title and links from HTML in a single pass, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

# Elements that start a new line.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary "
    "table td th title tr ul".split()
)

# Unterminated constructs match to the end of the page, so the regex never rescans the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|template)(?![^\s/>]).*?(?:</\1\s*>|\Z)
      | (/?[a-z][^\s/>]*+) ((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
      | [!?/][^>]*+>?
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HREF_PATTERN = re.compile(r"""(?i)\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""")
_DECIMAL_ENTITY_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(frozen=True)
class Page:
    text: str
    title: str | None
    links: list[str]


def parse_html(markup: str) -> Page:
    """Parse HTML into a ``Page`` with one line of text per block element.

    Entities are unescaped and whitespace is collapsed. Link URLs are not resolved or normalised.
    """
    leading_text, *parts = _MARKUP_PATTERN.split(markup)
    blocks, title, links = [[leading_text]], None, []
    for tag, attributes, text in zip(
        parts[1::4], parts[2::4], parts[3::4], strict=True
    ):
        tag = (tag or "").lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            blocks.append([])
        if tag == "title" and title is None:
            title = _normalise_text(text)
        if tag == "a" and (href_match := _HREF_PATTERN.search(attributes)):
            links.append(_unescape_entities(href_match[href_match.lastindex]))
        blocks[-1].append(text)
    lines = map(_normalise_text, filter(None, map("".join, blocks)))
    return Page("\n".join(filter(None, lines)), title, links)


def _normalise_text(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _unescape_entities(text: str) -> str:
    """Unescape HTML entities, truncating decimal references to eight significant digits.

    Python rejects integer strings with thousands of digits; eight already exceed any code point.
    """
    return html.unescape(
        _DECIMAL_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )
