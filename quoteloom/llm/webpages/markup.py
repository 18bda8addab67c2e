"""A linear-time HTML tokenizer.

An unclosed comment, tag or quoted value extends to the end of the page, as it does in a browser,
so a match never fails once it has started. By contrast, `html.parser` rescans the rest of the page for
each unclosed tag, so a few kilobytes of malformed markup can stall a task for minutes.
"""

import html
import re
from collections.abc import Iterator

START, END, TEXT = "start", "end", "text"

_MARKUP = re.compile(
    r"""<(?:
        (?P<closing>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
        | !-- (?:-?>|.*?(?:--!?>|\Z))
        | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?""", re.ASCII
)
# Inside raw text elements, only the matching end tag is treated as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Python rejects integer strings with thousands of digits, which would not be valid code points anyway.
_OVERLONG_CHAR_REF = re.compile(r"&#\d{100,};?")


def tokenize_html(page: str) -> Iterator[tuple[str, str, str]]:
    """Yield (`START`, tag, raw attributes), (`END`, tag, "") and (`TEXT`, decoded text, "") in document order."""
    position = 0
    while match := _MARKUP.search(page, position):
        if position < match.start():
            yield TEXT, _decode_entities(page[position : match.start()]), ""
        position = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        attributes = match["attributes"]
        if not match["closing"]:
            yield START, tag, attributes
        if match["closing"] or _is_self_closing(attributes):
            yield END, tag, ""
        elif tag in _RAW_TEXT_ENDS:
            end_tag = _RAW_TEXT_ENDS[tag].search(page, position)
            position = end_tag.start() if end_tag else len(page)
            yield TEXT, _decode_entities(page[match.end() : position]), ""
    yield TEXT, _decode_entities(page[position:]), ""


def parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse a start tag's attributes, keyed by lowercase name. Duplicates keep the first value."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attributes))
    }


def _is_self_closing(attributes: str) -> bool:
    """Return True for `<svg/>` and `<a id="x"/>`, but not for `<a href=/news/>`, whose slash belongs to the value."""
    return attributes.endswith("/") and attributes[-2:-1] in "\"' \t\r\n"


def _decode_entities(text: str) -> str:
    return html.unescape(_OVERLONG_CHAR_REF.sub("�", text)) if "&" in text else text
