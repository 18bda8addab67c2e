"""Split a page into leaf blocks (the text between block-level tags) and extract their features."""

import re
from collections import Counter
from dataclasses import dataclass
from itertools import filterfalse
from typing import NamedTuple

from quoteloom.llm.webpages.markup import END, START, parse_attributes, tokenize_html
from quoteloom.llm.workers import BoundedCache

# HTML tag categories.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr"},
}
_IMPLICITLY_CLOSED_BY |= dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords used to infer an element's role from its tag name or its class, id or role attribute.
_ROLE_KEYWORDS = {
    "comments": "comment comments reply replies respond responses discussion disqus",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "notice": "cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup paywall",
    "links": "share sharing social related recommended popular trending tags pagination pager",
    "nav": "nav navbar navigation menu breadcrumb breadcrumbs crumbs toolbar",
    "aside": "aside side sidebar widget rail complementary",
    "footer": "footer foot contentinfo copyright legal colophon",
    "header": "header masthead banner topbar",
    "form": "form search login",
    "content": "article main content post entry story body text prose",
}
_ROLE_BY_KEYWORD = {
    word: role for role, words in _ROLE_KEYWORDS.items() for word in words.split()
}
_BOILERPLATE_ROLES = frozenset(
    f"role {role}" for role in _ROLE_KEYWORDS if role != "content"
)
_CONTENT_MARKERS = frozenset({"in article", "in main", "role content"})
_BOILERPLATE_PHRASE = re.compile(
    r"©|cookie|copyright|privacy|subscribe|newsletter|sign up|log in|advertis|sponsored|read more"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")

# In a class such as `has-sidebar`, the role applies to a descendant rather than the element itself.
_CLASS_MODIFIERS = {"has", "with", "no", "tag", "category"}
# Generated names such as `css-1ad3f` only match role keywords by accident.
_GENERATED_NAME = re.compile("[0-9][a-wyzA-Z]")


class Block(NamedTuple):
    """A leaf block. `marked_main` is true if the page's markup identifies it as article content."""

    text: str
    features: list[str]
    marked_main: bool


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    # The tag that closes this element: the enclosing block's for an inline element, otherwise its own.
    ends_with: str
    parent: "_Element | None"
    ancestry: frozenset[str]
    nearest_role: str
    unread: bool
    first_block: int
    end_block: float = float("inf")
    prose: float = 0


class _TagProperties(NamedTuple):
    """Element properties parsed from a start tag."""

    roles: list[str]
    hidden: bool
    links: bool


def _parse_tag_properties(start_tag: str) -> _TagProperties:
    tag, _, raw_attributes = start_tag.partition(" ")
    attributes = {} if tag in ("html", "body") else parse_attributes(raw_attributes)
    names = " ".join(
        [tag, *(attributes.get(name, "") for name in ("class", "id", "role"))]
    )
    semantic_names = filterfalse(_GENERATED_NAME.search, names.split())
    word_sets = (
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in semantic_names
    )
    matched_roles = {
        _ROLE_BY_KEYWORD.get(word)
        for words in word_sets
        if not words & _CLASS_MODIFIERS
        for word in words
    }
    hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return _TagProperties(
        [role for role in _ROLE_KEYWORDS if role in matched_roles],
        hidden,
        "href" in attributes,
    )


_tag_properties_cache = BoundedCache(_parse_tag_properties, capacity=50_000)


class _BlockParser:
    """HTML parser that tracks open elements and, like a browser, tolerates missing or unmatched end tags."""

    def __init__(self):
        self.current = _Element("", "", None, frozenset(), "none", False, 0)
        self.open_tags = Counter()
        self.title = ""
        self.in_link = False
        self.pieces, self.linked_chars = [], 0
        self.leaves: list[tuple[str, float, _Element]] = []

    def read(self, html: str) -> None:
        for kind, value, attributes in tokenize_html(html):
            if kind == START:
                self._start(value, _tag_properties_cache[f"{value} {attributes}"])
            elif kind == END:
                self._end(value)
            else:
                self._add_text(value)
        while self.current.parent:
            self._end(self.current.tag)
        self._end_leaf()

    def _start(self, tag: str, properties: _TagProperties) -> None:
        if is_block := tag in _BLOCK_TAGS or "-" in tag:
            self._end_leaf()
            while tag in _IMPLICITLY_CLOSED_BY.get(self.current.ends_with, ()):
                self._end(self.current.ends_with)
        elif tag == "a":
            self.in_link = properties.links
        elif tag == "br":
            self._add_text(" ")
        # Skip inline ads here, since they do not form a separate block that the model could reject.
        is_inline_ad = not is_block and "advert" in properties.roles
        skip_text = (
            self.current.unread
            or tag in _SKIPPED_TAGS
            or properties.hidden
            or is_inline_ad
        )
        if tag not in _VOID_TAGS and (is_block or skip_text):
            self._open(
                tag,
                tag if is_block or tag in _SKIPPED_TAGS else self.current.ends_with,
                properties.roles,
                skip_text,
            )

    def _open(
        self, tag: str, closing_tag: str, roles: list[str], skip_text: bool
    ) -> None:
        parent = self.current
        # Distinguish article headers from site headers.
        scope = (
            "article "
            if "in article" in parent.ancestry
            else "main " if "role content" in parent.ancestry else ""
        )
        features = {
            f"in {tag if tag in _BLOCK_TAGS else 'div'}",
            *(f"role {scope * (role == 'header')}{role}" for role in roles),
        }
        ancestry = (
            parent.ancestry
            if features <= parent.ancestry
            else parent.ancestry | features
        )
        nearest_role = roles[0] if roles else parent.nearest_role
        self.current = _Element(
            tag,
            closing_tag,
            parent,
            ancestry,
            nearest_role,
            skip_text,
            len(self.leaves),
        )
        self.open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a" and tag not in _BLOCK_TAGS
        while self.open_tags[tag]:
            self._end_leaf()
            closed, self.current = self.current, self.current.parent
            closed.end_block = len(self.leaves)
            self.open_tags[closed.tag] -= 1
            if closed.tag == tag:
                break

    def _add_text(self, data: str) -> None:
        if not self.current.unread:
            self.pieces.append(data)
            self.linked_chars += len(data.strip()) * self.in_link
        elif self.current.tag == "title":
            self.title = self.title or " ".join(data.split())

    def _end_leaf(self) -> None:
        if self.pieces and not self.current.unread:
            if text := " ".join("".join(self.pieces).split()):
                self.leaves.append(
                    (text, min(1.0, self.linked_chars / len(text)), self.current)
                )
            self.pieces, self.linked_chars = [], 0


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the visible blocks in page order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(html)

    containers = [element.parent or element for *_, element in parser.leaves]
    for (text, link_density, element), container in zip(parser.leaves, containers):
        content_score = (
            len(text)
            * (1 - link_density)
            * (1 if _is_outside_boilerplate(element) else 0.01)
        )
        container.prose += content_score
        (container.parent or container).prose += content_score / 2
    top_container = max(
        (*containers, *(node.parent or node for node in containers)),
        key=lambda node: node.prose,
        default=None,
    )
    content_markers = _CONTENT_MARKERS & set().union(
        *{
            element.ancestry
            for *_, element in parser.leaves
            if _is_outside_boilerplate(element)
        }
    )

    blocks = []
    for index, ((text, link_density, element), container) in enumerate(
        zip(parser.leaves, containers)
    ):
        position = (
            "before"
            if index < top_container.first_block
            else "within" if index < top_container.end_block else "after"
        )
        features = [
            *element.ancestry,
            f"tag {element.tag}",
            f"nearest {element.nearest_role}",
            f"suspected {not _is_outside_boilerplate(element)}",
            *(f"others are {marker}" for marker in content_markers - element.ancestry),
            f"{position} the densest element",
            f"container prose {round(3 * container.prose / max(1, top_container.prose))}",
            f"words {min(7, text.count(' ').bit_length())}",
            f"links {round(3 * link_density)}",
            f"sentence {text[-1] in '.!?。'}",
            f"in the title {len(text) > 8 and (parser.title.startswith(text) or parser.title.endswith(text))}",
            f"stock phrase {len(text) < 300 and bool(_BOILERPLATE_PHRASE.search(text.lower()))}",
        ]
        blocks.append(
            Block(
                text,
                features,
                "in article" in element.ancestry and _is_outside_boilerplate(element),
            )
        )
    return blocks


def _is_outside_boilerplate(element: _Element) -> bool:
    return _BOILERPLATE_ROLES.isdisjoint(element.ancestry)
