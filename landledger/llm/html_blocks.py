"""Split an HTML page into blocks of visible text, tolerating malformed markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

# Regions inferred from the enclosing markup, from least (boilerplate) to most likely main content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
# Boilerplate that may still contain an article: some sites wrap the whole page in a form.
_FORM = -1

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
    | (script|style|title|textarea|noscript|template|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)
    | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
    | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
# Block boundaries, void elements, and elements implicitly closed by a sibling with the same tag.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main menu nav ol p pre section
    summary table td th tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_AUTO_CLOSE_TAGS = frozenset("a dd dt li option td th tr".split())
# Tags and class, id or role keywords that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav select svg".split()
)
_BOILERPLATE_NAMES = re.compile(
    r"""(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?
    |complementary|consent|contentinfo|cookies?|footer|header|masthead|menu|nav|navbar|navigation
    |newsletter|notice|popup|promo|related|share|sidebar|social|sponsor\w*|subscribe)(?![a-z])""",
    re.VERBOSE,
)
_ARTICLE_NAMES = re.compile(
    r"(?<![\w-])(?:article|entry|post|story)[-_]?(?:body|content|text)\b"
)
# Layout modifiers such as ``has-sidebar`` describe siblings or children, not the element itself.
_LAYOUT_NAMES = re.compile(
    r"(?<![a-z])(?:has|with|without|no)[-_]\S*|\blayout-sidebar-\S+"
)
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_ATTRIBUTE_PREFILTER = re.compile(
    "|".join([*_NAMING_ATTRIBUTES, "hidden", "style"]), re.IGNORECASE
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Block(NamedTuple):
    # Space-separated block-level tags since the previous block, e.g. ``</p> <div>``.
    tags: str
    text: str
    region: int


def blocks(page: str) -> Iterator[Block]:
    """Yield text blocks in document order, followed by an empty block with the trailing tags.

    HTML entities are decoded and whitespace is collapsed. Outside an article, blocks with high
    link density are classified as boilerplate.
    """
    stack = _OpenElements()
    tags = []
    fragments = []
    link_chars = 0
    region = UNMARKED
    parts = _MARKUP.split(page) + [None, "/", "body", ""]
    for text, _, closing, tag, attributes in zip(*[iter(parts)] * 5):
        if text and (fragments or not text.isspace()):
            if not fragments or region == FURNITURE != stack.region:
                fragments = []
                link_chars = 0
                region = stack.region
            if stack.region != FURNITURE or region == FURNITURE:
                fragments.append(html.unescape(text))
                link_chars += len(text) if stack.n_open["a"] else 0
        if tag is None:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            if visible_text := " ".join("".join(fragments).split()):
                is_menu = region != ARTICLE and link_chars > 0.7 * len(visible_text)
                yield Block(
                    " ".join(tags), visible_text, FURNITURE if is_menu else region
                )
                tags = []
            fragments = []
            tags.append(f"<{closing}{tag}>")
        if closing:
            stack.close(tag)
        elif tag not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            stack.open(tag, attributes)
    yield Block(" ".join(tags), "", FURNITURE)


class _OpenElements:
    """Stack of open HTML elements that tracks the ``region`` at the current parse position."""

    def __init__(self) -> None:
        self.region = self._declared = UNMARKED
        self.n_open: Counter[str] = Counter()
        self._outer: list[tuple[str, int]] = []

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        if tag in _AUTO_CLOSE_TAGS and self._outer and self._outer[-1][0] == tag:
            self.close(tag)
        declared_region = self._region_of(tag, attributes)
        self._outer.append((tag, self._declared))
        self.n_open[tag] += 1
        self._enter(declared_region)

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element, if any, along with its unclosed descendants."""
        closed_tag = None
        while self.n_open[tag] and closed_tag != tag:
            closed_tag, declared_region = self._outer.pop()
            self.n_open[closed_tag] -= 1
            self._enter(declared_region)

    def _enter(self, declared_region: int) -> None:
        self._declared = declared_region
        self.region = FURNITURE if declared_region == _FORM else declared_region

    def _region_of(self, tag: str, attributes: str) -> int:
        if tag in ("html", "body"):
            return self.region
        names, is_hidden = _parse_attributes(attributes) if attributes else ("", False)
        if is_hidden:
            return FURNITURE
        if tag == "main":
            return max(MAIN, self.region)
        if tag == "h1" and self._outer[-1:] == [("header", ARTICLE)]:
            return ARTICLE
        if self._declared == FURNITURE or tag in _BOILERPLATE_TAGS:
            return FURNITURE
        if tag == "article":
            # Article classes often list arbitrary topics, which could match boilerplate keywords.
            return FURNITURE if re.search(r"\bcomment\b", names) else ARTICLE
        if names and _BOILERPLATE_NAMES.search(names):
            return FURNITURE
        if tag == "form":
            return _FORM
        return ARTICLE if names and _ARTICLE_NAMES.search(names) else self._declared


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's normalized names (``adSlot`` -> ``ad-slot``) and whether it is hidden."""
    if not _ATTRIBUTE_PREFILTER.search(attributes):
        return "", False
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in _NAMING_ATTRIBUTES)
    is_hidden = "hidden" in values or bool(
        _INVISIBLE_STYLE.search(values.get("style", ""))
    )
    return (
        _LAYOUT_NAMES.sub("", _CAMEL_CASE_BOUNDARY.sub("-", names).lower()),
        is_hidden,
    )
