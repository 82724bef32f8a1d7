"""Split a page's visible text into blocks and classify each by its markup. Malformed HTML is tolerated."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Container
from itertools import accumulate
from typing import NamedTuple

FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)
MAX_LINK_SHARE = 0.8
MIN_ARTICLE_SHARE = 0.25

# Raw elements contain no markup, void elements have no content, and inline elements don't start a block.
RAW_TAGS = "script|style|title|textarea|noscript|iframe|noframes"
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big button cite code data del dfn em font i img input ins kbd label mark nobr q rp rt "
    "ruby s samp small span strike strong sub sup svg time tt u var wbr".split()
)
# Tags and class, id or role keywords that identify boilerplate or main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav object select svg template video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert alertdialog aside banner breadcrumb breadcrumbs "
    "comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog discussion foot "
    "footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply search share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
CONTENT_KEYWORDS = frozenset(
    "article articlebody content entry main post story".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

TOKEN_PATTERN = re.compile(
    rf"""((?:[^<]++|<(?![a-z/!?]))++)
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <({RAW_TAGS})(?=[\s/>]).*?(?:</\2(?=[\s/>])[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Class names such as `has-sidebar` and `comments-open` describe the surrounding layout, not the element itself.
LAYOUT_MODIFIER_PATTERN = re.compile(
    r"(?:^|[-_])(?:has|with|no|category|tag)[-_]|[-_](?:open|closed|enabled|disabled)$"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class Block(NamedTuple):
    text: str
    region: int


def parse_blocks(page: str) -> list[Block]:
    """Return the text blocks in document order.

    Each is labelled `FURNITURE` (boilerplate), `ARTICLE` or, if the page doesn't mark its article, `UNMARKED`.
    """
    parser = _parse_html(page)
    if parser.headline_region < MAIN and (wrapper_ids := _frames(parser)):
        parser = _parse_html(page, wrapper_ids)

    region_sizes = Counter()
    for text, region in parser.blocks:
        region_sizes[region] += len(text)
    min_size = MIN_ARTICLE_SHARE * (region_sizes.total() - region_sizes[FURNITURE])
    for min_region, size in (
        (ARTICLE, region_sizes[ARTICLE]),
        (MAIN, region_sizes[ARTICLE] + region_sizes[MAIN]),
    ):
        if size and (size >= min_size or parser.headline_region >= min_region):
            return [
                Block(text, ARTICLE if region >= min_region else FURNITURE)
                for text, region in parser.blocks
            ]
    body_span = _find_headline_container(parser)
    return [
        Block(text, min(region, UNMARKED) if index in body_span else FURNITURE)
        for index, (text, region) in enumerate(parser.blocks)
    ]


def _parse_html(page: str, wrapper_ids: Container[int] = ()) -> _BlockParser:
    parser = _BlockParser(wrapper_ids)
    for text, _, closing_slash, tag, attributes in TOKEN_PATTERN.findall(page):
        if text:
            parser.add_text(text)
        elif closing_slash:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.finish()
    return parser


def _frames(parser: _BlockParser) -> set[int]:
    """Return the element numbers of content wrappers that were misclassified as boilerplate.

    These contain a marked article's headline and a large share of the page's text. Examples are a layout
    named `sidebar-right`, a form around the whole page, and an unclosed header.
    """
    offsets = [0, *accumulate(len(text) for text, _ in parser.blocks)]
    min_size = MIN_ARTICLE_SHARE * offsets[-1]
    return {
        number
        for number, span in parser.doubtful.items()
        if offsets[span.stop] - offsets[span.start] > min_size
    }


def _find_headline_container(parser: _BlockParser) -> range:
    """Return the block range of the headline's innermost ancestor that contains most of the non-boilerplate text."""
    offsets = [
        0,
        *accumulate(
            len(text) * (region != FURNITURE) for text, region in parser.blocks
        ),
    ]
    spans = (
        span
        for span in parser.around_headline
        if 2 * (offsets[span.stop] - offsets[span.start]) > offsets[-1]
    )
    return next((span for span in spans if len(span) > 2), range(len(parser.blocks)))


class _Element(NamedTuple):
    tag: str
    attributes: str
    region: int
    first_block: int
    number: int = 0
    # Depth of the innermost content container (this element or an ancestor) that is classified as boilerplate.
    buried_depth: int = 0


class _BlockParser:
    """Tracks open elements and collects the text between block boundaries.

    Boilerplate tags and keywords are ignored on elements whose numbers are in `wrapper_ids`.
    """

    def __init__(self, wrapper_ids: Container[int]) -> None:
        self.blocks: list[tuple[str, int]] = []
        self.headline_region = FURNITURE
        # Block ranges of the first headline's ancestors, innermost first, each extended over matching later siblings.
        self.around_headline: list[range] = []
        # Block ranges of boilerplate elements that wrap content with a headline, keyed by element number.
        self.doubtful: dict[int, range] = {}
        self._frames = wrapper_ids
        self._elements = 0
        self._doubtful_depth = 0
        self._headline_depth: int | None = None
        self._last_around: tuple[int, str, str] | None = None
        self._stack = [_Element("", "", UNMARKED, 0)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._region = FURNITURE

    def add_text(self, text: str) -> None:
        region = self._stack[-1].region
        if region == FURNITURE and self._region != FURNITURE:
            return
        if region != FURNITURE and self._region == FURNITURE:
            self.end_block()
        self._region = max(self._region, region)
        self._pieces.append(
            html.unescape(NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text))
            if "&" in text
            else text
        )
        if self._open["a"]:
            self._linked += len(text.strip())

    def end_block(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            is_link_dense = (
                self._region < ARTICLE and self._linked > MAX_LINK_SHARE * len(text)
            )
            self.blocks.append((text, FURNITURE if is_link_dense else self._region))
        self._pieces, self._linked, self._region = [], 0, FURNITURE

    def open(self, tag: str, attributes: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
            parent = self._stack[-1].tag
            if (parent == "p" and tag != "br") or (
                parent == tag and tag in ("li", "td", "th", "tr", "dd", "dt")
            ):
                self.close(parent)
        elif tag == "a":
            self.close(tag)
        if (
            tag in VOID_TAGS
            or attributes.endswith(('"/', "'/", " /"))
            or attributes == "/"
        ):
            return
        self._elements += 1
        words = _extract_attribute_words(tag, attributes) if attributes else set()
        if self._elements in self._frames:
            region = self._region_of(
                "div" if tag in BOILERPLATE_TAGS else tag, words - BOILERPLATE_KEYWORDS
            )
        else:
            region = self._region_of(tag, words)
        is_suppressed_content = region == FURNITURE and _is_content_container(
            tag, words
        )
        suppressed_depth = (
            len(self._stack) if is_suppressed_content else self._stack[-1].buried_depth
        )
        if tag == "h1":
            self._doubtful_depth = max(self._doubtful_depth, suppressed_depth)
            self.headline_region = max(self.headline_region, region)
            if self._headline_depth is None and region != FURNITURE:
                self._headline_depth = len(self._stack)
        self._stack.append(
            _Element(
                tag,
                attributes,
                region,
                len(self.blocks),
                self._elements,
                suppressed_depth,
            )
        )
        self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag not in INLINE_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._pop(tag)

    def finish(self) -> None:
        self.end_block()
        while len(self._stack) > 1:
            self._pop()

    def _pop(self, closing_tag: str = "") -> str:
        tag, attributes, region, first_block, number, _ = self._stack.pop()
        self._open[tag] -= 1
        if len(self._stack) == self._doubtful_depth:
            self._doubtful_depth -= 1
            is_explicit_boilerplate = (
                tag == closing_tag and tag in BOILERPLATE_TAGS and tag != "form"
            )
            if region == FURNITURE and not is_explicit_boilerplate:
                self.doubtful[number] = range(first_block, len(self.blocks))
        signature = (len(self._stack), tag, attributes)
        if len(self._stack) < (self._headline_depth or 0):
            self._headline_depth, self._last_around = len(self._stack), signature
            self.around_headline.append(range(first_block, len(self.blocks)))
        elif signature == self._last_around:
            self.around_headline[-1] = range(
                self.around_headline[-1].start, len(self.blocks)
            )
        return tag

    def _region_of(self, tag: str, words: set[str]) -> int:
        parent_region = self._stack[-1].region
        if tag in ("html", "body"):
            return UNMARKED
        if tag == "main":
            return max(parent_region, MAIN)
        is_header = tag == "header" or (
            "header" in words and (parent_region == ARTICLE or words & CONTENT_KEYWORDS)
        )
        if (
            parent_region >= MAIN
            and is_header
            and words & BOILERPLATE_KEYWORDS <= {"header"}
            and "" not in words
        ):
            return parent_region
        if (
            tag in BOILERPLATE_TAGS
            or "" in words
            or not BOILERPLATE_KEYWORDS.isdisjoint(words)
        ):
            return FURNITURE
        if parent_region == FURNITURE:
            # Some sites wrap the whole page in one form.
            boilerplate_ancestors = (
                element.tag for element in self._stack if element.region == FURNITURE
            )
            return (
                ARTICLE
                if tag == "article" and next(boilerplate_ancestors) == "form"
                else FURNITURE
            )
        if tag == "article":
            return ARTICLE
        return (
            max(parent_region, MAIN)
            if _is_content_container(tag, words)
            else parent_region
        )


def _is_content_container(tag: str, words: set[str]) -> bool:
    if CONTENT_KEYWORDS.isdisjoint(words) or not BOILERPLATE_KEYWORDS.isdisjoint(words):
        return tag == "article"
    return (
        tag not in INLINE_TAGS
        and tag not in HEADING_TAGS
        and tag not in BOILERPLATE_TAGS
        and tag != "p"
    )


def _extract_attribute_words(tag: str, attributes: str) -> set[str]:
    """Return the words in an element's class, id, role and itemprop, plus an empty string if it is hidden.

    Heading ids are skipped because they repeat the heading's own text, as in `related-work`.
    """
    words = set()
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in ("class", "role", "itemprop") or (
            name == "id" and tag not in HEADING_TAGS
        ):
            tokens = (
                token
                for token in value.strip("\"'").split()
                if not LAYOUT_MODIFIER_PATTERN.search(token)
            )
            words.update(
                word.lower()
                for token in tokens
                for word in NAME_WORD_PATTERN.findall(token)
            )
        elif name == "hidden" or (
            name == "style" and HIDDEN_STYLE_PATTERN.search(value)
        ):
            words.add("")
    return words
