"""Parse HTML into leaf text blocks and extract structural and text features for each block."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Block-level elements, void elements, and elements whose content is not rendered as text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Semantic roles and the keywords that indicate them in a tag name or a class, id or role attribute.
CONTENT = "content"
_ROLE_KEYWORDS = {
    CONTENT: "article articlebody body content entry main post story text",
    "menu": "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination tags toc toolbar topbar",
    "header": "banner header logo masthead",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular recommended related share sharing side sidebar social teaser widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "advert": "ad ads adsense advert advertisement advertising adverts promo sponsor sponsored",
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
}
_ROLE_BY_KEYWORD = {
    keyword: role
    for role, keywords in _ROLE_KEYWORDS.items()
    for keyword in keywords.split()
}
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS = re.compile(r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*")
# Eight digits already exceed the Unicode range, and Python refuses to parse integers with thousands of digits.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class BlockElement:
    """A block-level element spanning the page's text blocks from index ``first`` to ``beyond`` (exclusive)."""

    tag: str
    parent: BlockElement | None
    purposes: frozenset[str]
    first: int
    beyond: float = float("inf")
    tags: frozenset[str] = frozenset()
    inherited: frozenset[str] = frozenset()


@dataclass(frozen=True)
class TextBlock:
    """A run of text between block boundaries, with character references decoded and whitespace collapsed."""

    text: str
    link_share: float
    box: BlockElement


@dataclass
class Page:
    title: str = ""
    boxes: list[BlockElement] = field(
        default_factory=lambda: [BlockElement("html", None, frozenset(), 0)]
    )
    blocks: list[TextBlock] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse HTML leniently, roughly as a browser would, tolerating unclosed and unmatched tags at any depth."""
    parser = _BlockParser()
    # The suffix closes any truncated comment or tag, which would otherwise be parsed as text.
    parser.feed(
        _LONG_REFERENCE.sub(r"&#\1", html.removeprefix("\ufeff")) + "<!--'\"-->"
    )
    parser.close()
    parser.end_block()
    _propagate_tags_and_roles(parser.page)
    return parser.page


def block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each text block."""
    root = _find_content_root(page)
    title = page.title.strip()
    has_content_markup = any(
        CONTENT in element.purposes and element.inherited == {CONTENT}
        for element in page.boxes
    )
    features = []
    for index, block in enumerate(page.blocks):
        element, text = block.box, block.text
        if element.inherited - {CONTENT}:
            region = "aside"
        else:
            region = (
                "content"
                if element.inherited
                else "outside" if has_content_markup else "unknown"
            )
        position = (
            "before"
            if index < root.first
            else "after" if index >= root.beyond else "inside"
        )
        in_root_parent = (
            root.parent is None or root.parent.first <= index < root.parent.beyond
        )
        local_features = [
            f"tag={element.tag}",
            f"words={min((text.count(' ') + 1).bit_length(), 7)}",
            f"links={round(2 * block.link_share)}",
            f"sentence={text[-1] in '.!?。'}",
            f"core={position},{in_root_parent}",
            f"title={element.tag == 'h1' and text[:30] in title}",
            f"copyright={'©' in text}",
        ]
        ancestor_features = [
            *(f"in={tag}" for tag in element.tags),
            *(f"for={role}" for role in element.inherited),
        ]
        features.append(
            [
                region,
                *ancestor_features,
                *local_features,
                *(f"{region},{name}" for name in local_features),
            ]
        )
    return features


def _propagate_tags_and_roles(page: Page) -> None:
    """Propagate tags and roles to descendants. A class or id alone does not make an article wrapper boilerplate."""
    wrappers = set()
    for element in reversed(page.boxes):
        if element.tag in ("h1", "main") or element in wrappers:
            wrappers.add(element.parent)
    paragraph_cumsum = [0]
    for block in page.blocks:
        paragraph_cumsum.append(paragraph_cumsum[-1] + (block.box.tag == "p"))
    for element in page.boxes[1:]:
        roles, parent = element.purposes, element.parent
        n_paragraphs = (
            paragraph_cumsum[min(element.beyond, len(page.blocks))]
            - paragraph_cumsum[element.first]
        )
        if (
            element in wrappers
            and n_paragraphs > 1
            and element.tag not in ("aside", "footer", "header", "nav")
        ):
            roles &= {CONTENT}
        if element in wrappers and CONTENT in parent.inherited:
            roles -= {"header"}
        element.tags, element.inherited = (
            parent.tags | {element.tag},
            parent.inherited | roles,
        )


def _find_content_root(page: Page) -> BlockElement:
    """Return the element whose children contain the most non-link text, down-weighting boilerplate."""
    scores = Counter({page.boxes[0]: 0})
    for block in page.blocks:
        weight = 0.01 if block.box.inherited - {CONTENT} else 1
        scores[block.box.parent or block.box] += (
            weight * len(block.text) * (1 - block.link_share)
        )
    return scores.most_common(1)[0][0]


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.page = Page()
        self._box = self.page.boxes[0]
        # Stack of open elements: (tag, enclosing block element, whether it hides its content).
        self._open: list[tuple[str, BlockElement, bool]] = []
        self._n_open: Counter[str] = Counter()
        self._n_hiding = self._link_characters = 0
        self._pieces: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._box.tag, ()):
                self.handle_endtag(self._box.tag)
        if tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        values = dict(attrs)
        hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in values
            or bool(_HIDDEN_STYLE.search(values.get("style") or ""))
        )
        self._open.append((tag, self._box, hidden and tag not in ("body", "html")))
        self._n_open[tag] += 1
        self._n_hiding += self._open[-1][2]
        if tag in _BLOCK_TAGS:
            self._box = BlockElement(
                tag, self._box, _infer_roles(tag, values), len(self.page.blocks)
            )
            self.page.boxes.append(self._box)

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        elif (
            tag not in _NON_CONTENT_TAGS
            and self._open
            and self._open[-1][0] in _BLOCK_TAGS
        ):
            return
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, parent, hidden = self._open.pop()
            if parent is not self._box:
                self.end_block()
                self._box.beyond, self._box = len(self.page.blocks), parent
            self._n_open[closed_tag] -= 1
            self._n_hiding -= hidden

    def handle_data(self, data: str) -> None:
        if not self._n_hiding:
            self._pieces.append(data)
            self._link_characters += len(data.strip()) if self._n_open["a"] else 0
        elif self._n_open["title"] and not self.page.title:
            self.page.title = " ".join(data.split())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def updatepos(self, start: int, end: int) -> int:
        """Skip line number tracking, which is only used for error messages."""
        return end

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    TextBlock(
                        text, min(self._link_characters / len(text), 1.0), self._box
                    )
                )
            self._pieces, self._link_characters = [], 0


def _infer_roles(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    if tag in ("body", "html"):
        return frozenset()
    words = [tag]
    if attributes:
        attribute_text = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        )
        words += map(
            str.lower, _NAME_WORD.findall(_STATE_CLASS.sub("", attribute_text))
        )
    return frozenset(
        _ROLE_BY_KEYWORD[word] for word in words if word in _ROLE_BY_KEYWORD
    )
