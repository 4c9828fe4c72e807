"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and its score is propagated to its ancestors
with decreasing weight. An element's score is discounted by its link density. The highest-scoring
container is kept, along with any siblings that appear to be part of the same content.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from reelspark.llm.corpus import sanitize_text

# HTML tags, grouped by how they are parsed and rendered.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote dl figure ol p pre table ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | frozenset(
    "address article aside body caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup hr html legend li main menu nav section summary tbody td tfoot th thead "
    "tr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_LINK_LIST_TAGS = frozenset("div dl ol section table ul".split())
# Open elements that each start tag implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising alert alertdialog banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog discussion footer gdpr masthead menu modal nav navbar navigation newsletter notice "
    "overlay pager pagination popup promo recommended related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())
# Classes such as has-sidebar describe an element's context or topic rather than its role.
_STATE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_GENERATED_NAME = re.compile(r"(?<![0-9A-Za-z])[A-Za-z]*[0-9]+[A-Za-z][0-9A-Za-z]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OPEN_MARKUP = re.compile(r"<[A-Za-z!/?]")

# Fraction of a paragraph's score added to its container and to each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    names: str = ""
    unseen: bool = False
    furniture: bool = False
    suspect: bool = False
    header: bool = False
    promising: bool = False
    article: _Element | None = None
    holds_landmark: bool = False
    dropped: bool = False
    kept: bool = False
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(self.chars, 1)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


@dataclass
class _Block:
    owner: _Element
    text: str
    link_chars: int


class _Page(HTMLParser):
    """HTML parser that collects a page's elements and text blocks in document order."""

    def __init__(self, html: str):
        super().__init__()
        self.elements = [_Element("", None)]
        self.blocks: list[_Block] = []
        self._current = self.elements[0]
        self._open_blocks = [self._current]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self.feed(html)
        # If the page is truncated inside a tag or comment, close() would emit that markup as text.
        if not _OPEN_MARKUP.match(self.rawdata):
            self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and (
            not self._current.unseen or self._open_blocks[-1].unseen
        ):
            self._end_block()
            while (
                open_tag := self._open_blocks[-1].tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        if tag == "br":
            self.handle_data(" ")
        if tag not in _VOID_TAGS:
            self._current = _build_element(tag, dict(attrs), self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                self._open_blocks.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        if not self._open_tags[tag]:
            if tag in _BLOCK_TAGS or tag == "br":
                self.handle_data(" ")
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._current.tag
            if closed_tag in _BLOCK_TAGS:
                if not self._current.unseen:
                    self._end_block()
                self._open_blocks.pop()
            self._open_tags[closed_tag] -= 1
            self._current = self._current.parent

    def handle_data(self, data: str) -> None:
        if not self._current.unseen:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._open_tags["a"] else 0

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Treat `<![...>` as a comment, as browsers do; the standard parser may raise on it."""
        return self.parse_bogus_comment(start, report)

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(_Block(self._open_blocks[-1], text, link_chars))
        self._pieces, self._link_chars = [], 0


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add `text`, extracted from `html` by `html_to_main_text`, and its length as `n_chars`.

    Null, empty and textless pages produce an empty string. Rows are processed independently, with
    no shuffle or deduplication. Existing `text` and `n_chars` columns are overwritten. There is no
    limit on page length or nesting depth, and score ties go to the first container. Empty input
    produces empty output.
    """

    @arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (html_to_main_text(html.as_py()) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    extracted = pages.withColumn("text", extract(sanitize_text("html")))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def html_to_main_text(html: str) -> str:
    """Return a page's main text in document order, with whitespace collapsed to single spaces."""
    page = _Page(html)
    _compute_text_lengths(page.elements, page.blocks)
    _drop_boilerplate(page.elements)
    blocks = [block for block in page.blocks if _may_be_content(block.owner)]
    _compute_text_lengths(page.elements, blocks)
    _score_blocks(blocks)
    best = max(page.elements, key=_boosted_score)
    if not best.score:
        return ""
    for element in _expand_best_candidate(best, page.elements):
        element.kept = True
    for element in page.elements[1:]:
        is_menu = element.tag in _LINK_LIST_TAGS and element.link_density > 0.7
        element.kept |= element.parent.kept and not is_menu
    return " ".join(block.text for block in blocks if block.owner.kept)


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    element = _Element(
        tag,
        parent,
        unseen=parent.unseen or tag in _NON_TEXT_TAGS,
        furniture=tag in _BOILERPLATE_TAGS,
        suspect=tag == "form",
        header=tag == "header",
        promising=tag in ("article", "main"),
        holds_landmark=tag in ("h1", "main"),
    )
    element.article = element if tag == "article" else parent.article
    if attributes and tag not in ("html", "body", "main"):
        element.names = attributes.get("class") or ""
        names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
        names = _GENERATED_NAME.sub("", _STATE_CLASS.sub("", names))
        words = (
            set()
            if tag in _HEADING_TAGS
            else {word.lower() for word in _NAME_WORD.findall(names)}
        )
        element.suspect |= not words.isdisjoint(_BOILERPLATE_WORDS)
        element.header |= "header" in words and tag in ("div", "section")
        element.promising |= not words.isdisjoint(_CONTENT_WORDS)
        is_inline = tag in ("a", "ins", "span") and parent.tag not in ("code", "pre")
        element.unseen |= bool(
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style") or "")
            or (element.suspect and is_inline)
        )
    return element


def _compute_text_lengths(elements: list[_Element], blocks: list[_Block]) -> None:
    """Recompute the block, character and link character counts of each subtree from `blocks`."""
    for element in elements:
        element.blocks = element.chars = element.link_chars = 0
    for block in blocks:
        block.owner.blocks += 1
        block.owner.chars += len(block.text)
        block.owner.link_chars += block.link_chars
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.holds_landmark |= element.holds_landmark


def _drop_boilerplate(elements: list[_Element]) -> None:
    """Mark boilerplate elements and their descendants as dropped.

    Suspected boilerplate is exempt if it contains an `h1` or `main` and most of the page's text.
    """
    for element in elements[1:]:
        wraps_page = element.holds_landmark and 2 * element.chars > elements[0].chars
        is_boilerplate = element.furniture or (element.suspect and not wraps_page)
        element.dropped = element.parent.dropped or is_boilerplate
        element.header |= element.parent.header and element.tag not in (
            "article",
            "main",
        )


def _may_be_content(element: _Element) -> bool:
    """Return True if the element is not dropped and is an article heading or outside a header."""
    is_article_heading = element.article is not None and element.tag in _HEADING_TAGS
    return not element.dropped and (is_article_heading or not element.header)


def _score_blocks(blocks: list[_Block]) -> None:
    for block in blocks:
        length = len(block.text)
        n_commas = sum(map(block.text.count, ",，、،"))
        block_score = min(length / 25, 1) + n_commas + min(length / 100, 3)
        element = block.owner
        if element.blocks == 1 and not element.promising:
            element = element.parent or element
        for weight in _ANCESTOR_WEIGHTS:
            element.points += block_score * weight
            if not (element := element.parent):
                break


def _boosted_score(element: _Element) -> float:
    """Return the element's score, boosted if its tag or attributes indicate main content."""
    if element.promising and element.score:
        return 1.5 * element.score + 5 * (1 - element.link_density)
    return element.score


def _expand_best_candidate(best: _Element, elements: list[_Element]) -> list[_Element]:
    """Expand the best candidate to its enclosing article, or else add its qualifying siblings."""
    if best.article or best.tag == "main":
        return [best.article or best]
    score_threshold = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * best.score)
    while best.parent and (best.parent.chars == best.chars or best.tag in _PROSE_TAGS):
        best = best.parent

    def should_include(sibling: _Element) -> bool:
        same_selector = best.names and (sibling.tag, sibling.names) == (
            best.tag,
            best.names,
        )
        is_continuation = (
            same_selector
            or sibling.tag in _PROSE_TAGS
            or sibling.tag == best.tag == "section"
        )
        return sibling.score >= score_threshold or (
            is_continuation and sibling.link_density < 0.25
        )

    return [
        best,
        *(
            other
            for other in elements
            if other.parent is best.parent and should_include(other)
        ),
    ]
