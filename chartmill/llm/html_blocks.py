"""Parse an HTML page into text blocks, recording each block's position in the DOM."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count
from typing import NamedTuple

# HTML tags by category.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
PAGE_TAGS = frozenset("html head body".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that identify boilerplate or article content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disclaimer footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe an element's context or topic, not its role.
MODIFIER_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Depth of the document root.
PAGE_DEPTH = 1
# Confidence that a block belongs to the article, from lowest to highest.
UNMARKED, NAMED_AS_ARTICLE, IN_MAIN, IN_ARTICLE = range(4)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass
class Block:
    """Text between two block boundaries.

    ``mark`` is the article confidence level, and ``mark_depth`` is the depth of the outermost element with that
    mark. ``shared_depth`` is the depth of the lowest common ancestor of this block and the previous one.
    """

    text: str
    link_chars: int
    tag: str
    mark: int
    mark_depth: int
    shared_depth: int


class _Element(NamedTuple):
    """An open element and its inherited state. ``furniture`` is the reason to skip its text, or empty for content."""

    tag: str
    block_tag: str
    mark: int
    mark_depth: int
    furniture: str
    in_link: bool


def _extract_name_words(attributes: dict[str, str | None]) -> set[str]:
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    filtered_names = " ".join(
        name for name in names if not name.startswith(MODIFIER_CLASS_PREFIXES)
    )
    return {word.lower() for word in _NAME_WORD.findall(filtered_names)}


def _create_element(
    parent: _Element, depth: int, tag: str, attributes: dict[str, str | None]
) -> _Element:
    words = _extract_name_words(attributes) if attributes and tag != "main" else set()
    role = attributes.get("role")
    if (
        tag == "article"
        or role == "article"
        or attributes.get("itemprop") == "articleBody"
    ):
        mark = IN_ARTICLE
    elif tag == "main" or role == "main":
        mark = IN_MAIN
    else:
        mark = NAMED_AS_ARTICLE if words & ARTICLE_WORDS else UNMARKED

    skip_reason = parent.furniture
    in_page_wrapper = (
        skip_reason == "form"
        and mark != UNMARKED
        or skip_reason != "unseen"
        and mark == IN_MAIN
    )
    is_headline = (
        skip_reason == "header" and parent.mark == IN_ARTICLE and tag in HEADINGS
    )
    if in_page_wrapper or is_headline:
        skip_reason = ""
    if (
        tag in INVISIBLE_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style") or "")
    ):
        skip_reason = "unseen"
    elif not skip_reason and (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or words & BOILERPLATE_WORDS
    ):
        skip_reason = "header" if "header" in words else tag
    block_tag = tag if tag in BLOCK_TAGS else parent.block_tag
    in_link = parent.in_link or tag == "a" and "href" in attributes
    mark_and_depth = (
        (mark, depth) if mark > parent.mark else (parent.mark, parent.mark_depth)
    )
    return _Element(tag, block_tag, *mark_and_depth, skip_reason, in_link)


class _BlockParser(HTMLParser):
    """Collect text blocks, ignoring the class and id of the elements at ``wrapper_indices`` (in document order)."""

    def __init__(self, wrapper_indices: frozenset[int]):
        super().__init__()
        self.blocks: list[Block] = []
        self.around_cut_headline: frozenset[int] = frozenset()
        self._wrappers = wrapper_indices
        self._numbers = count()
        self._open_numbers: list[int] = []
        self._open = [_Element("", "", UNMARKED, 0, "", False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._holder = self._open[0]
        self._link_chars = self._shared_depth = self._least_depth = 0
        self._after_break = False

    def end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            dom_context = (
                self._holder.block_tag,
                self._holder.mark,
                self._holder.mark_depth,
                self._shared_depth,
            )
            self.blocks.append(Block(text, self._link_chars, *dom_context))
            self._pieces, self._link_chars, self._least_depth = [], 0, len(self._open)

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> None:
        if (index := next(self._numbers)) in self._wrappers:
            attributes |= {"class": None, "id": None}
        self._open.append(
            element := _create_element(
                self._open[-1], len(self._open) + 1, tag, attributes
            )
        )
        self._open_numbers.append(index)
        self._open_tags[tag] += 1
        if (
            tag == "h1"
            and element.mark == IN_ARTICLE
            and element.furniture not in ("", "unseen")
        ):
            self.around_cut_headline = self.around_cut_headline or frozenset(
                self._open_numbers
            )

    def _close(self, tag: str) -> None:
        while self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_numbers.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break
        self._least_depth = min(self._least_depth, len(self._open))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            # A single line break is whitespace; two in a row start a new paragraph.
            if self._after_break:
                self.end_block()
            self.handle_data(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS and self._open[-1].furniture != "unseen":
            self.end_block()
            self._close("p")
        while self._open[-1].tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag not in VOID_TAGS and tag not in PAGE_TAGS:
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.furniture:
            return
        if visible_text := data.strip():
            if not self._pieces:
                self._holder, self._shared_depth = element, self._least_depth
            self._link_chars += len(visible_text) if element.in_link else 0
            self._after_break = False
        if visible_text or self._pieces:
            self._pieces.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the base class would raise."""
        return self.parse_bogus_comment(i, report)


_TRUNCATED_MARKUP = re.compile(r"<[A-Za-z/!?]")
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#[0-9]{1000,};?")


def _parse_html(
    html: str, wrapper_indices: frozenset[int] = frozenset()
) -> _BlockParser:
    parser = _BlockParser(wrapper_indices)
    # Replace oversized character references, which can exceed Python's digit limit for int conversion.
    parser.feed(_OVERSIZED_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
    if not _TRUNCATED_MARKUP.match(parser.rawdata):
        parser.close()
    parser.end_block()
    return parser


def read_blocks(html: str) -> list[Block]:
    """Return the page's text blocks in document order, excluding hidden elements and boilerplate.

    A layout class such as ``sidebar-left`` can be mistaken for boilerplate. If that drops the page's only article,
    its headline and most of its text, the classes and ids of the headline and its ancestors are ignored.
    """
    parser = _parse_html(html)
    if parser.around_cut_headline and not any(
        block.mark >= IN_MAIN or block.tag == "h1" for block in parser.blocks
    ):
        reparsed_blocks = _parse_html(html, parser.around_cut_headline).blocks
        if sum(len(block.text) for block in reparsed_blocks) > 2 * sum(
            len(block.text) for block in parser.blocks
        ):
            return reparsed_blocks
    return parser.blocks
