"""Extract the main text of web pages with a two-pass, rule-based block classifier (after Pomikálek, 2011)."""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from chartmill.llm.corpus import with_result_columns
from chartmill.llm.html_blocks import (
    HEADINGS,
    IN_ARTICLE,
    PAGE_DEPTH,
    UNMARKED,
    Block,
    read_blocks,
)
from chartmill.llm.python_steps import apply_text_udf, tokenize_words

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about after all also an and are as at be been but by can for from had has have he her his if in into is it its
    not of on one or she so than that the their there they this to was we were when which who will with would you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es für hat im in ist
    mit nach nicht noch oder sich sie sind über um und von war werden wie wird zu zum zur
    à au aux avec ce cette dans de des du elle en est et il ils la le les mais ne nous on ou par pas plus pour que
    qui sa se son sont sur un une vous
    al como con de del el en es esta este ha la las le lo los más no o para pero por que se sin sobre su sus un una y
    """.split())

GOOD = "good"
BAD = "bad"
NEARLY_GOOD = "nearly good"
SHORT = "short"
# Maximum number of ancestors to search for an unmarked article, starting from the midpoint of the prose.
_MAX_SEARCH_LEVELS = 8


class _Neighbour(NamedTuple):
    """The nearest good or bad block on one side of a block, with the depth of their lowest common ancestor."""

    good: bool
    tag: str
    shared_depth: float


def _find_classified_neighbours(
    blocks: Sequence[Block], labels: Sequence[str], depths: Sequence[int]
) -> Iterator[_Neighbour]:
    """Yield each block's nearest preceding good or bad block. The page boundary counts as a bad block at depth 0."""
    neighbour = _Neighbour(False, "", 0)
    for block, label, depth in zip(blocks, labels, depths, strict=True):
        neighbour = _Neighbour(
            neighbour.good, neighbour.tag, min(neighbour.shared_depth, depth)
        )
        yield neighbour
        if label in (GOOD, BAD):
            neighbour = _Neighbour(label == GOOD, block.tag, math.inf)


def _get_container_range(blocks: Sequence[Block], index: int, depth: int) -> range:
    """Return the block indices spanned by the ancestor of ``blocks[index]`` at ``depth``."""
    first = last = index
    while first > 0 and blocks[first].shared_depth >= depth:
        first -= 1
    while last + 1 < len(blocks) and blocks[last + 1].shared_depth >= depth:
        last += 1
    return range(first, last + 1)


def _expand_container(
    blocks: Sequence[Block], labels: Sequence[str], container: range, depth: int
) -> dict[int, int]:
    """Map a container's block indices to its depth, expanding to its parent if it looks like one of several sections.

    It counts as a section if it starts with a heading, the parent has another heading of the same level, and none
    of the added blocks is bad or contains a link.
    """
    parent = _get_container_range(blocks, container.start, depth - 1)
    added_indices = [index for index in parent if index not in container]
    first_tag = blocks[container.start].tag
    is_section = first_tag in HEADINGS and any(
        blocks[index].tag == first_tag for index in added_indices
    )
    if is_section and not any(
        labels[index] == BAD or blocks[index].link_chars for index in added_indices
    ):
        container, depth = parent, depth - 1
    return dict.fromkeys(container, depth)


def _is_article_start(block: Block, next_block: Block) -> bool:
    return (
        block.tag == "h1"
        and next_block.shared_depth > PAGE_DEPTH
        and not block.link_chars + next_block.link_chars
    )


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for classifying blocks by character count, stop-word density and link density.

    An element marked up as the article is accepted if it contains the headline or ``min_article_share`` of
    the text. An unmarked element needs the headline or ``min_unmarked_share`` of the good text.
    """

    short_chars: int = 70
    long_chars: int = 150
    few_stop_words: float = 0.08
    many_stop_words: float = 0.18
    max_link_share: float = 0.25
    max_link_share_in_article: float = 0.6
    min_article_share: float = 0.25
    min_unmarked_share: float = 0.6
    stop_words: frozenset[str] = STOP_WORDS

    def _marked_article(self, blocks: Sequence[Block]) -> dict[int, int]:
        """Locate the article by its highest-confidence accepted mark, mapping block indices to container depth."""

        def count_non_link_chars(mark: int) -> int:
            return sum(
                max(len(block.text) - block.link_chars, 0)
                for block in blocks
                if block.mark >= mark
            )

        min_chars = self.min_article_share * count_non_link_chars(UNMARKED)
        marks = {
            mark
            for mark in {block.mark for block in blocks} - {UNMARKED}
            if count_non_link_chars(mark) >= min_chars
        }
        marks |= {
            block.mark
            for block in blocks
            if block.mark == IN_ARTICLE and block.tag == "h1"
        }
        best_mark = max(marks, default=math.inf)
        return {
            index: block.mark_depth
            for index, block in enumerate(blocks)
            if block.mark >= best_mark
        }

    def _unmarked_article(
        self, blocks: Sequence[Block], labels: Sequence[str]
    ) -> dict[int, int]:
        """Infer the article from the page structure, mapping block indices to container depth.

        Prefer the element containing the headline and the prose after it; fall back to one with most of the prose.
        """
        prose_lengths = {
            index: len(blocks[index].text)
            for index, label in enumerate(labels)
            if label in (GOOD, NEARLY_GOOD)
        }
        # A site name can also be an h1, but it is followed by a menu or shares its container with only a tagline.
        headline_indices = [
            index
            for index, pair in enumerate(pairwise(blocks))
            if _is_article_start(*pair)
        ]
        if headline_indices:
            next_block = blocks[headline_indices[-1] + 1]
            container = _get_container_range(
                blocks, headline_indices[-1], next_block.shared_depth
            )
            if next_block.tag == "p" or not prose_lengths.keys().isdisjoint(container):
                return _expand_container(
                    blocks, labels, container, next_block.shared_depth
                )
        if not prose_lengths:
            return {}

        total_chars = sum(prose_lengths.values())
        midpoint = list(prose_lengths)[
            bisect_left(list(accumulate(prose_lengths.values())), total_chars / 2)
        ]
        max_depth = max(block.shared_depth for block in blocks[midpoint : midpoint + 2])
        for depth in range(
            max_depth, max(max_depth - _MAX_SEARCH_LEVELS, PAGE_DEPTH), -1
        ):
            container = _get_container_range(blocks, midpoint, depth)
            if (
                sum(prose_lengths.get(index, 0) for index in container)
                >= self.min_unmarked_share * total_chars
            ):
                return _expand_container(blocks, labels, container, depth)
        return {}

    def _label(self, block: Block, in_article: bool = False) -> str:
        """First pass: classify a block independently of its neighbours."""
        max_link_share = (
            self.max_link_share_in_article if in_article else self.max_link_share
        )
        if block.link_chars > max_link_share * len(block.text) and not (
            in_article and block.tag == "h1"
        ):
            return BAD
        if (
            "©" in block.text
            and len(block.text) < self.long_chars
            and not (in_article and block.tag == "p")
        ):
            return BAD
        if len(block.text) < self.short_chars:
            return SHORT
        words = tokenize_words(block.text)
        stop_word_density = sum(
            map(self.stop_words.__contains__, map(bytes.decode, words))
        ) / max(len(words), 1)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_chars
        ):
            return GOOD
        # Tables, code and other languages lack stop words, so low density does not reject a block inside an article.
        return (
            NEARLY_GOOD
            if in_article or stop_word_density >= self.few_stop_words
            else BAD
        )

    @staticmethod
    def _inherits_good(
        block: Block, is_likely_content: bool, before: _Neighbour, after: _Neighbour
    ) -> bool:
        """Second pass: classify an ambiguous block by its neighbours, preferring the one closer in the DOM."""
        if before.good == after.good:
            return before.good
        good, bad = (before, after) if before.good else (after, before)
        if good.shared_depth != bad.shared_depth:
            return good.shared_depth > bad.shared_depth
        return (
            is_likely_content
            or block.tag == good.tag != bad.tag
            or block.tag in HEADINGS
            and after.good
        )

    def main_text(self, html: str) -> str:
        """Return the page's main text, one content block per line."""
        if not (blocks := read_blocks(html)):
            return ""
        if not (article_depths := self._marked_article(blocks)):
            labels = [self._label(block) for block in blocks]
            article_depths = self._unmarked_article(blocks, labels)
        if article_depths:
            labels = [
                self._label(block, True) if index in article_depths else BAD
                for index, block in enumerate(blocks)
            ]
        if GOOD not in labels:
            # A short article may have no GOOD blocks, so fall back to the NEARLY_GOOD ones.
            labels = [GOOD if label == NEARLY_GOOD else label for label in labels]

        depths = [block.shared_depth for block in blocks]
        before = _find_classified_neighbours(blocks, labels, depths)
        after = reversed(
            list(
                _find_classified_neighbours(
                    blocks[::-1], labels[::-1], [0, *depths[:0:-1]]
                )
            )
        )
        content_lines = []
        for index, (block, label, *neighbours) in enumerate(
            zip(blocks, labels, before, after, strict=True)
        ):
            if label in (SHORT, NEARLY_GOOD):
                # Replace neighbours outside the article with the article boundary, which counts as good.
                article_depth = article_depths.get(index, 0)
                neighbours = [
                    (
                        n
                        if n.shared_depth >= article_depth
                        else _Neighbour(True, block.tag, article_depth)
                    )
                    for n in neighbours
                ]
                label = (
                    GOOD
                    if self._inherits_good(
                        block, label == NEARLY_GOOD or article_depth > 0, *neighbours
                    )
                    else BAD
                )
            if label == GOOD:
                content_lines.append(block.text)
        return "\n".join(content_lines)


DEFAULT_RULES = BlockRules()


def extract_main_text(pages: DataFrame, rules: BlockRules = DEFAULT_RULES) -> DataFrame:
    """Add the article ``text`` extracted from each row's full-page ``html``, and its length ``n_chars``.

    Scripts, styles, hidden elements and anything marked up as a menu, header, footer, sidebar, notice, advert,
    form or comment are dropped during parsing. The first pass classifies the remaining blocks by length, stop-word
    density and link density. If an article container is found, thresholds are relaxed inside it and blocks outside
    it are rejected. In the second pass, short and ambiguous blocks inherit from their nearest good or bad neighbours.
    Character references are decoded, whitespace within a block is collapsed, and each block becomes one line.

    Null or empty HTML and pages without an article produce an empty string. Unclosed or truncated markup is parsed
    as far as possible. All rows, including duplicates, and all other columns are preserved. No shuffle is required.
    """
    text = apply_text_udf(pages.sparkSession, rules.main_text, "html", pa.string())
    return with_result_columns(pages, pages.columns, {"text": text}).withColumn(
        "n_chars", length("text").cast("bigint")
    )
