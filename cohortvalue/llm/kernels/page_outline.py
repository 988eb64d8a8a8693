"""Structural features of a page's text blocks. These are heuristic inputs to a classifier, not final labels."""

import re
from collections import Counter
from typing import NamedTuple

from cohortvalue.llm.kernels.html_blocks import (
    ARTICLE,
    ASIDE,
    HEADING_TAGS,
    HIDDEN,
    IN_PART,
    MAIN,
    CONTENT_FLAGS,
    PLAINLY,
    Page,
)

PROSE_TAGS = frozenset("blockquote caption dd dt figcaption li p pre td th".split())
SHORT_WORDS = 12
SITE_NAME_WORDS = 3
LEAD_DISTANCE = 6

# Matches comment section headings, such as "3 comments" or "Leave a reply", in a few languages.
COMMENT_HEADING_PATTERN = re.compile(
    r"(?:\d+ (?:responses?|repl(?:y|ies)|thoughts? on)\b.*|leave a (?:reply|comment)"
    r"|(?:\d+ |readers?\W* )?(?:comments?|kommentare?|commentaires?|comentarios?)"
    r"(?: (?:on|zu|sur|en) [\"“„«].*)?)[\W\d]*",
    re.IGNORECASE,
)


class BlockContext(NamedTuple):
    """Structural features of one block.

    - ``furniture``: boilerplate score for being inside a menu, ad, form or similar. Headline ancestors are ignored.
    - ``in_story``: whether it is inside the content container, which holds the headline and the prose after it.
    - ``is_marked``: whether the page marks that container as its article or main content.
    - ``in_thread``: whether it is in a nested article, in one of several posts with bylines, or after a comment heading.
    - ``heading``: 1 for a heading, and 2 for the headline.
    - ``is_prose``: whether it is marked up as a paragraph, list item, cell or quotation.
    - ``precedes_headline``: whether it comes before the headline.
    """

    furniture: float
    in_story: float
    is_marked: float
    in_thread: float
    heading: float
    is_prose: float
    precedes_headline: float


def compute_block_contexts(page: Page) -> list[BlockContext]:
    """Compute the structural features of every block in time linear in the page size."""
    outline = _Outline(page)
    headline, lead = outline.find_opening()
    ancestors = outline.ancestors(headline if headline is not None else lead)
    boilerplate_scores = outline.furniture(set(ancestors))
    in_thread = outline.threads(set(ancestors), lead)
    container = outline.find_story(ancestors, lead)
    is_marked = container is None or bool(
        page.elements[container].marks & CONTENT_FLAGS
    )
    contexts = []
    for index, (block, tag) in enumerate(zip(page.blocks, outline.names)):
        features = (
            boilerplate_scores[block.element],
            container is not None and index in outline.extents[container],
            is_marked,
            in_thread[index],
            (tag in HEADING_TAGS) + (index == headline),
            tag in PROSE_TAGS,
            index < (headline or 0),
        )
        contexts.append(BlockContext(*map(float, features)))
    return contexts


class _Outline:
    """Page structure: each block's tag (``names``) and the range of blocks each element spans (``extents``)."""

    def __init__(self, page: Page) -> None:
        self.blocks, self.elements = page
        self.names = [
            self.elements[self.elements[block.element].holder].name
            for block in self.blocks
        ]
        starts = [len(self.blocks)] * len(self.elements)
        stops = [0] * len(self.elements)
        for index, block in enumerate(self.blocks):
            starts[block.element], stops[block.element] = (
                min(starts[block.element], index),
                index + 1,
            )
        for index in reversed(range(len(self.elements))):
            parent = self.elements[index].parent
            starts[parent], stops[parent] = min(starts[parent], starts[index]), max(
                stops[parent], stops[index]
            )
        self.extents = list(map(range, starts, stops))

    def ancestors(self, block_index: int | None) -> list[int]:
        """Return the indices of the elements enclosing a block, innermost first."""
        path = [] if block_index is None else [self.blocks[block_index].element]
        while path and path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def furniture(self, excluded: set[int]) -> list[float]:
        """Propagate the maximum boilerplate score down the tree, resetting to 0 at <main> and ``excluded`` elements."""
        scores = [0.0] * len(self.elements)
        for index, element in enumerate(self.elements):
            if index not in excluded and element.name != "main":
                is_article_header = (
                    element.name == "header" and element.context & CONTENT_FLAGS
                )
                scores[index] = max(
                    scores[element.parent],
                    0.0 if is_article_header else element.furniture,
                )
        return scores

    def find_opening(self) -> tuple[int | None, int | None]:
        """Return the headline and lead block indices. With no headline, the lead is the longest likely content block."""
        scores = self.furniture(set())
        contexts = [self.elements[block.element].context for block in self.blocks]
        candidates = []
        for index, (block, tag, context) in enumerate(
            zip(self.blocks, self.names, contexts)
        ):
            is_article_title = tag == "h1" and context & (ARTICLE | ASIDE) == ARTICLE
            if tag in HEADING_TAGS and (
                scores[block.element] < PLAINLY or is_article_title
            ):
                lead = self._lead_after(index, scores)
                is_marked = bool(context & CONTENT_FLAGS)
                if (lead or is_marked) and (
                    tag == "h1" or not COMMENT_HEADING_PATTERN.fullmatch(block.text)
                ):
                    is_site_name = (
                        block.link_density == 1
                        and block.words <= SITE_NAME_WORDS
                        and lead != index + 1
                    )
                    candidates.append(
                        (
                            is_site_name,
                            tag,
                            not is_marked,
                            scores[block.element],
                            index,
                            lead or index,
                        )
                    )
        if candidates:
            return min(candidates)[-2:]
        eligible = (
            element
            for element, score in zip(self.elements, scores)
            if not score and not element.context & HIDDEN
        )
        has_content_markup = any(element.marks & CONTENT_FLAGS for element in eligible)
        fallbacks = [
            (-scores[block.element], block.words * (1 - block.link_density), -index)
            for index, (block, context) in enumerate(zip(self.blocks, contexts))
            if scores[block.element] < PLAINLY
            and (context & CONTENT_FLAGS or not has_content_markup)
        ]
        return None, -max(fallbacks)[-1] if fallbacks else None

    def find_story(self, ancestors: list[int], lead: int | None) -> int | None:
        """Find the content container among the ``ancestors`` that contain the lead.

        Prefer the innermost article, then the outermost main content area, then the first element that extends past
        the lead, and finally the root.
        """
        common_ancestors = [index for index in ancestors if lead in self.extents[index]]
        articles = [
            index for index in common_ancestors if self.elements[index].marks & ARTICLE
        ]
        main_areas = [
            index for index in common_ancestors if self.elements[index].marks & MAIN
        ]
        extending_past_lead = [
            index for index in common_ancestors if self.extents[index].stop > lead + 1
        ]
        return next(
            iter(
                articles
                or main_areas[-1:]
                or extending_past_lead
                or common_ancestors[-1:]
            ),
            None,
        )

    def threads(self, excluded: set[int], lead: int | None) -> list[bool]:
        """Return whether each block appears to be part of a comment thread."""
        has_byline = [
            index not in excluded and self._is_signed(index)
            for index in range(len(self.elements))
        ]
        sibling_counts = Counter(
            (element.parent, element.name)
            for element, flag in zip(self.elements, has_byline)
            if flag
        )
        is_post = [False] * len(self.elements)
        for index, element in enumerate(self.elements):
            is_nested = (
                element.marks & self.elements[element.parent].context & ARTICLE
                and index not in excluded
            )
            in_post_list = (
                has_byline[index] and sibling_counts[element.parent, element.name] > 1
            )
            is_post[index] = bool(is_post[element.parent] or is_nested or in_post_list)

        after_lead = range(
            len(self.blocks) if lead is None else lead + 1, len(self.blocks)
        )
        headings = (index for index in after_lead if self.names[index] in HEADING_TAGS)
        start = next(
            (
                index
                for index in headings
                if COMMENT_HEADING_PATTERN.fullmatch(self.blocks[index].text)
            ),
            after_lead.stop,
        )
        return [
            is_post[block.element] or index >= start
            for index, block in enumerate(self.blocks)
        ]

    def _lead_after(self, heading_index: int, scores: list[float]) -> int | None:
        """Find the lead paragraph shortly after a heading, stopping at a menu or a heading of the same or higher level."""
        n_link_blocks = 0
        heading_score = scores[self.blocks[heading_index].element]
        for index in range(
            heading_index + 1, min(heading_index + 1 + LEAD_DISTANCE, len(self.blocks))
        ):
            block, tag = self.blocks[index], self.names[index]
            n_link_blocks += block.link_density > 0.5
            if n_link_blocks > 1 or (
                tag in HEADING_TAGS and tag <= self.names[heading_index]
            ):
                return None
            is_content = (
                scores[block.element] < IN_PART
                or scores[block.element] <= heading_score
            )
            if (
                tag not in HEADING_TAGS
                and block.words > SHORT_WORDS
                and block.link_density <= 0.5
                and is_content
            ):
                return index
        return None

    def _is_signed(self, element_index: int) -> bool:
        """Return whether a multi-block element starts with a byline: a short line with a link, digit or trailing colon."""
        extent = self.extents[element_index]
        if len(extent) < 2 or self.elements[element_index].name not in (
            "article",
            "div",
            "li",
        ):
            return False
        first_block = self.blocks[extent.start]
        is_short_line = (
            self.names[extent.start] not in HEADING_TAGS
            and first_block.words <= SHORT_WORDS
        )
        return is_short_line and (
            first_block.link_density > 0 or bool(re.search(r"\d|:$", first_block.text))
        )
