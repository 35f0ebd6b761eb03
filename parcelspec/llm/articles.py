"""Extract a page's article text using statistics for each slot (DOM position) across its host's pages.

The article is the element around the headline whose text is unique to each page. Within it, text repeated
on every page and slots that rotate through a few values are template text, and link-only slots are menus.
Template text is kept only where it labels varying text. An element named "ad", "comments" or similar has its
varying text removed only if its size or position also indicates boilerplate. A form or "widget" that holds
nearly all the unique text is treated as the article's wrapper rather than as boilerplate.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from itertools import accumulate, compress
from operator import attrgetter
from typing import NamedTuple

from parcelspec.llm.page_trees import (
    ARTICLE,
    BODY,
    FRAME,
    FURNITURE,
    HEADER,
    LEAF,
    MAIN,
    NAMED,
    PLAIN,
    TITLED,
    Page,
)

# Share of a page's unique text an element needs to qualify as the article: if marked as one, if it contains
# the headline, and otherwise. In the last case it must also exceed a multiple of the loose text around it.
_SHARE_IF_MARKED = 0.25
_SHARE_WITH_HEADLINE = 0.5
_SHARE_OTHERWISE = 0.8
_TIMES_LOOSE_TEXT = 10
_LIST_TAGS = ("dl", "ol", "ul")
# Common headings of boilerplate sections.
_BOILERPLATE_CAPTION = re.compile(
    r"(\d+ )?(readers?'? )?(comments?|replies|responses)( \(\d+\))?:?|leave a (comment|reply)"
    r"|related (articles|posts|stories)|advertisement|sponsored",
    re.IGNORECASE,
)
# Distinguishes a comment byline from a section title by its wording, a date or a time of day.
_BYLINE = re.compile(
    r"\b(says|said|writes|wrote|replied|ago)\b|^(anonymous|guest|reader|user)[\W_]*(\d|$)|^@\w"
    r"|\d[-./]\d\d?[-./]\d|\d:\d\d",
    re.IGNORECASE,
)
# Tags of boilerplate elements that may wrap the article, by design or because they were left unclosed.
_FRAME_TAGS = ("article", "form", "header", "nav")
# Matches element labels that identify an article body.
_BODY_LABEL = re.compile(
    r"\w+\.(article|entry|post|story)?(body|content|text)", re.IGNORECASE
)


class SlotStats(NamedTuple):
    """Statistics for one slot, averaged over the `pages` that have a leaf there and excluding its `constants`.

    `fresh` measures unique text: the amount of `prose` left after deduplicating blocks.
    """

    pages: int
    prose: float
    fresh: float
    links: float
    constants: frozenset[int] = frozenset()


class _Article(NamedTuple):
    """The smallest element containing the article, and the range of blocks the article spans."""

    node: int
    blocks: slice


def extract_article_text(
    page: Page, texts: list[str], slots: Mapping[int, SlotStats]
) -> str:
    """Return the article text, one block per line. Leaves missing from `slots` use statistics from this page alone."""
    return (
        "\n".join(compress(texts, _PageAnalysis(page, texts, slots).kept()))
        if page.blocks
        else ""
    )


class _PageAnalysis:
    """A page with slot statistics for each node. Boolean masks have one entry per block."""

    def __init__(
        self, page: Page, texts: list[str], slots: Mapping[int, SlotStats]
    ) -> None:
        self.shape = page.shape
        self.blocks = page.blocks
        self.spans = page.spans
        self.texts = texts
        self.slots = [
            slots.get(node) or self._own_slot(node) for node in range(len(self.spans))
        ]
        marks = enumerate(self.shape.marks)
        self.marks = [
            NAMED if mark == FRAME or self._has_caption(node) else mark
            for node, mark in marks
        ]

    def kept(self) -> list[bool]:
        constant_mask = [
            block.digest in self.slots[block.node].constants for block in self.blocks
        ]
        for node in self._frames(constant_mask):
            self.marks[node] = PLAIN
        if any(constant_mask):
            standalone = _PageAnalysis(Page(self.shape, self.blocks), self.texts, {})
            empty_mask = [False] * len(constant_mask)
            standalone.marks = self.marks
            if self._is_reprint(
                article := standalone._find_article(empty_mask), constant_mask
            ):
                return standalone._content(article, empty_mask)
        return self._content(self._find_article(constant_mask), constant_mask)

    def _own_slot(self, node: int) -> SlotStats:
        leaf_blocks = [] if self.shape.children[node] else self.blocks[self.spans[node]]
        prose = sum(block.prose for block in leaf_blocks)
        return SlotStats(1, prose, prose, sum(block.links for block in leaf_blocks))

    def _has_caption(self, node: int) -> bool:
        """Return whether a plain element starts with a boilerplate caption such as "2 Comments"."""
        starts_with_text = (
            node and self.shape.children[node] and not self.shape.children[node + 1]
        )
        is_plain = (
            starts_with_text
            and self.shape.marks[node] == PLAIN
            and self.shape.tags[node] in ("div", "section")
        )
        return bool(
            is_plain
            and _BOILERPLATE_CAPTION.fullmatch(self.texts[self.spans[node].start])
        )

    def _totals(self, metric: str) -> list[float]:
        """Sum a slot metric over each node's subtree."""
        prefix_sums = [0, *accumulate(map(attrgetter(metric), self.slots))]
        return [
            prefix_sums[end] - start_sum
            for start_sum, end in zip(prefix_sums, self.shape.ends)
        ]

    def _best_rank(self, node: int) -> int:
        return min(block.rank for block in self.blocks[self.spans[node]])

    def _fill(self, mask: list[bool], node: int, value: bool) -> None:
        span = self.spans[node]
        mask[span] = [value] * (span.stop - span.start)

    def _frames(self, constant_mask: list[bool]) -> set[int]:
        """Find boilerplate nodes that wrap the article by holding nearly all unique text, grouping nodes by label.

        A wrapper must also have the highest-ranked varying heading, be the body of an element marked as the
        article, or be a form whose text varies across pages with no heading outside it.
        """
        shape, groups = self.shape, {0: 0}
        owners = [0] * len(self.marks)
        in_article = [False] * len(self.marks)
        for node, parent in enumerate(shape.parents[1:], 1):
            owners[node] = (
                node
                if self.marks[node] in (FURNITURE, HEADER, NAMED)
                else owners[parent]
            )
            in_article[node] = (
                self.marks[parent] == ARTICLE
                or in_article[parent]
                and shape.tags[node] != ARTICLE
            )
            is_named = shape.marks[node] == FRAME
            if (
                owners[node] == node
                and owners[parent] in groups
                and (is_named or shape.tags[node] in _FRAME_TAGS)
            ):
                groups[node] = (
                    shape.labels[node]
                    if is_named or shape.tags[node] == ARTICLE
                    else node
                )
        unique_prose = Counter()
        ranks = dict.fromkeys(groups.values(), BODY)
        for owner, slot in zip(owners, self.slots):
            unique_prose[groups.get(owner)] += slot.fresh
        best_group = max(ranks, key=unique_prose.__getitem__)
        if not best_group or unique_prose[best_group] <= _SHARE_OTHERWISE * (
            unique_prose[best_group] + unique_prose[0]
        ):
            return set()
        is_multi_page = False
        for block, is_constant in zip(self.blocks, constant_mask):
            if not is_constant and (group := groups.get(owners[block.node])) in (
                0,
                best_group,
            ):
                ranks[group] = min(ranks[group], block.rank)
                is_multi_page |= (
                    group == best_group and self.slots[block.node].pages > 1
                )
        first, *rest = candidates = [
            node for node, group in groups.items() if group == best_group
        ]
        is_body = in_article[first] and (
            "widget" in shape.labels[first] or shape.tags[first] == ARTICLE and not rest
        )
        is_page_form = (
            is_multi_page and ranks[0] == BODY and shape.tags[first] == "form"
        )
        wrappers = set()
        for node in (
            candidates
            if ranks[best_group] < ranks[0] or is_page_form or is_body
            else ()
        ):
            while node and node not in wrappers:
                wrappers.add(node)
                node = owners[shape.parents[node]]
        return wrappers

    def _is_reprint(self, article: _Article, constant_mask: list[bool]) -> bool:
        """Return whether the candidate article is constant because the pages are duplicates of it."""
        blocks = self.blocks[article.blocks]
        mask = constant_mask[article.blocks]
        prose, constant_prose = (
            sum(block.prose for block in subset)
            for subset in (blocks, compress(blocks, mask))
        )
        heading_flags = [
            is_constant for block, is_constant in zip(blocks, mask) if block.rank <= 1
        ]
        signals = (
            self.marks[article.node] == ARTICLE,
            bool(heading_flags) and all(heading_flags),
            2 * constant_prose > prose,
        )
        return sum(signals) >= 2 or 0 < constant_prose == prose

    def _furniture(
        self, scope: int, marks: tuple[str, ...], unique_prose: list[float]
    ) -> list[int]:
        """Return the outermost nodes under `scope` with one of `marks`, excluding any that wrap the article."""
        boilerplate_nodes, node = [], scope + 1
        while node < self.shape.ends[scope]:
            if self.marks[node] in marks:
                rank = self._best_rank(node)
                subtree_marks = self.marks[node : self.shape.ends[node]]
                wraps_article = (
                    rank <= 1 or MAIN in subtree_marks
                ) and 2 * unique_prose[node] > unique_prose[0]
                if not wraps_article and (self.marks[node], rank) != (HEADER, TITLED):
                    boilerplate_nodes.append(node)
                    node = self.shape.ends[node] - 1
            node += 1
        return boilerplate_nodes

    def _find_article(self, constant_mask: list[bool]) -> _Article:
        """Locate the article using the unique text and highest-ranked varying headings in each subtree."""
        shape = self.shape
        weights = [slot.fresh for slot in self.slots]
        eligible = [not flag for flag in constant_mask]
        for node in self._furniture(
            0, (FURNITURE, HEADER, NAMED), self._totals("fresh")
        ):
            weights[node : shape.ends[node]] = [0] * (shape.ends[node] - node)
            self._fill(eligible, node, False)
        rank = min(
            (block.rank for block in compress(self.blocks, eligible)), default=BODY
        )
        headline_counts = [0] * len(weights)
        for block in compress(self.blocks, eligible):
            headline_counts[block.node] += block.rank == rank <= 2
        for node in reversed(range(1, len(weights))):
            weights[shape.parents[node]] += weights[node]
            headline_counts[shape.parents[node]] += headline_counts[node]
        min_weight = _SHARE_IF_MARKED * weights[0]
        single_headline = rank <= 1 and headline_counts[0] == 1
        candidates = [node for node, mark in enumerate(self.marks) if mark == ARTICLE]
        if candidates := [
            node
            for node in candidates
            if weights[node] > min_weight or headline_counts[node] and rank <= 1
        ]:
            best = max(
                candidates,
                key=lambda node: (
                    single_headline and headline_counts[node],
                    weights[node],
                ),
            )
            if single_headline and not headline_counts[best]:
                headline_idx = next(
                    i
                    for i, block in enumerate(self.blocks)
                    if eligible[i] and block.rank == rank
                )
                return self._under_headline(
                    best,
                    headline_idx,
                    self._narrowed(0, weights, headline_counts, single_headline),
                )
        else:
            main_nodes = (
                node
                for node, mark in enumerate(self.marks)
                if mark == MAIN and weights[node]
            )
            best = self._narrowed(
                max(main_nodes, key=weights.__getitem__, default=0),
                weights,
                headline_counts,
                single_headline,
            )
        return _Article(best, self.spans[best])

    def _under_headline(
        self, marked_node: int, headline_idx: int, scope: int
    ) -> _Article:
        """Locate the article when the node marked as one lacks the headline, whose content lies in `scope`.

        `marked_node` is a teaser outside the scope, or the body or one of several entries below the headline.
        It is used as the entire article if the headline could just be the site name.
        """
        shape = self.shape
        spans = self.spans
        headline = self.blocks[headline_idx]
        first_block = self.blocks[spans[marked_node].start]
        is_page_title = headline.rank == TITLED or self.slots[headline.node].pages > 1
        if not scope < marked_node < shape.ends[scope]:
            return _Article(
                node := scope if is_page_title or first_block.links else marked_node,
                spans[node],
            )
        siblings = (
            node
            for node in shape.children[shape.parents[marked_node]]
            if self.marks[node] == ARTICLE
        )
        entries = [
            node
            for node in siblings
            if node == marked_node or not self.blocks[spans[node].start].links
        ]
        is_continuation = headline_idx < spans[marked_node].start and (
            first_block.rank == BODY or len(entries) > 1
        )
        if is_continuation and (is_page_title or spans[scope] != spans[0]):
            return _Article(scope, slice(headline_idx, spans[entries[-1]].stop))
        return _Article(marked_node, spans[marked_node])

    def _narrowed(
        self,
        scope: int,
        weights: list[float],
        headline_counts: list[int],
        single_headline: bool,
    ) -> int:
        """Descend from `scope` while one child holds the article. `single_headline` refers to the whole page."""
        shape, loose_weight = self.shape, 0
        min_weight = (
            _SHARE_WITH_HEADLINE
            if single_headline and headline_counts[scope]
            else _SHARE_OTHERWISE
        ) * weights[scope]
        while candidates := [
            node
            for node in shape.children[scope]
            if headline_counts[node] or not headline_counts[scope]
        ]:
            best = max(candidates, key=weights.__getitem__)
            siblings = [
                node for node in shape.children[scope] if node != best and weights[node]
            ]
            loose_weight += sum(
                weights[node] for node in siblings if not shape.children[node]
            )
            threshold = (
                min_weight
                if single_headline and headline_counts[best]
                else max(min_weight, _TIMES_LOOSE_TEXT * loose_weight)
            )
            # An article may be split across sections, elements with the same label, or unclosed elements.
            is_part = shape.tags[best] == "section" or "." in shape.labels[best]
            is_split = is_part and any(
                shape.labels[node] == shape.labels[best] for node in siblings
            )
            is_split |= (
                loose_weight > 0
                and not headline_counts[best]
                and shape.labels[best] == shape.labels[scope]
            )
            is_split |= headline_counts[best] > 0 and self._is_continued(best, siblings)
            if (
                weights[best] <= threshold
                or is_split
                or shape.tags[best].startswith((LEAF, *_LIST_TAGS))
            ):
                break
            scope = best
        return scope

    def _is_continued(self, headline_node: int, siblings: list[int]) -> bool:
        """Return whether a later sibling is labelled as the article body or starts another article section."""
        span = self.spans[headline_node]
        in_main = self.marks[self.shape.parents[headline_node]] == MAIN
        headline_idx = min(
            range(span.start, span.stop), key=lambda i: self.blocks[i].rank
        )

        def is_continuation(node: int) -> bool:
            first = self.blocks[self.spans[node].start]
            has_heading = (
                first.rank != BODY
                and not first.links
                and first.digest not in self.slots[first.node].constants
            )
            is_body = bool(_BODY_LABEL.fullmatch(self.shape.labels[node]))
            return (
                is_body
                or has_heading
                and (in_main or self._is_section(node, headline_idx))
            )

        return any(is_continuation(node) for node in siblings if node > headline_node)

    def _is_section(self, node: int, headline_idx: int) -> bool:
        """Return whether an element has mostly unique text across pages, under a heading one level below the headline.

        A heading that is a byline or quotes the headline indicates a comment section instead.
        """
        start = self.spans[node].start
        slots = self.slots[node : self.shape.ends[node]]
        heading = self.blocks[start]
        heading_text = self.texts[start]
        is_unique = (
            self.slots[heading.node].pages > 1
            and sum(2 * slot.fresh - slot.prose for slot in slots) > 0
        )
        is_comment = (
            _BYLINE.search(heading_text) or self.texts[headline_idx] in heading_text
        )
        return (
            is_unique
            and heading.rank == max(self.blocks[headline_idx].rank, 1) + 1
            and not is_comment
        )

    def _content(self, article: _Article, constant_mask: list[bool]) -> list[bool]:
        """Return a mask of the page's blocks that belong to the article text."""
        article_node = article.node
        prose = self._totals("prose")
        unique_prose = self._totals("fresh")
        eligible = [
            article.blocks.start <= i < article.blocks.stop
            for i in range(len(self.blocks))
        ]
        if (
            self.blocks[start := self.spans[article_node].start].rank == BODY
            and self._best_rank(article_node) > 1
        ):
            # The headline may be just outside the element containing the article text.
            eligible[:start] = [
                self._is_headline_of(article_node, i) for i in range(start)
            ]
        # Treat a header inside the article as the site header only if the article spans the whole page.
        is_whole_page = self.spans[article_node] == self.spans[0]
        for node in self._furniture(
            article_node,
            (FURNITURE, HEADER) if is_whole_page else (FURNITURE,),
            unique_prose,
        ):
            self._fill(eligible, node, False)
        body_slot = max(
            self.slots[article_node : self.shape.ends[article_node]],
            key=attrgetter("fresh"),
        )
        is_repetitive = [
            2 * slot.fresh * body_slot.prose < slot.prose * body_slot.fresh
            for slot in self.slots
        ]
        template_mask = [
            is_constant or is_repetitive[block.node]
            for block, is_constant in zip(self.blocks, constant_mask)
        ]
        menu_mask = self._menus(article_node, prose)
        content_mask = [
            keep and not is_template and not is_menu
            for keep, is_template, is_menu in zip(eligible, template_mask, menu_mask)
        ]
        for node in self._additions(article_node, content_mask, unique_prose):
            self._fill(eligible, node, False)
            self._fill(content_mask, node, False)
        label_mask = self._labels(
            article_node,
            content_mask,
            [keep and not is_menu for keep, is_menu in zip(eligible, menu_mask)],
        )
        return [
            is_content or keep and is_label
            for is_content, keep, is_label in zip(content_mask, eligible, label_mask)
        ]

    def _is_headline_of(self, article_node: int, block_idx: int) -> bool:
        """Return whether a preceding block is the headline. With only one page, a top heading may be the site name."""
        block = self.blocks[block_idx]
        parents = self.shape.parents
        is_adjacent = (
            block_idx + 1 == self.spans[article_node].start
            and parents[block.node] == parents[article_node]
        )
        if block.rank <= 1:
            return block.rank == TITLED or self.slots[block.node].pages > 1
        return is_adjacent and block.rank < self._best_rank(article_node)

    def _menus(self, article_node: int, prose: list[float]) -> list[bool]:
        """Flag the links and headings in menus: nodes with several links and almost no prose across the host's pages."""
        links = self._totals("links")
        in_menu = [False] * len(prose)
        for node in range(
            article_node + bool(article_node), self.shape.ends[article_node]
        ):
            in_menu[node] = (
                links[node] >= max(2, prose[node]) or in_menu[self.shape.parents[node]]
            )
        return [
            in_menu[block.node] and not block.prose and block.rank > 1
            for block in self.blocks
        ]

    def _additions(
        self, article_node: int, content_mask: list[bool], unique_prose: list[float]
    ) -> list[int]:
        """Find ads, comments and similar nodes. A `NAMED` node counts if it is outside the body or paragraph-sized."""
        named_nodes = self._furniture(article_node, (NAMED,), unique_prose)
        body_mask = content_mask.copy()
        for node in named_nodes:
            self._fill(body_mask, node, False)
        comment_threads = []
        for node in reversed(self.shape.children[article_node]):
            preceding = slice(self.spans[node].start)
            if self._is_thread(node, body_mask) and any(
                block.prose for block in compress(self.blocks[preceding], body_mask)
            ):
                comment_threads.append(node)
                self._fill(body_mask, node, False)
            elif any(body_mask[self.spans[node]]):
                break
        body_indices = list(compress(range(len(body_mask)), body_mask))
        max_block_prose = max((self.blocks[i].prose for i in body_indices), default=0)
        has_headline = any(self.blocks[i].rank <= 1 for i in body_indices)

        def belongs_to_article(node: int) -> bool:
            if (
                body_indices
                and not has_headline
                and self.spans[node].start < body_indices[0]
            ):
                # The headline may be inside a banner.
                return self._best_rank(node) <= (
                    1 if self.marks[article_node] in (ARTICLE, MAIN) else TITLED
                )
            within_body = (
                body_indices
                and body_indices[0] < self.spans[node].start < body_indices[-1]
            )
            return within_body and (
                unique_prose[node] > max_block_prose or self._best_rank(node) != BODY
            )

        return comment_threads + [
            node for node in named_nodes if not belongs_to_article(node)
        ]

    def _is_thread(self, node: int, content_mask: list[bool]) -> bool:
        """Return whether an element is a comment thread: short records with unnumbered bylines that vary across pages.

        If the markup suggests content (named records or a marked article), the byline must also match `_BYLINE`.
        """
        records = [
            child for child in self.shape.children[node] if self.shape.children[child]
        ]
        for number, record in enumerate(records, 1):
            start = self.spans[record].start
            byline, *body_texts = self.texts[self.spans[record]]
            is_varying = (
                content_mask[start] and self.slots[self.blocks[start].node].pages > 1
            )
            is_short = self.shape.tags[record] in ("div", ARTICLE) and len(
                body_texts
            ) in (1, 2)
            has_byline = self.blocks[start].rank == BODY and not re.search(
                rf"[.?!:]$|^(\w+ )?{number}\b", byline
            )
            has_content_markup = (
                "." in self.shape.labels[record]
                or self.marks[self.shape.parents[node]] == ARTICLE
            )
            if (
                not (is_varying and is_short and has_byline)
                or has_content_markup
                and not _BYLINE.search(byline)
            ):
                return False
        leaves = (
            child
            for child in self.shape.children[node]
            if not self.shape.children[child]
        )
        return bool(records) and not any(
            any(content_mask[self.spans[leaf]]) for leaf in leaves
        )

    def _labels(
        self, article_node: int, content_mask: list[bool], eligible: list[bool]
    ) -> list[bool]:
        """Flag blocks that label content: its whole table or list, its heading, and the first block of its record."""
        shape = self.shape
        prefix_sums = [0, *accumulate(content_mask)]
        label_mask = [False] * len(content_mask)
        elements = [
            node
            for node in range(article_node + 1, shape.ends[article_node])
            if shape.children[node]
        ]
        content_nodes = [
            node
            for node in elements
            if prefix_sums[self.spans[node].stop] > prefix_sums[self.spans[node].start]
        ]
        sibling_counts = Counter(
            (shape.parents[node], shape.labels[node]) for node in content_nodes
        )
        record_starts = set()
        for node in content_nodes:
            if shape.tags[node] in ("table", *_LIST_TAGS) and self._best_rank(node) > 1:
                self._fill(label_mask, node, True)
            elif sibling_counts[shape.parents[node], shape.labels[node]] > 1:
                record_starts.add(self.spans[node].start)
        # A heading before the first content block is the site name, not a section heading.
        for i in reversed(range(len(content_mask) - 1)):
            is_heading = (
                i in record_starts or self.blocks[i].rank != BODY and prefix_sums[i] > 0
            )
            label_mask[i] |= (
                is_heading
                and eligible[i]
                and (content_mask[i + 1] or label_mask[i + 1])
            )
        return label_mask
