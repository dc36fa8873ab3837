"""Map a page onto its site's style tree to collect node observations and extract the main content."""

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import blake2b
from itertools import groupby, pairwise
from typing import NamedTuple

from tillwatch.llm.dom import CONTAINER_TAGS, Block, Element, Page

# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disqus footer header masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related replies reply respond
    share sharing sidebar social sponsor sponsored subscribe toolbar""".split()
)

# Full subheadings that introduce reader comments or related articles, in English, German, French and Spanish.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"""[\W\d]*+(?: (?:(?:reader|user)s?\W++)?comments? | replies | responses | leave\ a\ (?:comment|reply)
                  | related\ (?:articles|posts|stories) | kommentare? | commentaires? | comentarios? )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
_SUBHEADING_TAGS = frozenset(["h2", "h3", "h4", "h5", "h6"])
_LABEL_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LABEL_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = b"0123456789"

# Fraction of a node's importance that comes from its children when the node has a single style.
_ATTENUATION = 0.9

# Text weights used to locate the article: for boilerplate, user posts and repeated sibling containers.
_FURNITURE_WEIGHT = 0.001
_POST_WEIGHT = 0.02
_RECORD_WEIGHT = 0.25
_MIN_IMPORTANCE = 0.02

# Maximum length of the byline (a name or date) at the start of a user post.
_BYLINE_CHARS = 48

# Blocks above this link density are treated as navigation.
_NAV_LINK_DENSITY = 0.7

# An untitled container may be just one of several sections, unless it has this fraction of their total score.
_DOMINANT_SECTION_FRACTION = 0.85
_ARTICLE_CONTAINER_TAGS = frozenset(
    ["article", "center", "div", "form", "main", "section", "td"]
)


class NodeStatistics(NamedTuple):
    """Page count, style count, and style and text recurrence for a style tree node.

    Recurrence is the mean logarithm of the number of pages on which a style or text appears.
    """

    pages: float = 1
    styles: float = 1
    style_recurrence: float = 0
    text_recurrence: float = 0

    def presentation_importance(self) -> float:
        """Return the entropy of the node's styles: 0 if all pages share one, 1 if each has its own."""
        return 1 - self.style_recurrence / math.log(self.pages) if self.pages > 1 else 1

    def content_importance(self, site_pages: float) -> float:
        """Return one minus the entropy of the node's texts across pages.

        Normalization uses the geometric mean of the node's and the site's page counts, so that a node found
        only in a few duplicates of one article isn't misclassified as a template.
        """
        return 1 - self.text_recurrence / math.log(
            math.sqrt(self.pages * site_pages) + 1
        )


def _digest(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), signed=True)


def _get_element_label(element: Element) -> tuple[str, ...]:
    """Return the tag and the words in its class, id and role. Digits are dropped because they vary by page."""
    if not element.attributes:
        return (element.tag,)
    words = _LABEL_WORD_PATTERN.findall(
        " ".join(_LABEL_ATTRIBUTE_PATTERN.findall(element.attributes))
    )
    return element.tag, *sorted({word.lower() for word in words})


def _link_bars(blocks: list[Block]) -> set[int]:
    """Return the indices of elements whose blocks all exceed the navigation link density."""
    prose_elements = {
        idx
        for idx, text, link_chars in blocks
        if link_chars <= _NAV_LINK_DENSITY * len(text)
    }
    return {block.element for block in blocks} - prose_elements


class PageBranches:
    """A page whose elements are mapped to the nodes of its host's style tree.

    Elements on different pages map to the same node if they have the same label path. Containers with equal
    labels are distinguished by sibling order. All paragraphs in a container share one node, and its
    navigation bars share another.
    """

    def __init__(self, source: str | None, host: str):
        page = Page(source or "")
        self._blocks = page.blocks
        self._parents = [element.parent for element in page.elements]
        self._labels = list(map(_get_element_label, page.elements))
        self._children: list[list[int]] = [[] for _ in page.elements]
        self._alike: Counter[tuple] = Counter()
        self._link_bars = _link_bars(page.blocks)
        self._nodes = [_digest(host.encode())]
        digest_cache: dict[tuple, int] = {}
        for idx in range(1, len(page.elements)):
            parent = self._parents[idx]
            label = self._labels[idx]
            self._children[parent].append(idx)
            if label[0] in CONTAINER_TAGS:
                self._alike[parent, label] += 1
            path = (
                self._nodes[parent],
                label,
                self._alike.get((parent, label)) or idx in self._link_bars,
            )
            if path not in digest_cache:
                digest_cache[path] = _digest(repr(path).encode())
            self._nodes.append(digest_cache[path])

    def observations(self) -> list[tuple[int, int, int]]:
        """Return ``(node, hash, length)`` for each node's distinct styles and texts. Styles have length 0.

        A style is the sequence of an element's child labels. Digits are ignored when comparing texts.
        """
        styles = {
            (
                node,
                (
                    tuple(
                        label
                        for label, _ in groupby(
                            self._labels[child] for child in children
                        )
                    )
                    if children
                    else ()
                ),
            )
            for node, children in zip(self._nodes, self._children)
        }
        texts = {
            (self._nodes[block.element], block.text.encode().translate(None, _DIGITS))
            for block in self._blocks
        }
        style_observations = [
            (node, _digest(b"\n" + repr(style).encode()), 0) for node, style in styles
        ]
        return sorted(
            style_observations
            + [(node, _digest(text), len(text) + 1) for node, text in texts]
        )

    def _upwards(self, idx: int) -> Iterator[int]:
        while idx:
            yield idx
            idx = self._parents[idx]

    def _totals(self, values: list[float]) -> list[float]:
        """Sum ``values`` over each element's subtree."""
        totals = values.copy()
        for idx in range(len(values) - 1, 0, -1):
            totals[self._parents[idx]] += totals[idx]
        return totals

    def _importance(
        self,
        statistics: list[NodeStatistics],
        char_counts: list[float],
        scores: list[float],
    ) -> list[float]:
        """Return the maximum composite importance in each subtree; a low value means the whole subtree is noise.

        Composite importance blends an element's presentation importance with the mean over its text and children.
        """
        subtree_chars = self._totals(char_counts)
        weighted_sums = scores.copy()
        max_importance = [0.0] * len(char_counts)
        for idx in reversed(range(len(char_counts))):
            if subtree_chars[idx]:
                content_weight = (
                    _ATTENUATION ** statistics[idx].styles if self._children[idx] else 1
                )
                composite = content_weight * weighted_sums[idx] / subtree_chars[idx]
                composite += (1 - content_weight) * statistics[
                    idx
                ].presentation_importance()
                max_importance[idx] = max(max_importance[idx], composite)
                parent = self._parents[idx]
                weighted_sums[parent] += composite * subtree_chars[idx]
                max_importance[parent] = max(
                    max_importance[parent], max_importance[idx]
                )
        return max_importance

    def _announced_furniture(self) -> set[int]:
        """Find boilerplate subheadings like "3 comments" and the containers that follow them.

        A subheading followed by body text is treated as part of the article.
        """
        subheadings = (
            block
            for block in self._blocks
            if self._labels[block.element][0] in _SUBHEADING_TAGS
        )
        boilerplate = {
            block.element
            for block in subheadings
            if _BOILERPLATE_HEADING_PATTERN.fullmatch(block.text)
        }
        for parent in {self._parents[idx] for idx in boilerplate}:
            for prev_idx, idx in pairwise(self._children[parent]):
                if prev_idx in boilerplate and self._labels[idx][0] in CONTAINER_TAGS:
                    boilerplate.add(idx)
                elif self._labels[prev_idx][0] in _SUBHEADING_TAGS:
                    boilerplate.discard(prev_idx)
        return boilerplate

    def _posts(self, titles: list[int]) -> set[int]:
        """Find likely user posts: same-label sibling containers after the titles that all start with a byline."""
        has_byline: dict[int, bool] = {}
        for idx, text, _ in self._blocks if titles else ():
            is_byline = (
                len(text) <= _BYLINE_CHARS
                and self._labels[idx][0] not in _SUBHEADING_TAGS
            )
            while idx > titles[-1] and idx not in has_byline:
                has_byline[idx] = is_byline
                idx = self._parents[idx]
        containers = (
            idx for idx in has_byline if self._labels[idx][0] in CONTAINER_TAGS
        )
        candidates = {
            idx: (self._parents[idx], self._labels[idx])
            for idx in containers
            if has_byline[idx]
        }
        counts = Counter(candidates.values())
        return {
            idx
            for idx, group_key in candidates.items()
            if 1 < counts[group_key] == self._alike[group_key]
        }

    def _furniture(self, titles: list[int], scores: list[float]) -> list[bool]:
        """Flag elements marked as boilerplate, except wrappers containing the first title and most of the content."""
        flags = [
            label[0] in _BOILERPLATE_TAGS
            or not _BOILERPLATE_WORDS.isdisjoint(label[1:])
            for label in self._labels
        ]
        for idx in self._announced_furniture():
            flags[idx] = True
        if titles and (
            wrappers := [idx for idx in self._upwards(titles[0]) if flags[idx]]
        ):
            subtree_scores = self._totals(scores)
            for idx in wrappers:
                flags[idx] = (
                    subtree_scores[idx] - scores[titles[0]] <= subtree_scores[0] / 2
                )
        return flags

    def _article(
        self, titles: list[int], scores: list[float], is_boilerplate: list[bool]
    ) -> int:
        """Find the article container by searching up from the title, or else from the highest-scoring element.

        Prefer an ``article`` element, then the smallest container with most of the page's content score.
        """
        weights = [1.0] * len(scores)
        posts = self._posts(titles)
        for idx in range(1, len(scores)):
            parent, label = self._parents[idx], self._labels[idx]
            is_repeated = len(label) > 1 and self._alike[parent, label] > 1
            weight = _POST_WEIGHT if idx in posts else _RECORD_WEIGHT**is_repeated
            weights[idx] = weights[parent] * (
                _FURNITURE_WEIGHT if is_boilerplate[idx] else weight
            )
        weighted_scores = [weight * score for weight, score in zip(weights, scores)]
        title = next((idx for idx in titles if weights[idx] > _FURNITURE_WEIGHT), None)
        ancestors = list(
            self._upwards(
                title
                or max(range(len(weighted_scores)), key=weighted_scores.__getitem__)
            )
        )
        if explicit_article := next(
            (idx for idx in ancestors if self._labels[idx][0] == "article"), None
        ):
            return explicit_article
        subtree_scores = self._totals(weighted_scores)
        for idx in ancestors:
            label, siblings = self._labels[idx], self._children[self._parents[idx]]
            sections_score = sum(
                subtree_scores[sibling]
                for sibling in siblings
                if self._labels[sibling] == label
            )
            is_complete = (
                title
                or subtree_scores[idx] >= _DOMINANT_SECTION_FRACTION * sections_score
            )
            if (
                label[0] in _ARTICLE_CONTAINER_TAGS
                and is_complete
                and subtree_scores[idx] - weighted_scores[title or 0]
                > subtree_scores[0] / 2
            ):
                return idx
        return 0

    def _lesser_title(self, article: int) -> int | None:
        """Return the first subheading in an ``article`` header, for sites that reserve ``h1`` for the site name."""
        children = (
            self._children[article] if self._labels[article][0] == "article" else ()
        )
        header_children = (
            idx
            for child in children
            if self._labels[child][0] == "header"
            for idx in self._children[child]
        )
        return next(
            (
                idx
                for idx in header_children
                if self._labels[idx][0] in _SUBHEADING_TAGS
            ),
            None,
        )

    def main_text(
        self, site_statistics: Mapping[int, NodeStatistics], threshold: float
    ) -> str:
        """Extract the article text, dropping boilerplate and subtrees below ``threshold`` times its importance."""
        default_statistics = NodeStatistics()
        statistics = [
            site_statistics.get(node, default_statistics) for node in self._nodes
        ]
        char_counts = [0.0] * len(statistics)
        scores = [0.0] * len(statistics)
        shared_nav_bars = set()
        for idx, text, link_chars in self._blocks:
            content_importance = max(
                statistics[idx].content_importance(statistics[0].pages), _MIN_IMPORTANCE
            )
            char_counts[idx] += len(text)
            scores[idx] += content_importance * (
                len(text) - link_chars * (self._labels[idx][0] != "h1")
            )
            if idx in self._link_bars and content_importance < threshold:
                shared_nav_bars.add(idx)

        importance = self._importance(statistics, char_counts, scores)
        headings = (
            idx
            for idx, label in enumerate(self._labels)
            if label[0] == "h1" and char_counts[idx]
        )
        titles = [
            idx
            for idx in headings
            if importance[idx] >= threshold * sum(scores) / sum(char_counts)
        ]
        is_boilerplate = self._furniture(titles, scores)
        article = self._article(titles, scores, is_boilerplate)

        is_in_article = [idx == article for idx in range(len(char_counts))]
        is_main_content = is_in_article.copy()
        for idx in range(article + 1, len(char_counts)):
            parent, (tag, *label_words) = self._parents[idx], self._labels[idx]
            # Keep a plain paragraph, heading or cell with its container even if it repeats across pages,
            # unless it is mostly links.
            is_prunable = (
                label_words
                or idx in shared_nav_bars
                or (tag in CONTAINER_TAGS and (tag != "td" or not article))
            )
            is_noise = is_boilerplate[idx] or (
                is_prunable and importance[idx] < threshold * importance[article]
            )
            is_in_article[idx], is_main_content[idx] = (
                is_in_article[parent],
                is_main_content[parent] and not is_noise,
            )
        if article and (
            title := next((idx for idx in titles if is_in_article[idx]), None)
            or self._lesser_title(article)
        ):
            is_main_content[title] = True
        return "\n".join(
            block.text for block in self._blocks if is_main_content[block.element]
        )
