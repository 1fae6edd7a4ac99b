"""Score the containers of an HTML page and extract the article text from the selected ones.

Boilerplate-like names only lower a container's score, so any container can still be selected, by
its page score or by the host-level vote. Within the selected container, text is removed only on
evidence: explicit boilerplate markup, a boilerplate hint confirmed by the content, a comment thread
structure, or repetition across the host's pages.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property
from itertools import accumulate

from taxaledger.llm.html_markup import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    Element,
    BoilerplateLevel,
    parse_html,
)

# Fractions of weight a parent inherits from its dominant type of child container and from the rest.
# A parent then wins by combining an article's sections, but not an article and its neighbours.
_MAIN_SHARE, _OTHER_SHARE = 0.7, 0.3
_CONTENT_BONUS, _HEADING_WEIGHT = 1.5, 0.1
_HINT_PENALTY, _FURNITURE_PENALTY = 0.5, 0.05
# Fraction of the best container's weight a related sibling needs to count as part of the article.
_SIBLING_SHARE = 0.2
# Levels above the body to search for a headline, and the maximum blocks in a lead between the two.
_HEADLINE_LEVELS, _LEAD_BLOCKS = 3, 3
# Posts that outweigh the preceding prose by more than this ratio are main content, not comments.
_THREAD_RATIO = 10
# Tags that confirm a boilerplate hint: interactive controls and third-party embeds.
_INTERACTIVE_TAGS = {"button", "iframe", "input", "nav", "script", "textarea"}
# Text in these tags can repeat across a host and still be part of each article.
_LABEL_TAGS = HEADING_TAGS | {
    "caption",
    "dd",
    "dt",
    "li",
    "tbody",
    "td",
    "th",
    "thead",
    "tr",
}


class Page:
    """A parsed page with its text blocks and its container `scores` in document order."""

    def __init__(self, html: str) -> None:
        self.blocks, elements = parse_html(html)
        self._furniture: set[Element] = set()
        self._weights: dict[Element, float] = {}
        self._weigh(elements)
        self.scores: dict[Element, float] = {}
        penalties: dict[Element | None, float] = {None: 1.0}
        for element in elements:
            penalties[element] = penalties[element.parent] * self._penalty(element)
            if element.tag in CONTAINER_TAGS:
                bonus = _CONTENT_BONUS ** (
                    element.traits.is_content + (element.tag == "article")
                )
                self.scores[element] = (
                    self._weights[element] * bonus * penalties[element]
                )

    def best_paths(self) -> list[str]:
        """Return the path of the first top-scoring container, then those of its related siblings.

        The result is empty if no container has a positive score.
        """
        best = max(self.scores, key=self.scores.get)
        if not self.scores[best]:
            return []
        min_weight = _SIBLING_SHARE * self._weights[best]
        selected = [
            best,
            *(
                sibling
                for sibling in self._kin(best)
                if self._weights[sibling] >= min_weight
            ),
        ]
        return list(dict.fromkeys(">".join(element.path) for element in selected))

    def at(self, paths: Sequence[str]) -> list[Element]:
        """Return the containers at the first matching path, plus related siblings at other `paths`.

        If several containers match one path, all are returned when they are sections of one text.
        Otherwise only the highest-scoring one is returned.
        """
        for path in paths:
            steps, matches = tuple(path.split(">")), []
            for container in self.scores:
                if container.path == steps and (
                    not matches or container.first >= matches[-1].last
                ):
                    matches.append(container)
            tag, _, name = steps[-1].partition(".")
            if matches and not (tag == "section" or name and tag != "article"):
                matches = [max(matches, key=self.scores.get)]
            if matches:
                matches += [
                    sibling
                    for sibling in self._kin(matches[0])
                    if ">".join(sibling.path) in paths
                ]
                return sorted(matches, key=lambda container: container.first)
        return []

    def text(self, body: Sequence[Element], recurring: Collection[int] = ()) -> str:
        """Return the headline and text of the `body` containers, excluding `recurring` inserts.

        Recurring inserts are kept if removing them would leave no prose.
        """
        repeated = [
            insert
            for insert in self._inserts(body)
            if self._fingerprint(insert) in recurring
        ]
        retained = list(self._walk(body, self._furniture.union(repeated)))
        if repeated and not any(
            node.characters and node.tag not in HEADING_TAGS for node in retained
        ):
            retained = list(self._walk(body, self._furniture))
        block_indices = sorted(
            index for element in retained for index in _iter_direct_blocks(element)
        )
        return "\n\n".join(self.blocks[index] for index in block_indices)

    def inserts(self, body: Sequence[Element]) -> list[int]:
        """Return fingerprints of standalone text in or above the article, such as notices."""
        return list(set(map(self._fingerprint, self._inserts(body))))

    def _weigh(self, elements: list[Element]) -> None:
        """Detect boilerplate and weight each element by its prose length, discounted by nesting."""
        subtree_stats: dict[Element, tuple[int, int, float, Counter[str]]] = {}
        for element in reversed(elements):
            chars = element.characters
            link_chars = element.linked
            nested_weights = Counter()
            direct_weight = max(chars - 2 * link_chars, 0) * (
                _HEADING_WEIGHT ** (element.tag in HEADING_TAGS)
            )
            for child in element.children:
                child_chars, child_link_chars, child_direct, child_nested = (
                    subtree_stats.pop(child)
                )
                chars = chars + child_chars
                link_chars = link_chars + child_link_chars
                if (
                    _is_comment_thread(child)
                    and direct_weight + nested_weights.total()
                    > child_chars / _THREAD_RATIO
                ):
                    self._furniture.add(child)
                if child in self._furniture:
                    continue
                if child.tag in CONTAINER_TAGS:
                    nested_weights[child.traits.step] += self._weights[child]
                else:
                    direct_weight += child_direct
                    nested_weights.update(child_nested)
            subtree_stats[element] = chars, link_chars, direct_weight, nested_weights
            if _is_boilerplate(element, is_linked=2 * link_chars >= chars):
                self._furniture.add(element)
            main_weight = max(nested_weights.values(), default=0)
            bonus = _CONTENT_BONUS ** any(
                child.tag == "h1" for child in element.children
            )
            inherited = _MAIN_SHARE * main_weight + _OTHER_SHARE * (
                nested_weights.total() - main_weight
            )
            self._weights[element] = direct_weight * bonus + inherited

    def _penalty(self, element: Element) -> float:
        """Return the score multiplier for an element and its descendants."""
        boilerplate_level = element.traits.suspicion
        tags = element.tags
        contains_article = (
            "main" in tags or "h1" in tags and element.last - element.first > 1
        )
        if element not in self._furniture:
            return _HINT_PENALTY ** bool(boilerplate_level and not contains_article)
        if boilerplate_level == BoilerplateLevel.DECLARED or element.tag == "header":
            # Such an element only contains an article when its closing tag is missing.
            return _FURNITURE_PENALTY * ("article" in tags or "main" in tags)
        if contains_article:
            return _HINT_PENALTY
        if element.tag == "form":
            return _HINT_PENALTY * (not _interrupts_prose(element))
        return _FURNITURE_PENALTY * (
            element.last - element.first > 1 or "article" in tags
        )

    def _kin(self, container: Element) -> list[Element]:
        """Return sibling containers sharing a class prefix, e.g. `story-top` and `story-rest`."""
        prefix = _class_prefix(container)
        return [
            sibling
            for sibling in (container.parent.children if prefix else ())
            if sibling in self.scores and sibling not in self._furniture
            if sibling.path != container.path and _class_prefix(sibling) == prefix
        ]

    def _head(self, body: Sequence[Element]) -> list[Element]:
        """Return the headline and lead preceding a body that has no headline of its own."""
        element = body[0] if body else None
        for level in range(_HEADLINE_LEVELS):
            if not element or not element.parent or "h1" in element.tags and not level:
                break
            siblings = element.parent.children
            lead = []
            for sibling in reversed(siblings[: siblings.index(element)]):
                is_short = sibling.last - sibling.first <= _LEAD_BLOCKS
                if sibling in self._furniture or not is_short:
                    continue
                if "h1" in sibling.tags or sibling.tag in HEADING_TAGS and not level:
                    return [sibling, *lead]
                lead = [sibling, *lead] if self._weights[sibling] else lead
            element = (
                None
                if "article" in (element.tag, element.parent.tag)
                else element.parent
            )
        return []

    def _walk(
        self, body: Sequence[Element], excluded: set[Element]
    ) -> Iterator[Element]:
        """Yield article elements, skipping `excluded` subtrees. `body` is always included."""
        stack = [
            *body,
            *(element for element in self._head(body) if element not in excluded),
        ]
        while stack:
            element = stack.pop()
            yield element
            stack += [child for child in element.children if child not in excluded]

    def _inserts(self, body: Sequence[Element]) -> Iterator[Element]:
        """Yield the headline, lead, and each container or named block unique among its siblings."""
        yield from self._head(body)
        for element in self._walk(body, self._furniture):
            candidates = [
                c
                for c in element.children
                if c.tag in CONTAINER_TAGS or c.traits.step != c.tag
            ]
            step_counts = (
                Counter(child.traits.step for child in candidates) if candidates else {}
            )
            for child in candidates:
                is_standalone = (
                    step_counts[child.traits.step] == 1 and child.tag not in _LABEL_TAGS
                )
                if is_standalone and child.first < child.last:
                    yield child

    def _fingerprint(self, element: Element) -> int:
        return (self._hash_sums[element.last] - self._hash_sums[element.first]) % 2**63

    @cached_property
    def _hash_sums(self) -> list[int]:
        digests = (
            hashlib.blake2b(block.encode(), digest_size=8).digest()
            for block in self.blocks
        )
        return list(accumulate(map(int.from_bytes, digests), initial=0))


def _is_boilerplate(element: Element, is_linked: bool) -> bool:
    """Check for explicit boilerplate markup, or a hint on a link-heavy or interactive element."""
    boilerplate_level = element.traits.suspicion
    if element.tag == "header" and not any(
        step.startswith("article") for step in element.path
    ):
        if element.parent.tag == "body" or "nav" in element.tags:
            return True
    if (
        boilerplate_level != BoilerplateLevel.HINTED
        or "h1" in element.tags
        or "main" in element.tags
    ):
        return boilerplate_level >= BoilerplateLevel.NAMED
    is_short = element.last - element.first <= _LEAD_BLOCKS
    return is_linked or is_short and not _INTERACTIVE_TAGS.isdisjoint(element.tags)


def _is_comment_thread(element: Element) -> bool:
    """Check if a container following prose has a reply box or multiple dated or `article` posts."""
    tags = element.tags
    if not tags or "h1" in tags or "main" in tags or element.traits.is_content:
        return False
    posts = [
        child
        for child in element.children
        if child.tag in CONTAINER_TAGS or child.tag == "li"
    ]
    num_dated = sum(
        "time" in post.tags and post.last - post.first > 1 for post in posts
    )
    has_reply_box = "textarea" in tags and len(posts) > 1 and element.tag != "form"
    return element.tag != "table" and (
        num_dated > 1 or has_reply_box or tags.get("article", 0) > 1
    )


def _interrupts_prose(element: Element) -> bool:
    paragraphs = [child.first for child in element.parent.children if child.tag == "p"]
    return (
        bool(paragraphs)
        and paragraphs[0] < element.first
        and element.last <= paragraphs[-1]
    )


def _class_prefix(element: Element) -> str:
    return re.match("[a-z]*", element.traits.step.partition(".")[2])[0]


def _iter_direct_blocks(element: Element) -> Iterator[int]:
    start = element.first
    for child in element.children:
        yield from range(start, child.first)
        start = child.last
    yield from range(start, element.last)
