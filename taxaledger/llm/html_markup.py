"""Lenient HTML parsing into text blocks and a tree of the block elements that contain them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser

CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section table td".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hgroup hr "
        "legend li menu ol p pre summary tbody tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Tags whose presence helps classify the enclosing element.
_SIGNAL_TAGS = set(
    "article button h1 iframe input main nav script textarea time".split()
)
# Maps a start tag to the open tags it implicitly closes, where end tags are optional.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate, main content or layout.
_BOILERPLATE_TAGS = set("aside dialog footer menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disqus foot footer gdpr masthead menu modal "
    "nav navbar navigation newsletter notice pager pagination popup promo related replies reply "
    "respond share sharing sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "widget".split()
)
_CONTENT_WORDS = set("article articlebody content entry main post story".split())
_LAYOUT_WORDS = _CONTENT_WORDS | set(
    "area bar block bottom box button container inner item left link list outer page panel primary "
    "right secondary section site slot top unit wrap wrapper".split()
)
# Modifier classes that describe a layout or a topic, such as `has-sidebar` or `tag-cookies`.
_MODIFIER_PATTERN = re.compile(
    r"(has|no|with|without|is|tag|category|author)[-_]", re.IGNORECASE
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Numeric character references outside Unicode, which may exceed Python's int conversion digit limit.
_OVERSIZED_CHARREF_PATTERN = re.compile("&#[0-9]{100,}")
# Separators between links in a menu bar or breadcrumb trail.
_MENU_SEPARATOR_PATTERN = re.compile(r"\s*[|>·•»›][|>·•»›\s]*")

# Paths keep only the innermost containers, and each segment is truncated to a maximum length.
_PATH_STEPS, _STEP_CHARACTERS = 6, 64


class BoilerplateLevel(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    # Part of a class or id suggests boilerplate, as in `related-work` or `market-share`.
    HINTED = 1
    # A whole class or id indicates boilerplate, as in `sidebar-left` or `comment-list`.
    NAMED = 2
    # The tag or ARIA role indicates boilerplate.
    DECLARED = 3


@dataclass(frozen=True, slots=True)
class TagFeatures:
    """Features of a start tag. `step` is its path segment: the tag plus its first class or id."""

    step: str
    suspicion: BoilerplateLevel
    is_content: bool
    is_hidden: bool


@dataclass(slots=True, eq=False)
class Element:
    """A block element spanning the text blocks from `first` (inclusive) to `last` (exclusive)."""

    tag: str
    traits: TagFeatures
    parent: Element | None
    path: tuple[str, ...]
    first: int
    last: int = 0
    children: list[Element] = field(default_factory=list)
    # Total and link-text character counts of the element's own blocks, excluding its children.
    characters: int = 0
    linked: int = 0
    # Occurrence count of each signal tag within the element.
    tags: dict[str, int] = field(default_factory=dict)


def parse_html(html: str) -> tuple[list[str], list[Element]]:
    """Return text blocks in document order and elements in pre-order, tolerating malformed markup."""
    parser = _BlockParser()
    # HTML treats "<![" as the start of a comment, but HTMLParser expects a marked section.
    parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("&#65533", html.replace("<![", "<!-[")))
    parser.close()
    return parser.blocks, parser.elements


@dataclass(slots=True)
class _OpenTag:
    """An open tag, with its innermost enclosing block element and that element's stack index."""

    tag: str
    element: Element
    block_depth: int = 0
    is_unread: bool = False
    in_link: bool = False
    in_named: bool = False


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[str] = []
        self.elements = [
            Element("body", _extract_tag_features("body", ()), None, ("body",), 0)
        ]
        self._open = [_OpenTag("body", self.elements[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[tuple[str, _OpenTag]] = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while self._is_ended_by(tag, depth := self._open[-1].block_depth):
                self._close_from(depth)
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _VOID_TAGS:
            self._push(
                tag,
                _extract_tag_features(
                    tag, tuple(attr for attr in attrs if attr[0] != "href")
                ),
            )
        if tag in _SIGNAL_TAGS:
            tag_counts = self._open[-1].element.tags
            tag_counts[tag] = tag_counts.get(tag, 0) + 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._open_tags[tag]:
            depth = len(self._open) - 1
            while self._open[depth].tag != tag:
                depth -= 1
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unread:
            self._pieces.append((data, self._open[-1]))

    def close(self) -> None:
        super().close()
        self._close_from(0)

    def _is_ended_by(self, tag: str, depth: int) -> bool:
        open_tag = self._open[depth].tag
        return open_tag == "p" or open_tag in _IMPLICIT_CLOSE_RULES.get(tag, ())

    def _push(self, tag: str, features: TagFeatures) -> None:
        parent = self._open[-1]
        open_tag = _OpenTag(
            tag,
            parent.element,
            parent.block_depth,
            parent.is_unread or features.is_hidden,
        )
        if tag in _BLOCK_TAGS:
            path = parent.element.path
            path = (
                (*path[1 - _PATH_STEPS :], features.step)
                if tag in CONTAINER_TAGS
                else path
            )
            open_tag.element = Element(
                tag, features, parent.element, path, len(self.blocks)
            )
            open_tag.block_depth = len(self._open)
            parent.element.children.append(open_tag.element)
            self.elements.append(open_tag.element)
        else:
            # Syntax highlighting uses classes such as `comment`, which are not boilerplate.
            in_code = self._open_tags["pre"] or self._open_tags["code"]
            open_tag.in_named = (
                parent.in_named
                or features.suspicion >= BoilerplateLevel.NAMED
                and not in_code
            )
            open_tag.in_link = parent.in_link or tag == "a"
        self._open.append(open_tag)
        self._open_tags[tag] += 1

    def _end_block(self) -> None:
        """Flush buffered text as a block, unless it is a menu bar or only inline boilerplate."""
        fragments, self._pieces = self._pieces, []
        if not any(
            data.strip() and not open_tag.in_named for data, open_tag in fragments
        ):
            return
        link_chars = sum(
            len(data.strip()) for data, open_tag in fragments if open_tag.in_link
        )
        non_link_text = (data for data, open_tag in fragments if not open_tag.in_link)
        if not (
            link_chars and _MENU_SEPARATOR_PATTERN.fullmatch("".join(non_link_text))
        ):
            self.blocks.append(" ".join("".join(data for data, _ in fragments).split()))
            self._open[-1].element.characters += len(self.blocks[-1])
            self._open[-1].element.linked += link_chars

    def _close_from(self, depth: int) -> None:
        if self._open[-1].block_depth >= depth:
            self._end_block()
        while len(self._open) > depth:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                element = closed.element
                parent = closed.element.parent
                element.last = len(self.blocks)
                for tag, count in element.tags.items() if parent else ():
                    parent.tags[tag] = parent.tags.get(tag, 0) + count


@lru_cache(maxsize=4096)
def _extract_tag_features(tag: str, attrs: tuple) -> TagFeatures:
    attributes = {name: value or "" for name, value in attrs}
    # Ignore heading ids: they are generated from the heading text and say nothing about its role.
    names = f"{attributes.get('class', '')} {'' if tag in HEADING_TAGS else attributes.get('id', '')}".split()
    names = [name for name in names if not _MODIFIER_PATTERN.match(name)]
    word_sets = [
        set(map(str.lower, re.findall("[A-Z]?[a-z]+|[A-Z]+", name))) for name in names
    ]
    role = attributes.get("role", "").lower()

    stable_names = [name for name in names if not re.search(r"\d", name)] or names
    segment = ".".join(
        [tag, *(re.sub(r"\w*\d\w*|>", "#", name) for name in stable_names[:1])]
    )
    boilerplate_level = max(
        map(_classify_boilerplate, word_sets), default=BoilerplateLevel.NONE
    )
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES:
        boilerplate_level = BoilerplateLevel.DECLARED
    elif tag == "form":
        boilerplate_level = BoilerplateLevel.NAMED
    markers = {tag, role, attributes.get("itemprop", "").lower()}.union(*word_sets)
    is_hidden = (
        tag in _SKIPPED_TAGS
        or "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
    is_content = not _CONTENT_WORDS.isdisjoint(markers)
    return TagFeatures(
        segment[:_STEP_CHARACTERS].lower(),
        boilerplate_level,
        is_content,
        bool(is_hidden),
    )


def _classify_boilerplate(words: set[str]) -> BoilerplateLevel:
    remaining_words = words - _BOILERPLATE_WORDS
    if _CONTENT_WORDS.isdisjoint(words):
        remaining_words -= {"header"}
    if remaining_words == words:
        return BoilerplateLevel.NONE
    only_layout_words = all(
        word.removesuffix("s") in _LAYOUT_WORDS for word in remaining_words
    )
    return BoilerplateLevel.NAMED if only_layout_words else BoilerplateLevel.HINTED
