"""Separate a page's main text from boilerplate, given its site's template."""

import re
from bisect import bisect_left
from collections.abc import Container, Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import accumulate, pairwise
from operator import attrgetter, or_
from typing import NamedTuple

from shelfwright.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse

# Tags, ARIA roles, and words in class names and IDs that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object search select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie
    cookies footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar social sponsor sponsored subscribe""".split()
)
# Words that only describe the position or shape of boilerplate, as in `top-ad-slot`.
LAYOUT_WORDS = frozenset(
    """area article articles bar block bottom box button buttons container entry global icons item items left
    links list main page panel post posts primary reader right section site slot stories thread top unit
    user widget wrap wrapper""".split()
)
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th tr".split()
)

# Tags kept inside an article's own header. Lists and bare text there are bylines, tags and links.
_HEADER_PROSE_TAGS = PROSE_TAGS - {"li"}
_PHRASING_TAGS = frozenset("abbr cite code kbd mark q samp span sub sup var".split())
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Class names such as `has-sidebar` describe the content and do not indicate boilerplate.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|tag|category)[-_]\S*")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Subtree(NamedTuple):
    """Classification of a block element within its page."""

    # Whether it looks like content: a paragraph or heading, anything in the article, or most of the page's text.
    prose: bool
    # The hash of its tag path if it is a layout block (not prose and containing no title), otherwise None.
    slot: int | None


class Page:
    """A parsed HTML page."""

    def __init__(self, html: str):
        self._pieces, self._elements = parse(html)
        self._sizes = [len(fragment.strip()) for fragment in self._pieces]
        self._size_before = [0, *accumulate(self._sizes)]
        self._by_role: dict[str, list[Element]] = {}
        for element in self._elements:
            self._by_role.setdefault(
                _classify_element(element.tag, element.attributes), []
            ).append(element)

    def subtrees(self) -> dict[int, Subtree]:
        """Classify each block element that contains text, keyed by its digest."""
        article_mask = self._covered(self._having("article"))
        titles = self._having("title")
        prefix_sums = self._left_before(self._furniture)

        def classify_subtree(element: Element) -> Subtree:
            is_dominant = (
                2 * (prefix_sums[element.stop] - prefix_sums[element.first])
                > prefix_sums[-1]
            )
            is_prose = (
                element.tag in PROSE_TAGS
                or bool(article_mask[element.first])
                or is_dominant
            )
            return Subtree(
                is_prose,
                (
                    None
                    if is_prose or _contains_any(element, titles)
                    else element.ancestry >> 1
                ),
            )

        return {
            element.digest: classify_subtree(element)
            for element in self._elements
            if element.tag in BLOCK_TAGS and self._size(element)
        }

    def main_blocks(self, template: Container[int] = ()) -> list[str]:
        """Return the main text blocks in document order, excluding subtrees whose digest is in `template`."""
        template_mask = self._covered(
            element for element in self._elements if element.digest in template
        )
        drop_mask = _union_masks(template_mask, self._furniture)
        main_elements = self._standing("main")
        if articles := self._articles(main_elements, drop_mask):
            content_mask = self._covered(articles)
        else:
            drop_mask = _union_masks(drop_mask, self._link_lists())
            content_mask = (
                self._covered(main_elements)
                if main_elements
                else self._titled_region(drop_mask)
            )
        blocks = (
            "".join(
                [self._pieces[i] for i in block if content_mask[i] and not drop_mask[i]]
            ).split()
            for block in self._blocks()
        )
        return [" ".join(words) for words in blocks if words]

    def _blocks(self) -> Iterator[range]:
        boundaries = [
            -1,
            *(i for i, fragment in enumerate(self._pieces) if not fragment),
            len(self._pieces),
        ]
        return (
            range(left + 1, right)
            for left, right in pairwise(boundaries)
            if left + 1 < right
        )

    def _link_lists(self) -> bytearray:
        """Return a fragment mask of the blocks that are mostly link text, excluding titles."""
        link_mask, title_mask = (
            self._covered(self._having(role)) for role in ("link", "title")
        )
        mask = bytearray(len(self._pieces))
        for block in self._blocks():
            if (
                sum(
                    self._sizes[i] * (1 if link_mask[i] and not title_mask[i] else -1)
                    for i in block
                )
                > 0
            ):
                mask[block.start : block.stop] = b"\1" * len(block)
        return mask

    def _titled_region(self, drop_mask: bytes) -> bytearray:
        """Return a fragment mask of the smallest element with the title and most of the other non-suspect text.

        If there is none, select everything except suspected boilerplate elements with less than half of the text.
        """
        prefix_sums = self._left_before(_union_masks(drop_mask, self._suspects))

        def retained_size(element: Element) -> int:
            return prefix_sums[element.stop] - prefix_sums[element.first]

        title = next(filter(retained_size, self._having("title")), None)
        containers = [
            element
            for element in self._elements
            if title
            and _contains_any(element, [title])
            and 2 * retained_size(element) > prefix_sums[-1] + retained_size(title)
        ]
        if containers:
            return self._covered(containers[-1:])
        prefix_sums = self._left_before(drop_mask)
        exclude_mask = self._covered(
            el
            for el in self._having("suspect")
            if 2 * retained_size(el) < prefix_sums[-1]
        )
        return bytearray(not is_excluded for is_excluded in exclude_mask)

    @cached_property
    def _suspects(self) -> bytearray:
        """Fragment mask of blocks with a boilerplate word in a longer class or ID. Only used to find the article."""
        return self._covered(
            element
            for element in self._having("suspect")
            if not self._is_wrapper(element)
        )

    @cached_property
    def _furniture(self) -> bytearray:
        """Mask of the fragments that the markup identifies as boilerplate."""
        drop_mask = self._covered(
            element
            for element in self._having("furniture")
            if not self._is_wrapper(element)
        )
        header_mask = self._covered(
            element
            for element in self._having("header")
            if not self._is_wrapper(element)
        )
        if any(header_mask):
            article_mask = self._covered(self._having("article", "main"))
            prose_mask = self._covered(
                element
                for element in self._elements
                if element.tag in _HEADER_PROSE_TAGS
            )
            for i, in_header in enumerate(header_mask):
                drop_mask[i] |= in_header and not (article_mask[i] and prose_mask[i])
        return drop_mask

    def _is_wrapper(self, element: Element) -> bool:
        """Whether an element holds the content in spite of its name, like a form around the whole page."""
        articles, titles, main_elements = (
            self._by_role.get(role, []) for role in ("article", "title", "main")
        )
        signals = [
            _contains_any(element, candidates)
            for candidates in (articles[:1], titles)
            if candidates
        ]
        is_dominant = 2 * self._size(element) > self._size_before[-1]
        return _contains_any(element, main_elements) or (
            is_dominant and bool(signals) and all(signals)
        )

    def _articles(
        self, main_elements: list[Element], drop_mask: bytes
    ) -> list[Element]:
        """Return the titled articles, falling back to untitled ones unless they are teasers beside the content."""
        main_mask = self._covered(main_elements)
        prefix_sums = self._left_before(drop_mask)
        candidates = self._standing("article")
        articles = [
            article
            for article in candidates
            if not main_elements or _starts_in_mask(article, main_mask)
        ]
        titles = [
            title
            for title in self._having("title")
            if prefix_sums[title.stop] > prefix_sums[title.first]
        ]
        if titled_articles := [
            article for article in articles if _contains_any(article, titles)
        ]:
            return titled_articles
        articles = [
            article
            for article in articles
            if not _starts_in_mask(article, self._suspects)
        ] or articles
        total_size = sum(
            prefix_sums[article.stop] - prefix_sums[article.first]
            for article in articles
        )
        return (
            []
            if (titles or main_elements) and 3 * total_size < prefix_sums[-1]
            else articles
        )

    def _standing(self, role: str) -> list[Element]:
        """Return the elements with the given role that do not start inside boilerplate."""
        return [
            element
            for element in self._having(role)
            if not _starts_in_mask(element, self._furniture)
        ]

    def _left_before(self, drop_mask: bytes) -> list[int]:
        """Return prefix sums of the retained text length: one before each fragment, followed by the total."""
        return [
            0,
            *accumulate(
                0 if is_dropped else size
                for size, is_dropped in zip(self._sizes, drop_mask)
            ),
        ]

    def _having(self, *roles: str) -> list[Element]:
        return [element for role in roles for element in self._by_role.get(role, ())]

    def _size(self, element: Element) -> int:
        return self._size_before[element.stop] - self._size_before[element.first]

    def _covered(self, elements: Iterable[Element]) -> bytearray:
        """Return a mask of the fragments inside any of the given elements."""
        mask = bytearray(len(self._pieces))
        covered_end = 0
        for start, stop in sorted(
            (element.first, element.stop) for element in elements
        ):
            if stop > covered_end:
                start, covered_end = max(start, covered_end), stop
                mask[start:stop] = b"\1" * (stop - start)
        return mask


def _union_masks(left: bytes, right: bytes) -> bytes:
    return bytes(map(or_, left, right))


def _starts_in_mask(element: Element, mask: bytes) -> bool:
    return any(mask[element.first - 1 : element.first])


def _contains_any(element: Element, candidates: list[Element]) -> bool:
    """Check whether any candidate starts inside `element`. `candidates` must be in document order."""
    index = bisect_left(candidates, element.first, key=attrgetter("first"))
    return index < len(candidates) and candidates[index].first < element.stop


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> str:
    attrs = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = _DESCRIPTIVE_CLASS_PATTERN.sub("", attrs.get("class", "")).split()
    # Ignore heading IDs, which are derived from the text, and inline classes and IDs, which only style the text.
    names += [] if tag in HEADING_TAGS else [attrs.get("id", "")]
    names = [
        {word.lower() for word in _IDENTIFIER_WORD_PATTERN.findall(name)}
        for name in names
        if tag not in _PHRASING_TAGS
    ]
    suspect_names = [words for words in names if words & BOILERPLATE_WORDS]
    role = attrs.get("role", "").lower()
    if tag in ("html", "body"):
        return "plain"
    if tag == "main" or role == "main":
        return "main"
    is_hidden = "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(
        attrs.get("style", "")
    )
    has_boilerplate_name = any(
        words - BOILERPLATE_WORDS <= LAYOUT_WORDS for words in suspect_names
    )
    if (
        is_hidden
        or has_boilerplate_name
        or tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
    ):
        return "furniture"
    if tag == "article" or role == "article":
        return "article"
    if tag == "header" or (
        tag not in PROSE_TAGS and any("header" in words for words in names)
    ):
        return "header"
    return {"a": "link", "h1": "title"}.get(
        tag, "suspect" if suspect_names and tag not in PROSE_TAGS else "plain"
    )
