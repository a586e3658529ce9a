"""A lenient, linear-time HTML parser that splits a page into text fragments and hashed elements."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64, xxh3_64_intdigest

# Element names from the HTML standard, grouped by how they are parsed and rendered.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr html legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = frozenset("b big em font head i s strike strong tt u".split())
# Start tag -> (open tags it implicitly closes, scope boundary tags that prevent this if opened later).
_IMPLIED_END_TAGS = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dd", "dt"], (["dd", "dt"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | !--(?:-?>|.*?(?:--!?>|\Z))
    | [!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _HIDDEN_RAW_TEXT_TAGS
}
# Numeric character references far outside the Unicode range, which `unescape` would fail to convert.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")


@dataclass(slots=True)
class Element:
    """An element spanning the page's text fragments from `first` (inclusive) to `stop` (exclusive).

    `digest` hashes its ancestor tags and all tags and text inside it. Attributes are excluded because
    they vary between pages that share a template.
    """

    tag: str
    attributes: str
    first: int
    ancestry: int
    stop: int = 0
    digest: int = 0
    hasher: xxh3_64 = field(init=False, repr=False)


def parse(html: str) -> tuple[list[str], list[Element]]:
    """Return the decoded text fragments, with empty strings between blocks, and the elements in document order."""
    builder, pos = _TreeBuilder(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        builder.add_text(html[pos : match.start()])
        pos = match.end()
        closing_slash, tag, attributes = match.groups()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if closing_slash:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        else:
            builder.start(tag, attributes)
    builder.add_text(html[pos:])
    builder.close_from(1)
    return builder.pieces, builder.elements


class _TreeBuilder:
    def __init__(self):
        self.pieces: list[str] = []
        self.elements: list[Element] = []
        self._open = [Element("", "", 0, 0)]
        self._open[0].hasher = xxh3_64()
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [0]

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
        if text:
            self.pieces.append(text)
            self._open[-1].hasher.update(text.strip().encode())

    def start(self, tag: str, attributes: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            depth, scope_depth = map(self._deepest, _IMPLIED_END_TAGS[tag])
            self.close_from(
                depth
                if depth
                > (scope_depth if tag in BLOCK_TAGS else self._block_depths[-1])
                else 0
            )
        if tag in BLOCK_TAGS:
            self.close_from(0 if tag == "br" else self._deepest(["p"]))
            self.pieces.append("")
        if tag in _VOID_TAGS or (
            attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        element = Element(
            tag,
            attributes,
            len(self.pieces),
            xxh3_64_intdigest(tag.encode(), self._open[-1].ancestry),
        )
        element.hasher = xxh3_64(element.ancestry.to_bytes(8))
        self._depths[tag].append(len(self._open))
        if tag in BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open.append(element)
        self.elements.append(element)

    def end(self, tag: str) -> None:
        depth = self._deepest(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        if tag in BLOCK_TAGS:
            self.close_from(depth)
            self.pieces.append("")
        elif depth > self._block_depths[-1] or tag in (
            "button",
            "object",
            "svg",
            "template",
        ):
            self.close_from(depth)

    def close_from(self, depth: int) -> None:
        """Close the open element at `depth` and all of its descendants. Depth 0 is a no-op."""
        while 0 < depth < len(self._open):
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag in BLOCK_TAGS:
                self._block_depths.pop()
            digest = element.hasher.digest()
            element.stop, element.digest = len(self.pieces), int.from_bytes(
                digest, signed=True
            )
            self._open[-1].hasher.update(digest)
            del element.hasher

    def _deepest(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := self._depths.get(tag))], default=0
        )
