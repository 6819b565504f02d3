"""HTML parsing and element selection: the only extraction step that Spark's built-in functions cannot handle.

Parsing is lenient. Comments, scripts and styles yield no text or elements, and void and self-closing
tags have no content. An end tag closes the nearest open element with the same name along with its
descendants, and is ignored if there is none. Elements still open at the end of the page are closed
there. Traversal is iterative, so there is no limit on nesting depth.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import lru_cache
from html import unescape
from html.entities import html5
from itertools import accumulate, pairwise

# All values extracted from a page go into one row, and Spark does not support rows much larger than this.
MAX_PAGE_BYTES = 1 << 30
# Values guaranteed not to exceed this size are built without a size check.
_SMALL_VALUE_BYTES = 1 << 20

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches the attributes after a tag name. A ">" inside a quoted value does not end the tag.
_ATTRIBUTES = r"""[^>=]*+(?:(?=>)|(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+)"""
# Matches a script or style element and its content, up to its end tag or the end of the page.
_RAW_TEXT_ELEMENT = r"(?i:{name})(?=[\s/>]){attributes}(?<!/)>(?:[^<]++|<(?!/(?i:{name})[\s/>]))*+[^>]*+>?"
# Splits a page on markup. Only the text between a tag's angle brackets is captured; other markup is skipped.
_MARKUP = re.compile(
    rf"""<(?:
          {_RAW_TEXT_ELEMENT.format(name="script", attributes=_ATTRIBUTES)}
        | {_RAW_TEXT_ELEMENT.format(name="style", attributes=_ATTRIBUTES)}
        | (/?[a-zA-Z]{_ATTRIBUTES})>
        | !--(?:-?>|.*?(?:--!?>|\Z))    # a comment
        | [!?/][^>]*+>?                 # a declaration, or an end tag without a name
        | [a-zA-Z].*                    # a tag that the end of the page cuts short
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME = re.compile(r"/?([^\s/]+)", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ENTITY = re.compile(r"&(#?\w+[;=]?)", re.ASCII)

_SKIPPED, _OPENS, _EMPTY, _CLOSES = range(4)
# (kind, name, attributes, matching selectors). A plain tuple, because a named tuple is much slower to unpack.
Tag = tuple[int, str | None, Mapping[str, str] | None, Collection["Selector"]]


@dataclass(frozen=True, eq=False)
class Selector:
    """An HTML element selector. Create one with ``tag`` and refine it by chaining methods."""

    alternatives: tuple[tuple[str | None, Mapping[str, str], Mapping[str, str]], ...]
    parent: Selector | None = None
    ancestors: tuple[Selector, ...] = ()
    position: int | None = None

    def __or__(self, other: Selector) -> Selector:
        """Select elements that match either selector, in document order."""
        if any(
            operand.parent or operand.ancestors or operand.position is not None
            for operand in (self, other)
        ):
            raise ValueError("Combine plain tags first, then narrow the result down")
        return Selector(self.alternatives + other.alternatives)

    def child_of(self, parent: Selector) -> Selector:
        return replace(self, parent=parent)

    def inside(self, ancestor: Selector) -> Selector:
        return replace(self, ancestors=(*self.ancestors, ancestor))

    def nth(self, position: int) -> Selector:
        """Select only the match at the zero-based ``position``, counted across the whole page."""
        return replace(self, position=position)

    def first(self) -> Selector:
        return self if self.position is not None else self.nth(0)

    def with_relatives(self) -> Iterator[Selector]:
        yield self
        for relative in filter(None, (self.parent, *self.ancestors)):
            yield from relative.with_relatives()


def tag(
    name: str | None,
    equals: Mapping[str, str] | None = None,
    prefixes: Mapping[str, str] | None = None,
) -> Selector:
    """Build a selector from a tag ``name`` (None matches any tag) and exact or prefix attribute filters."""
    equals, prefixes = (
        {key.lower(): value for key, value in (attrs or {}).items()}
        for attrs in (equals, prefixes)
    )
    return Selector(((name and name.lower(), equals, prefixes),))


@dataclass(frozen=True, eq=False)
class Probe:
    """An extraction rule for a selector's matches: an attribute, or text fragments joined by ``glue``.

    If ``per`` is set, each element it matches yields one value, taken from the first matching descendant,
    or null if there is none.
    """

    selector: Selector
    attribute: str | None = None
    strip: bool = True
    glue: str = " "
    per: Selector | None = None

    @property
    def is_single(self) -> bool:
        return self.per is None and self.selector.position is not None


def _unescape_text(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference with thousands of digits exceeds Python's integer conversion limit.
        return text


def _decode_text_fragments(texts: list[str], strip: bool) -> list[str]:
    fragments = [
        _unescape_text(text) if "&" in text else text for text in texts if text
    ]
    return (
        [stripped for text in fragments if (stripped := text.strip())]
        if strip
        else fragments
    )


def _unescape_attribute_entity(entity: re.Match) -> str:
    # In a URL, "&region=1" is a query parameter and must not be decoded as the entity "&reg".
    return (
        _unescape_text(entity[0])
        if entity[1][0] == "#" or entity[1] in html5
        else entity[0]
    )


def build_tag_parser(probes: Iterable[Probe]) -> Callable[[str | None], Tag]:
    """Return a function that parses a tag and matches it against the selectors used by ``probes``.

    Pages from the same site repeat a small set of tags, so nearly every call is a cache hit.
    """
    roots = {root for probe in probes for root in (probe.selector, probe.per) if root}
    all_selectors = {selector for root in roots for selector in root.with_relatives()}

    @lru_cache(maxsize=1024)
    def get_match_rules(name: str) -> list[tuple]:
        return [
            (selector, equals, prefixes)
            for selector in all_selectors
            for expected_name, equals, prefixes in selector.alternatives
            if expected_name in (name, None)
        ]

    @lru_cache(maxsize=1024)
    def parse_tag(source: str | None) -> Tag:
        if source is None:
            return _SKIPPED, None, None, ()
        name_match = _TAG_NAME.match(source)
        name = name_match[1].lower()
        if source[0] == "/":
            return _CLOSES, name, None, ()
        attributes, unquoted = {}, ""
        for key, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(
            source, name_match.end()
        ):
            value = double_quoted or single_quoted or unquoted
            attributes[key.lower()] = (
                _ENTITY.sub(_unescape_attribute_entity, value)
                if "&" in value
                else value
            )
        selectors = {
            selector
            for selector, equals, prefixes in get_match_rules(name)
            if equals.items() <= attributes.items()
            and (
                not prefixes
                or all(
                    attributes.get(key, "").startswith(prefix)
                    for key, prefix in prefixes.items()
                )
            )
        }
        # The trailing slash in <a href=/jobs/> is part of the attribute value.
        is_self_closing = source[-1] == "/" and not (
            unquoted and source.endswith(unquoted)
        )
        return (
            _EMPTY if is_self_closing or name in _VOID_TAGS else _OPENS,
            name,
            attributes,
            selectors,
        )

    return parse_tag


class TooLargeError(ValueError):
    """Raised when a probe's values would exceed the size limit of the page's output row."""


class ParsedPage:
    """An HTML page represented as a sequence of tags, each followed by a text fragment.

    An element is identified by the index of its start tag and extends to ``ends[element]``, exclusive. Unclosed
    elements nest, so their combined text can be far larger than the page. ``n_bytes`` tracks the size of such values.
    """

    def __init__(
        self,
        html: str,
        parse_tag: Callable[[str | None], Tag],
        max_bytes: int = MAX_PAGE_BYTES,
    ) -> None:
        tokens = _MARKUP.split(html)
        self.n_bytes = 0
        self._max_bytes = max_bytes
        self._page_bytes = 4 * len(html)
        self.tags = list(map(parse_tag, tokens[1::2]))
        self.texts = tokens[2::2]
        self.ends = ends = [len(self.tags)] * len(self.tags)
        self.parents = parents = {}
        self.hits = hits = defaultdict(list)
        stack = [(None, None)]
        open_counts = defaultdict(int)
        for index, (kind, name, _, selectors) in enumerate(self.tags):
            if selectors:
                parents[index] = stack[-1][1]
                for selector in selectors:
                    hits[selector].append(index)
            if kind == _OPENS:
                stack.append((name, index))
                open_counts[name] += 1
            elif kind == _CLOSES and open_counts[name]:
                closed_name = None
                while closed_name != name:
                    closed_name, element = stack.pop()
                    open_counts[closed_name] -= 1
                    ends[element] = index
            else:
                ends[index] = index

    def find(self, selector: Selector) -> list[int]:
        """Return the indices of the matching elements in document order."""
        matches = self.hits.get(selector)
        if not matches:
            return []
        if selector.parent:
            parents = set(self.find(selector.parent))
            matches = [
                element for element in matches if self.parents[element] in parents
            ]
        for ancestor in selector.ancestors:
            matches = self._inside(self.find(ancestor), matches)
        return (
            matches
            if selector.position is None
            else matches[selector.position : selector.position + 1]
        )

    def read(self, probe: Probe) -> list[str | None] | str | None:
        """Return the probe's values in document order, a scalar if it is single-valued, or None if nothing matches."""
        matches = self.find(probe.selector)
        if probe.per:
            matches = [
                self._first_inside(container, matches)
                for container in self.find(probe.per)
            ]
        if not matches:
            return None
        if len(matches) * self._page_bytes <= _SMALL_VALUE_BYTES or not self._overlap(
            matches
        ):
            values = [self._value(element, probe) for element in matches]
        else:
            values = self._overlapping_values(matches, probe)
        return values[0] if probe.is_single else values

    def _overlap(self, elements: list[int | None]) -> bool:
        non_null = (element for element in elements if element is not None)
        return any(
            following == element or following < self.ends[element]
            for element, following in pairwise(non_null)
        )

    def _overlapping_values(
        self, elements: list[int | None], probe: Probe
    ) -> list[str | None]:
        """Extract values from overlapping elements, checking their total size before building them.

        Text values are sliced from a shared buffer so that each fragment is joined only once.
        """
        if probe.attribute:
            values = [self._value(element, probe) for element in elements]
            self._reserve(
                sum(
                    len(value.encode()) * n
                    for value, n in Counter(filter(None, values)).items()
                )
            )
            return values
        sep = probe.glue.encode()
        chunks = [
            b"".join(
                fragment.encode() + sep
                for fragment in _decode_text_fragments([text], probe.strip)
            )
            for text in self.texts
        ]
        buffer = b"".join(chunks)
        offsets = [0, *accumulate(map(len, chunks))]
        spans = {
            e: slice(offsets[e], max(offsets[e], offsets[self.ends[e]] - len(sep)))
            for e in elements
            if e is not None
        }
        self._reserve(
            sum(
                spans[element].stop - spans[element].start
                for element in elements
                if element in spans
            )
        )
        return [
            None if element is None else buffer[spans[element]].decode()
            for element in elements
        ]

    def _reserve(self, n_bytes: int) -> None:
        if self.n_bytes + n_bytes > self._max_bytes:
            raise TooLargeError(f"{n_bytes} bytes of text do not fit into one row")
        self.n_bytes += n_bytes

    def _inside(self, ancestors: list[int], elements: list[int]) -> list[int]:
        descendants, stop = [], 0
        for ancestor in ancestors:
            start = bisect_right(elements, ancestor, stop)
            stop = bisect_left(elements, self.ends[ancestor], start)
            descendants += elements[start:stop]
        return descendants

    def _first_inside(self, ancestor: int, elements: list[int]) -> int | None:
        index = bisect_right(elements, ancestor)
        return (
            elements[index]
            if index < len(elements) and elements[index] < self.ends[ancestor]
            else None
        )

    def _value(self, element: int | None, probe: Probe) -> str | None:
        if element is None:
            return None
        if probe.attribute:
            _, _, attributes, _ = self.tags[element]
            return attributes.get(probe.attribute)
        return probe.glue.join(
            _decode_text_fragments(
                self.texts[element : self.ends[element]], probe.strip
            )
        )


def read_page(
    html: bytes, probes: Mapping[str, Probe], parse_tag: Callable[[str | None], Tag]
) -> tuple[list, int]:
    """Parse a page and evaluate each probe.

    Returns ``([*values, failed_probes], n_bytes)``, where ``n_bytes`` is the total size of the large values.
    """
    values, failed_probes = [], []
    try:
        # Pages are passed as bytes so that invalid UTF-8 is replaced here instead of failing the task.
        page = ParsedPage(html.decode(errors="replace"), parse_tag)
    except Exception:
        return [None] * len(probes) + [list(probes)], 0
    for name, probe in probes.items():
        try:
            values.append(page.read(probe))
        except Exception:
            values.append(None)
            failed_probes.append(name)
    return [*values, failed_probes], page.n_bytes
