"""HTML parsing and element selection for a single page.

Regular expressions can't handle nesting, so this step runs in Python. It only extracts raw text and
attribute values; column expressions convert them into fields.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from html import unescape
from html.entities import html5
from typing import NamedTuple

# Elements that have no content and no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    **dict.fromkeys(
        "aside div dl footer form h1 h2 h3 h4 h5 h6 header nav ol p section table ul".split(),
        ("p",),
    ),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "li": ("p", "li"),
    "option": ("option",),
    "tr": ("p", "td", "th", "tr"),
}

_ATTRIBUTES = r"""(?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+"""
_MARKUP = re.compile(
    rf"""(<(?:
        (?: /[a-z] | !(?!--) | \? ) [^>]*+ >?                                       # end tag or doctype
      | (?: (script|style|textarea|title)(?=[\s>]) | [a-z] ) {_ATTRIBUTES} >?       # start tag
      | !-- (?: -?> | .*? (?:-->|\Z) )                                              # comment
    ))((?(2) .*? (?=</\2[\s/>]|\Z) ))                                               # content without elements""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_TAG = re.compile(r"<(/?)([^\s/>]+)(.*?)>?", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]++(?:;|(?!=)))")


@dataclass(frozen=True)
class Selector:
    """CSS-style match criteria. In a path, each selector searches the descendants of the previous matches."""

    tag: str = ""
    classes: str = ""
    id: str = ""
    only_these_classes: bool = False
    lacks_class: str = ""
    nth_child: int = 0
    direct_child: bool = False

    @cached_property
    def marks(self) -> frozenset[str]:
        return _build_selector_keys(self.tag, self.classes, self.id)


class Tag(NamedTuple):
    """A parsed markup token. Only start tags have ``marks``, the selector keys: tag name, '.class' and '#id'."""

    name: str
    marks: frozenset[str]
    has_content: bool
    attributes: dict[str, str]


class Page:
    """A page tokenized into tags and their trailing text. Elements are identified by start tag index; 0 is the root.

    For each element, ``end`` holds the index of the tag that closes it and ``previous`` its previous sibling, or 0.
    """

    def __init__(self, html: str):
        parts = _MARKUP.split("<!page>" + html)
        self._written = parts[1::4]
        self._contents = parts[3::4]
        self._texts = parts[4::4]
        self.tags = tags = list(map(_parse_tag, self._written))
        self.end = end = [len(tags)] * len(tags)
        self.previous, self._parent, self._position, self._text_owner, last_child = (
            [0] * len(tags) for _ in range(5)
        )
        self._by_mark: dict[str, list[int]] = defaultdict(list)

        current, open_count = 0, defaultdict(int)
        for i, (name, selector_keys, has_content, _) in enumerate(tags):
            if selector_keys:
                while (
                    name in _IMPLIED_END_TAGS
                    and (closed_name := tags[current].name) in _IMPLIED_END_TAGS[name]
                ):
                    open_count[closed_name] -= 1
                    end[current], current = i, self._parent[current]
                self._parent[i], self.previous[i], last_child[current] = (
                    current,
                    last_child[current],
                    i,
                )
                self._position[i] = self._position[self.previous[i]] + 1
                for key in selector_keys:
                    self._by_mark[key].append(i)
                if has_content:
                    open_count[name] += 1
                    current = i
                else:
                    end[i] = i
            elif num_open := open_count[name]:
                while open_count[name] == num_open:
                    open_count[tags[current].name] -= 1
                    end[current], current = i, self._parent[current]
            self._text_owner[i] = current

    def find(self, *path: Selector, inside: int = 0) -> list[int]:
        """Return the distinct elements matching ``path``, in document order."""
        matches = [inside]
        for selector in path:
            candidates, scopes, matches = (
                min(map(self._by_mark.__getitem__, selector.marks), key=len),
                matches,
                [],
            )
            for span in self._spans(scopes):
                matches += candidates[
                    bisect_left(candidates, span.start + 1) : bisect_left(
                        candidates, span.stop
                    )
                ]
            parents = set(scopes)
            matches = [
                element
                for element in matches
                if selector.marks <= (tag := self.tags[element]).marks
                and selector.nth_child in (0, self._position[element])
                and not (
                    selector.lacks_class and "." + selector.lacks_class in tag.marks
                )
                and not (
                    selector.only_these_classes
                    and tag.attributes["class"] != selector.classes
                )
                and not (selector.direct_child and self._parent[element] not in parents)
            ]
        return matches

    def own_texts(self, *elements: int) -> list[str]:
        parents = set(elements)
        return self._decoded(
            i
            for span in self._spans(elements)
            for i in span
            if self._text_owner[i] in parents
        )

    def all_texts(self, *elements: int) -> list[str]:
        return self._decoded(i for span in self._spans(elements) for i in span)

    def markup(self, element: int) -> str:
        """Return the element's outer HTML exactly as it appears in the source."""
        end = self.end[element]
        name = self.tags[element].name
        raw_html = "".join(
            self._written[i] + self._contents[i] + self._texts[i]
            for i in range(element, end)
        )
        has_own_end = end == element or self.tags[end : end + 1] == [
            _parse_tag(f"</{name}>")
        ]
        return raw_html + self._written[end] if has_own_end else raw_html

    def _spans(self, elements: Iterable[int]) -> Iterator[range]:
        """Yield each element's tag index range, skipping elements nested in an earlier one."""
        last_end = 0
        for element in elements:
            if element >= last_end:
                last_end = self.end[element]
                yield range(element, last_end)

    def _decoded(self, tag_indices: Iterable[int]) -> list[str]:
        return [
            text
            for i in tag_indices
            if (text := self._contents[i] or unescape(self._texts[i]))
        ]


@lru_cache(maxsize=4096)
def _parse_tag(written: str) -> Tag:
    """Parse a raw tag. Results are cached because pages from the same site share most of their tags."""
    slash, name, rest = _TAG.fullmatch(written).groups()
    name, attributes = name.lower(), {}
    if slash or name[0] in "!?":
        return Tag(name, frozenset(), False, attributes)
    for attribute, *value in _ATTRIBUTE.findall(rest):
        attributes.setdefault(
            attribute.lower(), _ATTRIBUTE_ENTITY.sub(_decode_entity, "".join(value))
        )
    selector_keys = _build_selector_keys(
        name, attributes.get("class", ""), attributes.get("id", "")
    )
    return Tag(
        name,
        selector_keys,
        name not in _VOID_ELEMENTS and rest[-2:] not in ("/", " /", '"/', "'/"),
        attributes,
    )


@lru_cache(maxsize=4096)
def _build_selector_keys(tag: str, classes: str, element_id: str) -> frozenset[str]:
    class_names = re.findall(r"\S+", classes, re.ASCII)
    return frozenset(
        {tag, "#" + element_id, *("." + name for name in class_names)} - {"", "#"}
    )


def _decode_entity(entity: re.Match) -> str:
    """Decode an entity in an attribute. Only full names match, so ``?a=1&region=2`` keeps its ``&reg``."""
    return (
        unescape(entity[0])
        if entity[1].startswith("#")
        else html5.get(entity[1], entity[0])
    )
