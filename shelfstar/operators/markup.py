"""Extract typed values from a column of HTML pages.

A rule specifies what to extract, such as ``first(Tag("h3"), first(Tag("a"), attribute("href")))``.
Each page is parsed once, in the task that read it, and only the extracted values are passed
downstream. Further processing (links, numbers, maps, joins) is left to Spark expressions.

Malformed markup never raises an error. An element ends at its own end tag, an ancestor's end tag or
the end of the page; unmatched end tags, comments and the content of scripts and styles are ignored.
"""

import re
import sys
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_type

from shelfstar.functions.text import WHITE_SPACE
from shelfstar.session import limit_python_batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The elements that HTML defines as having no content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

_TAG = r"""<(?:
    (?P<name> (?P<raw>(?i:script|style))(?=[\s/>]) | /?[A-Za-z][^\s/>]*+ )
    (?: > | (?P<attributes> (?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+ ) > )
    (?(raw) (?: {is_empty} | (?: [^<]++ | <(?!/(?i:(?P=raw))[\s/>]) )*+ ) )
  | !-- .*? (?: --> | \Z)      # a comment
  | [!?/] [^>]*+ >             # a doctype or the like
  | (?P<cut> [!?/A-Za-z] .* )  # a tag that the end of the page cuts off, which counts as text
)"""
# Splitting a page on these patterns alternates a text segment with a tag's four capture groups.
MARKUP, _SELF_CLOSING_MARKUP = (
    re.compile(_TAG.format(is_empty=lookaround), re.ASCII | re.DOTALL | re.VERBOSE)
    for lookaround in ("(?!)", "(?<=/>)")
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_WHOLE_PAGE = -1

# A worker holds two or three batches of pages at a time, and Spark would let each reach 64 MiB.
_BATCH_BYTES = 4 << 20
# A task emits its extracted values whenever it has read this many characters of HTML.
_STRETCH_CHARACTERS = 1 << 20
_REMEMBERED_BYTES = 8 << 20
# Approximate Python container overhead per cached element tree, and per tag in it.
_LAYOUT_BYTES, _TAG_BYTES = 1500, 64


def _build_element_tree(
    tag_names: tuple[str | None, ...], self_closed: frozenset[int]
) -> tuple[dict, dict, list]:
    """Return a page's elements by name, their parents and their end positions.

    An element is identified by the position of its start tag in ``tag_names``.
    """
    elements = defaultdict(list)
    parents = {}
    ends = [len(tag_names)] * (len(tag_names) + 1)
    open_stack = [(_WHOLE_PAGE, "")]
    open_counts = Counter()
    for position, tag in enumerate(tag_names):
        if tag is None:
            continue
        name = tag.lower().removeprefix("/")
        if not tag.startswith("/"):
            elements[name].append(position)
            parents[position] = open_stack[-1][0]
            if name in VOID_ELEMENTS or position in self_closed:
                ends[position] = position
            else:
                open_stack.append((position, name))
                open_counts[name] += 1
        elif open_counts[name]:
            closed_name = None
            while closed_name != name:
                element, closed_name = open_stack.pop()
                open_counts[closed_name] -= 1
                ends[element] = position
    return elements, parents, ends


class _ElementTreeCache(dict):
    """A cache of :func:`_build_element_tree` results, cleared when it exceeds its memory limit."""

    _bytes = 0

    def __missing__(self, key: tuple) -> tuple[dict, dict, list]:
        tag_names, self_closed = key
        # A tag name can be as long as its page, and is stored both as written and in lower case.
        entry_bytes = (
            _LAYOUT_BYTES
            + _TAG_BYTES * len(tag_names)
            + 2 * sum(map(sys.getsizeof, tag_names))
        )
        self._bytes += entry_bytes
        if self._bytes > _REMEMBERED_BYTES:
            self.clear()
            self._bytes = entry_bytes
        return self.setdefault(key, _build_element_tree(tag_names, self_closed))


class _Page:
    """An HTML page tokenized into tags and the text segments between them."""

    def __init__(self, html: str, nestings: _ElementTreeCache, self_closing: bool):
        parts = (_SELF_CLOSING_MARKUP if self_closing else MARKUP).split(html)
        self.texts = parts[0::5]
        self.attribute_texts = parts[3::5]
        if len(parts) > 1 and (truncated_tag := parts[-2]):
            self.texts[-1] = f"<{truncated_tag}"
        tags = enumerate(self.attribute_texts if self_closing else ())
        self_closed = frozenset(
            position for position, text in tags if is_self_closing(text or "")
        )
        self.elements, self.parents, self.ends = nestings[
            tuple(parts[1::5]), self_closed
        ]

    def text(self, element: int) -> str:
        segments = self.texts[element + 1 : self.ends[element] + 1]
        decoded = [
            decode_character_references(segment) if "&" in segment else segment
            for segment in segments
        ]
        return "".join(decoded).strip(WHITE_SPACE)

    def attribute(self, element: int, attribute_name: str) -> str | None:
        for name, *value_groups in reversed(
            _ATTRIBUTE.findall(self.attribute_texts[element] or "")
        ):
            if name.lower() == attribute_name:
                return decode_character_references("".join(value_groups))
        return None

    def find(self, tag: "Tag", after: int, inside: int) -> Iterator[int]:
        positions = self.elements[tag.name]
        candidates = positions[
            bisect_right(positions, after) : bisect_left(positions, self.ends[inside])
        ]
        if tag.classes is None and tag.id is None:
            return iter(candidates)
        return (element for element in candidates if tag.accepts(self, element))


def is_self_closing(attributes: str) -> bool:
    """Return whether a tag's attributes end in a slash that is not part of an unquoted value."""
    return attributes.endswith("/") and _ATTRIBUTE.sub("=", attributes).endswith("/")


def decode_character_references(text: str) -> str:
    """Replace HTML character references with the characters they represent."""
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's integer conversion limit.
        return text


@dataclass(frozen=True)
class Tag:
    """A selector that matches elements by lower-case name, and optionally by class and id.

    A single class matches any of an element's classes. Multiple space-separated classes must
    match the element's classes exactly and in order.
    """

    name: str
    classes: str | None = None
    id: str | None = None

    def accepts(self, page: _Page, element: int) -> bool:
        if self.id is not None and page.attribute(element, "id") != self.id:
            return False
        if self.classes is None:
            return True
        element_classes = (page.attribute(element, "class") or "").split()
        return self.classes in element_classes or self.classes == " ".join(
            element_classes
        )


@dataclass(frozen=True)
class ExtractionRule:
    """A rule whose ``read`` function extracts one value of ``data_type`` from a page element."""

    data_type: DataType
    read: Callable[[_Page, int], object]


# All text inside the element, with entities decoded and surrounding whitespace stripped.
TEXT = ExtractionRule(StringType(), _Page.text)
# Always true; use it to check that an element exists.
PRESENT = ExtractionRule(BooleanType(), lambda page, element: True)


def attribute(name: str) -> ExtractionRule:
    """Extract the value of the attribute with this lower-case name, or null if it is missing."""
    return ExtractionRule(
        StringType(), lambda page, element: page.attribute(element, name)
    )


def fields(**rules: ExtractionRule) -> ExtractionRule:
    """Extract a struct by applying several rules to the same element."""
    readers = [rule.read for rule in rules.values()]
    schema = StructType(
        [StructField(name, rule.data_type) for name, rule in rules.items()]
    )
    return ExtractionRule(
        schema, lambda page, element: tuple([read(page, element) for read in readers])
    )


def find_all(tag: Tag, rule: ExtractionRule = TEXT) -> ExtractionRule:
    """Extract an array by applying ``rule`` to every matching descendant, in document order."""

    def read(page: _Page, element: int) -> list:
        return [
            rule.read(page, match) for match in page.find(tag, element, inside=element)
        ]

    return ExtractionRule(ArrayType(rule.data_type), read)


def first(tag: Tag, rule: ExtractionRule = TEXT) -> ExtractionRule:
    """Apply ``rule`` to the first matching descendant, giving null if there is none."""

    def read(page: _Page, element: int) -> object:
        match = next(page.find(tag, element, inside=element), None)
        return None if match is None else rule.read(page, match)

    return ExtractionRule(rule.data_type, read)


def next_sibling(tag: Tag, rule: ExtractionRule = TEXT) -> ExtractionRule:
    """Apply ``rule`` to the next matching sibling, giving null if there is none."""

    def read(page: _Page, element: int) -> object:
        parent = page.parents[element]
        matches = page.find(tag, element, inside=parent)
        return next(
            (
                rule.read(page, match)
                for match in matches
                if page.parents[match] == parent
            ),
            None,
        )

    return ExtractionRule(rule.data_type, read)


def _pick_in_stretches(
    batch: pa.RecordBatch,
    rules: Mapping[str, ExtractionRule],
    parse: Callable[[str], _Page],
) -> Iterator[tuple[pa.RecordBatch, dict[str, list]]]:
    """Yield consecutive chunks of a batch, each with the values that the rules extract from it.

    As Python objects, pages and their values take several times their Arrow size, so only one
    page and the values of one chunk are held in that form at a time.
    """
    columns = {name: batch.column(name) for name in rules}
    start = 0
    char_count = 0
    extracted = defaultdict(list)
    for row_index in range(len(batch)):
        for name, rule in rules.items():
            html = columns[name][row_index].as_py()
            extracted[name].append(
                None if html is None else rule.read(parse(html), _WHOLE_PAGE)
            )
            char_count += len(html or "")
        end = row_index + 1
        if char_count >= _STRETCH_CHARACTERS or end == len(batch):
            yield batch[start:end], extracted
            start = end
            char_count = 0
            extracted = defaultdict(list)


def parse_markup(
    pages: DataFrame, rules: Mapping[str, ExtractionRule], self_closing: bool = False
) -> DataFrame:
    """Replace each HTML column named in ``rules`` with its extracted value, preserving nulls.

    With ``self_closing``, a tag like ``<p/>`` is an empty element; otherwise its slash is ignored.
    Spark cannot push filters or projections through this step, so apply them first.
    If the session has no batch size limit of its own, :func:`limit_python_batches` sets one.
    """
    limit_python_batches(pages.sparkSession, _BATCH_BYTES)
    arrow_types = {name: to_arrow_type(rule.data_type) for name, rule in rules.items()}

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pages from one template have the same tags, so their element tree is built only once.
        parse = partial(_Page, nestings=_ElementTreeCache(), self_closing=self_closing)
        for batch in batches:
            for chunk, extracted in _pick_in_stretches(batch, rules, parse):
                for name, values in extracted.items():
                    index = chunk.schema.get_field_index(name)
                    chunk = chunk.set_column(
                        index, name, pa.array(values, arrow_types[name])
                    )
                yield chunk

    output_fields = [
        (
            StructField(field.name, rules[field.name].data_type)
            if field.name in rules
            else field
        )
        for field in pages.schema
    ]
    return pages.mapInArrow(parse_batches, StructType(output_fields))
