"""Tokenise a web page into tags and text blocks, dropping boilerplate identified by its markup."""

import re
from collections import Counter
from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

from shelfstar.operators.markup import (
    MARKUP,
    VOID_ELEMENTS,
    is_self_closing,
    decode_character_references,
)

# Token kind of each block-level element; all other elements are inline.
BLOCK_KINDS = {
    "h1": "headline",
    **dict.fromkeys("p h2 h3 h4 h5 h6 blockquote pre figcaption".split(), "prose"),
    **dict.fromkeys(
        "ul ol li dl dt dd table caption thead tbody tfoot tr td th".split(), "item"
    ),
    **dict.fromkeys(
        """address article aside body center details dialog div fieldset figure footer form header
        hgroup hr html main menu nav section summary""".split(),
        "layout",
    ),
}
# Elements that contain no body text, and elements that hold the boilerplate around an article.
IGNORED_ELEMENTS = frozenset(
    """audio button canvas iframe label noscript object select svg template textarea title
    video""".split()
)
BOILERPLATE_ELEMENTS = frozenset("aside dialog footer form menu nav".split())
# Keywords in a class, id or role that indicate boilerplate, and keywords that indicate the article.
BOILERPLATE_NAMES = frozenset(
    """ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright dialog
    discussion disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies share sharing sidebar signup social sponsor
    sponsored subscribe topbar widget""".split()
)
ARTICLE_NAMES = frozenset("article content entry main post story".split())

# Name hints on these elements are unreliable: they describe the whole page or repeat the heading text.
_NAME_HINT_EXEMPT_ELEMENTS = frozenset("html body main h1 h2 h3 h4 h5 h6".split())
_WRAPPER_ELEMENTS = frozenset("article div form section table td".split())
# Words after these qualifiers describe the page rather than the element, e.g. "has-sidebar".
_QUALIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without|tag|category)\b.*")
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.I
)
_ID_ATTRIBUTE_PATTERN = re.compile(r"\sid=\S*")
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""\shidden(?:\s*$|=|\s+[\w-]+=)|display:\s*none|aria-hidden=.?true""", re.I
)
# Score multiplier for an element with one of these headings among its first blocks.
_HEADING_BONUS = {"h1": 6, "h2": 3}
_BLOCKS_BEFORE_HEADING = 2
_MAX_MASTHEAD_WORDS = 15
_MAX_WRAPPER_DEPTH = 32


class Token(NamedTuple):
    """A tag, or a text block of ``words`` words. Blocks that are mostly links have kind ``link``."""

    kind: str
    words: int = 0
    text: str = ""


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the tokens from ``first`` (inclusive) to ``end`` (exclusive).

    ``mark`` is 2 if the element is marked up as the article and 1 if as the page's main content.
    ``blocks`` and ``words`` exclude links. ``family_words`` groups children by matching tags. A
    child with several blocks gets half weight, so paragraphs score highest in their direct parent.
    """

    name: str
    first: int = 0
    end: int = 0
    number: int = 0
    family: str = ""
    mark: int = 0
    kind: str = "layout"
    furniture: str | None = None
    in_link: bool = False
    in_content: bool = False
    has_headline: bool = False
    heading_bonus: int = 1
    blocks: int = 0
    words: int = 0
    family_words: dict[str, float] = field(default_factory=dict)
    children: list["Element"] = field(default_factory=list)

    @property
    def promise(self) -> float:
        """Heuristic score for how likely the element is to be the article container."""
        return self.heading_bonus * max(self.family_words.values(), default=0)

    def adopt(self, child: "Element") -> None:
        """Append a fully parsed child and accumulate its statistics, unless it has no text blocks."""
        if not child.blocks:
            return
        if self.blocks < _BLOCKS_BEFORE_HEADING:
            self.heading_bonus = max(self.heading_bonus, child.heading_bonus)
        weight = max(child.family_words.values()) / min(child.blocks, 2)
        self.family_words[child.family] = (
            self.family_words.get(child.family, 0) + weight
        )
        self.has_headline |= child.has_headline
        self.blocks += child.blocks
        self.words += child.words
        self.children.append(child)

    def core(self) -> range:
        """Return the token range from heading to last paragraph, trimming surrounding layout elements."""
        largest_family = max(self.family_words, key=self.family_words.get, default=None)
        content_children = [
            child
            for child in self.children
            if child.family == largest_family
            or child.kind != "layout"
            or child.has_headline
        ]
        return (
            range(content_children[0].first, content_children[-1].end)
            if content_children
            else range(0)
        )


class PageTokens:
    """A page's ``tokens`` and candidate article containers. Malformed markup never raises.

    With ``blind``, semantic hints are ignored and only structure is used, as on a page without hints.
    """

    def __init__(
        self, html: str, blind: bool = False, harmless: frozenset[int] = frozenset()
    ):
        self.tokens: list[Token] = []
        self._blind = blind
        self._harmless = harmless
        self._wrappers = set()
        self._started = 0
        self._open = [Element("")]
        self._open_names = Counter()
        self._blocks, self._open_blocks = [self._open[0]], [self._open[0]]
        self._pieces = []
        self._linked = 0
        self._after_break = False

        parts = MARKUP.split(html.removeprefix("\ufeff"))
        self._add_text(parts[0])
        for name, attributes, text in zip(
            parts[1::5], parts[3::5], parts[5::5], strict=True
        ):
            if name and name[0] == "/":
                self._close(name[1:].lower())
            elif name:
                self._start(name.lower(), attributes or "")
            if text:
                self._add_text(text)
        while len(self._open) > 1:
            self._close_innermost()
        self._end_block()

    @classmethod
    def of(cls, html: str) -> "PageTokens":
        """Parse a page, reparsing if a wrapper misclassified as boilerplate hid the article."""
        page = cls(html)
        if page._wrappers and not page._blocks[0].has_headline:
            reparsed = cls(html, harmless=frozenset(page._wrappers))
            if (
                reparsed.guessed().words
                > 2 * page.guessed().words + _MAX_MASTHEAD_WORDS
            ):
                return reparsed
        return page

    def marked(self) -> Element | None:
        """Return the element marked up as the article, if any, unless :meth:`guessed` is clearly better."""
        candidates = [element for element in self._blocks if element.mark]
        with_headline = [e for e in candidates if e.has_headline and e.blocks > 1]
        innermost = [
            e
            for e, next_e in pairwise([*with_headline, None])
            if not next_e or next_e.first >= e.end
        ]
        best = max(
            innermost or candidates, key=lambda e: e.mark**2 * e.words, default=None
        )
        guess = self.guessed()
        if best and guess.has_headline and guess.blocks > 1:
            is_teaser = not best.has_headline and guess.words > 2 * best.words
            is_wrapper = best.mark == 1 and best.first < guess.first < best.end
            return None if is_teaser or is_wrapper else best
        return best

    def guessed(self) -> Element:
        """Return the element with the highest heuristic score. Ties go to the innermost."""
        return max(reversed(self._blocks), key=lambda element: element.promise)

    def _add_text(self, text: str) -> None:
        if not self._open[-1].furniture:
            self._pieces.append(
                decode_character_references(text) if "&" in text else text
            )
            self._linked += (
                len(self._pieces[-1].strip()) if self._open[-1].in_link else 0
            )
            self._after_break = self._after_break and text.isspace()

    def _end_block(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            parent = self._open_blocks[-1]
            index = len(self.tokens)
            if self._linked <= 0.7 * len(text) or parent.name in _HEADING_BONUS:
                block = Element(
                    "", index, index + 1, kind="prose", blocks=1, words=len(words)
                )
                block.family_words[""], block.has_headline = (
                    len(words),
                    parent.name == "h1",
                )
                block.heading_bonus = _HEADING_BONUS.get(parent.name, 1)
                parent.adopt(block)
                self.tokens.append(Token(parent.kind, len(words), text))
            elif parent.kind == "layout":
                # Treat a layout element that contains only a link as a button or an advert.
                self.tokens.append(Token("furniture"))
            else:
                self.tokens.append(Token("link", len(words), text))
        self._pieces, self._linked, self._after_break = [], 0, False

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._break_line()
            return
        if name in BLOCK_KINDS:
            self._close("p")
            self._end_block()
        if name in ("a", "li", "dd", "dt", "td", "th") and self._open[-1].name == name:
            self._close(name)

        parent = self._open[-1]
        self._started += 1
        classification = (
            (name in IGNORED_ELEMENTS, 0)
            if self._blind
            else _classify_start_tag(name, attributes, parent)
        )
        element = _make_child_element(parent, name, *classification)
        element.first, element.number = len(self.tokens), self._started
        element.family = (
            name
            if element.kind == "prose"
            else name + _ID_ATTRIBUTE_PATTERN.sub("", attributes)
        )
        if element.number in self._harmless:
            element.furniture = parent.furniture
        if name == "h1" and element.furniture in _WRAPPER_ELEMENTS:
            self._wrappers.update(
                wrapper.number for wrapper in self._open[:_MAX_WRAPPER_DEPTH]
            )
        if not parent.furniture:
            self.tokens.append(
                Token("furniture" if element.furniture else _get_tag_kind(name))
            )
        if name not in VOID_ELEMENTS and not is_self_closing(attributes):
            self._open.append(element)
            self._open_names[name] += 1
            if name in BLOCK_KINDS and not element.furniture:
                self._blocks.append(element)
                self._open_blocks.append(element)

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive breaks."""
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _close(self, name: str) -> None:
        """Close the innermost open element with this name, if any, along with its open descendants."""
        target_depth = self._open_names[name] - 1
        while 0 <= target_depth < self._open_names[name]:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self._open[-1]
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
            self._open_blocks[-1].adopt(element)
        if not element.furniture:
            self.tokens.append(Token(_get_tag_kind(element.name)))
        element.end = len(self.tokens)
        self._open_names[self._open.pop().name] -= 1


def _get_tag_kind(name: str) -> str:
    return BLOCK_KINDS.get(name, "inline")


def _classify_start_tag(
    name: str, attributes: str, parent: Element
) -> tuple[bool, int]:
    """Return whether a start tag indicates boilerplate, and its ``mark`` (see :class:`Element`)."""
    is_boilerplate = name in IGNORED_ELEMENTS or name in BOILERPLATE_ELEMENTS
    mark = {"article": 2, "main": 1}.get(name, 0)
    is_header = name == "header"
    if attributes and name not in _NAME_HINT_EXEMPT_ELEMENTS:
        is_boilerplate |= bool(_HIDDEN_ATTRIBUTE_PATTERN.search(attributes))
        for hint in " ".join(_NAME_ATTRIBUTE_PATTERN.findall(attributes)).split():
            words = set(
                _QUALIFIER_PATTERN.sub(
                    "", " ".join(_NAME_WORD_PATTERN.findall(hint)).lower()
                ).split()
            )
            is_boilerplate |= bool(words & BOILERPLATE_NAMES)
            is_header |= "header" in words and not words & (ARTICLE_NAMES - {"main"})
            if words & ARTICLE_NAMES and words <= ARTICLE_NAMES | {"body", "text"}:
                mark = mark or 1
    return is_boilerplate or (is_header and not parent.in_content), mark


def _make_child_element(
    parent: Element, name: str, is_boilerplate: bool, mark: int
) -> Element:
    # Some sites wrap the whole page in a form, and some leave their menu element unclosed.
    resets_boilerplate = name == "main" or (mark and parent.furniture == "form")
    inherited = None if resets_boilerplate else parent.furniture
    return Element(
        name,
        mark=mark,
        kind=BLOCK_KINDS.get(name, parent.kind),
        furniture=name if is_boilerplate and inherited in (None, "form") else inherited,
        in_link=parent.in_link or name == "a",
        in_content=parent.in_content or bool(mark),
    )
