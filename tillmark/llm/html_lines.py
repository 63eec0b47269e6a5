"""Parse HTML into lines of visible text, each classified by its markup."""

import re
import zlib
from collections import Counter
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

# Tag names, grouped by their semantics in the HTML standard.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = set("button select textarea".split())
_HIDDEN_TAGS = (
    set(
        "audio canvas iframe noscript object script style svg template title video".split()
    )
    | _CONTROL_TAGS
)
_PROSE_TAGS = set(
    "blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre td th".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_CONTAINER_TAGS = set(
    "address article body br center details div dl fieldset figure hr main ol section summary table tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS

# Keywords that commonly mark boilerplate in a class, id or ARIA role.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright discussion foot footer header masthead menu nav navbar navigation newsletter
    notice pagination popup promo related replies reply share side sidebar social sponsor sponsored subscribe""".split()
)
_LAYOUT_KEYWORDS = {"has", "no", "with", "without"}
_OVERLONG_REFERENCE = re.compile(r"&#(\d{20,})")


class LineRole(IntEnum):
    """The role of a line according to its markup. ``FURNITURE`` means boilerplate."""

    UNDECLARED = 0
    FURNITURE = 1
    ARTICLE = 2


class Line(NamedTuple):
    """A block of text. ``style`` is a hash of the tag names and classes of its enclosing block elements."""

    text: str
    role: LineRole
    style: int
    in_article: bool


def page_lines(html: str) -> list[Line]:
    """Return a page's non-empty text blocks in order, with character references decoded and whitespace collapsed.

    Scripts, styles, comments, controls and hidden elements are skipped. Parsing of malformed HTML is best-effort.
    """
    parser = _LineParser()
    parser.feed(
        _OVERLONG_REFERENCE.sub(
            lambda match: f"&#{match[1].lstrip('0')[:19] or 0}", html
        )
    )
    parser.close()
    parser.end_line()
    content = [line for line in parser.lines if line.role != LineRole.FURNITURE]
    # An article element with little of the page's text is a teaser, so it does not imply the rest is boilerplate.
    if 3 * sum(len(line.text) for line in content if line.in_article) <= sum(
        len(line.text) for line in content
    ):
        return parser.lines
    return [
        line if line.in_article else line._replace(role=LineRole.FURNITURE)
        for line in parser.lines
    ]


class _Element(NamedTuple):
    tag: str
    unseen: bool = False
    furniture: bool = False
    article: bool = False
    prose: bool = False
    link: bool = False
    style: int = 0


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self._stack = [_Element("")]
        self._open = Counter()
        self._texts: list[str] = []
        self._places: list[_Element] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br":
                self._close("p")
            if (
                tag in _PROSE_TAGS
                and tag != "blockquote"
                and self._stack[-1].tag == tag
            ):
                self._close(tag)
        if tag not in _VOID_TAGS:
            self._stack.append(_create_child_element(self._stack[-1], tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].unseen:
            self._texts.append(data)
            if not data.isspace():
                self._places.append(self._stack[-1])

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; the inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        if self._places and (text := " ".join("".join(self._texts).split())):
            content = [element for element in self._places if not element.furniture]
            if any(element.article and element.prose for element in content):
                role = LineRole.ARTICLE
            else:
                role = (
                    LineRole.FURNITURE
                    if all(element.link for element in content)
                    else LineRole.UNDECLARED
                )
            self.lines.append(
                Line(text, role, self._places[0].style, self._places[0].article)
            )
        self._texts, self._places = [], []

    def _close(self, tag: str) -> None:
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            self._open[self._stack.pop().tag] -= 1


def _create_child_element(
    parent: _Element, tag: str, attrs: dict[str, str | None]
) -> _Element:
    is_hidden = parent.unseen or tag in _HIDDEN_TAGS
    is_main = tag == "main"
    keywords = {tag} & _BOILERPLATE_TAGS
    if attrs and tag not in ("html", "body"):
        is_hidden = (
            is_hidden
            or "hidden" in attrs
            or "display:none" in (attrs.get("style") or "").replace(" ", "")
        )
        is_main = (
            is_main
            or attrs.get("role") == "main"
            or attrs.get("itemprop") == "articleBody"
        )
        keywords |= _find_boilerplate_keywords(
            attrs.get("class"), attrs.get("id"), attrs.get("role")
        )
    if parent.article:
        # A header inside an article holds its title, so it is not boilerplate.
        keywords.discard("header")
    is_boilerplate = not is_main and (parent.furniture or bool(keywords))
    in_article = parent.article or is_main or tag == "article"
    is_prose = (
        tag in _PROSE_TAGS
        or tag == "article"
        or (parent.prose and tag not in _BLOCK_TAGS)
    )
    in_link = parent.link or (tag == "a" and "href" in attrs)
    style = (
        zlib.crc32(f"{tag}.{attrs.get('class')}".encode(), parent.style)
        if tag in _BLOCK_TAGS
        else parent.style
    )
    return _Element(
        tag, is_hidden, is_boilerplate, in_article, is_prose, in_link, style
    )


@lru_cache(maxsize=4_096)
def _find_boilerplate_keywords(*values: str | None) -> frozenset[str]:
    """Return the boilerplate keywords in attribute values, ignoring layout modifiers such as ``has-sidebar``."""
    names = (
        re.sub("(?<=[a-z])(?=[A-Z])", "-", name)
        for value in values
        for name in (value or "").split()
    )
    word_sets = (set(re.findall("[a-z]+", name.lower())) for name in names)
    return frozenset(
        word
        for words in word_sets
        if not words & _LAYOUT_KEYWORDS
        for word in words & _BOILERPLATE_KEYWORDS
    )
