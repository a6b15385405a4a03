"""Strip the markup from a web page, producing one line of text per block element."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Set
from dataclasses import dataclass
from html import unescape
from itertools import takewhile
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])(?![^>]*["'\s]/>).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<closing>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
      | <[!?][^>]*+(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Character references far outside the Unicode range. A few thousand digits would exceed Python's int parsing limit.
_HUGE_CODE_POINT = re.compile(r"&#[0-9]{100,}")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# HTML tags grouped by their role in a page.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div main section td".split())
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption details dl figcaption figure hr ol p pre summary table ul".split()
)
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _OPTIONAL_END_TAGS
    | _BOILERPLATE_TAGS
    | _TEXT_BLOCK_TAGS
)

# Words in a class, id or role that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr
    header masthead menu menubar modal nav navbar navigation newsletter notice notices pager pagination popup promo
    promoted recommended related replies reply respond responses search share sharing side sidebar signup social
    sponsor sponsored subscribe toolbar topbar trending widget widgets""".split()
)
# A name with one of these words, such as "has-sidebar", describes content rather than boilerplate.
_MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Combined with "header", these words identify an article's title container.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_TITLE_BOX = "title box"
# Kinds of boilerplate that never wrap an article, even if they contain a headline.
_NON_WRAPPER_KINDS = _CONTROL_TAGS | {
    "aside",
    "banner",
    "dialog",
    "footer",
    "header",
    "hidden",
    "masthead",
    _TITLE_BOX,
}
# Matches a comment section heading in English, German, French or Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\d\W]*(reader |leave a )?(comments?|repl(y|ies)|kommentare?|commentaires?|comentarios?)[\d\W]*",
    re.IGNORECASE,
)


class Line(NamedTuple):
    """A block's text, non-link text length, layout region and tag name.

    ``off_article`` is true if the markup identifies an article and the line is outside it.
    """

    text: str
    weight: int
    region: int
    block: str
    in_main: bool = False
    off_article: bool = False

    @property
    def is_headline(self) -> bool:
        return self.block == "h1"

    @property
    def announces_comments(self) -> bool:
        return (
            self.block in _HEADING_TAGS
            and not self.is_headline
            and bool(_COMMENTS_HEADING.fullmatch(self.text))
        )


@dataclass(slots=True)
class _Element:
    """An open element and the state it inherits from its ancestors."""

    name: str
    position: int = 0
    block: str = ""
    region: int = 0
    text_region: int = 0
    furniture: str = ""
    in_article: bool = False
    in_main: bool = False
    in_link: bool = False


def extract_text_lines(html: str) -> list[Line]:
    """Return a page's text lines in document order, excluding elements marked up as boilerplate.

    If the page has a single ``<article>``, or one with a headline, lines outside it are flagged ``off_article``.
    If it has a main element, anything outside both is treated as boilerplate. Names such as "content-sidebar-wrap"
    can cause false positives, so containers with all headlines and most of the text are treated as article wrappers.
    """
    html = _HUGE_CODE_POINT.sub("&#65533", html)
    page = _read(html)
    if (
        page.around_headlines
        and not page.articles
        and not any(line.is_headline for line in page.lines)
    ):
        reparsed = _read(html, wrappers=page.around_headlines)
        if reparsed.body_weight() > 2 * page.body_weight():
            page = reparsed
    headline_regions = {line.region for line in page.lines if line.is_headline}
    article_regions = (
        page.articles if len(page.articles) == 1 else page.articles & headline_regions
    )
    if not article_regions:
        return _select_main_content(page.lines)
    main_lines = set(_select_main_content(page.lines))
    candidates = (
        line
        for line in page.lines
        if line.region in article_regions or line in main_lines
    )
    return [
        line._replace(off_article=line.region not in article_regions)
        for line in candidates
    ]


def _select_main_content(lines: list[Line]) -> list[Line]:
    """Return the main element's lines and any headline just before it, falling back to all lines."""
    preceding_lines = list(takewhile(lambda line: not line.in_main, lines))
    main_lines = [line for line in lines if line.in_main]
    return (
        [line for line in preceding_lines[-1:] if line.is_headline] + main_lines
        if main_lines
        else lines
    )


def _read(html: str, wrappers: Set[int] = frozenset()) -> _PageParser:
    parser, position = _PageParser(wrappers), 0
    for markup in _MARKUP.finditer(html):
        parser.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            parser.close(markup["name"].lower())
        elif markup["name"]:
            parser.open(markup["name"].lower(), markup["attributes"], position)
    parser.add_text(html[position:])
    parser.end_line()
    return parser


def _classify_boilerplate_names(names: str) -> str:
    for name in names.split():
        words = {word.lower() for word in _NAME_PART.findall(name)}
        if "header" in words and words & _ARTICLE_WORDS:
            return _TITLE_BOX
        if words & _BOILERPLATE_WORDS and not words & _MODIFIER_WORDS:
            return min(words & _BOILERPLATE_WORDS)
    return ""


def _classify_boilerplate_element(
    name: str, attributes: dict[str, str], in_code: bool
) -> str:
    """Return the element's boilerplate kind, or an empty string if it may contain content."""
    if name in _BOILERPLATE_TAGS or name in _CONTROL_TAGS:
        return name
    if not attributes or name in ("html", "body", "main"):
        return ""
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _INVISIBLE.search(attributes.get("style", "")):
        return "hidden"
    # In source code, a class such as "comment" is only used for syntax highlighting.
    if in_code:
        return ""
    # A heading's id is a slug of its text and says nothing about the layout.
    keys = ("class", "role") if name in _HEADING_TAGS else ("class", "role", "id")
    return _classify_boilerplate_names(
        " ".join(attributes.get(key, "") for key in keys)
    )


class _PageParser:
    """Collects text lines as tags open and close, tolerating unclosed and unmatched tags.

    Elements are identified by their position in the source. ``around_headlines`` records the elements enclosing a
    headline that was dropped as boilerplate. ``wrappers`` lists elements to parse as content despite their names.
    """

    def __init__(self, wrappers: Set[int]):
        self.lines: list[Line] = []
        self.articles: set[int] = set()
        self.around_headlines: set[int] = set()
        self._wrappers = wrappers
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_break = False

    def body_weight(self) -> int:
        return sum(
            line.weight for line in self.lines if line.block not in _HEADING_TAGS
        )

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].furniture:
            self._pieces.append(text := unescape(text))
            self._linked += len(text.strip()) if self._stack[-1].in_link else 0
            self._after_break &= text.isspace()

    def end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1]
            link_chars = 0 if element.block in _HEADING_TAGS else self._linked
            if element.block == "p" or 2 * link_chars <= len(text):
                weight = max(0, len(text) - link_chars)
                self.lines.append(
                    Line(
                        text,
                        weight,
                        element.text_region,
                        element.block,
                        element.in_main,
                    )
                )
        self._pieces, self._linked = [], 0

    def open(self, name: str, attribute_text: str, position: int) -> None:
        if name == "br":
            self._pieces.append(" ")
            if self._after_break:
                self.end_line()
            self._after_break = True
        elif name in _BLOCK_TAGS:
            self.close("p")
        if name == "a" or (
            name in _OPTIONAL_END_TAGS and self._stack[-1].block == name
        ):
            self.close(name)
        if name in ("article", "h1"):
            self._leave_form()
        if name not in _VOID_TAGS and not (
            name in _CONTROL_TAGS and attribute_text.endswith("/")
        ):
            attributes = {
                key.lower(): value.strip("\"'")
                for key, value in _ATTRIBUTE.findall(attribute_text)
            }
            self._stack.append(self._child(name, attributes, position))
            self._open[name] += 1
        if name == "h1" and self._stack[-1].furniture:
            positions = (element.position for element in reversed(self._stack))
            self.around_headlines |= set(
                takewhile(lambda pos: pos not in self.around_headlines, positions)
            )

    def close(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self.end_line()
        target_count = self._open[name] - 1
        while 0 <= target_count < self._open[name]:
            self._open[self._stack.pop().name] -= 1

    def _leave_form(self) -> None:
        """Stop treating the enclosing form as boilerplate, since some sites wrap the whole page in one."""
        for element in takewhile(
            lambda element: element.furniture == "form", reversed(self._stack)
        ):
            element.furniture = ""

    def _child(self, name: str, attributes: dict[str, str], position: int) -> _Element:
        parent = self._stack[-1]
        is_main = name == "main" or attributes.get("role") == "main"
        is_content = is_main or (
            name in _HEADING_TAGS and parent.furniture == _TITLE_BOX
        )
        inherited_kind = "" if is_content else parent.furniture
        nested_kind = (
            {"header": _TITLE_BOX, "article": "comment"}.get(name)
            if parent.in_article
            else ""
        )
        in_code = name not in _BLOCK_TAGS and (
            parent.block == "pre" or self._open["code"] > 0
        )
        boilerplate_kind = (
            inherited_kind
            or nested_kind
            or _classify_boilerplate_element(name, attributes, in_code)
        )
        if position in self._wrappers and boilerplate_kind not in _NON_WRAPPER_KINDS:
            boilerplate_kind = ""
        child = _Element(
            name,
            position,
            parent.block,
            parent.region,
            parent.text_region,
            boilerplate_kind,
            parent.in_article,
        )
        child.in_main = parent.in_main or is_main
        child.in_link = parent.in_link or (name == "a" and "href" in attributes)
        if name in _BLOCK_TAGS:
            child.block, child.text_region = name, parent.region
        if name in _CONTAINER_TAGS and not parent.in_article:
            # Sibling containers with the same class share a region, except for articles.
            group_key = name != "article" and (
                attributes.get("class") or name == "section"
            )
            child.region = hash((parent.region, name, group_key or position))
            if name == "article" and not boilerplate_kind:
                child.in_article, child.text_region = True, child.region
                self.articles.add(child.region)
        return child
