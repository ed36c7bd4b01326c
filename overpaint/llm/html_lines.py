"""Parse HTML into the lines of text that a browser would render.

Line breaks in the source are ignored, as many pages are minified or wrapped. Lines are split at block tags instead, and
the boundaries of a multi-line container count as blank space.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <!\[CDATA\[.*?(?:]]>|\Z) | <[!?][^>]*+>?
    | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Classes such as "has-comments" or "tag-social" describe nearby content or a topic, not the element itself.
_MODIFIER_CLASS = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S+")
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ )?(?:reader |user )?comments(?: \(\d+\))?:?|\d+ (?:comment|responses?|reply|replies)"
    r"|leave a (?:comment|reply)",
    re.IGNORECASE,
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements whose content is not markup and is never rendered as part of the text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noembed noframes".split()
}
# Tag categories: void (no end tag), headings, line-breaking blocks, layout containers and boilerplate.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_LINE_BREAK_TAGS = HEADING_TAGS | frozenset(
    "p br hr li ul ol dl dt dd pre blockquote figure figcaption caption table thead tbody tfoot tr th address "
    "details summary hgroup fieldset legend".split()
)
_CONTAINER_TAGS = frozenset(
    "html body div section article main td center nav header footer aside form menu dialog".split()
)
_BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form menu dialog button select template svg object canvas".split()
)
# Keywords in a class, id or role that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar header masthead banner "
    "footer contentinfo copyright sidebar aside complementary widget related recommended share sharing social "
    "ad ads advert adverts advertisement advertising sponsor sponsored promo cookie cookies consent gdpr notice alert "
    "popup modal dialog newsletter subscribe signup login comment comments reply replies disqus adsbygoogle".split()
)
_HEADER_NAMES = frozenset({"header"})
_WRAPPER_NAMES = frozenset({"form", "widget"})
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dt": ("p", "dt", "dd"),
    "dd": ("p", "dt", "dd"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning lines ``first`` (inclusive) to ``last`` (exclusive)."""

    tag: str
    parent: "Element | None"
    first: int
    last: int = 0
    classes: str = ""
    # Keywords that flag the element as boilerplate.
    furniture: frozenset[str] = frozenset()
    # Whether the markup declares the element to be an article or the main content.
    is_article: bool = False
    is_main: bool = False
    in_article: bool = False


@dataclass(slots=True)
class Line:
    """A block of text with whitespace collapsed, and the number of its characters inside links."""

    text: str
    linked: int
    element: Element


@dataclass
class Page:
    """A parsed page: its lines, its elements (outermost first) and the comment threads detected by their headings."""

    lines: list[Line] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    threads: list[Element] = field(default_factory=list)


def is_container(element: Element) -> bool:
    """Return whether the element is a layout container rather than text formatting."""
    return element.tag in _CONTAINER_TAGS


def is_only_header(element: Element) -> bool:
    """Return whether "header" is the element's only boilerplate marker, so it could be an article's own header."""
    return element.furniture == _HEADER_NAMES


def may_wrap_page(element: Element) -> bool:
    """Return whether the element has only boilerplate markers that some site builders use for whole-page wrappers."""
    return element.furniture <= _WRAPPER_NAMES


def parse_page(html: str) -> Page:
    """Parse HTML into a page. Accepts any input: unclosed elements end with the page and stray end tags are ignored."""
    parser = _PageParser()
    for text, tag, is_end, attributes in _tokenize(html):
        parser.add_text(text)
        if is_end:
            parser.end(tag)
        elif tag:
            parser.start(tag, attributes)
    return parser.finish()


def _find_comment_threads(page: Page) -> Iterator[Element]:
    """Yield each heading like "3 Comments" with the rest of its parent, unless sections with the same markup follow."""

    def signature(heading: Element) -> tuple:
        return (
            heading.tag,
            heading.parent.tag,
            heading.parent.classes,
            heading.parent.parent,
        )

    later_signatures = set()
    for heading in reversed(
        [
            element
            for element in page.elements
            if element.tag in HEADING_TAGS and element.last > element.first
        ]
    ):
        if heading.tag == "h1" or not _COMMENTS_HEADING.fullmatch(
            page.lines[heading.first].text
        ):
            later_signatures.add(signature(heading))
        elif signature(heading) not in later_signatures:
            yield Element("section", heading.parent, heading.first, heading.parent.last)


def _tokenize(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """Yield ``(text, tag, is_end, attributes)`` for each run of text and the tag that follows it, if any."""
    position = 0
    while match := _MARKUP.search(html, position):
        text = html[position : match.start()]
        tag = (match["tag"] or "").lower()
        position = match.end()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not match["end"] and not match["attributes"].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, tag, bool(match["end"]), match["attributes"]
    yield html[position:], "", False, ""


def _build_element(
    tag: str, attributes: str, parent: Element, first_line: int
) -> Element:
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    classes = attrs.get("class", "")
    role = attrs.get("role", "")
    identifiers = _MODIFIER_CLASS.sub(
        "", " ".join((classes, role, attrs.get("id", "")))
    )
    names = {part.lower() for part in _NAME_PARTS.findall(identifiers)}
    # Skip headings, whose ids repeat their text, and page-level elements, whose classes describe the whole page.
    markers = (
        set()
        if tag in HEADING_TAGS or tag in ("html", "body", "main")
        else names & _BOILERPLATE_NAMES
    )
    # Classify a custom element such as "site-footer" by the last word of its name.
    if tag in _BOILERPLATE_TAGS or tag.rpartition("-")[2] in _BOILERPLATE_NAMES:
        markers.add(tag)
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        markers.add("hidden")
    in_article = parent.is_article or parent.in_article
    is_article = "article" in (tag, role) or (
        attrs.get("itemprop") == "articleBody" and not in_article
    )
    is_main = "main" in (tag, role) and not in_article
    return Element(
        tag,
        parent,
        first_line,
        first_line,
        classes,
        frozenset(markers),
        is_article,
        is_main,
        in_article,
    )


class _PageParser:
    def __init__(self) -> None:
        self.current = Element("html", None, 0)
        self.page = Page(elements=[self.current])
        self.open_tags: Counter[str] = Counter()
        self.pieces: list[str] = []
        self.linked = 0
        # Tag and nesting depth of the inline element whose text is being skipped.
        self.muted_tag, self.muted_depth = "", 0
        # Block elements in which the skipped element and the open link started.
        self.muted_in: Element | None = None
        self.link_in: Element | None = None

    def add_text(self, text: str) -> None:
        if text and not self.muted_depth:
            self.pieces.append(_decode_entities(text))
            if self.link_in:
                self.linked += sum(map(len, self.pieces[-1].split()))

    def start(self, tag: str, attributes: str) -> None:
        if tag in _LINE_BREAK_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()
            if tag not in _VOID_TAGS:
                while self.current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                    self._close()
                self.current = _build_element(
                    tag, attributes, self.current, len(self.page.lines)
                )
                self.page.elements.append(self.current)
                self.open_tags[tag] += 1
        elif tag == "a":
            self.link_in = self.current if "href" in attributes.lower() else None
        elif tag not in _VOID_TAGS and not attributes.endswith("/"):
            if self.muted_depth:
                self.muted_depth += tag == self.muted_tag
            elif self._is_inline_furniture(tag, attributes):
                self.muted_tag, self.muted_depth, self.muted_in = tag, 1, self.current

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_in = None
        elif self.muted_depth and tag == self.muted_tag:
            self.muted_depth -= 1
        elif tag in _LINE_BREAK_TAGS or tag in _CONTAINER_TAGS:
            self._end_line()
            while self.open_tags[tag] and self._close().tag != tag:
                pass

    def finish(self) -> Page:
        self._end_line()
        while self.current:
            self._close()
        self.page.threads += _find_comment_threads(self.page)
        return self.page

    def _is_inline_furniture(self, tag: str, attributes: str) -> bool:
        # Syntax highlighting uses classes such as "comment" that do not indicate boilerplate.
        if (
            tag not in _BOILERPLATE_TAGS
            and "-" not in tag
            and (not attributes or self.open_tags["pre"])
        ):
            return False
        return bool(_build_element(tag, attributes, self.current, 0).furniture)

    def _end_line(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.page.lines.append(Line(text, self.linked, self.current))
            self.pieces, self.linked = [], 0

    def _close(self) -> Element:
        closed, self.current = self.current, self.current.parent
        closed.last = len(self.page.lines)
        self.open_tags[closed.tag] -= 1
        # An unclosed link or skipped element ends with the block in which it started.
        if closed is self.muted_in:
            self.muted_depth = 0
        if closed is self.link_in:
            self.link_in = None
        return closed


def _decode_entities(text: str) -> str:
    """Decode character references. Numbers too long to be a code point are replaced like other invalid references."""
    return (
        unescape(re.sub(r"&#0*+(\d{8})\d+|&#0+(?=\d)", r"&#\1", text))
        if "&" in text
        else text
    )
