"""Parse an HTML page into a flat list of text blocks, each with two hint features from the enclosing markup.

Markup is often misleading: a form may wrap a whole page, and the class `side-effects` is not a sidebar. Hints are
therefore numeric features for a classifier to weigh, and depend on how much of the page the marked element contains.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

# HTML tags, grouped by how they affect text extraction.
_NON_CONTENT_TAGS = (
    "button iframe noscript script select style svg template textarea title".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre section summary table td th tr ul".split()
)
_VOID_TAGS = frozenset("area embed img input link meta source track wbr".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())

# Words commonly used in class names, ids and roles to identify page sections.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising promo sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comment comments contentinfo footer masthead nav navbar newsletter pagination popup "
    "sidebar subscribe topbar".split()
)
# These indicate boilerplate only on their own or with layout words, because they can also be article topics.
_AMBIGUOUS_WORDS = frozenset(
    "alert banner complementary consent cookie cookies foot menu modal navigation notice related replies reply share "
    "side social widget".split()
)
_HEADER_WORDS = frozenset("head header top".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
_MAIN_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_LAYOUT_WORDS = _MAIN_CONTENT_WORDS | frozenset(
    "area articles bar block body bottom box buttons col column container global inner left links list outer page "
    "panel posts right section site text wrap wrapper".split()
)
# A name that starts with one of these describes its element's state or topic, not its role.
_QUALIFIERS = frozenset("category has is no tag with".split())

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.S,
)
_CLASS_ID_ROLE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)"""
)
_HIDDEN_PATTERN = re.compile(r"""\shidden(?=[\s=/]|$)|display\s*:\s*none""")
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.I) for tag in _NON_CONTENT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


class Block(NamedTuple):
    """A run of text between block-level tags.

    `furniture` is the boilerplate score: 1 inside an element marked as a menu, advert or similar, and 0.5 if
    the markup is ambiguous.
    `outside` is -1 inside an element marked as the article. Otherwise it is the fraction of the page's text
    that is inside such elements.
    """

    text: str
    words: int
    link_density: float
    heading: bool
    furniture: float
    outside: float


class _AttributeHints(NamedTuple):
    """Hints about an element's role, derived from its attributes."""

    furniture: float
    header: bool
    story: bool
    main: bool
    hidden: bool
    advert: bool


def _parse_attribute_hints(attributes: str) -> _AttributeHints:
    attributes = attributes.lower()
    names = (
        re.findall("[a-z]+", name)
        for name in " ".join(_CLASS_ID_ROLE_PATTERN.findall(attributes)).split()
    )
    names = [set(words) for words in names if words and words[0] not in _QUALIFIERS]
    role_words = set().union(
        *(
            words
            for words in names
            if words <= _LAYOUT_WORDS | _AMBIGUOUS_WORDS | _HEADER_WORDS
        )
    )
    all_words = set().union(*names)
    return _AttributeHints(
        furniture=(
            1.0
            if all_words & _BOILERPLATE_WORDS or role_words & _AMBIGUOUS_WORDS
            else 0.5 * bool(all_words & _AMBIGUOUS_WORDS)
        ),
        header=bool(role_words & _HEADER_WORDS) and not role_words & _ARTICLE_WORDS,
        story=bool(role_words & _ARTICLE_WORDS),
        main=bool(role_words & _MAIN_CONTENT_WORDS)
        and not role_words & (_AMBIGUOUS_WORDS | _HEADER_WORDS),
        hidden=bool(_HIDDEN_PATTERN.search(attributes)),
        advert=bool(all_words & _ADVERT_WORDS),
    )


@dataclass(slots=True)
class _Element:
    """A block-level element. Once it is closed, its counts include all of its descendants."""

    tag: str
    parent: "_Element | None" = None
    furniture: float = 0.0
    may_wrap: bool = False
    in_story: bool = False
    in_article: bool = False
    words: int = 0
    blocks: int = 0
    articles: int = 0
    titles: int = 0

    def child(self, tag: str, hints: _AttributeHints) -> "_Element":
        if tag == "body":
            return _Element(
                tag, self, in_story=self.in_story, in_article=self.in_article
            )
        is_article = tag in ("article", "main") or hints.main and not hints.furniture
        is_boilerplate = tag in _BOILERPLATE_TAGS or hints.hidden
        is_page_header = (tag == "header" or hints.header) and not self.in_story
        return _Element(
            tag,
            self,
            furniture=(
                1.0
                if is_boilerplate or is_page_header or tag == "form"
                else hints.furniture
            ),
            may_wrap=not is_boilerplate,
            in_story=self.in_story or hints.story or tag in ("article", "main"),
            in_article=self.in_article or is_article,
            articles=int(is_article),
            titles=int(tag == "h1"),
        )

    def wraps(self, root: "_Element") -> bool:
        """Return whether this element contains so much of the page that its boilerplate hint should be ignored."""
        if root.articles:
            return self.articles == root.articles and 2 * self.words >= root.words
        return (
            self.blocks > 1
            and self.titles == root.titles
            and 5 * self.words >= 4 * root.words
        )


def _unescape_html(raw: str) -> str:
    """Decode HTML character references.

    Long numeric references are truncated: Python rejects very long numbers, and eight digits are already out of range.
    """
    if "&" not in raw:
        return raw
    return html.unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", raw)
    )


class _BlockParser:
    """Builds text blocks from a page's tags and text, tolerating unclosed and unmatched tags."""

    def __init__(self):
        self.elements = [_Element("")]
        self.current = self.elements[0]
        self.open = Counter()
        self.found: list[tuple[list[str], int, _Element]] = []
        self.parts: list[str] = []
        self.linked_words, self.link_in = 0, None
        self.after_break = False
        # Stack of open inline tags, starting at an advert or hidden element. Their text is excluded from the block.
        self.skipped: list[str] = []

    def text(self, raw: str) -> None:
        if not self.skipped:
            self.parts.append(text := _unescape_html(raw))
            self.after_break = self.after_break and text.isspace()
            self.linked_words += len(text.split()) if self.link_in else 0

    def end_block(self) -> None:
        if words := "".join(self.parts).split():
            n_linked = min(self.linked_words, len(words))
            self.found.append((words, n_linked, self.current))
            self.current.words += len(words) - n_linked
            self.current.blocks += 1
        self.parts, self.linked_words, self.skipped = [], 0, []

    def start_tag(self, tag: str, attributes: str, hints: _AttributeHints) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            for unclosed_tag in ("p", tag if tag in _IMPLICITLY_CLOSED_TAGS else None):
                if self.current.tag == unclosed_tag:
                    self._close()
            if tag != "hr":
                self.current = self.current.child(tag, hints)
                self.elements.append(self.current)
                self.open[tag] += 1
        elif tag == "br":
            self.parts.append(" ")
            if self.after_break:
                self.end_block()
            self.after_break = True
        elif (
            tag in self.skipped[-1:]
            or (hints.advert or hints.hidden)
            and not self.skipped
        ):
            self.skipped += [tag] * (
                tag not in _VOID_TAGS and not attributes.endswith("/")
            )
        elif tag == "a":
            self.link_in = self.current if "href" in attributes.lower() else None

    def _close(self) -> str:
        closed, self.current = self.current, self.current.parent
        self.current.words += closed.words
        self.current.blocks += closed.blocks
        self.current.articles += closed.articles
        self.current.titles += closed.titles
        self.open[closed.tag] -= 1
        self.link_in = None if self.link_in is closed else self.link_in
        return closed.tag

    def end_tag(self, tag: str) -> None:
        if tag in self.skipped[-1:]:
            self.skipped.pop()
        elif tag == "a":
            self.link_in = None
        elif tag in _BLOCK_TAGS:
            self.end_block()
            closed_tag = None
            while self.open[tag] and closed_tag != tag:
                closed_tag = self._close()

    def blocks(self) -> list[Block]:
        self.end_block()
        while self.current.parent:
            self._close()
        root = self.current
        for element in self.elements[1:]:
            own_score = (
                0.0
                if element.furniture and element.may_wrap and element.wraps(root)
                else element.furniture
            )
            element.furniture = max(own_score, element.parent.furniture)
        sizes = [
            (len(words) - n_linked, parent.in_article)
            for words, n_linked, parent in self.found
            if parent.furniture < 1
        ]
        article_fraction = sum(size for size, in_article in sizes if in_article) / max(
            sum(size for size, _ in sizes), 1
        )
        return [
            Block(
                " ".join(words),
                len(words),
                n_linked / len(words),
                parent.tag in _HEADING_TAGS,
                parent.furniture,
                -1.0 if parent.in_article else article_fraction,
            )
            for words, n_linked, parent in self.found
        ]


def flatten(pages: list[str]) -> list[list[Block]]:
    """Return each page's text blocks in order. A single <br> is whitespace, and two in a row end a block."""
    parse_hints = lru_cache(4096)(_parse_attribute_hints)
    page_blocks = []
    for page in pages:
        parser, pos = _BlockParser(), 0
        while match := _MARKUP_PATTERN.search(page, pos):
            if match.start() > pos:
                parser.text(page[pos : match.start()])
            pos = match.end()
            closing, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing:
                parser.end_tag(tag)
            elif tag not in _END_TAG_PATTERNS:
                parser.start_tag(tag, attributes, parse_hints(attributes))
            elif not attributes.endswith("/"):
                pos = (
                    end_match.end()
                    if (end_match := _END_TAG_PATTERNS[tag].search(page, pos))
                    else len(page)
                )
        parser.text(page[pos:])
        page_blocks.append(parser.blocks())
    return page_blocks
