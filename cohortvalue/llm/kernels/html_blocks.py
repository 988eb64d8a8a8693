"""Single-pass parser that splits an HTML page into text blocks and tolerates malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?|!--(?:-?>|.*?(?:-->|\Z))|[!?/][^>]*>?)""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# html.unescape raises on references with thousands of digits. Truncating to eight is safe: no code point is that long.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{8})0*(\d{1,8})\d*")

# Tags grouped by their effect on text flow.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody "
    "td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}

# Tags and class, id or role keywords that commonly identify boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer disqus foot footer gdpr login "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply respond search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar "
    "trending widget".split()
)
ARTICLE_WORDS = frozenset("article entry main post story".split())
MAIN_ROLE_PATTERN = re.compile(r"""(?<![\w-])role\s*=\s*["']?main\b""", re.IGNORECASE)
# Modifiers such as "comments-open" or the suffix of "page-with-sidebar" describe an element's state, not its purpose.
MODIFIER_CLASS_PATTERN = re.compile(
    r"^(?:category|tag)-.*|(?:^|[-_])(?:has|no|with)[-_].*|^[a-z]+-(?:closed|enabled|free|open)$"
)

# Boilerplate confidence scores: high ("aside", "cookie-banner"), medium ("share-box", forms) and low (a section
# with an id like "social-history", which may just be the slug of its heading).
PLAINLY, IN_PART, FAINTLY = 1.0, 0.5, 0.25
BOILERPLATE_STEMS = tuple(sorted(word for word in BOILERPLATE_WORDS if len(word) > 5))

# Context bit flags. ARTICLE is set by <article>, and MAIN by any other element marked as main content.
LINK, MAIN, ARTICLE, ASIDE, HIDDEN = (1 << bit for bit in range(5))
CONTENT_FLAGS = MAIN | ARTICLE


class Element(NamedTuple):
    """An HTML element with the indices of its ``parent`` and of its text's nearest block-level container (``holder``).

    ``marks`` holds its own flags, ``context`` also includes inherited flags, and ``furniture`` is its boilerplate score.
    """

    name: str
    parent: int
    holder: int
    marks: int
    context: int
    furniture: float


class Block(NamedTuple):
    """Text between two block-level tags. ``element`` is the index of the element containing its longest text run."""

    text: str
    words: int
    link_density: float
    element: int


class Page(NamedTuple):
    """A page's blocks and elements in document order. Element 0 is the document root."""

    blocks: list[Block]
    elements: list[Element]


class OpenElements:
    """Parser state: all ``elements`` seen so far and a ``stack`` of open element indices."""

    def __init__(self) -> None:
        self.elements = [Element("", 0, 0, 0, 0, 0.0)]
        self.stack = [0]
        self.counts: Counter[str] = Counter()

    @property
    def current(self) -> Element:
        """The innermost open element."""
        return self.elements[self.stack[-1]]

    def open(self, tag: str, attributes: str) -> None:
        """Open an element. As in browsers, block tags close an open <p>, and links, items and cells close the same tag."""
        if tag in BLOCK_TAGS:
            self.close("p")
        if tag == "a" or (
            tag in ("li", "dd", "dt", "td", "th") and self.current.name == tag
        ):
            self.close(tag)
        if tag not in VOID_TAGS and not (
            tag in NON_PROSE_TAGS and attributes.endswith("/")
        ):
            index, parent, (flags, boilerplate_score) = (
                len(self.elements),
                self.current,
                _describe(tag, attributes),
            )
            container = index if tag in BLOCK_TAGS else parent.holder
            self.elements.append(
                Element(
                    tag,
                    self.stack[-1],
                    container,
                    flags,
                    parent.context | flags,
                    boilerplate_score,
                )
            )
            self.stack.append(index)
            self.counts[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost ``tag`` element and its unclosed descendants. Do nothing if no such element is open."""
        while self.counts.get(tag):
            closed_tag = self.elements[self.stack.pop()].name
            self.counts[closed_tag] -= 1
            if closed_tag == tag:
                return


def split_blocks(markup: str) -> Page:
    """Split a page at block-level tags, decoding character references, collapsing whitespace and dropping empty blocks."""
    open_elements = OpenElements()
    runs = []
    blocks = []
    for text, is_end_tag, tag, attributes in _tokenize(markup):
        if text and not open_elements.current.context & HIDDEN:
            runs.append((_unescape_html(text), open_elements.stack[-1]))
        if tag == "br":
            runs.append((" ", open_elements.stack[-1]))
        elif tag in BLOCK_TAGS and runs:
            blocks.append(_build_block(runs, open_elements.elements))
            runs = []
        if is_end_tag:
            open_elements.close(tag)
        elif tag:
            open_elements.open(tag, attributes)
    return Page([block for block in blocks if block.words], open_elements.elements)


def _tokenize(markup: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding_text, is_end_tag, tag, attributes)``. Comments and raw text, such as scripts, get an empty tag."""
    position = 0
    while match := MARKUP_PATTERN.search(markup, position):
        slash, tag, attributes = match.groups("")
        text = markup[position : match.start()]
        position = match.end()
        tag = tag.lower()
        if tag in RAW_TEXT_END_PATTERNS and not slash:
            if not attributes.endswith("/"):
                position = RAW_TEXT_END_PATTERNS[tag].search(markup, position).end()
            tag = ""
        yield text, bool(slash), tag, attributes
    yield markup[position:], True, "html", ""


def _unescape_html(text: str) -> str:
    return (
        html.unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _describe(tag: str, attributes: str) -> tuple[int, float]:
    """Return an element's own context flags and its boilerplate score."""
    labels, is_hidden = (
        _parse_attributes(attributes)
        if attributes and tag not in ("html", "body")
        else ((), False)
    )
    if is_hidden or tag in NON_PROSE_TAGS:
        return HIDDEN, 0.0
    if tag == "main" or (labels and MAIN_ROLE_PATTERN.search(attributes)):
        return MAIN, 0.0
    score = (
        PLAINLY
        if tag in BOILERPLATE_TAGS
        else IN_PART if tag in ("form", "header") else 0.0
    )
    for key, words in labels:
        if BOILERPLATE_WORDS.issuperset(words):
            score = PLAINLY
        elif any(
            word in BOILERPLATE_WORDS
            or word == "header"
            or word.startswith(BOILERPLATE_STEMS)
            for word in words
        ):
            score = max(
                score,
                (
                    FAINTLY
                    if key == "id" and (tag == "section" or tag in HEADING_TAGS)
                    else IN_PART
                ),
            )
    if tag == "a":
        return LINK * ("href" in attributes.lower()), score
    is_content = (
        tag in BLOCK_TAGS
        and not score
        and any(ARTICLE_WORDS.intersection(words) for _, words in labels)
    )
    return {"article": ARTICLE, "aside": ASIDE}.get(tag, MAIN * is_content), score


def _parse_attributes(attributes: str) -> tuple[list[tuple[str, list[str]]], bool]:
    """Return an ``(attribute, words)`` pair for each class, id and role label, and whether the element is hidden."""
    labels, is_hidden = [], False
    for key, value in ATTRIBUTE_PATTERN.findall(attributes):
        key = key.lower()
        if key in ("class", "id", "role"):
            tokenized = (
                NAME_PART_PATTERN.findall(MODIFIER_CLASS_PATTERN.sub("", label))
                for label in value.strip("\"'").split()
            )
            labels += [
                (key, [part.lower() for part in parts]) for parts in tokenized if parts
            ]
        elif key == "hidden" or (
            key == "style" and HIDDEN_STYLE_PATTERN.search(value.lower())
        ):
            is_hidden = True
    return labels, is_hidden


def _build_block(runs: list[tuple[str, int]], elements: list[Element]) -> Block:
    words = "".join([text for text, _ in runs]).split()
    sizes = [(len(text.strip()), index) for text, index in runs]
    link_chars = sum(size for size, index in sizes if elements[index].context & LINK)
    return Block(
        " ".join(words),
        len(words),
        link_chars / (sum(size for size, _ in sizes) or 1),
        max(sizes)[1],
    )
