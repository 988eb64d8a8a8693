"""Synthetic web pages labelled with their main text, used to train the built-in block classifier.

Each page is assembled from common sections in one of four markup styles: semantic tags, descriptive class names, no
hints, or misleading hints. Only text length and links matter, so the words are numbered placeholders.
"""

import random
from itertools import count

STYLES = SEMANTIC, CLASSES, BARE, MISLEADING = (
    "semantic",
    "classes",
    "bare",
    "misleading",
)

# Maps each page section to its semantic tag and commonly used CSS class names.
PAGE_SECTIONS = {
    "masthead": ("header", ("masthead", "site-header", "topbar")),
    "menu": ("nav", ("menu", "main-nav", "navbar", "breadcrumbs")),
    "notice": ("dialog", ("cookie-notice", "consent-layer", "alert")),
    "advert": ("aside", ("ad", "ad-slot", "sponsored", "promo-box")),
    "sidebar": ("aside", ("sidebar", "sidebar-right", "widget-area")),
    "related": ("nav", ("related", "related-posts", "share-buttons")),
    "form": ("form", ("newsletter", "signup-box", "search")),
    "comments": ("section id=comments", ("comments", "comment-list", "replies")),
    "footer": ("footer", ("footer", "site-footer", "copyright")),
    "story": ("article", ("post", "entry-content", "article-body", "main")),
}
MISLEADING_WRAPPERS = (
    "form",
    "div class=sidebar-layout",
    "section id=search-engines",
    "div class=menu-push-wrap",
)
MISLEADING_SLUGS = (
    "social-life",
    "related-ideas",
    "search-results",
    "side-effects",
    "market-share",
)


def generate_labelled_pages(n_pages: int = 400, seed: int = 0) -> list[tuple[str, str]]:
    """Generate an ``(html, main_text)`` pair for each synthetic page."""
    pages = (
        _PageGenerator(random.Random(f"{seed}:{index}"), STYLES[index % len(STYLES)])
        for index in range(n_pages)
    )
    return [(page.markup(), "\n".join(page.content)) for page in pages]


class _PageGenerator:
    def __init__(self, rng: random.Random, style: str) -> None:
        self.draw = rng
        self.style = style
        self.numbers = count()
        self.content = []

    def markup(self) -> str:
        tagline = self._maybe(f"<div>{self._words(3, 8)}</div>")
        masthead = self._part("masthead", f"<h1>{self._link(1, 3)}</h1>{tagline}")
        notice = self._part(
            "notice", self._line(self._words(8, 45)) + self._maybe(self._links(2))
        )
        menu = self._part("menu", self._links(5))
        header = (
            self._maybe(notice)
            + self._maybe(self._maybe(masthead) + menu, 0.7)
            + self._maybe(self._advert())
        )

        comments = self._maybe(self._comments())
        nest_comments = self._chance(0.5)
        article = self._story() + comments * nest_comments
        article = (
            self._part("story", article)
            if self._chance(0.75)
            else f"<div>{article}</div>"
        )
        about = f"<h3>{self._words(1, 3)}</h3>{self._line(self._words(10, 60))}"
        sidebar = self._maybe(
            self._part(
                "sidebar",
                self._maybe(about) + self._links(4) + self._maybe(self._advert()),
            )
        )
        columns = [article + comments * (not nest_comments), sidebar]
        self.draw.shuffle(columns)
        wrapper = (
            self.draw.choice(MISLEADING_WRAPPERS) if self.style == MISLEADING else "div"
        )
        footer = self._part(
            "footer", self._maybe(self._links(3)) + self._line(self._words(2, 30))
        )
        return (
            header
            + _render_element(wrapper, "".join(columns))
            + self._maybe(self._advert())
            + self._maybe(footer, 0.8)
        )

    def _story(self) -> str:
        title = self._kept(self._words(1, 12))
        headline = _render_element(
            self.draw.choice(("h1", "h1", "h2")),
            self._anchor(title) if self._chance(0.3) else title,
        )
        byline = (
            f"<div>{self._words(1, 1)} {self._link(2, 3)} {self._words(0, 3)}</div>"
        )
        parts = [self._maybe(self._advert(), 0.15), headline, self._maybe(byline, 0.3)]
        if self.style != BARE and self._chance(0.15):
            return "".join(parts) + self._maybe(
                _render_element("p", self._kept(self._words(1, 12))), 0.8
            )
        tag = self.draw.choice(("p", "p", "p", "div"))
        parts += [
            self._paragraphs(tag),
            *(self._section(tag) for _ in range(self.draw.randrange(3))),
        ]
        related = self._part(
            "related",
            _render_element(self.draw.choice(("h3", "div")), self._words(1, 4))
            + self._links(4),
        )
        form = self._part("form", f"<div>{self._words(2, 9)}<input></div>")
        return "".join(parts) + self._maybe(related) + self._maybe(form, 0.25)

    def _section(self, tag: str) -> str:
        id_attr = f" id={self.draw.choice(MISLEADING_SLUGS)}" * (
            self.style == MISLEADING
        )
        is_wrapped = self.style != BARE and self._chance(0.5)
        html = _render_element(
            "h2" + id_attr * (not is_wrapped), self._kept(self._words(1, 7))
        ) + self._paragraphs(tag)
        if self._chance(0.3):
            html += _render_element(
                "ul", "".join(f"<li>{self._kept(self._words(1, 14))}" for _ in range(3))
            )
        return (
            _render_element("section" + id_attr, html) if is_wrapped else html
        ) + self._maybe(self._advert(), 0.3)

    def _paragraphs(self, tag: str) -> str:
        paragraphs = []
        for index in range(self.draw.randint(1, 4)):
            is_short = tag == "p" and self._chance(0.4 if index else 0.1)
            text = self._words(*((1, 12) if is_short else (14, 120)))
            link_text = self._maybe(self._words(1, 6), 0.3)
            link_text *= len(link_text) < len(text)
            self._kept(f"{text} {link_text}".strip())
            paragraphs.append(_render_element(tag, f"{text} {self._anchor(link_text)}"))
        return "".join(paragraphs)

    def _comments(self) -> str:
        has_heading = self._chance(0.6)
        has_byline = self._chance(0.7) or (
            self.style in (BARE, MISLEADING) and not has_heading
        )
        tag = "article" if self.style == SEMANTIC else self.draw.choice(("li", "div"))
        posts = []
        for _ in range(self.draw.randint(2, 3)):
            byline = f"<div>{self._link(1, 2)} {self._words(1, 5)}</div>" * has_byline
            posts.append(
                _render_element(
                    tag,
                    byline
                    + self._line(self._words(3, 70))
                    + self._maybe(self._link(1, 1)),
                )
            )
        return self._part(
            "comments", f"<h3>{len(posts)} comments</h3>" * has_heading + "".join(posts)
        )

    def _advert(self) -> str:
        """Render an ad. Without markup hints, it is either short or a link so that it remains identifiable."""
        if self.style in (BARE, MISLEADING):
            return _render_element(
                "div", self._link(4, 20) if self._chance(0.5) else self._words(1, 9)
            )
        return self._part("advert", self._line(self._words(1, 60)))

    def _part(self, name: str, inner_html: str) -> str:
        tag, class_names = PAGE_SECTIONS[name]
        tag_by_style = {
            SEMANTIC: tag,
            CLASSES: f"div class={self.draw.choice(class_names)}",
        }
        return _render_element(
            tag_by_style.get(
                self.style,
                tag if (self.style, name) == (MISLEADING, "story") else "div",
            ),
            inner_html,
        )

    def _links(self, max_links: int) -> str:
        links = [self._link(1, 7) for _ in range(self.draw.randint(1, max_links))]
        return (
            self._line(" | ".join(links))
            if self._chance(0.3)
            else _render_element("ul", "<li>".join(["", *links]))
        )

    def _line(self, text: str) -> str:
        return _render_element(self.draw.choice(("p", "div")), text)

    def _link(self, min_words: int, max_words: int) -> str:
        return self._anchor(self._words(min_words, max_words))

    def _anchor(self, text: str) -> str:
        return _render_element(f"a href=/{next(self.numbers)}", text)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self.numbers)}"
            for _ in range(self.draw.randint(min_words, max_words))
        )

    def _kept(self, text: str) -> str:
        self.content.append(text)
        return text

    def _maybe(self, html: str, probability: float = 0.5) -> str:
        return html * self._chance(probability)

    def _chance(self, probability: float) -> bool:
        return self.draw.random() < probability


def _render_element(tag: str, inner_html: str) -> str:
    return f"<{tag}>{inner_html}</{tag.split()[0]}>"
