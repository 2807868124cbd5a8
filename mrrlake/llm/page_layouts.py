"""Training pages for the main-text model: texts of real pages laid out anew, with known main text.

Real pages seldom say which part of them is the article, and those of one site
say it in one way. So the model learns from made-up layouts: the usual parts of
a page in changing order, nesting and naming, with or without telling elements
and class names. What belongs to the article has ``data-main`` 1.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Sequence
from html import escape

FILLER = [text.split() for text in (
    "One of the first things that people ask is how long it takes, and the answer is that it depends.", "More")]

# For each part of a page: the element that tells what it is, and usual class names.
PARTS = {
    "article": ("article", "article post-content entry-content main-content story-body article-text post"),
    "page": ("main", "main content page container wrapper site-main"),
    "header": ("header", "header site-header masthead page-head"),
    "menu": ("nav", "nav main-menu navbar breadcrumbs site-navigation"),
    "beside": ("aside", "sidebar widget-area side-rail related-posts popular widget"),
    "advert": ("div", "ad ads ad-slot advert sponsored promo banner"),
    "notice": ("div", "notice cookie-notice consent alert popup-message disclaimer"),
    "form": ("form", "newsletter signup-form subscribe search contact-form"),
    "comments": ("section", "comments comment-list discussion replies reader-comments respond"),
    "share": ("div", "share social-links follow-us"),
    "footer": ("footer", "footer site-footer copyright colophon bottom"),
}


class Layout:
    """One page's manner of naming its parts, and its texts."""

    def __init__(self, chance: random.Random, texts: Sequence[Sequence[str]]):
        self.chance, self.texts = chance, texts
        self.telling = chance.random() < 0.6
        self.named = chance.random() < (0.6 if self.telling else 0.9)
        # Old pages put their parts into the cells of a table, and the plainest have no other part than the article.
        self.old = chance.random() < 0.1
        self.bare = chance.random() < 0.1

    def words(self, least: int, most: int) -> str:
        """A run of words from one of the texts, shorter ones being likelier."""
        words = self.chance.choice(self.texts)
        count = max(1, round(least * (most / least) ** self.chance.random()))
        at = self.chance.randrange(max(1, len(words) - count))
        found = words[at:at + count]
        return escape(" ".join((found * -(-count // len(found)))[:count]))

    def part(self, name: str, inside: str, main: bool | None = None) -> str:
        tag, names = PARTS[name]
        tag = "td" if self.old else tag if self.telling else "div"
        label = "" if main is None else f' data-main="{int(main)}"'
        if self.named or tag == "div" and self.chance.random() < 0.7:
            label += f' {self.chance.choice(["class", "class", "id"])}="{self.chance.choice(names.split())}"'
        elif self.chance.random() < 0.3:
            label += f' class="x{self.chance.randrange(10 ** 6)}"'
        return f"<{tag}{label}>{inside}</{tag}>"

    def some(self, least: int, most: int, make: Callable[[], str]) -> str:
        return "".join(make() for _ in range(self.chance.randint(least, most)))

    def links(self, least: int, most: int, longest: int = 4) -> str:
        items = self.some(least, most, lambda: f'<li><a href="/">{self.words(1, longest)}</a></li>')
        return f"<ul>{items}</ul>"

    def paragraph(self, longest: int = 150) -> str:
        kind, text = self.chance.random(), self.words(1, longest)
        if kind < 0.1:
            return f"<p><b>{text}<br>{self.words(1, 40)}"
        if kind < 0.15:
            return f'<p>{text} <a href="/">{self.words(1, 6)}</a> {self.words(1, 30)}</p>'
        return f"<{tag}>{text}</{tag}>" if (tag := self.chance.choice(["p"] * 8 + ["div", "blockquote"])) else ""

    def article(self) -> str:
        """Headline and paragraphs, with other parts of a page between some of them."""
        def block() -> str:
            kind = self.chance.random()
            if kind < 0.08:
                return f"<h2>{self.words(1, 10)}</h2>"
            if kind < 0.12:
                return "<ul>" + self.some(2, 6, lambda: f"<li>{self.words(1, 25)}</li>") + "</ul>"
            if kind < 0.14:
                return "<table>" + self.some(2, 5, lambda: f"<tr><td>{self.words(1, 4)}<td>{self.words(1, 4)}") + "</table>"
            if kind < 0.2:
                return self.chance.choice([self.advert, self.share, self.form, self.related])()
            return self.paragraph()

        head = f"<h1>{self.words(1, 14)}</h1>"
        head = self.chance.choice([head, head, "", f"<header>{head}</header>"])
        return self.part("article", head + self.some(1, self.chance.choice([2, 6, 30]), block), True)

    def advert(self) -> str:
        text = self.words(1, 40)
        return self.part("advert", self.chance.choice([text, f"<p>{text}</p>", f'<a href="/">{text}</a>']), False)

    def notice(self) -> str:
        return self.part("notice", f"<p>{self.words(5, 60)}</p><button>OK</button>", False)

    def form(self) -> str:
        return self.part("form", f"<h3>{self.words(1, 6)}</h3><p>{self.words(3, 30)}</p><label>{self.words(1, 3)}</label>"
                                 "<input><button>Send</button>", False)

    def share(self) -> str:
        return self.part("share", self.links(2, 5, 2), False)

    def related(self) -> str:
        def teaser() -> str:
            return f'<div><h4><a href="/">{self.words(2, 10)}</a></h4><p>{self.words(3, 40)}</p></div>'

        return self.part("beside", f"<h3>{self.words(1, 3)}</h3>" + self.some(1, 6, teaser), False)

    def comments(self) -> str:
        def comment() -> str:
            who = f'<a href="/">{self.words(1, 2)}</a> <span>{self.chance.randint(1, 28)}.{self.chance.randint(1, 12)}.</span>'
            said = self.some(1, 2, lambda: f"<p>{self.words(2, 80)}</p>")
            return self.chance.choice([f"<li><div>{who}</div>{said}</li>", f"<div><div>{who}</div>{said}</div>"])

        return self.part("comments", f"<h3>{self.words(1, 3)}</h3>" + self.some(1, 12, comment), False)

    def page(self) -> str:
        if self.bare:
            around = self.chance.choice(["<html><body{}>{}</body></html>", "<div{}>{}</div>"])
            return around.format(' data-main="1"', self.words(1, 60) + self.some(0, 5, self.paragraph))

        def maybe(chance: float, make: Callable[[], str]) -> str:
            return make() if self.chance.random() < chance else ""

        def menu() -> str:
            return self.part("menu", self.links(2, 12), False)

        def header() -> str:
            tag, name = self.chance.choice(["div", "p", "h1", "h2"]), self.chance.choice(["logo", "site-title", "branding"])
            title = f'<{tag} class="{name}">' if self.named else f"<{tag}>"
            title += self.chance.choice(['<a href="/">{}</a>', "{}"]).format(self.words(1, 6)) + f"</{tag}>"
            return self.part("header", title + maybe(0.4, menu) + maybe(0.5, lambda: f"<p>{self.words(1, 12)}</p>"), False)

        def footer() -> str:
            return self.part("footer", f"{maybe(0.4, lambda: self.links(2, 8))}&copy; {self.words(2, 40)}", False)

        sides = maybe(0.5, self.related)
        middle = [maybe(0.3, self.advert), self.article(), maybe(0.5, self.comments), maybe(0.2, self.form)]
        if self.chance.random() < 0.6 and not self.old:
            middle = [self.part("page", "".join(middle))]
        middle.insert(self.chance.randint(0, 1) * len(middle), sides)
        inside = "".join([maybe(0.3, self.notice), maybe(0.5, header), maybe(0.7, menu), maybe(0.4, self.advert),
                          *middle, maybe(0.2, self.notice), maybe(0.8, footer)])
        inside = f"<table><tr>{inside}</table>" if self.old else inside
        return f'<html><body data-main="0">{inside}</body></html>'


def labelled_page(seed: int, texts: Sequence[Sequence[str]]) -> str:
    """A made-up page of the given texts, each a list of words; the same seed and texts give the same page."""
    return Layout(random.Random(seed), [t for t in texts if t] + FILLER).page()
