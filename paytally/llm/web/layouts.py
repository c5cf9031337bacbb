"""Generate synthetic labelled pages as baseline training data for the content model.

A crawl's labelled pages may cover only a few templates. Synthetic pages add variety: semantic
elements, descriptive class names, plain divs and layout tables, with boilerplate around and inside
the article. The model uses structure and lengths, never words, so the text is filler.
"""

from collections.abc import Callable
from functools import partial
from random import Random

from paytally.llm.web.dom import LABEL_ATTRIBUTE, ROLE_TAGS, ROLE_WORDS, Role

_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor ut".split()
_MAIN = f' {LABEL_ATTRIBUTE}="1"'
_CLUTTER = f' {LABEL_ATTRIBUTE}="0"'

# Markup that some sites use instead of plain <p> elements.
_PARAGRAPH_TEMPLATES = [
    "{}<br><br>",
    "<div>{}</div>",
    "<div><p>{}</p></div>",
    "<section><div><p>{}</p></div></section>",
]


def composed_page(seed: int) -> str:
    """Generate a labelled HTML page deterministically from ``seed``."""
    return _SyntheticPageGenerator(seed).page()


class _SyntheticPageGenerator:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._style = self._random.choice(
            ["semantic", "semantic", "named", "named", "anonymous"]
        )

    def page(self) -> str:
        """Generate the complete HTML document."""
        site_name = self._words(1, 3)
        headline = self._words(2, 12)
        build_header = partial(self._site_header, site_name)
        top = self._some(0.6, build_header, self._menu, self._notice, self._advert)
        # Without descriptive markup, pages with and without an article are indistinguishable.
        has_article = self._style == "anonymous" or self._chance(0.95)
        article = self._article(headline) if has_article else ""
        column = article + self._some(
            0.35, self._comments, self._sidebar, self._form, self._advert
        )
        columns = [self._column(column), self._some(0.6, self._sidebar)]
        self._random.shuffle(columns)
        bottom = self._some(0.9, self._footer) + self._some(0.2, self._notice)
        if self._chance(0.15):
            rows = [
                top,
                "</td><td>".join(columns),
                self._random.choice([bottom, self._blurb(30)]),
            ]
            body = f"<table><tr><td>{'</td></tr><tr><td>'.join(rows)}</td></tr></table>"
        else:
            body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        title = self._random.choice([headline, f"{headline} | {site_name}", site_name])
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _count(self, min_count: int, max_count: int) -> int:
        """Sample a count from a log-uniform distribution so that all scales are represented."""
        return round(min_count * (max_count / min_count) ** self._random.random())

    def _several(
        self, builder: Callable[[], str], min_count: int, max_count: int
    ) -> str:
        return "".join(builder() for _ in range(self._count(min_count, max_count)))

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            self._random.choices(_FILLER_WORDS, k=self._count(min_words, max_words))
        )

    def _link(self, max_words: int = 3) -> str:
        return f'<a href="/">{self._words(1, max_words)}</a>'

    def _links(self, max_words: int = 3) -> str:
        if self._chance(0.3):
            return self._several(lambda: f"{self._link(max_words)} ", 3, 10)
        return f"<ul>{self._several(lambda: f'<li>{self._link(max_words)}</li>', 3, 12)}</ul>"

    def _blurb(self, max_words: int) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._words(4, max_words)
        )

    def _named(
        self, role: Role, inner_html: str, label_attr: str = "", tag: str = "div"
    ) -> str:
        class_name = self._random.choice(ROLE_WORDS[role].split())
        return f'<{tag} class="{class_name}"{label_attr}>{inner_html}</{tag}>'

    def _box(self, role: Role, inner_html: str, told: bool = False) -> str:
        """Build a boilerplate element.

        ``told`` forces explicit role markup, for when nothing else distinguishes it from content.
        """
        if not told and (self._style == "anonymous" or self._chance(0.1)):
            return f"<div{_CLUTTER}>{inner_html}</div>"
        # Boilerplate can contain more text than the article.
        inner_html += self._some(
            0.15 if told else 0.02, lambda: f"<p>{self._words(100, 1_500)}</p>"
        )
        if self._style == "semantic" and role in ROLE_TAGS:
            tag = ROLE_TAGS[role].split()[0]
            return f"<{tag}{_CLUTTER}>{inner_html}</{tag}>"
        tag = "p" if "<" not in inner_html and self._chance(0.3) else "div"
        return self._named(role, inner_html, _CLUTTER, tag)

    def _wrapped(self, inner_html: str) -> str:
        """Randomly add a wrapper, occasionally with a misleading class such as ``sidebar-left``."""
        if self._chance(0.06):
            return self._named(self._random.choice(list(ROLE_WORDS)), inner_html)
        return f"<div>{inner_html}</div>" if self._chance(0.4) else inner_html

    def _column(self, inner_html: str) -> str:
        if self._style == "anonymous" or self._chance(0.5):
            return self._wrapped(inner_html)
        return (
            f"<main>{inner_html}</main>"
            if self._chance(0.5)
            else self._named(Role.CONTENT, inner_html)
        )

    def _menu(self, told: bool = False) -> str:
        return self._box(Role.MENU, self._links(), told)

    def _site_header(self, site_name: str) -> str:
        template = self._random.choice(
            ['<h1><a href="/">{}</a></h1>', "<h1>{}</h1>", "<div>{}</div>"]
        )
        extra_html = self._some(0.5, lambda: self._blurb(15), self._menu)
        return self._box(Role.HEADER, template.format(site_name) + extra_html)

    def _notice(self, told: bool = False) -> str:
        return self._box(
            Role.NOTICE, self._blurb(60) + self._some(0.5, self._link), told
        )

    def _advert(self, told: bool = False) -> str:
        return self._box(
            Role.ADVERT, self._blurb(40) + self._some(0.3, self._link), told
        )

    def _form(self, told: bool = False) -> str:
        return self._box(Role.FORM, self._blurb(30), told)

    def _sharing(self, told: bool = False) -> str:
        return self._box(Role.SHARING, self._links(), told)

    def _footer(self, told: bool = False) -> str:
        return self._box(
            Role.FOOTER, self._blurb(50) + self._some(0.5, self._links), told
        )

    def _sidebar(self, told: bool = False) -> str:
        def build_teaser() -> str:
            tag = "article" if self._style == "semantic" else "div"
            return f"<{tag}><h3>{self._link(8)}</h3>{self._blurb(30)}</{tag}>"

        build_teasers = partial(self._several, build_teaser, 1, 4)
        heading = f"<h3>{self._words(1, 3)}</h3>"
        body = self._some(
            0.6, partial(self._links, 8), partial(self._blurb, 80), build_teasers
        )
        return self._box(Role.SIDEBAR, heading + body, told)

    def _comments(self, told: bool = False) -> str:
        tag = self._random.choice(["div", "div", "li", "article"])
        class_attr = (
            ' class="comment"'
            if self._style != "anonymous" and self._chance(0.6)
            else ""
        )
        author_template = self._random.choice(["", "<b>{}</b> ", "<div>{}</div>"])

        def build_comment() -> str:
            return f"<{tag}{class_attr}>{author_template.format(self._link())}{self._blurb(120)}</{tag}>"

        heading = self._some(0.6, lambda: f"<h2>{self._words(1, 3)}</h2>")
        return self._box(
            Role.COMMENTS, heading + self._several(build_comment, 1, 15), told
        )

    def _block(self) -> str:
        if self._chance(0.65):
            return f"<p>{self._words(2, 200)} {self._some(0.2, self._link, self._link)}</p>"

        def build_row() -> str:
            return f"<tr>{self._several(lambda: f'<td>{self._words(1, 6)}</td>', 2, 4)}</tr>"

        boilerplate_builders = [
            self._advert,
            self._menu,
            self._notice,
            self._form,
            self._sharing,
            self._sidebar,
        ]
        block_builders = [
            lambda: f"<h2>{self._words(1, 8)}</h2>",
            lambda: f"<header><h2>{self._words(1, 8)}</h2></header>",
            lambda: f"<p>{self._words(1, 2)}</p>",
            lambda: f"<p>{self._link(10)}</p>",
            lambda: f"<ul>{self._several(lambda: f'<li>{self._words(1, 25)}</li>', 2, 6)}</ul>",
            lambda: f"<table>{self._several(build_row, 1, 4)}</table>",
            lambda: f"<blockquote>{self._blurb(60)}</blockquote>",
            lambda: f"<div>{self._words(2, 150)}</div>",
            lambda: f"<section>{self._several(self._block, 1, 4)}</section>",
            lambda: f"{self._words(2, 100)}<br>",
            lambda: self._random.choice(boilerplate_builders)(told=True),
            lambda: self._random.choice(boilerplate_builders)(told=True),
        ]
        return self._random.choice(block_builders)()

    def _article(self, headline: str) -> str:
        level = self._random.choice("1112")
        heading = f"<h{level}{_MAIN}>{headline}</h{level}>" if self._chance(0.8) else ""
        if self._chance(0.2):
            template = self._random.choice(_PARAGRAPH_TEMPLATES)
            body = self._several(lambda: template.format(self._words(1, 200)), 1, 30)
        else:
            body = f"<p>{self._words(3, 200)}</p>"
            body += self._some(0.9, partial(self._several, self._block, 1, 20))
        if self._chance(0.3):
            body = (
                self._named(Role.CONTENT, body)
                if self._chance(0.5)
                else f"<div>{body}</div>"
            )
        elif heading:
            body = self._wrapped(body)
        body += self._some(
            0.15, lambda: self._footer(told=True), lambda: self._comments(told=True)
        )

        if self._style == "anonymous":
            return f"<div{_MAIN}>{heading}{body}</div>"
        if self._chance(0.25):
            tag = "header" if self._chance(0.7) else "div"
            heading = f"<{tag}>{heading}</{tag}>"
        elif self._chance(0.1):
            return heading + self._named(Role.CONTENT, body, _MAIN)
        if self._style == "named":
            return self._named(Role.CONTENT, heading + body, _MAIN)
        tag = self._random.choice(["article", "article", "main"])
        return f"<{tag}{_MAIN}>{heading}{body}</{tag}>"
