"""Synthetic web pages with main-content labels, in layouts from semantic HTML to plain divs."""

import html

from bankfolio.llm.starter.prose import TextGenerator

# Section type -> (semantic elements, class or id names commonly used on generic containers).
_PAGE_SECTIONS = {
    "menu": (
        ("nav", 'div role="navigation"'),
        "menu nav navbar main-menu main-nav top-bar topbar breadcrumbs pagination pager toolbar",
    ),
    "masthead": (
        ("header", 'div role="banner"'),
        "header site-header masthead logo branding hdr",
    ),
    "footer": (
        ("footer", 'div role="contentinfo"'),
        "footer site-footer page-footer foot ftr bottom copyright legal colophon imprint",
    ),
    "sidebar": (
        ("aside", 'div role="complementary"'),
        "sidebar side side-bar aside widget rail related related-posts related-articles popular "
        "recommended trending teasers more-stories",
    ),
    "notice": (
        (
            "dialog",
            'div role="dialog"',
            'div role="alert"',
            "div hidden",
            'p style="display:none"',
        ),
        "cookie cookie-banner cookie-notice consent gdpr notice alert popup modal overlay paywall "
        "disclaimer notification privacy",
    ),
    "advert": (
        ('div class="ad"', "aside"),
        "ad ads advert advertisement advertising ad-slot adsbygoogle sponsor sponsored-content "
        "promo promotion banner share social sharing",
    ),
    "form": (
        ("form",),
        "newsletter subscribe signup sign-up login search form contact-form",
    ),
    "comments": (
        ('section id="comments"', 'div class="comments"'),
        "comments comment-list discussion replies responses reader-comments feedback thread",
    ),
}
_ARTICLE_ELEMENTS = ("article", "article", "article", "main", 'div role="main"')
_ARTICLE_NAMES = (
    """content main main-content post entry story article article-body articleBody
post-content post-body entry-content text body-text prose""".split()
)
_NEUTRAL_NAMES = (
    """wrapper wrap container page row col column inner box block layout site grid left
right section item""".split()
)
_STOCK_PHRASES = (
    "Home|About us|Contact|Log in|Read more|Next|Previous|Reply|Share this|Advertisement|Sponsored|"
    "Related articles|Most read|Comments|Leave a comment|Search|Subscribe to our newsletter.|"
    "Accept|We use cookies to improve your experience.|Privacy policy|Terms of use|"
    "All rights reserved.|Copyright 2020|Skip to content|Follow us"
).split("|")


class _PageGenerator:
    def __init__(self, rng: TextGenerator):
        self.prose, self.main = rng, []
        self.semantic = rng.choice((0.0, 0.5, 1.0))
        self.nameless = rng.chance(0.2)
        self.paragraph_tag = "p" if rng.chance(0.85) else "div"

    def box(self, names: list[str], content: str) -> str:
        rng = self.prose
        if self.nameless:
            return f"<div>{content}</div>"
        tag = rng.choice(("div", "div", "section"))
        attribute = rng.choice(("class", "id"))
        return f'<{tag} {attribute}="{rng.choice(names)}">{content}</{tag}>'

    def wrapped(self, content: str, probability: float = 0.25) -> str:
        return (
            self.box(_NEUTRAL_NAMES, content)
            if self.prose.chance(probability)
            else content
        )

    def marked(self, elements: tuple[str, ...], names: list[str], content: str) -> str:
        if self.nameless or not self.prose.chance(self.semantic):
            return self.box(names, content)
        element = self.prose.choice(elements)
        return f"<{element}>{content}</{element.split()[0]}>"

    def label(self, max_words: int = 3) -> str:
        rng = self.prose
        return (
            rng.choice(_STOCK_PHRASES)
            if rng.chance(0.4)
            else rng.words(1, max_words).title()
        )

    def links(self, max_words: int) -> str:
        rng = self.prose
        links = [
            f'<a href="/">{self.label(max_words)}</a>' for _ in range(rng.randint(1, 6))
        ]
        if rng.chance(0.3):
            return rng.choice((" ", " | ")).join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def remark(self) -> str:
        rng = self.prose
        text = (
            self.label(9)
            if rng.chance(0.3)
            else rng.sentences(1 if self.nameless else 5)
        )
        return rng.choice(
            ("{} ", "<p>{}</p>", '<p>{} <a href="/">more</a></p>')
        ).format(text)

    def comment(self) -> str:
        body = f"<p>{self.prose.sentences(6)}</p>"
        body = self.box(_ARTICLE_NAMES, body) if self.prose.chance(0.2) else body
        author = self.prose.choice(("", "<h4>{}</h4>", '<a href="/">{}</a>')).format(
            self.label()
        )
        return self.marked(
            ("article", "li", "div"), ["comment", "reply", "item"], author + body
        )

    def part(self, kind: str, unnamed_rate: float) -> str:
        rng = self.prose
        level = rng.randint(1, 4)
        heading = f"<h{level}>{self.label()}</h{level}>" if rng.chance(0.5) else ""
        if kind == "menu":
            content = self.links(2)
        elif kind == "comments":
            content = heading + "".join(
                self.comment() for _ in range(rng.randint(1, 5))
            )
        elif kind == "form":
            content = f"{self.remark()}<label>{self.label()}</label><input><button>Send</button>"
        elif kind in ("notice", "advert"):
            content = self.remark() + rng.choice(("", "", "<button>OK</button>"))
        else:
            fragments = [self.links(6), self.remark(), self.remark()]
            content = heading + "".join(rng.sample(fragments, rng.randint(1, 2)))
        if rng.chance(unnamed_rate):
            return f"<div>{content}</div>"
        elements, names = _PAGE_SECTIONS[kind]
        return self.marked(elements, names.split(), self.wrapped(content))

    def parts(self, unnamed_rate: float = 0.15, **section_rates: float) -> str:
        """Sample sections at the given rates; `unnamed_rate` simulates unknown class/id names."""
        kinds = [
            kind for kind, rate in section_rates.items() if self.prose.chance(rate)
        ]
        return "".join(self.part(kind, unnamed_rate) for kind in kinds)

    def main_block(self, tag: str, text: str) -> str:
        self.main.append(text)
        words = html.escape(text).split(" ")
        if len(words) > 3 and self.prose.chance(0.2) or self.prose.chance(0.03):
            words[-1] = f'<a href="/">{words[-1]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def passage(self) -> str:
        rng = self.prose
        if rng.chance(0.8):
            # Articles can contain any text, including text that resembles menus and footers.
            noise = (
                self.label(),
                rng.words(1, 3),
                rng.words(2, 60).replace(" ", " | "),
            )
            is_noise = rng.chance(0.03 if self.nameless else 0.25)
            text = (
                rng.choice(noise)
                if is_noise
                else rng.sentences(rng.choice((2, 6, 6, 20)))
            )
            return self.main_block(
                self.paragraph_tag if rng.chance(0.95) else "div", text
            )
        template, tag, max_items = rng.choice(
            [("{}", tag, 1) for tag in ("h2", "h2", "h3", "h4", "pre", "blockquote")]
            + [
                ("<ul>{}</ul>", "li", 4),
                ("<ol>{}</ol>", "li", 4),
                ("<dl>{}</dl>", "dd", 2),
            ]
            + [
                ("<table><tr>{}</tr></table>", "td", 4),
                ("<figure>{}</figure>", "figcaption", 1),
            ]
        )
        texts = [rng.words(1, 12) for _ in range(rng.randint(1, max_items))]
        return template.format("".join(self.main_block(tag, text) for text in texts))

    def article(self) -> str:
        rng = self.prose
        title = ""
        if rng.chance(0.85):
            title = self.main_block(rng.choice(("h1", "h1", "h2")), rng.words(1, 12))
        ad_rate = 0.0 if self.nameless else 0.04
        body = "".join(
            self.passage()
            + self.parts(0, advert=ad_rate, sidebar=ad_rate / 2, form=ad_rate / 3)
            for _ in range(rng.randint(1, rng.choice((2, 6, 10, 20))))
        )
        body = (
            self.box(_ARTICLE_NAMES, body)
            if rng.chance(0.3)
            else self.wrapped(body, 0.15)
        )
        if self.nameless or rng.chance(0.12):
            return rng.choice(("{}", "<div>{}</div>", "<div>{}</div>")).format(
                title + body
            )
        if rng.chance(0.1):
            return title + self.marked(_ARTICLE_ELEMENTS, _ARTICLE_NAMES, body)
        title = f"<header>{title}</header>" if rng.chance(0.15) else title
        boilerplate = self.parts(0, notice=0.06, menu=0.06, footer=0.08, comments=0.1)
        return self.marked(
            _ARTICLE_ELEMENTS, _ARTICLE_NAMES, title + body + boilerplate
        )

    def page(self) -> str:
        rng = self.prose
        content = self.parts(menu=0.1, advert=0.15)
        content += self.article() if rng.chance(0.96) else ""
        content += self.parts(advert=0.15, sidebar=0.2, comments=0.35, form=0.15)
        if rng.chance(0.3):
            content = self.marked(("main",), ["main", "content"], content)
        columns = [
            self.parts(sidebar=0.15),
            self.wrapped(content),
            self.parts(sidebar=0.35),
        ]
        table_layout = "<table><tr><td>{}</td><td>{}</td><td>{}</td></tr></table>"
        body = (
            self.parts(notice=0.25, masthead=0.5, menu=0.75, advert=0.3)
            + self.wrapped(
                (table_layout if rng.chance(0.08) else "{}{}{}").format(*columns)
            )
            + self.parts(footer=0.85, notice=0.15)
        )
        return (
            f"<html><body>{self.wrapped(body)}</body></html>"
            if rng.chance(0.9)
            else body
        )


def labelled_pages(count: int = 2000, seed: int = 0) -> list[tuple[str, list[str]]]:
    """Generate `count` pairs of page HTML and main-content block texts in document order."""
    rng = TextGenerator(seed)
    generators = (_PageGenerator(rng) for _ in range(count))
    return [(generator.page(), generator.main) for generator in generators]
