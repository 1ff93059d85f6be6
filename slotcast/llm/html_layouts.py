"""Generate labelled training pages for the extractor by filling random layouts with given words.

Crawled pages rarely come with ground-truth text. For a synthetic page it is known by construction,
regardless of the markup. The layouts cover common page structures, with and without semantic tags
and names, as well as common cases of misleading markup.
"""

import random
from collections.abc import Sequence
from html import escape

# Private-use character that prefixes every article block.
ARTICLE_MARKER = "\U000f0000"
# Truncate words to this length, since writing systems without spaces produce very long tokens.
_WORD_CHARS = 12

# Typical tags and class or id names for each type of boilerplate.
_BOILERPLATE_PARTS = {
    "menu": (
        "nav menu",
        "menu nav navbar navigation breadcrumbs toolbar pagination pager",
    ),
    "masthead": ("header", "header site-header head masthead topbar banner"),
    "notice": ("dialog", "cookie-banner cookies consent gdpr alert notice popup modal"),
    "advert": (
        "aside",
        "ad ads advert advertisement adsbygoogle promo sponsor sponsored",
    ),
    "sidebar": ("aside", "sidebar side widget related recommended complementary"),
    "form": (
        "form search",
        "newsletter signup subscribe login search share sharing social",
    ),
    "footer": ("footer", "footer site-footer foot copyright contentinfo"),
}
_COMMENT_NAMES = (
    "comments commentlist comment-list replies responses discussion disqus".split()
)
_NOTICES = (
    "© 2020",
    "Copyright",
    "All rights reserved",
    "We use cookies",
    "Advertisement",
    "Subscribe to our newsletter",
    "Sign in",
    "Privacy policy",
)
_COMMENT_TITLES = (
    "Comments",
    "3 Comments",
    "Replies",
    "Reader comments",
    "Leave a reply",
)
# Article section titles that could be mistaken for boilerplate.
_SECTION_TITLES = (
    "Discussion",
    "Related work",
    "Binary search",
    "Social media",
    "Market share",
    "Side effects",
    "Cookies",
    "The menu",
    "Navigation",
    "Advertising",
    "Copyright law",
    "Login",
    "Methods",
)
_ARTICLE_NAMES = "article article-body entry entry-content post postBody story".split()


def generate_page(seed: str, words: Sequence[str]) -> str:
    """Generate a page from ``words``, prefixing each article block with ``ARTICLE_MARKER``."""
    return _PageGenerator(seed, words).page()


class _PageGenerator:
    def __init__(self, seed: str, words: Sequence[str]) -> None:
        self._draw = random.Random(seed)
        self._words = words or ["word"]
        self._pick = self._draw.choice
        self._style = self._pick(
            ["tags", "tags", "names", "names", "neither", "neither"]
        )

    def page(self) -> str:
        header = self._some(masthead=0.5, menu=0.8, notice=0.3, advert=0.4)
        content = self._article()
        sidebar = self._some(sidebar=0.5, advert=0.2, form=0.2)
        footer = self._some(comments=0.5, form=0.2, footer=0.8)
        if self._style == "neither":
            if self._chance(0.2):
                return f"<table><tr><td>{header}<td>{content}<td>{sidebar}<tr><td>{footer}</table>"
            return (
                content
                if self._chance(0.1)
                else f"{header}<div>{content}{sidebar}</div>{footer}"
            )
        if self._chance(0.3):
            footer = f"<div><p>{self._text(8, 30)}</p></div>{footer}"
        region = self._pick(
            ["main", "div id=content", "div class='wrap sidebar-left'", "div", ""]
        )
        if region:
            content = f"<{region}>{content}{sidebar}</{region.split()[0]}>"
            sidebar = ""
        return header + content + sidebar + footer

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability

    def _text(
        self, min_words: int, max_words: int, period_probability: float = 0.85
    ) -> str:
        num_words = round(min_words * (max_words / min_words) ** self._draw.random())
        sampled_text = " ".join(
            word[:_WORD_CHARS] for word in self._draw.choices(self._words, k=num_words)
        )
        text = escape(sampled_text.replace(ARTICLE_MARKER, "")).rstrip(".!? ") or "word"
        return text + "." * self._chance(period_probability)

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._part(kind)
            for kind, probability in probabilities.items()
            if self._chance(probability)
        )

    def _part(self, kind: str) -> str:
        """Generate one boilerplate component in the page's markup style."""
        if kind == "comments":
            return self._comments(self._pick(_COMMENT_NAMES))
        tag, name = (
            self._pick(options.split()) for options in _BOILERPLATE_PARTS[kind]
        )
        links = "".join(f"<li><a href=/x>{self._text(1, 3, 0.1)}</a>" for _ in range(3))
        notice = f"{self._pick(_NOTICES)} " * (
            self._style == "neither" or self._chance(0.5)
        )
        if kind == "menu":
            inner_html = f"<ul>{links}</ul>"
        elif kind == "masthead":
            title = "div" if self._style == "neither" else self._pick(["h1", "div"])
            inner_html = f"<{title}>{self._text(1, 3, 0)}</{title}><p>{self._text(3, 25, 0.4)}</p>"
        elif kind == "sidebar":
            title = self._pick(["{}", "<a href=/x>{}</a>"]).format(self._text(1, 5, 0))
            inner_html = f"<h3>{title}</h3><p>{self._text(8, 40)}</p><ul>{links}</ul>"
        else:
            max_words = 30 if self._style == "neither" else 120
            inner_html = self._pick(["{}", "<p>{}</p>"]).format(
                notice + self._text(1, max_words)
            )
        if self._style == "neither":
            return f"<div>{inner_html}</div>"
        if self._style == "tags" and self._chance(0.7):
            return f"<{tag}>{inner_html}</{tag}>"
        return f"<div {self._pick(['class', 'class', 'id'])}={name}>{inner_html}</div>"

    def _comments(self, class_name: str) -> str:
        """Generate reader comments. Semantic layouts give them a class or id, a title, or both."""
        has_name, has_title, use_article_tag = (self._chance(0.4) for _ in range(3))
        if self._style == "neither":
            has_name = use_article_tag = False
        elif not (has_name or has_title):
            has_name, has_title = self._pick([(True, False), (False, True)])
        outer_tag, item_tag = self._pick(
            [("ol", "li"), ("div", "div"), ("section", "div")]
        )
        item_tag = "article" if use_article_tag and self._style == "tags" else item_tag
        comments = (
            f"<b>{self._text(1, 2, 0)}</b><p>{self._text(4, 40)}</p>" for _ in range(2)
        )
        title = f"<h2>{self._pick(_COMMENT_TITLES)}</h2>" * has_title
        attribute = (
            self._pick([f" class={class_name}", f" class={class_name}", " id=comments"])
            * has_name
        )
        return f"<{outer_tag}{attribute}>{title}{''.join(f'<{item_tag}>{c}</{item_tag}>' for c in comments)}</{outer_tag}>"

    def _article(self) -> str:
        heading_tag = self._pick(["h1"] * 6 + ["h2"])
        title = self._pick(["{}"] * 5 + ["<a href=/x>{}</a>"]).format(
            ARTICLE_MARKER + self._text(1, 14, 0.3)
        )
        headline = f"<{heading_tag}>{title}</{heading_tag}>" * self._chance(0.95)
        if self._style == "neither":
            body = f"<p>{ARTICLE_MARKER}{self._text(50, 150)}</p>" + self._passages(
                self._pick([1, 2, 4, 8])
            )
            return f"<div>{headline}{body}</div>"
        if (
            self._style == "tags"
            and heading_tag == "h1"
            and headline
            and self._chance(0.5)
        ):
            body = self._passages(self._pick([0, 1, 2, 5, 12]))
            return f"<article>{headline}{body}</article>"
        body = f"<p>{ARTICLE_MARKER}{self._text(50, 150)}</p>" + self._passages(
            self._pick([1, 3, 6])
        )
        body += self._some(form=0.15, footer=0.15, comments=0.35)
        class_attr = f"class={self._pick(_ARTICLE_NAMES)}"
        tag, class_attr = (
            ("article", self._pick([class_attr, ""]))
            if self._style == "tags"
            else ("div", class_attr)
        )
        if heading_tag == "h1" and self._chance(0.25):
            return f"{headline}<{tag} {class_attr}>{body}</{tag}>"
        headline = self._pick(["{}", "{}", "<header>{}</header>"]).format(headline)
        return f"<{tag} {class_attr}>{headline}{body}</{tag}>"

    def _passages(self, count: int) -> str:
        return "".join(self._passage() for _ in range(count))

    def _passage(self) -> str:
        """Generate a fragment of the article body or of boilerplate embedded in it."""
        long_text = ARTICLE_MARKER + self._text(1, 150)
        short_text = ARTICLE_MARKER + self._text(1, 12, 0.5)
        title = self._pick(_SECTION_TITLES)
        heading_tag = self._pick(["h2", "h3", "h4"])
        anchor = title.lower().replace(" ", "-")
        passages = [
            *[f"<p>{long_text}</p>"] * 6,
            f"<p><b>{short_text}<br></p>",
            f"<p>{short_text} {self._pick(_NOTICES)}</p>",
            f"<p>{long_text} <a href=/x>{self._text(1, 3, 0)}</a> {self._text(4, 20)}</p>",
            f"<p><a href=/x>{self._text(1, 6, 0.1)}</a></p>",
            f"<{heading_tag}>{short_text}</{heading_tag}>",
            f"<{heading_tag}><a href=#{anchor}>{ARTICLE_MARKER}{title}</a></{heading_tag}>",
            "<{0}><li>{1}<li>{1}</{0}>".format(self._pick(["ul", "ol"]), short_text),
            "<{0}>{1}</{0}>".format(
                self._pick(["blockquote", "pre", "div", "figcaption"]), long_text
            ),
            f"<table><tr><td>{short_text}<td>{short_text}</table>",
            f"<hr>{long_text}<hr>",
        ]
        if self._style != "neither":
            heading = (
                f"<{heading_tag}>{ARTICLE_MARKER}{title}</{heading_tag}>"
                * self._chance(0.8)
            )
            passages += [
                f"<{heading_tag} id={anchor}>{ARTICLE_MARKER}{title}</{heading_tag}>",
                f"<section id={anchor}>{heading}<p>{long_text}</p></section>",
                self._part(self._pick(["advert", "advert", "sidebar", "form"])),
            ]
        return self._pick(passages)
