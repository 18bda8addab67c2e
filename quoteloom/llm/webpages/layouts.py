"""Synthetic labelled pages in common layouts, so that the default model generalises beyond a crawl's own markup.

Each page uses semantic tags, `div`s with class names, or plain `div`s or table cells. The text is
random filler and the labels are known by construction.
"""

import random

from pyspark.sql import DataFrame, SparkSession

# Semantic tag and common class names for each page section.
_PAGE_SECTIONS = {
    "header": ("header", "site-header masthead topbar"),
    "nav": ("nav", "menu navbar breadcrumbs main-nav"),
    "notice": ("div", "cookie-banner consent notice newsletter"),
    "advert": ("div", "ad advert sponsored promo-box"),
    "links": ("div", "share related-posts social tags"),
    "aside": ("aside", "sidebar widget side"),
    "form": ("form", "search signup login"),
    "footer": ("footer", "footer site-footer legal"),
    "comments": ("section", "comments comment-list discussion replies"),
    "comment": ("article", "comment reply item post"),
    "main": ("main", "main content container page"),
    "article": ("article", "post entry-content story article-body content"),
}


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 800, seed: int = 0
) -> DataFrame:
    """Generate `num_pages` synthetic pages with `html` and `main_text` columns."""
    pages = (
        _PageBuilder(random.Random(f"{seed} {index}")) for index in range(num_pages)
    )
    return spark.createDataFrame(
        [(page.html, "\n".join(page.main)) for page in pages],
        "html string, main_text string",
    )


class _PageBuilder:
    def __init__(self, rng: random.Random):
        self.chance = rng
        self.main = []
        self.in_article = False
        self.style = rng.choice(["semantic", "semantic", "named", "named", "bare"])
        self.frame = rng.choice(
            ["<div>{}</div>", "<div>{}</div>", "<table><tr><td>{}</td></tr></table>"]
        )
        title = self._words(2, 10)
        top_html = self._some(
            self._header, self._nav, self._notice, self._advert, self._aside
        )
        main_html = (
            self._some(self._nav, share=0.2)
            + self._article(title)
            + self._some(self._links, self._comments)
        )
        if rng.random() < 0.5:
            main_html = self._part(
                "main",
                main_html
                + self._some(self._aside, self._advert, self._form, share=0.3),
            )
        body = (
            top_html
            + main_html
            + self._some(self._aside, self._form, self._footer, self._notice)
        )
        wrapper = rng.choice(["div"] * 9 + ["form"])
        self.html = f"<html><head><title>{title} - Site</title></head><body><{wrapper}>{body}</{wrapper}></body></html>"

    def _article(self, title: str) -> str:
        rng, has_role_markup, self.in_article = self.chance, self.style != "bare", True
        heading = self._kept("h1", title) if rng.random() < 0.9 else ""
        if self.style == "semantic" and rng.random() < 0.4:
            heading = f"<header>{heading}</header>"
        all_boilerplate_builders = [
            self._advert,
            self._links,
            self._aside,
            self._notice,
            self._form,
            self._nav,
        ]
        boilerplate_builders = (
            all_boilerplate_builders if has_role_markup else [self._links]
        )
        sections = range(rng.randint(1 if has_role_markup else 4, 12))
        body = "".join(
            self._section() + self._some(*boilerplate_builders, share=0.04)
            for _ in sections
        )
        body = rng.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        ).format(body)
        trailing_html = self._some(
            self._footer, self._comments, share=0.2 * has_role_markup
        )
        self.in_article = False
        if rng.random() < 0.15 and not heading.startswith("<header"):
            return heading + self._part("article", body + trailing_html)
        return self._part("article", heading + body + trailing_html)

    def _section(self) -> str:
        def build_items(tag: str) -> str:
            return "".join(self._kept(tag, self._words(1, 12)) for _ in range(3))

        def build_paragraph_with_link() -> str:
            prefix = self._words(1, 30)
            link_text = self._words(1, 6)
            self.main.append(f"{prefix} {link_text}.")
            return f"<p>{prefix} <a href='/'>{link_text}</a>.</p>"

        builders = [
            *[lambda: self._kept("p", self._words(10, 120) + ".")] * 6,
            lambda: self._kept(
                "p", self._words(1, 8) + self.chance.choice([".", "", ", copyright."])
            ),
            lambda: self._kept(
                self.chance.choice(["h2", "h3", "h4"]), self._words(1, 7)
            ),
            lambda: self._kept(
                self.chance.choice(["div", "pre", "blockquote"]),
                self._words(5, 80) + ".",
            ),
            lambda: f"<blockquote>{self._kept('p', self._words(5, 40) + '.')}</blockquote>",
            lambda: f"<figure>{self._kept('figcaption', self._words(3, 12))}</figure>",
            lambda: self.chance.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(
                build_items("li")
            ),
            lambda: f"<table><tr>{build_items('th')}</tr><tr>{build_items('td')}</tr></table>",
            build_paragraph_with_link,
        ]
        return self.chance.choice(builders)()

    def _header(self) -> str:
        tag = self.chance.choice(["h1", "div", "p"])
        return self._part(
            "header",
            f"<{tag}>{self._words(1, 3)}</{tag}>" + self._some(self._blurb, self._nav),
        )

    def _nav(self) -> str:
        return self._part("nav", self._link_list(1, 2))

    def _links(self) -> str:
        return self._part("links", self._some(self._label) + self._link_list(1, 9))

    def _notice(self) -> str:
        phrase = self.chance.choice(["We use cookies.", "Subscribe now!", ""])
        return self._part(
            "notice",
            self.chance.choice(["{} {}", "<p>{} {}</p>"]).format(
                self._words(4, 25), phrase
            ),
        )

    def _advert(self) -> str:
        variants = [self._blurb(), self._words(2, 15) + ".", self._link_list(3, 9)]
        return self._part("advert", self.chance.choice(variants))

    def _aside(self) -> str:
        content = self._some(self._label, self._blurb, self._blurb)
        return self._part("aside", content + self._some(self._links, share=0.7))

    def _form(self) -> str:
        return self._part(
            "form",
            self._some(self._blurb) + f"<label>{self._words(1, 4)}</label><input>",
        )

    def _footer(self) -> str:
        line = self.chance.choice(["© ", "Copyright ", ""]) + self._words(3, 15) + "."
        return self._part(
            "footer",
            self._some(self._nav, self._blurb)
            + self.chance.choice([line, f"<p>{line}</p>"]),
        )

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._some(lambda: f"<div>{self._words(1, 3)}</div>", share=0.7)
            return self._part("comment", author + self._blurb())

        heading = self._some(self._label)
        return self._part(
            "comments",
            heading
            + "".join(build_comment() for _ in range(self.chance.randint(1, 5))),
        )

    def _part(self, section: str, inner_html: str) -> str:
        tag, classes = _PAGE_SECTIONS[section]
        # Real pages use semantic tags or class names on only some of the sections outside the article.
        if self.style == "bare" or (not self.in_article and self.chance.random() < 0.2):
            return self.frame.format(inner_html)
        tag = tag if self.style == "semantic" else "div"
        has_class = tag in ("div", "section") or self.chance.random() < 0.3
        return f"<{tag} class='{self.chance.choice(classes.split()) * has_class}'>{inner_html}</{tag}>"

    def _link_list(self, min_words: int, max_words: int) -> str:
        links = [
            f"<a href='/'>{self._words(min_words, max_words)}</a>"
            for _ in range(self.chance.randint(1, 5))
        ]
        return self.chance.choice(
            [f"<ul><li>{'<li>'.join(links)}</ul>", " | ".join(links)]
        )

    def _label(self) -> str:
        return "<{0}>{1}</{0}>".format(
            self.chance.choice(["h2", "h3", "h4"]), self._words(1, 3)
        )

    def _blurb(self) -> str:
        return f"<p>{self._words(4, 25 if self.style == 'bare' else 90)}.</p>"

    def _kept(self, tag: str, text: str) -> str:
        self.main.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _some(self, *builders, share: float = 0.5) -> str:
        return "".join(
            builder() for builder in builders if self.chance.random() < share
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{self.chance.getrandbits(18):x}"
            for _ in range(self.chance.randint(min_words, max_words))
        )
