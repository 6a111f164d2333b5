"""Synthetic labelled pages for training the default extractor, based on common web layouts.

The text is placeholder content: the extractor learns only from markup and text structure. Pages
use either semantic elements, or `div`s or table cells with or without a class or id.
"""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Maps each page section to its semantic element and the classes, ids and roles sites use for it.
PAGE_SECTIONS = {
    "header": ("header", "header site-header masthead banner top-bar branding logo"),
    "menu": (
        "nav",
        "nav navbar navigation menu main-menu main-nav breadcrumbs pagination",
    ),
    "sidebar": (
        "aside",
        "sidebar side widget related related-posts popular complementary rail",
    ),
    "footer": ("footer", "footer site-footer foot bottom contentinfo legal copyright"),
    "notice": (
        "div",
        "cookie cookie-banner notice consent gdpr alert popup modal disclaimer",
    ),
    "advert": ("div", "ad ads ad-slot advert advertisement sponsor sponsored promo"),
    "form": ("form", "form newsletter subscribe signup search login"),
    "share": ("div", "share social tags meta byline"),
    "comments": (
        "section",
        "comments commentlist replies reply responses discussion disqus",
    ),
    "article": (
        "article",
        "article content main main-content post entry-content story body text",
    ),
    "wrapper": ("div", "wrapper wrap container page site row layout"),
}
COMMENT_TEMPLATES = (
    "<p>{}</p>",
    "<div><p>{}</p></div>",
    "<article><p>{}</article>",
    '<ol><li class="comment"><div class="comment-content"><p>{}</div></ol>',
    '<div class="comment-body comment-text"><p>{}</div>',
)
_FILLER_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()


class _SyntheticPage:
    """A randomly generated page, with its markup in `html` and its main text blocks in `main`."""

    def __init__(self, rng: random.Random):
        self._rng, self.main = rng, []
        self._style = rng.choices(["semantic", "named", "bare"], [4, 4, 2])[0]
        self._in_cells = self._style != "semantic" and rng.random() < 0.2
        top = self._some("header", "menu", "notice", "advert", "form", "sidebar")
        content = self._unmarked() + self._article() + self._unmarked()
        content += self._some("share", "advert", "comments", "sidebar")
        if self._style == "semantic" and rng.random() < 0.4:
            content = f"<main>{content}</main>"
        body = (
            top
            + content
            + self._some("form", "notice", "menu")
            + self._boilerplate("footer")
        )
        self.html = f"<body>{self._wrap('wrapper', body) if rng.random() < 0.4 else body}</body>"
        if rng.random() < 0.02:
            self.html = self._words(40, rng.choice(["", "."]))
            self.main = [self.html]

    def _words(self, max_words: int, suffix: str = "") -> str:
        return (
            " ".join(
                self._rng.choices(_FILLER_WORDS, k=self._rng.randint(1, max_words))
            )
            + suffix
        )

    def _sentences(self) -> str:
        return self._words(
            self._rng.choice([3, 20, 60, 150]), self._rng.choice("....?")
        )

    def _wrap(self, section: str, inner: str) -> str:
        tag, names = PAGE_SECTIONS[section]
        attr = (
            f' {self._rng.choice(["class", "id"])}="{self._rng.choice(names.split())}"'
        )
        if self._style != "semantic":
            tag = "div"
            attr = attr if self._style == "named" else ""
        elif tag not in ("div", "section") and self._rng.random() < 0.7:
            tag = "main" if section == "article" and self._rng.random() < 0.25 else tag
            attr = ""
        if self._in_cells:
            return f"<table><tr><td{attr}>{inner}</td></tr></table>"
        return f"<{tag}{attr}>{inner}</{tag}>"

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href=/>{self._words(max_words)}</a>"
            for _ in range(self._rng.randint(2, 5))
        ]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return list_html if self._rng.random() < 0.6 else " | ".join(links)

    def _some(self, *sections: str) -> str:
        sampled = self._rng.sample(
            sections, self._rng.randint(0, min(3, len(sections)))
        )
        return "".join(map(self._boilerplate, sampled))

    def _unmarked(self) -> str:
        """Occasionally return boilerplate identifiable only by its position outside the article."""
        rng = self._rng
        if rng.random() < 0.75:
            return ""
        if self._style == "bare":
            return f"<div>{self._words(12, '.')}</div>"
        tag = rng.choice(["div", "section"])
        template = rng.choice(["<div>{}</div>", "<p>{}</p>"])
        heading = rng.choice(["", f"<h3>{self._words(3)}</h3>"])
        inner = "".join(
            template.format(self._sentences()) for _ in range(rng.randint(1, 3))
        )
        return f"<{tag}>{heading}{inner}</{tag}>"

    def _boilerplate(self, section: str) -> str:
        rng = self._rng
        prefix = "© " if section == "footer" and self._rng.random() < 0.6 else ""
        if self._style == "bare":
            return self._wrap(
                section, f"{prefix}{self._words(6)}" if prefix else self._links(3)
            )
        tag = rng.choice(["h1", "div"] if section == "header" else ["h2", "h3", "h4"])
        heading = f"<{tag}>{self._words(3)}</{tag}>" if rng.random() < 0.3 else ""
        if section == "comments":
            template = rng.choice(COMMENT_TEMPLATES)
            inner = "".join(
                template.format(self._sentences()) for _ in range(rng.randint(1, 4))
            )
        elif rng.random() < (0.8 if section == "menu" else 0.25):
            inner = self._links(2 if section == "menu" else 8)
        else:
            inner = rng.choice(["{}", "<p>{}</p>"]).format(prefix + self._sentences())
        return self._wrap(section, heading + inner)

    def _main_block(self, tag: str, text: str) -> str:
        self.main.append(text)
        first, space, rest = text.partition(" ")
        inner = (
            f"<a href=/>{first}</a>{space}{rest}" if self._rng.random() < 0.1 else text
        )
        return f"<{tag}>{inner}</{tag}>"

    def _passage(self) -> str:
        weights = {
            "p": 14,
            "div": 1,
            "heading": 2,
            "list": 1,
            "table": 1,
            "quote": 1,
            "aside": 2,
        }
        rng = self._rng
        match kind := rng.choices(list(weights), list(weights.values()))[0]:
            case "heading":
                return self._main_block(rng.choice(["h2", "h3", "h4"]), self._words(8))
            case "list":
                tag = rng.choice(["ul", "ol"])
                items = "".join(
                    self._main_block("li", self._words(15)) for _ in range(3)
                )
                return f"<{tag}>{items}</{tag}>"
            case "table":
                cells = "".join(
                    self._main_block(tag, self._words(4)) for tag in ("th", "td", "td")
                )
                return f"<table><tr>{cells}</table>"
            case "quote":
                tag = rng.choice(["blockquote", "pre", "figcaption"])
                return self._main_block(tag, self._sentences())
            case "aside":
                section = rng.choice(["advert", "sidebar", "form", "notice", "menu"])
                return self._boilerplate(section)
        return self._main_block(
            kind, self._sentences() if rng.random() < 0.8 else self._words(40)
        )

    def _article(self) -> str:
        rng = self._rng
        is_semantic = self._style == "semantic"
        title = self._main_block("h1", self._words(12, rng.choice(["", "."])))
        if rng.random() < 0.15:
            title, self.main = "", []
        elif is_semantic and rng.random() < 0.3:
            title = f"<header>{title}{self._some('share')}</header>"
        body = "".join(self._passage() for _ in range(rng.randint(1, 9)))
        body = rng.choice(
            ["{}", "{}", "<div>{}</div>", "<section>{}</section>"]
        ).format(body)
        trailer = (
            self._some("share", "comments", "footer") if rng.random() < 0.3 else ""
        )
        return self._wrap("article", title + body + trailer)


def generate_labelled_pages(
    spark: SparkSession, count: int = 1_000, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of `count` synthetic pages with `html` and `main_text` columns."""
    rng = random.Random(seed)
    pages = [_SyntheticPage(rng) for _ in range(count)]
    columns = {
        "html": [p.html for p in pages],
        "main_text": ["\n".join(p.main) for p in pages],
    }
    return spark.createDataFrame(pa.table(columns))
