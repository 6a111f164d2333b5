"""Parse a page into leaf blocks (runs of text between block-level tags) and their features."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML element categories: block-level elements, void elements (no end tag), and elements whose
# content is never rendered as text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main
    menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    "iframe noscript script select style svg template textarea title".split()
)
# Start tags that implicitly close an open element whose end tag is optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
CONTAINER_TAGS = frozenset(
    "article aside body div footer form header main nav section td".split()
)

_NAME_PART = re.compile(r"[A-Z]?[a-z]+")
# Names like "has-sidebar" or "tag-social" describe the surrounding layout or topic, not the role.
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*|content-sidebar")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none")
_MAIN_CONTENT_NAMES = ("article", "content", "main", "post", "story")
_MAIN_CONTENT_FEATURES = frozenset(
    {"in:article", "in:main", *(f"name:{name}" for name in _MAIN_CONTENT_NAMES)}
)


@dataclass(slots=True)
class Block:
    """A leaf block. `adjoining` is true if it shares a container with the previous block."""

    text: str
    features: list[str]
    adjoining: bool


@dataclass(slots=True)
class _Element:
    tag: str
    block_tag: str
    ancestry: frozenset[str]
    container_no: int
    unseen: bool


def _extract_name_features(attributes: dict[str, str | None]) -> list[str]:
    raw_names = " ".join(attributes.get(name) or "" for name in ("class", "id", "role"))
    parts = _NAME_PART.findall(_LAYOUT_NAME.sub("", raw_names))
    return [f"name:{part.lower().removesuffix('s')}" for part in parts]


class _BlockParser(HTMLParser):
    """Tracks the stack of open elements like a browser, tolerating missing and stray end tags."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open = [_Element("", "body", frozenset(), 0, False)]
        self._n_open = Counter()
        self._pieces, self._linked = [], 0
        self._n_containers, self._last_container = 0, None

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self._end_block()
            while (
                open_tag := self._open[-1].block_tag
            ) == "p" or open_tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if tag in VOID_TAGS:
            if tag == "br":
                self.handle_data(" ")
            return
        parent, attributes = self._open[-1], dict(attrs)
        element = _Element(
            tag, parent.block_tag, parent.ancestry, parent.container_no, parent.unseen
        )
        if tag in HIDDEN_TAGS:
            element.unseen, element.block_tag = True, tag
        if "hidden" in attributes or _DISPLAY_NONE.search(
            attributes.get("style") or ""
        ):
            element.unseen = True
        if tag in BLOCK_TAGS and tag not in ("html", "body"):
            element.block_tag = tag
            element.ancestry |= {
                f"in:{tag}",
                *(_extract_name_features(attributes) if attrs else ()),
            }
        if tag in CONTAINER_TAGS:
            element.container_no = self._n_containers = self._n_containers + 1
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag):
        if tag in BLOCK_TAGS:
            self._end_block()
        # A stray inline end tag does not close its enclosing block.
        elif self._open[-1].tag in BLOCK_TAGS and tag not in HIDDEN_TAGS:
            return
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._n_open["a"] else 0

    def close(self):
        super().close()
        self._end_block()

    def _close(self, tag: str) -> None:
        closed = None
        while closed != tag:
            closed = self._open.pop().tag
            self._n_open[closed] -= 1

    def _end_block(self) -> None:
        if not self._pieces:
            return
        text = " ".join("".join(self._pieces).split())
        element = self._open[-1]
        if text:
            features = [
                "bias",
                *element.ancestry,
                f"tag:{element.block_tag}",
                f"length:{min(len(text).bit_length(), 10)}",
                f"linked:{min(round(3 * self._linked / len(text)), 3)}",
                f"sentence:{text[-1] in '.!?'}",
                f"copyright:{'©' in text}",
            ]
            self.blocks.append(
                Block(text, features, element.container_no == self._last_container)
            )
            self._last_container = element.container_no
        self._pieces, self._linked = [], 0


def _add_page_features(blocks: list[Block]) -> None:
    """Add features for each block's position relative to the title and the main content markup."""
    has_main_markup = any(
        not _MAIN_CONTENT_FEATURES.isdisjoint(block.features) for block in blocks
    )
    has_article = any("in:article" in block.features for block in blocks)
    # Some sites wrap the whole page in one form, which makes the form features uninformative.
    all_in_form = has_main_markup and all(
        "in:form" in block.features for block in blocks
    )
    titles = [block.features for block in blocks if "tag:h1" in block.features]
    title_context = _MAIN_CONTENT_FEATURES.intersection(titles[-1] if titles else ())

    position = "before_title" if titles else "untitled"
    for block in blocks:
        features = block.features
        if "tag:h1" in features:
            position = "under_title"
        elif position == "under_title" and not block.adjoining:
            position = "after_title"
        features.append(position)
        if all_in_form:
            features[:] = [name for name in features if not name.endswith(":form")]
        if title_context:
            features.append(f"beside_title:{title_context.issubset(features)}")
        if has_article and "in:article" not in features:
            features.append("outside_article")
        if not _MAIN_CONTENT_FEATURES.isdisjoint(features):
            features += [f"main_{name}" for name in features if name.startswith("tag:")]
        elif has_main_markup:
            features.append("outside_main")


def parse_leaf_blocks(html: str) -> list[Block]:
    """Return the page's blocks in order, with character references decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers read "<![" as the start of a comment; Python's parser may raise an error on it.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    _add_page_features(parser.blocks)
    return parser.blocks
