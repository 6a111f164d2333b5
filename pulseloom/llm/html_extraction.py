"""Extract the main text of web pages by labelling their leaf blocks with a trained `crf`."""

from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.crf import LinearChainCRF, train_crf
from pulseloom.llm.html_blocks import Block, parse_leaf_blocks
from pulseloom.llm.html_layouts import generate_labelled_pages
from pulseloom.llm.rows import quoted_col
from pulseloom.llm.text import null_to_empty


def _label_blocks(blocks: list[Block], main_text: str) -> list[bool]:
    """Label each block as main text or not by aligning the blocks with the lines of `main_text`."""
    matcher = SequenceMatcher(
        None, [b.text for b in blocks], main_text.split("\n"), autojunk=False
    )
    labels = [False] * len(blocks)
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 1_000, max_page_chars: int = 200_000
) -> LinearChainCRF:
    """Train a CRF on pages with `html` and `main_text` (one block per line) columns.

    Samples up to `max_pages` pages by content hash, skipping those longer than `max_page_chars`.
    """
    sample = (
        labelled_pages.select("html", null_to_empty("main_text").alias("main_text"))
        .filter(F.length("html") <= max_page_chars)
        .orderBy(F.xxhash64("html", "main_text"))
        .take(max_pages)
    )
    pages = [parse_leaf_blocks(row.html) for row in sample]
    return train_crf(
        pages, [_label_blocks(page, row.main_text) for page, row in zip(pages, sample)]
    )


def main_text(html: str, model: LinearChainCRF) -> str:
    """Return the blocks of one page that the model classifies as main text, one per line."""
    blocks = parse_leaf_blocks(html)
    return "\n".join(block.text for block in compress(blocks, model.decode(blocks)))


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF | None = None
) -> DataFrame:
    """Extract each page's main `text` from its `html`, without menus, notices, ads, forms or comments.

    Character references are decoded, whitespace and `<br>` inside a block collapse to one space,
    and blocks are joined with newlines. If no `model` is given, one is fitted on `html_layouts`.

    Null or empty HTML, or a page without main text, yields an empty string. Pages of any length and
    nesting depth are parsed in full, including malformed markup. Rows are processed independently,
    so null ids, duplicate rows and other columns pass through; an existing `text` is replaced.
    """
    fitted_model = model or fit_extractor(generate_labelled_pages(pages.sparkSession))

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(html.as_py(), fitted_model) for html in htmls), pa.string()
        )

    other_columns = [
        quoted_col(name) for name in pages.columns if name.lower() != "text"
    ]
    return pages.select(
        *other_columns, extract(F.make_valid_utf8(null_to_empty("html"))).alias("text")
    )
