"""Replace PII with format-preserving pseudonyms derived from a secret key.

Card numbers map to valid card numbers, dates to valid dates and addresses to addresses (see
`pii_formats`). The mapping is a keyed permutation (see `feistel`), so equal values get the same
pseudonym across documents and runs, and distinct values never collide. No lookup table has to be
stored or shuffled, which makes this a map-only job.
"""

import heapq
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.feistel import FeistelCipher
from pulseloom.llm.pii_formats import FORMATS, PiiFormat
from pulseloom.llm.rows import to_keyed_rows, from_keyed_rows

# Prefilter: every PII value contains one of these characters and never spans multiple lines.
_PII_HINT_PATTERN = "[0-9@]"
_CANDIDATE_LINE = re.compile(rf"^[^\n0-9@]*+{_PII_HINT_PATTERN}.*", re.MULTILINE)
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_RESULT_SCHEMA = "struct<text: string, spans: array<struct<kind: string, start: bigint, end: bigint>>>"


def _find_replacements(
    line: re.Match, key: bytes, step: int, formats: Sequence[PiiFormat]
) -> Iterator[tuple[re.Match, str, str]]:
    """Yield (match, kind, pseudonym) for the leftmost non-overlapping valid values in a line."""
    candidates, last_end = [], line.start()

    def push_next_match(format_index: int, start: int) -> None:
        if match := formats[format_index].pattern.search(
            line.string, start, line.end()
        ):
            heapq.heappush(candidates, (match.start(), format_index, match))

    def permute(value: int, domain_size: int) -> int:
        return FeistelCipher(key, pii_format.kind, domain_size).neighbour(value, step)

    for format_index in range(len(formats)):
        push_next_match(format_index, last_end)
    while candidates:
        start, format_index, match = heapq.heappop(candidates)
        pii_format = formats[format_index]
        if start >= last_end and (pseudonym := pii_format.rewrite(match, permute)):
            yield match, pii_format.kind, pseudonym
            last_end = match.end()
        push_next_match(format_index, max(last_end, start + 1))


def _rewrite_text(
    text: str, key: bytes, step: int, formats: Sequence[PiiFormat]
) -> dict:
    parts = []
    spans = []
    last_end = 0
    length_delta = 0
    for line in _CANDIDATE_LINE.finditer(text):
        for match, kind, pseudonym in _find_replacements(line, key, step, formats):
            start = match.start() + length_delta
            spans.append({"kind": kind, "start": start, "end": start + len(pseudonym)})
            parts += [text[last_end : match.start()], pseudonym]
            last_end = match.end()
            length_delta = length_delta + len(pseudonym) - len(match[0])
    return {
        "text": "".join([*parts, text[last_end:]]) if spans else None,
        "spans": spans,
    }


def _permute_values(
    docs: DataFrame, key: bytes, step: int, formats: Sequence[PiiFormat]
) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")

    @F.arrow_udf(_RESULT_SCHEMA)
    def rewrite(texts: pa.Array) -> pa.Array:
        results = (
            _rewrite_text(text.as_py() or "", key, step, formats) for text in texts
        )
        return pa.array(
            results, pa.struct({"text": pa.string(), "spans": _SPANS_ARROW_TYPE})
        )

    candidate_text = F.when(
        F.col("text").rlike(_PII_HINT_PATTERN), F.make_valid_utf8("text")
    )
    rows = to_keyed_rows(docs).withColumn("result", rewrite(candidate_text))
    rewritten = rows.select(
        "rest",
        F.coalesce("result.text", "text").alias("text"),
        F.col("result.spans").alias("pii"),
    )
    return from_keyed_rows(rewritten, docs.columns, ["pii"])


def pseudonymise(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Replace PII in `text` with pseudonyms, and add their spans in the new text as `pii`.

    `pii` lists (`kind`, `start`, `end`), with offsets in code points. No value maps to itself.
    Values that fail validation, such as 30 February, are left unchanged. The exception is a
    card-like number that fails the Luhn check: it is replaced as a `long_number`, since it may be a
    mistyped card number or an account number.

    Null and empty texts are unchanged and have no spans. Long texts are never truncated. See `rows`
    for the handling of null IDs, duplicate rows, other columns and empty tables.
    """
    return _permute_values(docs, key, 1, formats)


def reidentify(
    docs: DataFrame, key: bytes, formats: Sequence[PiiFormat] = FORMATS
) -> DataFrame:
    """Reverse `pseudonymise` using the same key. A date may gain or lose a leading zero."""
    return _permute_values(docs, key, -1, formats)
