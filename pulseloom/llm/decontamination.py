"""Detect benchmark items in a corpus, even when their numbers, names or units were changed.

Texts are masked into templates: "Mia walks 3 km" and "Omar walks 12 miles" both become "<name>
WALKS <number> <unit>". Token windows of the document templates are hash-joined with those of the
benchmark. A run of matching windows must then fill its placeholder slots consistently, which
distinguishes a rewritten question from a chance match. A window that is mostly placeholders is
widened until it contains enough literal tokens.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseloom.functions.columns import evaluate_once
from pulseloom.llm.rows import KEY_COLUMNS, given_id, to_keyed_rows, from_keyed_rows
from pulseloom.llm.text import null_to_empty
from pulseloom.operators.joins import (
    fits_broadcast,
    salted_join,
    bloom_filter_matches,
    bloom_anti_join,
)
from pulseloom.sources.scratch import materialize

# Placeholder codes in a template. Every other token is stored as a 64-bit hash.
NUMBER, NAME, UNIT = 1, 2, 3
# English number words, which are masked the same way as digits.
ONES = "one two three four five six seven eight nine".split()
TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
COMPOUNDS = [f"{ten}-{one}" for ten in TENS for one in ONES]
NUMERALS = [word.upper() for word in ("zero", *ONES, *TEENS, *TENS, *COMPOUNDS)]
# A token is a run of letters (including numerals like "twenty-one") or a number with its
# separators. All other characters are delimiters.
_LETTER = r"[\p{L}\p{M}]"
_ONES_AFTER_TENS = f"(?i:-(?<=ty-)(?:{'|'.join(ONES)})(?!{_LETTER}))"
TOKEN = f"{_LETTER}++{_ONES_AFTER_TENS}?|[0-9]+(?:[.,/:][0-9]+)*+"
CAPITALISED = r"^\p{Lu}\p{Ll}"
# Words that are units when they follow a number: length, area and volume, mass, time, money, other.
UNIT_SYMBOLS = """
    mm cm m km ft yd mi inches feet  ml l  mg g kg oz lb lbs  ms s sec min h hr hrs
    usd eur gbp yen  percent mph kph kb mb gb
""".split()
UNIT_NOUNS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    acre hectare milliliter millilitre liter litre cup pint quart gallon
    milligram gram kilogram ounce pound ton tonne
    second minute hour day week month year
    cent dollar euro rupee
    degree calorie joule watt volt
""".split()
UNITS = [
    unit.upper()
    for unit in (*UNIT_SYMBOLS, *UNIT_NOUNS, *(f"{n}s" for n in UNIT_NOUNS))
]

_ITEM = ["item_id", "item_variant", "item_tokens"]


@dataclass(frozen=True)
class OverlapThresholds:
    """The minimum overlap with a benchmark item for a document to count as contaminated.

    Consistent windows of `window` tokens must cover `min_tokens` of the item's tokens, or
    `min_share` of them; an item shorter than `window` is a single window. Items with fewer than
    `min_item_tokens` tokens and fewer than `min_item_bytes` UTF-8 bytes are ignored as too generic.
    The byte threshold is needed because a token can be a whole clause in a script without spaces.
    """

    window: int = 8
    min_tokens: int = 13
    min_share: float = 0.8
    min_item_tokens: int = 5
    min_item_bytes: int = 24


def _mask_tokens(tokens: Column, upper_tokens: Column) -> Column:
    """Map each token to its placeholder code, or else to the hash of its upper-case form."""

    def is_number(word: Column) -> Column:
        return (word < ":") | word.isin(NUMERALS)

    def mask_token(word: Column, index: Column) -> Column:
        token = tokens[index]
        may_be_name = (token < "a") | (token > "{")
        return (
            F.when(is_number(word), NUMBER)
            .when(word.isin(UNITS) & is_number(F.get(upper_tokens, index - 1)), UNIT)
            .when(may_be_name & token.rlike(CAPITALISED), NAME)
            .otherwise(F.xxhash64(word))
        )

    return F.transform(upper_tokens, mask_token)


def _build_templates(rows: DataFrame) -> DataFrame:
    """Return each text's `template` and upper-cased `tokens`, which also equates ß with SS."""
    raw_tokens = F.regexp_extract_all(null_to_empty("text"), F.lit(TOKEN), 0)
    return (
        rows.select(*KEY_COLUMNS, evaluate_once(raw_tokens).alias("written"))
        .withColumn(
            "tokens",
            evaluate_once(F.transform("written", lambda token: F.upper(token))),
        )
        .withColumn(
            "template", evaluate_once(_mask_tokens(F.col("written"), F.col("tokens")))
        )
    )


def _explode_window_starts(templates: DataFrame) -> DataFrame:
    """Return one row for the `start` of each sliding window of `width` tokens."""
    last = F.size("tokens") - F.col("width")
    return templates.withColumn(
        "start", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last)))
    )


def _slice_window(name: str, width: str | int | Column = "width") -> Column:
    return F.slice(name, F.col("start") + 1, width)


def _build_windows(starts: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each window's tokens (`words`), template (`kinds`) and template hash (`window`)."""
    return starts.select(
        *KEY_COLUMNS,
        *extra_columns,
        "width",
        "start",
        F.size("tokens").alias("n_tokens"),
        _slice_window("tokens").alias("words"),
        _slice_window("template").alias("kinds"),
        F.xxhash64(_slice_window("template")).alias("window"),
    )


def _is_placeholder(kind: Column) -> Column:
    return kind.isin(NUMBER, NAME, UNIT)


def _is_mostly_placeholders(kinds: Column) -> Column:
    return 2 * F.size(F.filter(kinds, _is_placeholder)) > F.size(kinds)


def _item_window_spans(items: DataFrame) -> DataFrame:
    """Return each item window's `start`, `width` and whether it must match verbatim (`as_written`).

    Joined on its template alone, a window that is mostly placeholders would match every run of
    numbers in the corpus. It is therefore indexed verbatim, and by template only after widening
    (to the right, to the left, and to both sides) to the minimum number of literal tokens that
    other windows have. An item with too few literals is indexed whole, and one with none only
    matches verbatim.
    """
    size = F.size("template")
    width = F.col("opening_width")
    literals = F.col("literals")
    min_literals = F.ceil(width / 2).cast("int")

    def make_span(first: Column, last: Column, verbatim: Column) -> Column:
        width = (last - first + 1).alias("width")
        return F.struct(first.alias("start"), width, verbatim.alias("as_written"))

    def spans_at(start: Column) -> Column:
        last = start + width - 1
        mostly_masked = _is_mostly_placeholders(F.slice("template", start + 1, width))
        n_before_start = F.size(F.filter(literals, lambda pos: pos < start))
        n_through_end = F.size(F.filter(literals, lambda pos: pos <= last))
        first_indices = F.sequence(
            F.greatest(n_through_end - min_literals, F.lit(0)),
            F.least(n_before_start, F.size(literals) - min_literals),
        )

        def widen_span(first_index: Column) -> Column:
            end = F.greatest(last, literals[first_index + min_literals - 1])
            return make_span(F.least(start, literals[first_index]), end, F.lit(False))

        widened_spans = (
            F.when(~mostly_masked | (F.size(literals) == 0), F.array())
            .when(
                F.size(literals) < min_literals,
                F.array(make_span(F.lit(0), size - 1, F.lit(False))),
            )
            .otherwise(F.transform(first_indices, widen_span))
        )
        return F.concat(F.array(make_span(start, last, mostly_masked)), widened_spans)

    literal_positions = F.transform(
        "template", lambda kind, pos: F.when(~_is_placeholder(kind), pos)
    )
    spans = F.flatten(F.transform(F.sequence(F.lit(0), size - width), spans_at))
    with_literals = items.withColumn(
        "literals", evaluate_once(F.array_compact(literal_positions))
    )
    return with_literals.select("*", F.inline(F.array_distinct(spans)))


def _build_benchmark_index(
    benchmark: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Index the windows of the benchmark items.

    Each item is also indexed without name placeholders, to match all-upper or all-lower case copies.
    A window's `opening` is the hash of its template prefix, whose length is the unwidened width.
    """
    case_variants = F.explode(F.array("text", F.upper("text")))
    items = _build_templates(
        to_keyed_rows(benchmark, "item_id").withColumn("text", case_variants)
    )
    n_tokens = F.size("tokens")
    n_bytes = F.octet_length(F.array_join("tokens", ""))
    is_long_enough = (n_tokens >= overlap.min_item_tokens) | (
        n_bytes >= overlap.min_item_bytes
    )
    eligible_items = items.filter(is_long_enough & (n_tokens > 0)).withColumn(
        "opening_width", F.least(n_tokens, F.lit(overlap.window))
    )
    prefix_hash = F.xxhash64(_slice_window("template", "opening_width"))
    spans = _item_window_spans(eligible_items).withColumn("opening", prefix_hash)
    renames = {name: f"item_{name}" for name in (*KEY_COLUMNS, "start", "words")}
    return (
        _build_windows(spans, "opening", "opening_width", "as_written")
        .withColumn(
            "wording", F.when(F.col("as_written"), F.xxhash64("words")).otherwise(0)
        )
        .drop("as_written")
        .withColumnsRenamed({**renames, "n_tokens": "item_tokens"})
        .distinct()
    )


def _candidate_windows(
    rows: DataFrame, index: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Return the few document windows that pass the index's Bloom filters.

    Widened windows are generated only at positions whose prefix hash may be in the index.
    """
    pairs = index.select("opening_width", "width").distinct().collect()
    base_widths = sorted({pair.opening_width for pair in pairs}) or [overlap.window]
    extended_widths = sorted(
        pair.width for pair in pairs if pair.width > overlap.window
    )
    starts = _explode_window_starts(
        _build_templates(rows).withColumn("width", F.explode(F.lit(base_widths)))
    )
    if extended_widths:
        with_prefix = starts.withColumn(
            "opening", F.xxhash64(_slice_window("template"))
        )
        is_full_width = F.col("width") == overlap.window
        candidate_widths = F.when(
            is_full_width, F.lit([overlap.window, *extended_widths])
        ).otherwise(F.array("width"))
        starts = (
            bloom_filter_matches(with_prefix, index, "opening")
            .withColumn("width", F.explode(candidate_widths))
            .filter(F.col("start") + F.col("width") <= F.size("tokens"))
        )
    return bloom_filter_matches(_build_windows(starts), index, "window")


def _join_windows(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Hash-join document windows to the index by template, and also verbatim if mostly placeholders.

    Uses a broadcast join if the index is small enough, and a salted shuffle join otherwise.
    """
    join_keys = ["window", "wording"]
    template_key = F.lit(0).cast("long")
    both_keys = F.array(template_key, F.xxhash64("words"))
    wording_keys = F.when(_is_mostly_placeholders(F.col("kinds")), both_keys).otherwise(
        F.array(template_key)
    )
    candidates = windows.select(
        *KEY_COLUMNS,
        "start",
        "words",
        "window",
        F.explode(wording_keys).alias("wording"),
    )
    if fits_broadcast(index):
        return candidates.join(F.broadcast(index), join_keys)
    return salted_join(materialize(candidates), index, join_keys, "id")


def _compare_slots(matches: DataFrame) -> DataFrame:
    """Add the `slots` of matching windows as (kind, item value, document value)."""
    aligned = F.transform(
        "kinds",
        lambda kind, pos: F.struct(
            kind.alias("kind"),
            F.col("item_words")[pos].alias("was"),
            F.col("words")[pos].alias("now"),
        ),
    )
    slots = F.filter(aligned, lambda slot: _is_placeholder(slot["kind"]))
    unchanged = F.forall("slots", lambda slot: slot["was"] == slot["now"])
    return matches.withColumn("slots", evaluate_once(slots)).withColumn(
        "unchanged", unchanged
    )


def _is_consistent_substitution(slots: Column) -> Column:
    """Check that the distinct slots map each item value to one value, and names one-to-one."""

    def all_distinct(values: Column) -> Column:
        return F.size(F.array_distinct(values)) == F.size(values)

    name_slots = F.filter(slots, lambda slot: slot["kind"] == NAME)
    item_values = F.transform(
        slots, lambda slot: F.concat(slot["kind"].cast("string"), slot["was"])
    )
    return all_distinct(item_values) & all_distinct(name_slots["now"])


def _compute_coverage(matches: DataFrame) -> DataFrame:
    """Count the item tokens that are `matched` and `matched_unchanged`, per document and item.

    Windows with the same offset between document and item belong to one occurrence of the item. If
    an occurrence has inconsistent slots, only its unchanged windows count.
    """
    offset = (F.col("start") - F.col("item_start")).alias("shift")
    span = F.struct("item_start", "width")
    occurrences = matches.groupBy(*KEY_COLUMNS, *_ITEM, offset).agg(
        F.collect_set(span).alias("spans"),
        F.collect_set(F.when(F.col("unchanged"), span)).alias("unchanged_spans"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("slots"),
    )

    def count_covered_tokens(spans: Column) -> Column:
        covered = F.transform(
            F.flatten(F.collect_set(spans)),
            lambda span: F.sequence(
                span["item_start"], span["item_start"] + span["width"] - 1
            ),
        )
        return F.size(F.array_distinct(F.flatten(covered)))

    unchanged = F.col("unchanged_spans")
    accepted = F.when(
        _is_consistent_substitution(F.col("slots")), F.col("spans")
    ).otherwise(unchanged)
    return occurrences.groupBy(*KEY_COLUMNS, *_ITEM).agg(
        count_covered_tokens(accepted).alias("matched"),
        count_covered_tokens(unchanged).alias("matched_unchanged"),
    )


def _find_contaminated_keys(
    rows: DataFrame, benchmark: DataFrame, overlap: OverlapThresholds
) -> DataFrame:
    """Return the `KEY_COLUMNS`, `item_ids` and `n_reparameterised` of each contaminated document."""
    index = materialize(_build_benchmark_index(benchmark, overlap))
    matches = _join_windows(_candidate_windows(rows, index, overlap), index)

    threshold = F.least(
        F.lit(overlap.min_tokens), F.col("item_tokens") * overlap.min_share
    )
    return (
        _compute_coverage(_compare_slots(matches))
        .filter(F.col("matched") >= threshold)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.transform(F.sort_array(F.collect_set("item_id")), given_id).alias(
                "item_ids"
            ),
            F.count_if(F.col("matched_unchanged") < threshold).alias(
                "n_reparameterised"
            ),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Return `docs` with `contaminated`, the sorted matching `item_ids`, and `n_reparameterised`.

    `benchmark` has `item_id` and `text` columns. Matching ignores case and punctuation, any
    capitalised word may be a name, and numbers below a hundred may be spelt out in English.
    `n_reparameterised` counts the items that matched only with different numbers, names or units.

    Null and empty texts are clean, and null and empty items never match. Duplicate items count
    once. Every window of every text is checked, regardless of text length. See `rows` for the
    handling of null ids, ties, duplicate rows, extra columns and empty tables.
    """
    result_columns = {
        "contaminated": F.col("item_ids").isNotNull(),
        "item_ids": F.coalesce("item_ids", F.array()),
        "n_reparameterised": F.coalesce("n_reparameterised", F.lit(0)),
    }
    rows = to_keyed_rows(docs)
    flagged = rows.join(
        _find_contaminated_keys(rows, benchmark, overlap), KEY_COLUMNS, "left"
    ).withColumns(result_columns)
    return from_keyed_rows(flagged, docs.columns, list(result_columns))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, shuffling only the candidate texts."""
    rows = to_keyed_rows(docs)
    contaminated_keys = materialize(
        _find_contaminated_keys(rows, benchmark, overlap).select(*KEY_COLUMNS)
    )
    return from_keyed_rows(
        bloom_anti_join(rows, contaminated_keys, *KEY_COLUMNS), docs.columns, []
    )
