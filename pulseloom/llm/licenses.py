"""Detect licence notices with a trained paragraph classifier and verify them against templates.

The classifier is a multinomial logistic regression on sparse word unigrams and bigrams. In addition
to the licence families, it has one class for ordinary text and one for unknown licences. Its
probabilities are calibrated on held-out paragraphs. A family is reported only if it meets both the
probability and template similarity thresholds; any other notice is reported as unknown.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseloom.llm.batches import combine_hashes, hash_words, concat_ranges, chunk_texts
from pulseloom.llm.license_notices import (
    FAMILIES,
    NO_LICENSE,
    UNKNOWN,
    generate_labelled_paragraphs,
    templates,
)
from pulseloom.llm.rows import KEY_COLUMNS, to_keyed_rows, from_keyed_rows
from pulseloom.llm.text import split_lines, utf8_bytes

CLASSES = (NO_LICENSE, UNKNOWN, *FAMILIES)
NUM_FEATURE_BUCKETS = 2**21
MIN_CHI_SQUARED = 100
PASSAGE_WORDS = 64
PASSAGES_PER_STEP = 2_000
MAX_BACKGROUND_CHARS = 1_000
# Paragraphs that match this pattern are never used as negative (ordinary text) examples.
_NOTICE_HINT_PATTERN = (
    r"(?i)licen[cs]|rights|copyright|permission|redistribution|public domain|\bunder\b"
)
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or b == 10 or chr(b).isalnum() else 32 for b in range(256)
).lower()
_NOTICE_ARROW_TYPE = pa.struct(
    {
        "paragraph": pa.int64(),
        "family": pa.string(),
        "predicted": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
    }
)
_NOTICES_SCHEMA = (
    "array<struct<paragraph: bigint, family: string, predicted: string, "
    "probability: double, similarity: double>>"
)


class Passages:
    """Hashed n-gram features of paragraphs. Long ones are split into passages with 50% overlap."""

    def __init__(self, paragraphs: list[bytes]):
        normalized = (
            p.translate(_NORMALIZATION_TABLE).replace(b"licenc", b"licens")
            for p in paragraphs
        )
        word_hashes, paragraph_ids = hash_words(
            [paragraph.split() for paragraph in normalized]
        )
        is_last = np.diff(paragraph_ids, append=-1) != 0
        self._bigrams = combine_hashes(
            word_hashes, np.where(is_last, np.uint64(0), np.roll(word_hashes, -1))
        )
        self.cells = (
            np.column_stack([word_hashes, self._bigrams]) % NUM_FEATURE_BUCKETS
        ).astype(np.int32)

        sizes = np.bincount(paragraph_ids, minlength=len(paragraphs))
        stride = PASSAGE_WORDS // 2
        n_passages = np.maximum((sizes - 1) // stride, sizes > 0)
        self.paragraph_no = np.repeat(np.arange(len(paragraphs)), n_passages)
        offsets = concat_ranges(n_passages) * stride
        self.starts = (np.cumsum(sizes) - sizes)[self.paragraph_no] + offsets
        self.sizes = np.minimum(sizes[self.paragraph_no] - offsets, PASSAGE_WORDS)

    def features(
        self, passage_ids: np.ndarray, bucket_to_feature: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (index into `passage_ids`, feature ID) pairs, excluding feature 0."""
        sizes = self.sizes[passage_ids]
        positions = np.repeat(self.starts[passage_ids], sizes) + concat_ranges(sizes)
        feature_ids = bucket_to_feature[self.cells.take(positions, axis=0).ravel()]
        sample_ids = np.repeat(np.arange(len(passage_ids)), 2 * sizes)[feature_ids > 0]
        return np.divmod(
            np.unique(sample_ids * NUM_FEATURE_BUCKETS + feature_ids[feature_ids > 0]),
            NUM_FEATURE_BUCKETS,
        )

    def bigrams(self, passage_id: int) -> frozenset[int]:
        """Return the bigram hashes of one passage."""
        start = self.starts[passage_id]
        return frozenset(
            self._bigrams[start : start + self.sizes[passage_id] - 1].tolist()
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, values, n_groups) for values in rows.T]
    )


@dataclass(frozen=True)
class LicenseModel:
    """A fitted classifier. `weights` has a row per selected feature; all others map to row 0."""

    row_of_cell: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[frozenset[int]]]
    temperature: float = 1.0

    def scores(self, passages: Passages, passage_ids: np.ndarray) -> np.ndarray:
        """Return the logits over `CLASSES` for the given passages."""
        sample_ids, feature_ids = passages.features(passage_ids, self.row_of_cell)
        return (
            _sum_by_group(sample_ids, self.weights[feature_ids], len(passage_ids))
            + self.bias
        )

    def probabilities(self, passages: Passages, passage_ids: np.ndarray) -> np.ndarray:
        """Return the calibrated probabilities over `CLASSES` for the given passages."""
        return _softmax(self.scores(passages, passage_ids) / self.temperature)

    def similarity(
        self, bigrams: frozenset[int], family: str, min_overlap: int = 8
    ) -> float:
        """Return the highest bigram overlap coefficient between a passage and a family's templates.

        A short passage is treated as having at least `min_overlap` bigrams.
        """
        coefficients = (
            len(bigrams & template) / min(len(template), max(len(bigrams), min_overlap))
            for template in self.templates.get(family, ())
        )
        return max(coefficients, default=0.0)

    def resembles_a_notice(self, bigrams: frozenset[int]) -> bool:
        """Return whether a passage shares a bigram with any template, as unknown notices do."""
        return any(self.similarity(bigrams, family) > 0 for family in FAMILIES)


def _select_features(
    passages: Passages, labels: np.ndarray, passage_ids: np.ndarray
) -> np.ndarray:
    """Select the feature buckets whose presence depends on the class, using a chi-squared test.

    Words surrounding a notice fail the test, which keeps the model sparse and topic-independent.
    """
    sample_ids, buckets = passages.features(passage_ids, np.arange(NUM_FEATURE_BUCKETS))
    unique_buckets, inverse = np.unique(buckets, return_inverse=True)
    observed = np.zeros((len(unique_buckets), len(CLASSES)))
    np.add.at(observed, (inverse, labels[passage_ids[sample_ids]]), 1)
    expected = np.outer(observed.sum(axis=1), observed.sum(axis=0) + 1) / len(buckets)
    return unique_buckets[
        ((observed - expected) ** 2 / expected).sum(axis=1) > MIN_CHI_SQUARED
    ]


def _run_adagrad(
    model: LicenseModel, passages: Passages, labels: np.ndarray, batches: list
) -> None:
    """Update the model in place to minimise log loss, with one AdaGrad step per mini-batch."""
    learning_rate = 0.3
    class_ids = np.arange(len(CLASSES))
    grad_sq_sum = np.full_like(model.weights, 0.5)
    bias_grad_sq_sum = np.full_like(model.bias, 0.5)
    for batch in batches:
        errors = model.probabilities(passages, batch) - (
            labels[batch, None] == class_ids
        )
        sample_ids, feature_ids = passages.features(batch, model.row_of_cell)
        grad = _sum_by_group(feature_ids, errors[sample_ids], len(grad_sq_sum))
        bias_grad = errors.sum(axis=0)
        grad_sq_sum += grad**2
        bias_grad_sq_sum += bias_grad**2
        model.weights[:] -= learning_rate * grad / np.sqrt(grad_sq_sum)
        model.bias[:] -= learning_rate * bias_grad / np.sqrt(bias_grad_sq_sum)


def train_model(
    examples: list[tuple[str, str]], epochs: int = 8, seed: int = 0
) -> LicenseModel:
    """Train on (paragraph, label) pairs, holding out 20% to calibrate the temperature."""
    passages = Passages([text.encode() for text, _ in examples])
    labels = np.array([CLASSES.index(label) for _, label in examples])[
        passages.paragraph_no
    ]
    # Labels apply to whole paragraphs, so a passage of a longer one may not contain the notice.
    is_whole_paragraph = np.bincount(passages.paragraph_no)[passages.paragraph_no] == 1
    rng = np.random.default_rng(seed)
    eligible_ids = rng.permutation(np.flatnonzero(is_whole_paragraph | (labels == 0)))
    holdout_ids, train_ids = np.split(eligible_ids, [len(eligible_ids) // 5])

    selected_buckets = _select_features(passages, labels, train_ids)
    bucket_to_feature = np.zeros(NUM_FEATURE_BUCKETS, np.int32)
    bucket_to_feature[selected_buckets] = np.arange(1, len(selected_buckets) + 1)
    template_bigrams = {
        f: [Passages([t.encode()]).bigrams(0) for t in templates(f)] for f in FAMILIES
    }
    weights = np.zeros((len(selected_buckets) + 1, len(CLASSES)))
    model = LicenseModel(
        bucket_to_feature, weights, np.zeros(len(CLASSES)), template_bigrams
    )
    shuffled_ids = np.concatenate([rng.permutation(train_ids) for _ in range(epochs)])
    _run_adagrad(
        model,
        passages,
        labels,
        np.array_split(shuffled_ids, len(shuffled_ids) // 32 + 1),
    )

    logits = model.scores(passages, holdout_ids)

    def log_loss(temperature: float) -> float:
        true_class_probs = _softmax(logits / temperature)[
            np.arange(len(holdout_ids)), labels[holdout_ids]
        ]
        return -np.log(true_class_probs + 1e-12).sum()

    return replace(
        model, temperature=float(min(np.geomspace(0.25, 4, 33), key=log_loss))
    )


def fit_model(
    docs: DataFrame, max_background: int = 2_000, per_class: int = 200, seed: int = 0
) -> LicenseModel:
    """Train on `per_class` notices of each family and on background paragraphs from `docs`.

    The background is a seeded sample of at most `max_background` ordinary paragraphs, each at most
    `MAX_BACKGROUND_CHARS` long.
    """
    stride = max(1, docs.count() // max_background)
    sample = (
        to_keyed_rows(docs)
        .filter(F.pmod(F.xxhash64(F.lit(seed), *KEY_COLUMNS), stride) == 0)
        .select(F.explode(split_lines(F.make_valid_utf8("text"))).alias("paragraph"))
        .filter(F.length("paragraph").between(1, MAX_BACKGROUND_CHARS))
        .filter(~F.col("paragraph").rlike(_NOTICE_HINT_PATTERN))
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "paragraph"))
        .take(max_background)
    )
    background = [row.paragraph for row in sample]
    return train_model(
        list(generate_labelled_paragraphs(background, per_class, seed)), seed=seed
    )


def _detect_notices(
    texts: list[bytes],
    model: LicenseModel,
    min_probability: float,
    min_similarity: float,
) -> list[list[dict]]:
    """Return the notices in each text.

    Each paragraph reports the most probable passage of each confirmed family or, if no family is
    confirmed, at most one unknown notice.
    """
    paragraphs_by_text = [text.split(b"\n") for text in texts]
    counts = np.array([len(paragraphs) for paragraphs in paragraphs_by_text])
    text_ids = np.repeat(np.arange(len(texts)), counts)
    index_in_text = concat_ranges(counts)
    passages = Passages(
        [paragraph for paragraphs in paragraphs_by_text for paragraph in paragraphs]
    )

    best_notices: dict[int, dict[str, dict]] = {}
    for start in range(0, len(passages.starts), PASSAGES_PER_STEP):
        batch = np.arange(start, min(start + PASSAGES_PER_STEP, len(passages.starts)))
        probabilities = model.probabilities(passages, batch)
        is_notice = probabilities[:, 0] < 0.5
        for passage_id, class_probs in zip(
            batch[is_notice], probabilities[is_notice, 1:]
        ):
            predicted = CLASSES[1 + class_probs.argmax()]
            probability = float(class_probs.max())
            bigrams = passages.bigrams(passage_id)
            similarity = model.similarity(bigrams, predicted)
            confirmed = probability >= min_probability and similarity >= min_similarity
            if not (confirmed or model.resembles_a_notice(bigrams)):
                continue
            family, paragraph_id = (
                predicted if confirmed else UNKNOWN
            ), passages.paragraph_no[passage_id]
            values = (
                index_in_text[paragraph_id],
                family,
                predicted,
                probability,
                similarity,
            )
            current_best = best_notices.setdefault(paragraph_id, {}).get(family)
            if current_best is None or current_best["probability"] < probability:
                best_notices[paragraph_id][family] = dict(
                    zip(_NOTICE_ARROW_TYPE.names, values)
                )

    notices_by_text = [[] for _ in texts]
    for paragraph_id, by_family in best_notices.items():
        confirmed = [
            notice for family, notice in by_family.items() if family != UNKNOWN
        ]
        notices_by_text[text_ids[paragraph_id]] += confirmed or [by_family[UNKNOWN]]
    return notices_by_text


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel | None = None,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Add the detected `notices` and their sorted, distinct families (`licenses`) to `docs`.

    Each line is treated as a paragraph. A notice contains the zero-based `paragraph` index, the
    `predicted` class with its `probability`, its `similarity` to that family's templates, and the
    resulting `family`: the prediction if both thresholds are met, otherwise "unknown". If `model`
    is not given, one is trained with `fit_model`.

    Null and empty texts have no notices. Long paragraphs are classified in full, as overlapping
    passages. See `rows` for the handling of null IDs, duplicate rows, other columns and empty
    tables.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        vars(model or fit_model(docs))
    )

    @F.arrow_udf(_NOTICES_SCHEMA)
    def classify(texts: pa.Array) -> pa.Array:
        detect_args = (
            LicenseModel(**broadcast_model.value),
            min_probability,
            min_similarity,
        )
        results = [
            notices
            for chunk in chunk_texts(texts)
            for notices in _detect_notices(chunk, *detect_args)
        ]
        return pa.array(results, pa.list_(_NOTICE_ARROW_TYPE))

    rows = to_keyed_rows(docs).withColumn("notices", classify(utf8_bytes("text")))
    rows = rows.withColumn("licenses", F.sort_array(F.array_distinct("notices.family")))
    return from_keyed_rows(rows, docs.columns, ["licenses", "notices"])
