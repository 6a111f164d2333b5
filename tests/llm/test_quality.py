"""Test the language model against a reference implementation and the filter against labels."""

import math
import random
import time
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from string import ascii_lowercase

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pulseloom.llm import batches, hash_arrays, kneser_ney, queries
from pulseloom.llm.hash_arrays import HashArray
from pulseloom.llm.kneser_ney import FIRST_WORD, Lexicon, ShardScorer, TokenizedTexts
from pulseloom.llm.quality import (
    COUNT_COLUMNS,
    QualityRules,
    fit_models,
    evaluate_quality,
)
from tests.llm.support import documents, make_prose, records, values


def reference_counts(text):
    words = text.encode().split()
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    word_chars = sum(len(word.decode()) for word in words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return [
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def reference_perplexities(texts, order):
    tokenized = [TokenizedTexts([text.encode()]) for text in texts]
    vocabulary = {
        word
        for word, n in Counter(h for doc in tokenized for h in doc.hashes).items()
        if n >= 5
    }
    ngrams = []
    for doc in tokenized:
        tokens = [
            h if h in vocabulary else ("shape", s)
            for h, s in zip(doc.hashes, doc.shapes)
        ]
        padded = [None] * (order - 1) + tokens + [None]
        ngrams.append([tuple(padded[i : i + order]) for i in range(len(tokens) + 1)])
    counts = {order: Counter(gram for grams in ngrams for gram in grams)}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])

    discounts = {}
    counts_by_context = defaultdict(list)
    for n, ngram_counts in counts.items():
        count_of_counts = Counter(ngram_counts.values())
        discounts[n] = [0, *kneser_ney.FALLBACK_DISCOUNTS]
        for k in (k for k in (1, 2, 3) if count_of_counts[k] and count_of_counts[1]):
            y = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
            estimate = k - (k + 1) * y * count_of_counts[k + 1] / count_of_counts[k]
            discounts[n][k] = estimate if 0 < estimate < k else discounts[n][k]
        for gram, count in ngram_counts.items():
            counts_by_context[gram[:-1]].append(count)

    @cache
    def get_backoff_mass_and_total(context):
        context_counts = counts_by_context[context]
        discount = discounts[len(context) + 1]
        return sum(discount[min(c, 3)] for c in context_counts), sum(context_counts)

    def probability(gram):
        if not gram:
            return 1 / (len(vocabulary) + 256)
        count = counts[len(gram)][gram]
        discount = discounts[len(gram)]
        backoff_mass, total = get_backoff_mass_and_total(gram[:-1])
        return (
            count - discount[min(count, 3)] + backoff_mass * probability(gram[1:])
        ) / total

    return [
        math.exp(-np.mean([math.log(probability(g)) for g in grams]))
        for grams in ngrams
    ]


def build_lexicon(models):
    return Lexicon(HashArray.of(models.arrays.toArrow().to_batches()), models.order)


def test_numpy_xxhash64_matches_spark(spark):
    keys = (
        spark.range(-5, 2**62, 2**56)
        .select("id", F.xxhash64("id").alias("hash"))
        .toArrow()
    )
    assert (
        hash_arrays.xxhash64(keys["id"].to_numpy()).tolist() == keys["hash"].to_pylist()
    )


def test_each_distinct_word_is_hashed_once(monkeypatch):
    hash_calls = Counter()

    def counting_hash(word):
        hash_calls[word] += 1
        return xxh3_64_intdigest(word)

    for module in (batches, kneser_ney):
        monkeypatch.setattr(module, "xxh3_64_intdigest", counting_hash)
    texts = [make_prose(seed).encode() for seed in range(20)]
    words = b" ".join(texts).split()
    assert TokenizedTexts(texts).hashes.tolist() == list(map(xxh3_64_intdigest, words))
    assert hash_calls == Counter(set(words))


def test_tokenizer_splits_on_ascii_whitespace_and_text_boundaries():
    # Synthetic edge-case byte strings.
    texts = [
        b"",
        b" \t",
        bytes(range(256)),
        b"a",
        b"B\x0b\x0c1. \r\n",
        b"",
        b" \xc2\xa0a a",
        b"",
    ]
    tokenized = TokenizedTexts(texts)
    expected_words = [text.split() for text in texts]
    assert tokenized.hashes.tolist() == [
        xxh3_64_intdigest(word) for words in expected_words for word in words
    ]
    assert tokenized.text_no.tolist() == [
        i for i, words in enumerate(expected_words) for _ in words
    ]
    assert tokenized.per_text().tolist() == list(map(len, expected_words))
    assert tokenized.shapes.tolist() == [128, 128, 255, 1, 2, 12, 65, 1]


@pytest.mark.parametrize("n", [1, 2, 3])
@pytest.mark.parametrize("largest", [9, 2**26 - 1, 2**27 - 1, 2**31 - 1])
def test_ngrams_are_sorted_and_counted_for_any_vocabulary_size(n, largest):
    grams = np.random.default_rng(0).choice([0, 1, largest - 1, largest], (2_000, n))
    sorted_indices = np.argsort(kneser_ney._keys(grams), kind="stable")
    assert np.array_equal(kneser_ney._argsort_by_key(grams), sorted_indices)
    distinct, counts = kneser_ney._distinct(grams)
    expected = Counter(map(tuple, grams[sorted_indices]))
    assert list(zip(map(tuple, distinct), counts)) == list(expected.items())


@pytest.mark.parametrize(("order", "broadcast_entries"), [(3, 10**6), (2, 0)])
def test_perplexity_matches_modified_kneser_ney(
    spark, monkeypatch, order, broadcast_entries
):
    monkeypatch.setattr(hash_arrays, "BROADCAST_ENTRIES", broadcast_entries)
    monkeypatch.setattr(hash_arrays, "SLICE_BYTES", 10_000)
    monkeypatch.setattr(kneser_ney, "COUNTS_PER_TASK", 300)
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_TASK", 30)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 300)
    english_texts = [make_prose(n) for n in range(40)]
    other_texts = [make_prose(n).replace("t", "z") for n in range(15)]
    languages = ["en"] * 40 + [None] * 15 + ["without prose"]
    docs = documents(spark, [*english_texts, *other_texts, "few words"], lang=languages)
    actual = values(evaluate_quality(docs, QualityRules(order=order)), "perplexity")
    expected = [
        *reference_perplexities(english_texts, order),
        *reference_perplexities(other_texts, order),
        256,
    ]
    assert actual == pytest.approx(expected, rel=1e-5)


def test_probabilities_sum_to_one_for_every_context(spark):
    texts = [make_prose(n) for n in range(30)]
    models = fit_models(documents(spark, texts))
    lexicon, (shard,) = build_lexicon(models), models.shards.collect()
    scorer = ShardScorer(shard.block, lexicon.smoothing)
    tokens = np.arange(lexicon.n_tokens)
    for context in tokens:
        grams = np.column_stack([np.full(len(tokens), context), tokens])
        assert scorer.probabilities(grams, lexicon.unigrams).sum() == pytest.approx(
            1, 1e-5
        )


def test_vocabulary_includes_every_word_seen_five_times(spark):
    words = np.random.default_rng(0).permutation(
        [f"w{number}" for number in range(70_000)] * 5
    )
    texts = [" ".join(row) for row in words.reshape(100, -1)]
    docs = documents(spark, texts)
    models = fit_models(docs)
    actual = values(evaluate_quality(docs, models=models), "perplexity")
    assert actual == pytest.approx(reference_perplexities(texts, 2), rel=1e-5)
    assert build_lexicon(models).n_tokens == FIRST_WORD + 70_000


def test_shard_lookups_are_batched_across_texts(spark, monkeypatch, tmp_path):
    original_lookup = kneser_ney._answer

    def counting_lookup(requests, shard):
        responses = original_lookup(requests, shard)
        with open(tmp_path / "rows", "a") as log:
            log.write(f"{len(responses)}\n")
        return responses

    monkeypatch.setattr(kneser_ney, "_answer", counting_lookup)
    monkeypatch.setattr(kneser_ney, "TOKENS_PER_SHARD", 2_000)
    texts = [make_prose(seed) for seed in range(200)]
    actual = values(evaluate_quality(documents(spark, texts)), "perplexity")
    assert actual == pytest.approx(reference_perplexities(texts, 2), rel=1e-5)
    assert sum(map(int, (tmp_path / "rows").read_text().split())) < len(texts)


def test_identical_partitions_get_identical_scores(spark):
    texts = [make_prose(seed) for seed in range(30)]
    docs = documents(spark, texts).coalesce(2)
    actual = values(evaluate_quality(docs.union(docs)), "perplexity")
    assert actual == pytest.approx(
        np.repeat(reference_perplexities(texts, 2), 2), rel=1e-5
    )


def test_packing_is_lossless_and_compresses_sorted_rows():
    rng = np.random.default_rng(0)
    grams = np.unique(rng.integers(0, 1_000, (100_000, 2)), axis=0)
    boundary_rows = rng.choice([-(2**63), -1, 0, 2**63 - 1], (500, 3))
    for rows in (grams, grams[:1], grams[:0], boundary_rows):
        assert np.array_equal(
            kneser_ney._unpack_rows(kneser_ney._pack_rows(rows), rows.shape[1]), rows
        )
    assert len(kneser_ney._pack_rows(grams)) < 0.8 * len(grams)


def test_fit_models_cleans_up_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(name) for name in disk_manager.localDirsString()]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    files_before = list_shuffle_files()
    models = fit_models(documents(spark, [make_prose(seed) for seed in range(30)]))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert models.shards.count() == 1


def test_reports_each_rejection_reason(spark):
    # Synthetic, deliberately low-quality texts.
    reason_by_text = {
        make_prose(1, 49): "too_short",
        make_prose(2, 30) + " buy it now" * 11: "repetitive",
        " | ".join(
            word for word in make_prose(3).split() if len(word) > 4
        ): "high_perplexity",
        make_prose(4).upper(): "high_perplexity",
        " ".join(f"tag{'x' * number}" for number in range(100)): "low_perplexity",
    }
    texts = [
        *reason_by_text,
        *(make_prose(seed) for seed in range(10, 60)),
        make_prose(5).upper(),
    ]
    docs = documents(spark, texts, lang=["en"] * (len(texts) - 1) + ["xx"])
    reasons = values(evaluate_quality(docs), "reason")
    assert reasons == [*reason_by_text.values(), *[None] * 50, "no_prose_in_language"]


def test_frequent_duplicates_are_kept_and_do_not_widen_perplexity_bounds(spark):
    texts = [make_prose(0, 60)] * 150 + [make_prose(seed, 60) for seed in range(1, 301)]
    rows = records(evaluate_quality(documents(spark, texts)))
    assert all(row["kept"] for row in rows)
    deduped_rows = records(evaluate_quality(documents(spark, texts[149:])))
    for name in ("min_perplexity", "perplexity", "max_perplexity"):
        assert rows[0][name] == pytest.approx(deduped_rows[0][name])


def test_default_rules_reject_random_letters_but_not_near_duplicates(spark, corpus):
    rng = random.Random(0)

    def inject_random_words(text, noise_rate):
        noise = ("".join(rng.choices(ascii_lowercase, k=7)) for _ in text)
        return " ".join(
            next(noise) if rng.random() < noise_rate else word for word in text.split()
        )

    english_texts = [row["text"] for row in corpus.values() if row["lang"] == "en"]
    clean_texts = [
        text
        for text in english_texts
        if len(text.split()) > 200 and not set(text) & set("|#!")
    ]
    # Synthetic corrupted texts and near-duplicates.
    corrupted_texts = [inject_random_words(text, 0.7) for text in clean_texts[:10]]
    near_duplicates = [inject_random_words(clean_texts[10], 0.02) for _ in range(30)]
    docs = documents(spark, [*corrupted_texts, *near_duplicates, *english_texts])
    assert (
        values(evaluate_quality(docs), "reason")[:40]
        == ["low_perplexity"] * 10 + [None] * 30
    )


def test_corpus_counts_match_reference_and_decisions_match_labels(
    spark, corpus_dir, corpus
):
    rows = {
        row["doc_id"]: row for row in records(queries.quality_filter(spark, corpus_dir))
    }
    for doc_id, document in corpus.items():
        assert [rows[doc_id][name] for name in COUNT_COLUMNS] == reference_counts(
            document["text"]
        )
    labels = pq.read_table(f"{corpus_dir}/labels.parquet").to_pylist()
    label_matches = [
        rows[label["doc_id"]]["kept"] == label["quality"]
        for label in labels
        if rows[label["doc_id"]]["reason"] != "too_short"
    ]
    assert np.mean(label_matches) >= 0.98
