"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa

FUNCTION_WORDS = "the of and to in a is that it was for on".split()
SYLLABLES = "ka lo mi ne su ta vo ri pé du".split()


def make_prose(seed, n_words=120, words_per_line=30):
    """Generate random sentences that mix function words with rare, invented words."""
    rng, words = random.Random(seed), []
    for position in range(1, n_words + 1):
        rare_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.4 else rare_word
        words.append(word + (".\n" if position % words_per_line == 0 else " "))
    return "".join(words).strip()


def documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame with three partitions; IDs default to 0, 1, 2 and so on."""
    arrays = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(["en"] * len(texts), pa.string()),
        "source": pa.array(["web"] * len(texts), pa.string()),
    }
    arrays |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays)).repartition(3)


def records(df, sort_key="doc_id"):
    """Collect rows as dictionaries, ordered by `sort_key` with nulls last."""
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[sort_key] is None, row[sort_key] or 0),
    )


def values(df, column):
    """Collect the values of one column, ordered by `doc_id`."""
    return [row[column] for row in records(df)]
