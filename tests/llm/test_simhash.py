"""Test SimHash fingerprints, edges and connected components against reference implementations."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from pulseloom.llm import queries, simhash
from pulseloom.llm.components import connected_components
from tests.llm.support import documents, make_prose, records, values
from tests.support import make_df, to_tuples


def reference_fingerprint(text):
    words = text.encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def reference_connected_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
            b, frozenset([b])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "ONE two", "a b c d", "É é x\x1cy z", "a b c " * 22_000]
)
def test_fingerprints_match_reference(text):
    assert simhash.compute_fingerprint(text.encode(), 3) == reference_fingerprint(text)


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (5, 4)])
def test_index_preserves_connectivity_with_skewed_buckets(
    spark, monkeypatch, max_distance, segments
):
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_TILE", 4)
    rng = random.Random(segments)
    fingerprints = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))}
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(
            range(rng.choice([32, 64])), rng.randint(1, max_distance + 2)
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = [fp - 2**64 * (fp >= 2**63) for fp in fingerprints]
    fingerprints_df = make_df(
        spark, [(fp,) for fp in signed_fingerprints], "fingerprint bigint"
    )
    edges = to_tuples(
        simhash.link_fingerprints(fingerprints_df, max_distance, segments)
    )
    expected_edges = [
        pair
        for pair in combinations(signed_fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert reference_connected_components(edges) == reference_connected_components(
        expected_edges
    )


def test_connected_components_of_chains_and_stars_over_multiple_iterations(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(150)] + [(-1, -n) for n in range(2, 100)]
    edges += [(rng.randrange(200, 300), rng.randrange(300, 400)) for _ in range(120)]
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assignments = to_tuples(
        connected_components(make_df(isolated_session, edges, "a bigint, b bigint"), 60)
    )
    components = {
        frozenset(n for n, r in assignments if r == root) for _, root in assignments
    }
    assert components == reference_connected_components(edges) and len(
        assignments
    ) == sum(map(len, components))


def test_corpus_components_match_all_pairs_comparison(spark, corpus_dir, corpus):
    rows = records(queries.simhash_near_dedup(spark, corpus_dir))
    fingerprints = {row["doc_id"]: int(row["fingerprint"], 16) for row in rows}
    assert all(
        fingerprints[id_] == reference_fingerprint(corpus[id_]["text"])
        for id_ in list(corpus)[::20]
    )
    expected_edges = [
        (a, b)
        for a, b in combinations(corpus, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    component_ids = {
        node: min(component)
        for component in reference_connected_components(expected_edges)
        for node in component
    }
    assert component_ids and all(len(row["fingerprint"]) == 16 for row in rows)
    assert [row["component_id"] for row in rows] == [
        component_ids.get(id_, id_) for id_ in sorted(corpus)
    ]


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    long_text = make_prose(1, 3_000)
    texts = [
        long_text,
        long_text + " more",
        long_text.replace("the", "THE"),
        make_prose(2),
        make_prose(2),
        None,
        "",
    ]
    deduped_df = simhash.drop_near_duplicates(
        documents(spark, texts, ids=[4, 2, None, 7, 7, 9, 8])
    )
    assert values(deduped_df, "doc_id") == [2, 7, 8]
