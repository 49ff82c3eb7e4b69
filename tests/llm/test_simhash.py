import random

import pytest

from hubward.llm import queries
from hubward.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    near_duplicate_groups,
)
from hubward.operators.components import component_roots
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    documents_from_texts,
    edge_case_documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def collect_unsigned_groups(groups_df):
    return [
        (doc_id, fingerprint % 2**64, leader_id)
        for doc_id, fingerprint, leader_id in groups_df.collect()
    ]


def generate_near_duplicates(count):
    words = generate_prose(5, 1500).split(" ")
    rng = random.Random(0)
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        yield " ".join(words)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_edges_yield_same_components_as_all_pairs_comparison(spark, max_distance):
    rng = random.Random(max_distance)
    fingerprints = [0, -1, -(2**63)]
    for _ in range(120):
        bits = rng.sample(
            [-(2**63), *(1 << bit for bit in range(0, 63, 4))], rng.randint(1, 5)
        )
        fingerprints.append(rng.choice(fingerprints) ^ sum(bits))
    df = documents(
        spark, [(value,) for value in set(fingerprints)], schema="fingerprint BIGINT"
    )
    edges_df = build_fingerprint_edges(df, max_distance)
    assert all(hamming_distance(*edge) <= max_distance for edge in edges_df.collect())
    components = brute_force.connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= max_distance
    )
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_rows_equal(component_roots(edges_df), expected)


def test_query_matches_brute_force(spark, corpus_folder, texts):
    expected = [
        (i, f"{fingerprint:016x}", leader_id)
        for i, fingerprint, leader_id in brute_force.simhash_groups(texts.items())
    ]
    assert_rows_equal(queries.simhash_groups(spark, corpus_folder), expected)


def test_transitive_matches_and_skewed_groups_without_broadcast(spark, limits):
    limits(COLLECT_VALUES=4, HOT_KEY_ROWS=20)
    texts = [
        *generate_near_duplicates(40),
        *[generate_prose(6, 30)] * 150,
        *(generate_prose(seed, 30) for seed in range(7, 40)),
    ]
    expected = list(brute_force.simhash_groups(enumerate(texts)))
    assert any(
        hamming_distance(fingerprint, expected[leader_id][1]) > 2
        for _, fingerprint, leader_id in expected
    )
    assert_rows_equal(
        collect_unsigned_groups(
            near_duplicate_groups(documents_from_texts(spark, texts))
        ),
        expected,
    )


def test_handles_edge_case_rows(spark):
    rows = [*edge_case_documents(), (None, generate_prose(8, 50))]
    df = with_conflicting_columns(documents(spark, rows), "fingerprint", "leader")
    expected = list(brute_force.simhash_groups(rows))
    assert_rows_equal(collect_unsigned_groups(near_duplicate_groups(df)), expected)
    assert near_duplicate_groups(df.limit(0)).collect() == []

    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    actual = [
        (row.doc_id, brute_force.simhash(row.text)) for row in deduplicated_df.collect()
    ]
    assert_rows_equal(
        actual, {(leader_id, fingerprint) for _, fingerprint, leader_id in expected}
    )
