"""Test SimHash fingerprints and connected components against an all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from isobeat.llm.kernels.fingerprints import find_spanning_edges
from isobeat.llm.queries import simhash_components
from isobeat.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.brute_force import (
    find_connected_components,
    find_near_duplicate_pairs,
    simhash,
)
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import collect_rows, create_df


def compute_expected_groups(docs):
    """Return each document's ID, its fingerprint and the minimum ID in its component."""
    fingerprints = [simhash(text) for _, text in docs]
    roots = find_connected_components(find_near_duplicate_pairs(fingerprints, 3))
    ids_by_root = {}
    for (doc_id, _), fp in zip(docs, fingerprints):
        ids_by_root.setdefault(roots.get(fp, fp), set()).add(doc_id)
    return [
        (doc_id, fp, min(ids_by_root[roots.get(fp, fp)] - {None}, default=None))
        for (doc_id, _), fp in zip(docs, fingerprints)
    ]


def test_simhash_components_match_brute_force(spark, sample_dir, sample_rows):
    docs = sorted((row["doc_id"], row["text"]) for row in sample_rows("documents"))
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in compute_expected_groups(docs)
    ]
    actual = simhash_components(spark, sample_dir)
    assert collect_rows(actual, "doc_id", "fingerprint", "component_id") == expected


def test_near_duplicates_are_grouped_transitively(spark):
    words = generate_text(1, 2300, 5000).split()
    docs = [(n, " ".join(words[n : n + 2000])) for n in range(0, 300, 3)]
    actual = find_near_duplicates(documents(spark, [(*doc, None) for doc in docs]))
    expected = compute_expected_groups(docs)
    assert collect_rows(actual, "doc_id", "component_id") == [
        (n, min_id) for n, _, min_id in expected
    ]
    assert (
        max(
            (fp ^ expected[0][1]).bit_count()
            for _, fp, min_id in expected
            if min_id == 0
        )
        > 3
    )


def test_dense_bucket_emits_one_edge_per_non_root_member():
    bucket = [1 << i | 1 << j for i in range(60) for j in range(i + 1)]
    members, roots = find_spanning_edges(pa.array([bucket, bucket[::-1]]), 3)
    assert sorted(members) == sorted(bucket)[1:] and set(roots) == {1}


@pytest.mark.parametrize(
    "distance, bucket_size", [(3, 256), (3, 12), (1, 256), (4, 30)]
)
def test_skewed_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng = random.Random(distance)
    fingerprints = {0, -1, 2**63 - 1, -(2**63)}
    for bit_positions in (range(64), range(64), range(32), range(32, 63)):
        centre = rng.getrandbits(64)
        for _ in range(300):
            flipped_bits = rng.sample(bit_positions, rng.randint(0, 7))
            fingerprints.add((centre ^ sum(1 << bit for bit in flipped_bits)) - 2**63)
    df = create_df(spark, zip(fingerprints), "fingerprint long")
    edges = collect_rows(find_near_duplicate_edges(df, distance, bucket_size))
    assert find_connected_components(edges) == find_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_deduplicates_edge_case_rows_to_one_per_component(odd_docs):
    expected = compute_expected_groups([row[:2] for row in EDGE_CASE_ROWS])
    rows = find_near_duplicates(odd_docs).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduplicated = drop_near_duplicates(odd_docs)
    assert [row[0] for row in collect_rows(deduplicated, "doc_id")] == [
        None,
        -5,
        1,
        3,
        4,
        5,
        8,
        10,
        11,
        11,
    ]
    assert deduplicated.columns == odd_docs.columns
    assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).count() == 0
