"""Test source mixing targets against iterative reallocation, and the rounding guarantees."""

import math
import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, permutations

import pytest

from isobeat.llm.mixing import MixConfig, cyclic_weights, mix_sources, plan_mix
from isobeat.llm.queries import source_mix
from tests.llm.brute_force import enumerate_pivotal_outcomes
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
)
from tests.support import collect_rows, create_df


def compute_expected_targets(sizes, weights):
    targets, remaining = {}, sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        scale = remaining / sum(weights[source] for source in uncapped)
        capped = {
            s: 3 * sizes[s] for s in uncapped if weights[s] * scale > 3 * sizes[s]
        }
        targets |= capped or {source: weights[source] * scale for source in uncapped}
        remaining -= sum(capped.values())
    return targets


def assert_targets_are_met(plan, weights):
    by_source = {
        source: [row for row in plan if row.source == source] for source in weights
    }
    sizes = {
        source: sum(row.size for row in rows) for source, rows in by_source.items()
    }
    for source, target in compute_expected_targets(sizes, weights).items():
        rows = by_source[source]
        assert {(row.source_size, round(row.target, 4)) for row in rows} == {
            (sizes[source], round(target, 4))
        }
        sampled_size = sum(row.copies * row.size for row in rows)
        assert abs(sampled_size - target) < max(1, *(row.size for row in rows))
        for row in rows:
            epochs = target / sizes[source] if row.size else 0
            assert math.floor(epochs) <= row.copies <= min(math.ceil(epochs), 3)


def test_source_mix_meets_targets_and_is_deterministic(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    assert_targets_are_met(
        plan, dict(zip(sorted({row.source for row in plan}), cycle([5, 2, 1])))
    )
    assert all(row.taken == row.copies * row.size for row in plan)
    assert sorted(source_mix(spark, sample_dir).collect()) == sorted(plan)


def test_meets_targets_with_cascading_caps_and_deep_tree(spark, monkeypatch):
    monkeypatch.setattr("isobeat.llm.mixing.FAN_IN", 6)
    rng = random.Random(4)
    sources = ["a"] * 5 + ["b"] * 330 + ["c"] * 3000 + ["d"] * 700 + [None] * 900
    rows = [
        (n, "w " * rng.choice([1, 2, 30]), source) for n, source in enumerate(sources)
    ]
    docs = documents(spark, rows)
    plan = plan_mix(docs, cyclic_weights(docs, (5, 2, 1))).collect()
    assert_targets_are_met(plan, {"a": 5, "b": 2, "c": 1, "d": 5, None: 2})
    assert {row.copies for row in plan if row.source in ("a", "b", "d")} == {3}


def test_inclusion_probability_is_independent_of_document_length(spark):
    # Use many small sources to simulate repeated runs.
    rows = [(n, "w " * (1, 4, 40)[n % 3], str(n // 6)) for n in range(12_000)]
    docs = documents(spark, rows)
    plan = plan_mix(docs, cyclic_weights(docs, [1]), MixConfig(share=0.3))
    inclusion_rates = dict(collect_rows(plan.groupBy("size").avg("copies")))
    assert inclusion_rates == pytest.approx({1: 0.3, 4: 0.3, 40: 0.3}, abs=0.025)


def test_outcome_distribution_matches_pivotal_sampling(spark):
    sizes, num_sources = (2, 3, 5), 6000
    rows = [(n, "w " * sizes[n % 3], str(n // 3)) for n in range(3 * num_sources)]
    docs = documents(spark, rows)
    sampled = defaultdict(frozenset)
    for row in plan_mix(
        docs, cyclic_weights(docs, [1]), MixConfig(share=0.4)
    ).collect():
        sampled[row.source] |= {row.size} if row.copies else set()
    actual = {
        outcome: count / num_sources
        for outcome, count in Counter(sampled.values()).items()
    }
    expected = Counter()
    for order in permutations(sizes):
        for outcome, probability in enumerate_pivotal_outcomes(
            [(size, Fraction(2, 5) * size) for size in order]
        ):
            expected[outcome] += float(probability) / 6
    assert actual == pytest.approx(dict(+expected), abs=0.02)


def test_edge_case_rows_are_sampled_as_planned(odd_docs):
    weights = cyclic_weights(odd_docs, (5, 2, 1))
    expected_weights = {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
    assert dict(collect_rows(weights)) == expected_weights
    plan = plan_mix(odd_docs, weights).collect()
    assert len(plan) == len(EDGE_CASE_ROWS)
    assert_targets_are_met(plan, expected_weights)

    mixed = mix_sources(odd_docs.repartition(3), weights)
    planned = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert Counter(collect_rows(mixed, "doc_id", "source")) == planned
    assert mixed.columns == odd_docs.columns
    assert_extra_columns_preserved(mixed)


def test_excludes_sources_with_zero_null_or_missing_weight(spark):
    docs = documents(spark, [(n, "one two", source) for n, source in enumerate("abcd")])
    weights = create_df(
        spark, [("a", 1), ("b", 0), ("c", None)], "source string, weight int"
    )
    assert collect_rows(mix_sources(docs, weights), "source") == [("a",)] * 3


def test_empty_input_returns_no_rows(no_docs):
    assert mix_sources(no_docs, cyclic_weights(no_docs, [1])).count() == 0
