"""Test periodic run detection and the underlying grammar compression. All texts are synthetic."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isobeat.llm.kernels import repetitions
from isobeat.llm.kernels.grammar import Grammar, dense_ids
from isobeat.llm.kernels.repetitions import RunRules, describe_texts
from isobeat.llm.periodic_runs import find_periodic_runs
from isobeat.llm.queries import read_table, compute_run_digests
from isobeat.llm.text import WORD_PATTERN
from tests.llm.brute_force import collapse_runs, periodic_runs, summarize_runs
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.support import get_physical_plan, collect_rows

NESTED_REPEATS = st.recursive(
    st.lists(st.sampled_from("abcA"), max_size=4),
    lambda children: st.builds(
        lambda parts, repeats: sum(parts, []) * repeats,
        st.lists(children, max_size=3),
        st.integers(1, 5),
    ),
    max_leaves=8,
)


def assert_runs_match_reference(word_lists, rules=RunRules()):
    actual = describe_texts(
        pa.array([" ".join(words) for words in word_lists]), rules
    ).to_pylist()
    for words, row in zip(word_lists, actual, strict=True):
        runs = periodic_runs(words, rules.min_words, rules.min_repeats)
        assert [tuple(run.values()) for run in row["runs"]] == runs
        assert (row["n_words"], row["collapsed"]) == (
            len(words),
            collapse_runs(words, runs),
        )


def build_grammar(words):
    ids = dense_ids(pa.array(words, pa.string()))
    return ids.tolist(), Grammar(ids, np.array([0, len(ids)]))


def replace_pair(symbols, pair, symbol):
    replaced = []
    for current in symbols:
        if replaced and (replaced[-1], current) == pair:
            replaced[-1] = symbol
        else:
            replaced.append(current)
    return replaced


@settings(max_examples=300, deadline=None)
@given(
    st.lists(NESTED_REPEATS, min_size=1, max_size=4),
    st.integers(0, 9),
    st.integers(4, 6),
)
def test_nested_and_overlapping_runs_match_brute_force(
    word_lists, min_words, min_repeats
):
    assert_runs_match_reference(word_lists, RunRules(min_words, min_repeats))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from("abc"), max_size=60))
def test_grammar_rules_match_greedy_pair_replacement(words):
    symbols, grammar = build_grammar(words)
    rule_pairs = map(tuple, grammar.halves[: grammar.repeated].tolist())
    unused_rules = {
        pair: grammar.terminals + rule for rule, pair in enumerate(rule_pairs)
    }
    while True:
        savings = {
            p: len(symbols) - len(replace_pair(symbols, p, -1))
            for p in pairwise(symbols)
        }
        max_savings = max(savings.values(), default=0)
        if max_savings < 2:
            break
        pair = next(pair for pair in unused_rules if savings.get(pair) == max_savings)
        symbols = replace_pair(symbols, pair, unused_rules.pop(pair))
    assert not unused_rules


def test_repeated_passage_shares_rules_and_reports_every_run():
    passage = [*generate_text(1, 30, 10**6).split(), *["ha"] * 7, "end"]
    words = [word for copy in range(200) for word in (*passage, f"gap{copy}")]
    assert build_grammar(words)[1].rules < len(passage)
    assert len(periodic_runs(words)) == 200
    assert_runs_match_reference([words])


def test_handles_adversarial_texts_and_hash_collisions(monkeypatch):
    morphic = ["a"]
    for _ in range(5):
        morphic = [new for old in morphic for new in {"a": "aaaab", "b": "a"}[old]]
    thue_morse = [str(position.bit_count() % 2) for position in range(8192)]
    growing_runs = [
        word for run_length in range(60) for word in ["a"] * run_length + ["b"]
    ]
    assert_runs_match_reference(
        [morphic, thue_morse, thue_morse[:1024] * 5, growing_runs]
    )
    monkeypatch.setattr(repetitions, "HASH_BASE", np.uint64(0))
    monkeypatch.setattr(repetitions, "RULE_WORDS_AT_ONCE", 500)
    assert_runs_match_reference(
        [morphic[:900], thue_morse[:64] * 9, growing_runs[:500]]
    )


def test_million_identical_words_form_single_run():
    (result,) = describe_texts(pa.array(["go " * 10**6]), RunRules()).to_pylist()
    assert result["runs"] == [{"start": 0, "length": 10**6, "period": 1}]
    assert result["collapsed"] == "go"


def test_rejects_min_repeats_below_four():
    with pytest.raises(ValueError, match="four repeats"):
        RunRules(min_repeats=3)


def test_preserves_edge_case_columns_and_handles_empty_input(odd_docs, no_docs):
    actual = find_periodic_runs(odd_docs.selectExpr("*", "'theirs' AS runs"))
    assert_extra_columns_preserved(actual)
    expected = Counter()
    for doc_id, text, _ in EDGE_CASE_ROWS:
        words = re.findall(WORD_PATTERN, text or "")
        expected[doc_id, len(words), collapse_runs(words, periodic_runs(words))] += 1
    assert Counter(collect_rows(actual, "doc_id", "n_words", "collapsed")) == expected
    assert (
        find_periodic_runs(no_docs).count() == compute_run_digests(no_docs).count() == 0
    )


def test_run_digests_break_exponent_ties_by_earliest_start(spark):
    texts = [
        "a b " * 6 + "c " * 6,
        "x " * 6 + "y z " * 6 + "y",
        "A a A a a a",
        "",
        None,
    ]
    report = compute_run_digests(
        documents(spark, [(*row, None) for row in enumerate(texts)])
    )
    assert collect_rows(
        report, "doc_id", "start", "length", "period", "exponent_milli"
    )[:3] == [
        (0, 0, 12, 2, 6000),
        (1, 6, 13, 2, 6500),
        (2, None, None, None, None),
    ]
    assert [row[1:8] for row in collect_rows(report)] == [
        summarize_runs((t or "").split()) for t in texts
    ]


def test_run_digests_match_brute_force_and_evaluate_udf_once(
    spark, sample_dir, sample_rows
):
    report = compute_run_digests(read_table(spark, sample_dir, "documents"))
    assert get_physical_plan(report).count("describe(") == 1
    assert {row[0]: row[1:8] for row in report.collect()} == {
        row["doc_id"]: summarize_runs(re.findall(WORD_PATTERN, row["text"] or ""))
        for row in sample_rows("documents")
    }
