"""Test the n-gram automaton against the recursive reference model."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from isobeat.llm import ngram_routing
from isobeat.llm.kernels.automaton import END, Automaton, SmoothingConfig, count_grams
from isobeat.llm.kernels.varints import pack, unpack
from isobeat.llm.language_model import score_documents
from isobeat.llm.queries import language_model_scores
from isobeat.storage.scratch import materialize
from tests.llm.brute_force import NgramModel
from tests.llm.odd_corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import collect_rows

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@given(st.lists(st.integers(0, 2**63 - 1)))
def test_varints_round_trip(values):
    bounds = np.array([0, len(values) // 2, len(values)])
    assert unpack(pack(np.array(values, np.int64), bounds)).tolist() == values


def test_transition_probabilities_sum_to_one_for_every_state():
    oov_id = 6
    tokens = np.array(
        [*np.random.default_rng(1).integers(0, oov_id, 300), END, oov_id, END]
    )
    levels = count_grams(tokens, np.arange(len(tokens)) <= 300, order=4)
    automaton = Automaton(levels, 301 + oov_id + 1, SmoothingConfig())
    assert len(automaton.failures) > 100
    for state in range(len(automaton.failures)):
        _, log_probs = automaton.follow(
            np.full(oov_id + 1, state), np.arange(oov_id + 1)
        )
        assert (10**log_probs).sum() == pytest.approx(1)


def test_query_matches_reference_and_outperforms_unigram_baseline(
    spark, sample_dir, sample_rows
):
    docs = sorted((row["doc_id"], row["text"]) for row in sample_rows("documents"))
    held_out = {
        doc_id for doc_id, _ in docs if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    model = NgramModel(
        [text for n, text in docs if n not in held_out], 2, SmoothingConfig()
    )
    expected = [(n, n in held_out, model.size, *model.scores(text)) for n, text in docs]
    result_df = language_model_scores(spark, sample_dir)
    actual = np.array(
        collect_rows(result_df, "doc_id", "held_out", "train_tokens", *SCORE_COLUMNS)
    )
    np.testing.assert_allclose(actual, expected, rtol=1e-10)
    base_score, score = actual[actual[:, 1] == 1, -2:].sum(axis=0)
    assert score > base_score


@pytest.mark.parametrize(
    "order, fan_out", [(1, 64), (2, 64), (3, 64), (5, 64), (1, 2), (3, 3)]
)
def test_scores_are_independent_of_partitioning_and_routing(
    spark, order, fan_out, monkeypatch
):
    monkeypatch.setattr(ngram_routing, "GRAMS_PER_SHARD", 500 if fan_out > 2 else 50)
    monkeypatch.setattr(ngram_routing, "FAN_OUT", fan_out)
    texts = [generate_text(n, n * n % 700, vocabulary=8 + n) for n in range(40)]
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    model = NgramModel(texts[:30], order, SmoothingConfig(2.0, 0.5))
    scored_df = score_documents(
        docs, col("doc_id") < 30, order, model.smoothing, block_bytes=3000
    )
    expected = [(n, *model.scores(text)) for n, text in enumerate(texts)]
    np.testing.assert_allclose(
        collect_rows(scored_df, "doc_id", *SCORE_COLUMNS), expected, rtol=1e-10
    )


@given(st.integers(0, 10**14))
def test_route_covers_required_shards_in_minimum_hops(n_grams):
    route = ngram_routing.plan_route(n_grams)
    n_shards = n_grams // ngram_routing.GRAMS_PER_SHARD + 1
    assert (
        max(route) <= ngram_routing.FAN_OUT
        and n_shards <= np.prod(route) <= 1.1 * n_shards
    )
    assert len(route) == 1 or ngram_routing.FAN_OUT ** (len(route) - 1) < n_shards


def test_rows_per_hop_are_bounded_by_blocks_times_fan_out(spark, monkeypatch):
    n_blocks, fan_out, row_counts = 64, 4, []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(ngram_routing, "GRAMS_PER_SHARD", 310)
    monkeypatch.setattr(ngram_routing, "FAN_OUT", fan_out)
    monkeypatch.setattr(ngram_routing, "materialize", materialize_and_count)
    texts = [" ".join(f"w{n}x{i}" for i in range(300)) for n in range(n_blocks)]
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    scored_df = score_documents(docs, lit(True), order=1, block_bytes=1)
    assert set(collect_rows(scored_df, "n_known")) == {(301,)}
    assert len(row_counts) == 4 and max(row_counts) <= n_blocks * fan_out


def test_counts_and_scores_every_edge_case_row(odd_docs):
    model = NgramModel(
        [text for n, text, _ in EDGE_CASE_ROWS if n not in (None, 9)],
        3,
        SmoothingConfig(),
    )
    scored_df = score_documents(odd_docs, col("doc_id") != 9, order=3)
    assert collect_rows(scored_df, "doc_id") == collect_rows(odd_docs, "doc_id")
    expected = sorted(model.scores(text) for _, text, _ in EDGE_CASE_ROWS)
    np.testing.assert_allclose(
        collect_rows(scored_df, *SCORE_COLUMNS), expected, rtol=1e-10
    )


def test_handles_empty_corpus_or_training_set(odd_docs, no_docs):
    assert score_documents(no_docs, lit(True)).count() == 0
    scored_df = score_documents(odd_docs, lit(False))
    assert set(collect_rows(scored_df, "n_known", "train_tokens", "score")) == {
        (0, 0, 0.0)
    }
