"""Test the multi-pattern search against a brute-force sliding-window search."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.lib.stride_tricks import sliding_window_view

from isobeat.llm.decontamination import drop_contaminated, find_overlap
from isobeat.llm.definitions import BENCHMARK_OVERLAP_SQL
from isobeat.llm.kernels.wu_manber import Matcher, PatternTable
from isobeat.llm.queries import benchmark_overlap
from tests.llm.brute_force import overlap
from tests.llm.odd_corpus import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    tally,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows, create_df

BENCHMARK_SCHEMA = "item_id long, text string"
WORDS = st.sampled_from(["a ", "A,", "b_", "é-", "1\n"])
TEXTS = st.none() | st.lists(WORDS, max_size=30).map("".join)


def findings(row):
    hit_positions = [
        pos for span in row["hit_spans"] for pos in range(span["start"], span["end"])
    ]
    assert row["n_hit"] == len(hit_positions)
    return row["n_words"], hit_positions, row["item_ids"]


def test_matcher_finds_all_occurrences(monkeypatch):
    monkeypatch.setattr("isobeat.llm.kernels.wu_manber.LANE_WORDS", 7)
    monkeypatch.setattr("isobeat.llm.kernels.wu_manber.WINDOWS_AT_ONCE", 9)
    item_strategy = st.tuples(st.none() | st.sampled_from(["9", "10", "11"]), TEXTS)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(TEXTS, min_size=1), st.lists(item_strategy), st.integers(1, 7))
    def assert_matches_reference(texts, items, window_size):
        columns = (
            pa.array([item[field] for item in items], pa.string()) for field in (0, 1)
        )
        actual = Matcher(*columns, window_size)(
            pa.array(texts, pa.string())
        ).to_pylist()
        assert list(map(findings, actual)) == [
            overlap(text, items, window_size) for text in texts
        ]

    assert_matches_reference()


def test_shifts_skip_most_positions(monkeypatch):
    symbols = np.random.default_rng(1).integers(0, 1000, 100_000)
    windows = sliding_window_view(symbols, 13)
    table = PatternTable(windows, np.arange(500, 520))
    probe_counts = []
    slots = table._slots
    monkeypatch.setattr(
        table, "_slots", lambda rows: probe_counts.append(len(rows)) or slots(rows)
    )
    assert sorted(table.search(symbols)[0]) == list(range(500, 520))
    assert sum(probe_counts) < len(symbols) / 8


def test_query_matches_reference_sql(spark, sample_dir, sample_sql):
    result_df = benchmark_overlap(spark, sample_dir)
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert_same_rows(result_df, sample_sql(BENCHMARK_OVERLAP_SQL))
    assert result_df.filter("contaminated").count() > 0


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = [f"q{n}" for n in range(20)]
    passages = {1: (item[3:16], 247), 2: (item[3:16], 248), 3: (item[3:15], 0)}
    rows = [
        (n, " ".join([generate_text(n, size), *excerpt]), None)
        for n, (excerpt, size) in passages.items()
    ]
    benchmark_df = create_df(spark, [(1, " ".join(item))], BENCHMARK_SCHEMA)
    assert collect_rows(
        drop_contaminated(documents(spark, rows), benchmark_df), "doc_id"
    ) == [(2,), (3,)]


@pytest.mark.parametrize("pass_bytes", [10**6, 120])
def test_edge_cases_match_reference_in_single_or_multiple_scans(
    spark, odd_docs, pass_bytes
):
    words = LONG_TEXT.split()
    items = [
        (9, " ".join(words[-20:])),
        (10, " ".join(words[-30:-10])),
        (11, "SAME text!"),
    ]
    items += [
        (None, "repeated"),
        (11, "same"),
        (12, None),
        (13, "..."),
        (14, "école straße"),
    ]
    overlap_df = find_overlap(
        odd_docs, create_df(spark, items, BENCHMARK_SCHEMA), pass_bytes=pass_bytes
    )
    assert tally(overlap_df) == tally(odd_docs)
    for row in overlap_df.collect():
        assert findings(row) == overlap(row.text, items, 13)
        assert row.contaminated == (0 < row.n_hit and row.n_words <= 20 * row.n_hit)
        assert len(row.hit_spans) <= 1
    assert_extra_columns_preserved(overlap_df, ["n_hit", "contaminated"])


def test_40_mb_benchmark_uses_single_scan(spark):
    words_expr = (
        "transform(sequence(1, 120), n -> concat('w', pmod(hash(id, n), 300000)))"
    )
    items_df = spark.range(46_000).selectExpr(
        "id AS item_id", f"array_join({words_expr}, ' ') AS text"
    )
    assert items_df.selectExpr("sum(length(text))").first()[0] > 40 * 2**20
    excerpts_df = items_df.filter("item_id IN (0, 45999)").selectExpr(
        "item_id", "right(text, 200)", "''"
    )
    overlap_df = find_overlap(
        documents(spark, excerpts_df.collect()).coalesce(1), items_df
    )
    assert get_physical_plan(overlap_df).count(
        "ArrowEvalPython"
    ) == 1 and "Join" not in get_physical_plan(overlap_df)
    assert collect_rows(overlap_df, "doc_id", "item_ids") == [
        (0, ["0"]),
        (45999, ["45999"]),
    ]


def test_handles_empty_corpus_or_benchmark(spark, odd_docs, no_docs):
    benchmark_df = create_df(spark, [(1, "the same text")], BENCHMARK_SCHEMA)
    assert drop_contaminated(no_docs, benchmark_df).count() == 0
    clean_df = drop_contaminated(odd_docs, benchmark_df.limit(0))
    assert tally(clean_df) == tally(odd_docs)
    assert_extra_columns_preserved(clean_df)
