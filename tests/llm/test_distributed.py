"""Test the shared distributed primitives against plain Python implementations."""

import random

import pytest
from pyspark.sql.functions import col, expr

from isobeat.llm.distributed import connected_components, look_up, running_totals
from isobeat.llm.rows import (
    build_row_index,
    repeat_rows,
    join_decisions_to_docs,
    replicate_docs,
)
from tests.llm.brute_force import find_connected_components
from tests.llm.odd_corpus import EDGE_CASE_ROWS, assert_extra_columns_preserved, tally
from tests.support import (
    get_physical_plan,
    collect_rows,
    count_shuffled_rows,
    setting,
    create_df,
)


def test_large_table_lookup_salts_hot_keys(spark, nothing_is_small):
    keys = [None] * 5 + ["hot"] * 20 + ["cold", "missing"]
    df = create_df(spark, enumerate(keys), "n int, k string")
    lookup = {None: 0, "hot": 1, "cold": 2, "unused": 3}
    joined_df = look_up(
        df, create_df(spark, lookup.items(), "k string, v int"), "k", how="left"
    )
    assert collect_rows(joined_df) == [
        (n, key, lookup.get(key)) for n, key in enumerate(keys)
    ]
    assert "_part" in get_physical_plan(joined_df)


def test_running_totals_span_range_partitions_of_skewed_group(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", None]), n, rng.randrange(9)) for n in range(999)
    ]
    df = create_df(spark, rows, "g string, n int, amount int")
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        result_df = running_totals(df, ["g"], ["n"], before=col("amount"))
    expected = [(n, sum(a for h, _, a in rows[:n] if h == g)) for g, n, _ in rows]
    assert collect_rows(result_df, "n", "before") == expected


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(40)] + [(999, n) for n in range(100, 300)]
    edges += [tuple(rng.sample(range(-200, -1), 2)) for _ in range(120)]
    degenerate_edges = [(500, 500), (501, None), *edges[:5]]
    result_df = connected_components(
        create_df(spark, edges + degenerate_edges, "a long, b long")
    )
    assert dict(collect_rows(result_df)) == find_connected_components(edges)


def test_repeat_rows_handles_counts_above_array_limit(spark, monkeypatch):
    monkeypatch.setattr("isobeat.llm.rows.COPIES_PER_ARRAY", 3)
    repeated_df = repeat_rows(spark.range(8), col("id"), "copy")
    assert collect_rows(repeated_df) == [
        (n, copy) for n in range(8) for copy in range(n)
    ]


@pytest.mark.parametrize("broadcast_limit", [-1, 2**20])
def test_row_index_is_unique_and_joins_back_to_docs(
    odd_docs, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(
        "isobeat.operators.joins.BROADCAST_LIMIT_BYTES", broadcast_limit
    )
    index_df = build_row_index(odd_docs)
    assert index_df.distinct().count() == len(EDGE_CASE_ROWS)
    restored_df = join_decisions_to_docs(odd_docs, index_df, index_df.select("key"))
    assert restored_df.columns == odd_docs.columns and tally(restored_df) == tally(
        odd_docs
    )
    assert_extra_columns_preserved(restored_df)


@pytest.mark.parametrize(("filter_words", "most_shuffled"), [(2**22, 260), (1, 5200)])
def test_replicate_docs_shuffles_only_flagged_rows(
    spark, filter_words, most_shuffled, monkeypatch
):
    monkeypatch.setattr("isobeat.llm.distributed.MAX_FILTER_WORDS", filter_words)
    docs = spark.range(5000).union(spark.range(3))
    copies = expr("CASE WHEN n < 50 THEN 3 WHEN n < 100 THEN 0 ELSE 1 END")
    result_df = replicate_docs(docs, build_row_index(docs, n=col("id")), copies)
    expected = [*range(50), *range(3)] * 3 + [*range(100, 5000)]
    assert (
        collect_rows(result_df) == sorted(zip(expected))
        and count_shuffled_rows(result_df) <= most_shuffled
    )
