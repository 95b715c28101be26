"""Validate the relational, graph and sampling operators against plain Python reference results."""

import random
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from isobeat.operators import keys, labels
from isobeat.operators.frames import literal_table
from isobeat.operators.joins import cross_join_axis, with_group_aggregates
from isobeat.operators.numbering import number_rows, number_stored_rows
from isobeat.operators.patches import label_connected_cells
from isobeat.operators.ranking import (
    sample_per_group,
    top_per_group,
    weighted_percentiles,
)
from isobeat.operators.sequences import detect_value_changes
from isobeat.operators.smoothing import smooth_over_links
from tests import brute_force
from tests.support import get_physical_plan, collect_rows, setting, create_df


def test_row_numbers_follow_sort_order_regardless_of_partitioning(spark):
    rows = [(None, 5), (1, None), (1, 2), (2, 1), (7, 0), (7, 3)]
    for num_partitions in (1, 5):
        df = create_df(spark, rows[::-1], "a int, b int").repartition(num_partitions)
        numbered_df = number_rows(df, "id", col("a"), "b")
        assert collect_rows(numbered_df) == [
            (number, *row) for number, row in enumerate(rows, start=1)
        ]


def test_stored_row_numbers_are_stable_across_file_splits(spark, tmp_path):
    path = str(tmp_path / "rows")
    df = spark.range(20_000, numPartitions=3).selectExpr("id", "'same' AS value")
    df.write.option("parquet.block.size", 4096).parquet(path)
    baseline = collect_rows(number_stored_rows(spark.read.parquet(path), "number"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8192"):
        assert (
            collect_rows(number_stored_rows(spark.read.parquet(path), "number"))
            == baseline
        )
    assert [row[0] for row in baseline] == list(range(1, 20_001))


def test_adding_dimension_members_preserves_existing_members(spark):
    def make_members(*values):
        return labels.distinct_members(
            create_df(spark, zip(values), "force string"), "force"
        )

    dimension_df = labels.key_members(
        make_members("évry", "Évry", "b", "b", "", None), "force"
    )
    existing_members = [(1, None), (2, ""), (3, "b"), (4, "Évry")]
    assert collect_rows(dimension_df) == existing_members
    updated_df = labels.add_members(
        dimension_df, make_members("B", None, "a", "A", "Evry"), "force"
    )
    assert collect_rows(updated_df) == [*existing_members, (5, "A"), (6, "Evry")]


def test_key_profile_is_exact(spark):
    values = [0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), 63, 63, None]
    df = create_df(spark, zip(values), "id long")
    assert tuple(keys.profile_key(df, "id").first()) == (11, 10, 8, -(2**63), 2**63 - 1)
    assert tuple(keys.profile_key(df.limit(0), "id").first()) == (0, 0, 0, None, None)
    with pytest.raises(keys.KeyViolation, match="missing in 1 rows and repeated in 2"):
        keys.require_primary_key(df, "id")


def test_key_counts_ignore_case_and_surrounding_whitespace(spark):
    rows = [("a", 1), (" A", 1), ("a", 2), ("b", 1), (" ", 1), (" ", 1), ("c", None)]
    counts_df = keys.count_keys_by_state(
        create_df(spark, rows, "name string, n int"), "name", "n"
    )
    expected = [("missing", None, 3), ("repeated", ["a", "1"], 2), ("unique", None, 2)]
    assert collect_rows(counts_df) == expected


def test_foreign_key_checks_distinguish_orphans_from_null_keys(spark):
    child_df = create_df(spark, [(1, 1), (1, None), (9, 1), (9, 1)], "a int, b long")
    parent_dfs = {
        "a": create_df(spark, zip([1, 2, None]), "a int"),
        "b": spark.range(2).toDF("b"),
    }
    matches_df = keys.match_foreign_keys(child_df, parent_dfs)
    assert collect_rows(keys.find_orphan_keys(matches_df)) == [("a", 9, 2)]
    summary_df = keys.summarise_foreign_keys(matches_df, "key_column")
    assert collect_rows(summary_df) == [("a", 4, 0, 2, 2), ("b", 4, 1, 0, 1)]
    assert collect_rows(keys.find_orphans(child_df, parent_dfs, ["b"])) == [
        ("a", 9, 2),
        ("b", None, 1),
    ]
    with pytest.raises(keys.KeyViolation, match="values of a point"):
        keys.require_foreign_keys(child_df, parent_dfs)


def test_group_aggregates_and_cross_join_on_literal_table(spark):
    df = literal_table(spark, [(None, 1), (None, 2), ("x", 2)], "name string, n int")
    totals_df = with_group_aggregates(df, ["name"], total=F.sum("n"))
    assert collect_rows(totals_df) == [(None, 1, 3), (None, 2, 3), ("x", 2, 2)]
    assert collect_rows(cross_join_axis(spark.range(2), df, "n")) == [
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
    ]


def test_connected_components_span_tile_boundaries(spark):
    rng = random.Random(1)
    cells = {(step, step) for step in range(-4200, 300)} | {
        (23040, 11520),
        (-23040, 11520),
    }
    cells |= {(x, y) for x in range(100, 400) for y in (1000, 1002)} | {(400, 1001)}
    cells |= {(rng.randint(4070, 4120), rng.randint(-25, 25)) for _ in range(1100)}
    actual = label_connected_cells(
        create_df(spark, cells, "cell_x long, cell_y long")
    ).toPandas()
    components = {
        frozenset(zip(group.cell_x, group.cell_y))
        for _, group in actual.groupby("patch")
    }
    assert components == brute_force.find_connected_cells(cells)


def test_smoothing_matches_reference_solution(spark):
    values = {1: {1: 10.0, 2: 0.0, 3: 4.0, 4: 7.0}, 2: {1: 1.0, 3: 2.0}}
    edges = [(1, 2), (2, 1), (2, 3), (3, 2), (4, 5), (5, 4)]
    rows = [
        (layer, *item)
        for layer, node_values in values.items()
        for item in node_values.items()
    ]
    result_df = smooth_over_links(
        create_df(spark, rows, "layer int, node long, value double"),
        create_df(spark, edges, "node long, neighbour long"),
        own_weight=0.9,
    )
    expected = [
        brute_force.smoothed(values[layer], edges, 0.9)[node] for layer, node, _ in rows
    ]
    *_, neighbour_counts, smoothed = zip(*collect_rows(result_df))
    assert neighbour_counts == (1, 2, 1, 0, 0, 0)
    assert smoothed == pytest.approx(expected, abs=1e-10)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(99).selectExpr("id % 2 AS k", "id"), ["k"], 2, desc("id")
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_rows(top_df) == [(0, 96, 2), (0, 98, 1), (1, 95, 2), (1, 97, 1)]


def test_weighted_percentiles_stay_within_rank_error_bound(spark):
    rng = random.Random(2)
    rows = [(1, rng.expovariate(1), rng.randint(1, 9)) for _ in range(80_000)]
    rows.append((1, 0.9, 200_000))
    df = create_df(spark, rows, "k int, value double, n long")
    values = np.repeat([row[1] for row in rows], [row[2] for row in rows])
    actual = collect_rows(
        weighted_percentiles(df, "k", "value", "n", [1, 25, 50, 99, 100])
    )
    assert [row[1:3] for row in actual] == [
        (p, len(values)) for p in (1, 25, 50, 99, 100)
    ]
    for _, percentile, _, value in actual:
        assert np.mean(values < value) <= percentile / 100 + 0.001
        assert np.mean(values <= value) >= percentile / 100 - 0.001
    with setting(spark, "spark.sql.shuffle.partitions", "2"):
        rerun_df = weighted_percentiles(
            df.repartition(3), "k", "value", "n", [1, 25, 50, 99, 100]
        )
        assert collect_rows(rerun_df) == actual


def test_group_samples_follow_hypergeometric_distribution(spark):
    frequencies = {"rare": 1, "some": 9, "most": 30}
    rows = [(group, *item) for group in range(2000) for item in frequencies.items()]
    df = create_df(spark, rows, "k int, kind string, n long")
    sampled = collect_rows(sample_per_group(df, ["k"], "n", size=10, seed=1))
    counts = Counter(row[:2] for row in sampled)
    assert Counter(row[2] for row in sampled) == dict.fromkeys(range(1, 11), 2000)
    for kind, count in frequencies.items():
        group_counts = np.array([counts[group, kind] for group in range(2000)])
        share = count / 40
        assert group_counts.max() <= count
        assert group_counts.mean() == pytest.approx(10 * share, abs=0.08)
        assert group_counts.var() == pytest.approx(
            10 * share * (1 - share) * 30 / 39, rel=0.12
        )
    assert (
        collect_rows(sample_per_group(df.repartition(3), ["k"], "n", size=10, seed=1))
        == sampled
    )
    assert collect_rows(sample_per_group(df, ["k"], "n", size=10, seed=2)) != sampled


def test_value_changes_are_numbered_across_time_buckets(spark):
    rng = random.Random(3)
    start = datetime(2016, 1, 1, tzinfo=UTC)
    timestamps = [
        start + timedelta(minutes=m) for m in sorted(rng.sample(range(3000), 200))
    ]
    values = [rng.choice("aab") for _ in timestamps]
    rows = [("hot", *row) for row in zip(timestamps, values)] + [("once", start, "a")]
    df = create_df(spark, rows, "k string, at timestamp, value string")
    changes = [pair for pair in pairwise(values) if pair[0] != pair[1]]
    actual = collect_rows(
        detect_value_changes(df, "k", "at", "value"), "change_no", "previous", "value"
    )
    assert actual == [(number, *pair) for number, pair in enumerate(changes, start=1)]
