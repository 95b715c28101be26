"""Test that shards are balanced, contiguous, stratified by source and deterministic."""

from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from isobeat.functions.numbers import uniform_hash
from isobeat.llm.queries import shard_assignments
from isobeat.llm.rows import build_row_index
from isobeat.llm.sharding import assign_shards, assign_shard_slots, write_shards
from tests.llm.odd_corpus import assert_extra_columns_preserved, documents, tally
from tests.support import get_physical_plan, collect_rows, setting

SOURCE_SIZES = {"hot": 3001, "mid": 700, None: 290, "rare": 9}


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    return documents(spark, [(n, "text", source) for n, source in enumerate(sources)])


def assert_balanced(sharded, num_shards):
    assignments = collect_rows(sharded, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_each_shard_half_preserves_source_proportions(spark, docs):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sharded = assign_shards(docs, 8)
    assert_balanced(sharded, 8)
    counts = Counter(
        (row.shard, row.slot // 250, row.source) for row in sharded.collect()
    )
    for shard in range(8):
        for source, size in SOURCE_SIZES.items():
            assert all(
                abs(counts[shard, half, source] - size / 16) < 2 for half in (0, 1)
            )


def test_assignments_depend_on_seed_but_not_partitioning(docs):
    baseline = collect_rows(assign_shards(docs, 7))
    assert collect_rows(assign_shards(docs.repartition(5), 7)) == baseline
    assert collect_rows(assign_shards(docs, 7, seed=1)) != baseline


def test_duplicate_rows_are_spread_across_shards(spark):
    sharded = assign_shards(
        documents(spark, [(n, "text", "a") for n in range(100)] * 3), 10
    )
    assert sharded.select("doc_id", "shard").distinct().count() > 250


@pytest.mark.parametrize("shards", [3, 40])
def test_assigns_slot_to_every_edge_case_row(odd_docs, shards):
    sharded = assign_shards(odd_docs, shards)
    assert_balanced(sharded, shards)
    assert tally(sharded) == tally(odd_docs)
    assert_extra_columns_preserved(sharded, ["shard", "slot"])


def test_empty_input_returns_no_rows(no_docs):
    assert assign_shards(no_docs, 4).count() == 0


def test_shards_are_written_in_slot_order(docs, tmp_path):
    write_shards(assign_shards(docs, 4), str(tmp_path / "out"))
    files = sorted(tmp_path.glob("out/shard=3/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(1000))


def test_query_assigns_every_document_without_python_udfs(
    spark, sample_dir, sample_rows
):
    result = shard_assignments(spark, sample_dir)
    assert "Python" not in get_physical_plan(result)
    assert_balanced(result, 40)
    texts = sorted(
        (row["doc_id"], row["text"].encode()) for row in sample_rows("documents")
    )
    expected = [(doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts]
    assert collect_rows(result, "doc_id", "size", "text_crc32") == expected
    assert "text#" not in get_physical_plan(result)


def test_slot_assignments_match_reference_implementation(docs):
    index = build_row_index(docs, source=col("source"))
    fractional_ranks = []
    hash_cols = xxhash64(lit(0), "key", "repeat"), uniform_hash(lit(0), "source")
    rows = index.select("source", "key", *hash_cols).collect()
    for source, size in SOURCE_SIZES.items():
        shuffled = sorted(
            (row_hash, key, offset)
            for row_source, key, row_hash, offset in rows
            if row_source == source
        )
        fractional_ranks += [
            ((rank + offset) / size, key)
            for rank, (_, key, offset) in enumerate(shuffled)
        ]
    shard_sizes, expected = Counter(), []
    for position, (_, key) in enumerate(sorted(fractional_ranks)):
        shard = position * 7 // len(rows)
        expected.append((shard, shard_sizes[shard], key))
        shard_sizes[shard] += 1
    assert (
        collect_rows(assign_shard_slots(index, 7), "shard", "slot", "key") == expected
    )
