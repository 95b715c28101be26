"""Test the perfect hash, digest index lookups and exact deduplication decisions."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql.functions import length, sha2, unhex

from isobeat.llm import exact_dedup
from isobeat.llm.definitions import EXACT_DUPLICATES_SQL
from isobeat.llm.exact_dedup import DigestIndex, drop_duplicates, find_duplicates
from isobeat.llm.kernels.perfect_hash import build_levels, lookup_slots
from isobeat.llm.queries import exact_duplicates
from isobeat.storage.scratch import materialize
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    lowercase_ascii,
)
from tests.support import assert_same_rows, collect_rows, setting

DECISION_COLUMNS = ("doc_id", "keep_id", "kept", "in_history", "group_size")


def make_documents(spark, texts_by_id):
    return documents(
        spark, [(doc_id, text, None) for doc_id, text in texts_by_id.items()]
    )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    digests = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    digests[: count // 2, :3] = 0
    levels = build_levels(digests)
    assert sorted(lookup_slots(levels, digests)) == list(range(count))
    assert 8 * sum(map(len, levels)) <= 3.5 * count + 512


def test_query_matches_reference_sql(spark, sample_dir, sample_sql):
    assert_same_rows(
        exact_duplicates(spark, sample_dir), sample_sql(EXACT_DUPLICATES_SQL)
    )


def test_prefers_history_and_deduplicates_new_texts_within_batch(
    spark, tmp_path, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(exact_dedup, "PROBES_PER_TASK", 10)
    history = make_documents(spark, {n: f"old {n // 2}" for n in range(60)})
    DigestIndex.build(history, str(tmp_path / "index"), digests_per_shard=8)
    index = DigestIndex.load(spark, str(tmp_path / "index"))
    batch = {100 + n: f"OLD {n}" for n in range(30)}
    batch |= {200 + n: f"new {n // 2}" for n in range(99)}

    expected = [(100 + n, 2 * n + 1, False, True, 1) for n in range(30)]
    expected += [(200 + n, 200 + (n | 1), n % 2 == 1, False, 2) for n in range(98)]
    result_df = find_duplicates(make_documents(spark, batch), index, history)
    assert index.shard_count == 4
    assert collect_rows(result_df, *DECISION_COLUMNS) == [
        *expected,
        (298, 298, True, False, 1),
    ]


def test_extended_index_matches_old_and_new_texts(spark, tmp_path):
    history = make_documents(spark, {1: "old"})
    batch = make_documents(spark, {2: "old", 3: "new", 4: "new"})
    index = DigestIndex.build(history, str(tmp_path / "first"))
    index = index.extended(
        find_duplicates(batch, index, history), str(tmp_path / "second")
    )
    result_df = find_duplicates(
        make_documents(spark, {5: "old", 6: "new", 7: ""}), index, history.union(batch)
    )
    assert collect_rows(result_df, "doc_id", "keep_id") == [(5, 1), (6, 4), (7, 7)]


def test_digest_matches_are_verified_against_text(spark, tmp_path, monkeypatch):
    # Texts of equal length collide under this digest.
    length_digest = unhex(sha2(length("text").cast("string"), 256))
    monkeypatch.setattr(exact_dedup, "text_digest", lambda _: length_digest)
    history = make_documents(spark, {1: "abc", 2: "deleted since"})
    index = DigestIndex.build(history, str(tmp_path / "index"))
    batch = make_documents(spark, {10: "ABC", 11: "xyz", 12: "deleted since"})
    deduplicated_df = drop_duplicates(batch, index, history.filter("doc_id = 1"))
    assert collect_rows(deduplicated_df, "doc_id") == [(11,), (12,)]


def test_highly_compressible_texts_are_not_broadcast(spark, tmp_path, monkeypatch):
    docs = materialize(
        spark.range(40).selectExpr("id doc_id", "repeat(id % 20, 99999) text")
    )
    history = docs.filter("doc_id >= 20")
    broadcast_schemas = []

    def record_broadcast_schemas(node):
        if node.nodeName() == "BroadcastExchange":
            broadcast_schemas.append(node.schema().simpleString())
        for index in range(node.children().size()):
            record_broadcast_schemas(node.children().apply(index))

    def record_and_materialize(df):
        record_broadcast_schemas(df._jdf.queryExecution().executedPlan())
        return materialize(df)

    monkeypatch.setattr(exact_dedup, "materialize", record_and_materialize)
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        index = DigestIndex.build(history, str(tmp_path / "index"))
        assert (
            record_and_materialize(drop_duplicates(docs, index, history)).count() == 20
        )
    assert broadcast_schemas and not any(
        "string" in schema for schema in broadcast_schemas
    )


@pytest.mark.parametrize("known", ["false", "true"])
def test_keeps_one_row_per_distinct_edge_case_text(odd_docs, tmp_path, known):
    history = odd_docs.filter(known)
    index = DigestIndex.build(history, str(tmp_path / "index"))
    groups = {}
    for doc_id, text, _ in EDGE_CASE_ROWS:
        groups.setdefault(sha256(lowercase_ascii(text).encode()).digest(), []).append(
            doc_id
        )
    expected = {
        d: (max(set(ids) - {None}, default=None), len(ids)) for d, ids in groups.items()
    }

    actual = find_duplicates(odd_docs, index, history).collect()
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert all((row.keep_id, row.group_size) == expected[row.digest] for row in actual)
    retained_rows = sorted((row.digest, row.doc_id) for row in actual if row.kept)
    assert retained_rows == sorted(
        (digest, keep_id) for digest, (keep_id, _) in expected.items()
    )
    assert_extra_columns_preserved(drop_duplicates(odd_docs, index, history))


def test_empty_input_produces_no_decisions(odd_docs, no_docs, tmp_path):
    index = DigestIndex.build(odd_docs, str(tmp_path / "index"))
    assert find_duplicates(no_docs, index, odd_docs).count() == 0
