"""End-to-end pipeline tests on injected cases, edge cases and empty input. Insults are synthetic."""

import pytest

from corpus_pipeline import STAGES, run
from isobeat.storage.scratch import materialize
from tests.llm.odd_corpus import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    tally,
)
from tests.support import create_df

BENCHMARK_ITEM = " ".join(f"question{n}" for n in range(30))
TOXIC_IDS = range(0, 300, 6)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    texts = {
        n: generate_text(n, 100, 5000) + " nincompoop" * 3 * (n in TOXIC_IDS)
        for n in range(300)
    }
    texts |= {
        300: generate_text(300, 9000, 5000),
        301: texts[1].upper(),
        302: f"{generate_text(302, 99)} {BENCHMARK_ITEM}",
    }
    texts[303] = texts[300] + " one more"
    tables = {
        "documents": documents(
            spark, [(n, text, f"s{n % 5}") for n, text in texts.items()]
        ),
        "labels": create_df(
            spark,
            [(n, int(n in TOXIC_IDS)) for n in range(12, 200)],
            "doc_id long, toxic int",
        ),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir), tables["documents"]


def run_stages(spark, docs, data_dir):
    results = []
    for _, stage in STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs, data_dir))
        )
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results


def test_each_stage_removes_only_expected_documents(spark, corpus):
    data_dir, docs = corpus
    results = run_stages(spark, docs, data_dir)
    ids = [{row[0] for row in tally(df)} for df in (docs, *results)]
    removed = [before - after for before, after in zip(ids[:3], ids[1:])]
    assert removed == [set(TOXIC_IDS), {301, 303}, {302}]

    clean, mixed, sharded = map(tally, results[2:])
    assert mixed.keys() < clean.keys() and max(mixed.values()) in (2, 3)
    assert sharded == mixed
    assert sorted(run(spark, data_dir).collect()) == sorted(results[-1].collect())


def test_all_stages_handle_edge_case_rows(spark, corpus, odd_docs):
    *results, sharded = run_stages(spark, odd_docs, corpus[0])
    assert [result.count() for result in results[:3]] == [odd_docs.count(), 10, 10]
    for result in results:
        assert_extra_columns_preserved(result)
    assert tally(sharded) == tally(results[-1])


def test_all_stages_handle_empty_input(spark, corpus, no_docs):
    assert all(result.count() == 0 for result in run_stages(spark, no_docs, corpus[0]))
