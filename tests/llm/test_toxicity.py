"""Test the toxicity classifier on held-out data. Insults and their misspellings are synthetic."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from isobeat.llm.kernels.subwords import (
    BUCKET_BITS,
    PADDING,
    Scorer,
    near_duplicate_weights,
)
from isobeat.llm.queries import is_held_out, read_table, toxicity_scores
from isobeat.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    sample_training_docs,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.brute_force import compute_subword_buckets
from tests.llm.odd_corpus import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    tally,
)
from tests.support import get_physical_plan, collect_rows, create_df

INSULTS = ("blockheaded", "nincompoop", "flibbergib")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(3)
    insults_by_id = {n: " ".join(rng.choices(INSULTS, k=2)) for n in range(0, 400, 5)}
    rows = [
        (n, f"{generate_text(n, 40)} {insults_by_id.get(n, '')}", "a")
        for n in range(400)
    ]
    labels = [(n, int(n in insults_by_id)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (5, 0),
        (-1, 1),
    ]
    return documents(spark, rows), create_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return train_toxicity(*labelled)


def test_held_out_precision_and_recall_exceed_threshold(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    scores = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out = scores.where("held_out").toPandas()
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives / held_out.toxic.sum() > 0.9
        and true_positives / held_out.predicted.sum() > 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, labelled, tmp_path):
    docs, labels = labelled
    flipped_labels = labels.where(is_held_out(4)).withColumn(
        "toxic", 1 - labels["toxic"]
    )
    results = []
    flipped_labels = flipped_labels.union(labels.where(~is_held_out(4)))
    for name, df in {"true": labels, "lying": flipped_labels}.items():
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        df.write.parquet(str(tmp_path / name / "labels.parquet"))
        results.append(collect_rows(toxicity_scores(spark, str(tmp_path / name))))
    assert results[0] == results[1]


def test_detects_unseen_misspellings_via_shared_ngrams(spark, model):
    suffixes = ["", "blokheaded nincompooop", "FLIBBERG1B, nincompoops!", "w7 w8"]
    rows = [
        (n, f"{generate_text(1000, 30)} {suffix}", None)
        for n, suffix in enumerate(suffixes)
    ]
    assert collect_rows(drop_toxic(documents(spark, rows), model), "doc_id") == [
        (0,),
        (3,),
    ]


def test_score_matches_softmax_over_mean_embedding(model):
    texts = pa.array(["w1 nincompoop w1 w1", "", "Été w2 " * 50])
    weights = model.weights
    vectors = dict(zip(weights["subwords"], weights["vectors"]))
    means = np.zeros((len(texts), TrainingConfig().dimensions))
    for row, text in enumerate(texts.to_pylist()):
        buckets = compute_subword_buckets(text, BUCKET_BITS)
        means[row] = sum(vectors.get(bucket, 0) for bucket in buckets) / (
            len(buckets) + PADDING
        )
    exp_logits = np.exp(means @ weights["output"] + weights["bias"])
    expected = exp_logits[:, 1] / exp_logits.sum(axis=1)
    assert Scorer(weights)(texts).to_pylist() == pytest.approx(expected, rel=1e-4)


def test_scoring_does_not_truncate_long_texts(model):
    clean = generate_text(1, 200_000)
    texts = pa.array([clean, clean + " nincompoop" * 10_000])
    clean_score, toxic_score = Scorer(model.weights)(texts).to_pylist()
    assert clean_score < 0.3 <= toxic_score


def test_training_sample_respects_row_and_byte_limits(labelled):
    docs = labelled[0]
    sample_args = (
        docs,
        docs.selectExpr("doc_id", "int(doc_id % 5 = 0) AS label"),
        np.array([320, 80]),
    )
    row_limited = sample_training_docs(
        *sample_args, TrainingConfig(max_rows_per_class=30)
    )
    assert collect_rows(row_limited.groupBy("label").count()) == [(0, 30), (1, 30)]
    byte_limited = sample_training_docs(*sample_args, TrainingConfig(max_bytes=5000))
    assert 4500 < sum(len(row.text) for row in byte_limited.collect()) <= 5000


def test_downweights_near_duplicates_but_not_texts_sharing_a_footer(spark):
    footer = generate_text(1, 300, 10**6)
    original = generate_text(2, 300, 10**6)
    texts = [f"{generate_text(n, 50, 10**6)} {footer}" for n in range(3, 403)]
    texts += [original, original.upper(), f"{original} again"]
    rows = [(n, text, None) for n, text in enumerate(texts)]
    docs = documents(spark, [*rows, rows[-1]])
    labels = docs.selectExpr("doc_id", "0 AS label").distinct()
    sample = (
        sample_training_docs(docs, labels, np.array([403, 0]), TrainingConfig())
        .orderBy("doc_id")
        .toArrow()
    )
    weights = near_duplicate_weights(sample["text"], sample["likeness"].to_numpy())
    assert weights.tolist() == [1] * 400 + [0.25] * 4


def test_scores_each_edge_case_row_once(odd_docs, model):
    scored = score_toxicity(odd_docs, model)
    assert tally(scored) == tally(odd_docs)
    assert scored.where("score BETWEEN 0 AND 1 AND predicted = 0").count() == len(
        EDGE_CASE_ROWS
    )
    assert scored.where("doc_id IN (5, 6, 7)").select("score").distinct().count() == 1
    assert get_physical_plan(scored).count("ArrowEvalPython") == 1
    assert_extra_columns_preserved(scored, ["score", "predicted"])


def test_model_trained_on_empty_input_predicts_non_toxic(
    spark, labelled, odd_docs, no_docs, tmp_path
):
    train_toxicity(no_docs, labelled[1]).save(spark, str(tmp_path / "model.json"))
    model = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    assert tally(drop_toxic(odd_docs, model)) == tally(odd_docs)
    assert score_toxicity(no_docs, model).count() == 0


def test_save_and_load_preserve_model_weights(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    np.testing.assert_equal(loaded.weights, model.weights)
