"""Score texts for toxicity with a bag-of-subwords classifier trained on labelled rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    octet_length,
    xxhash64,
)

from isobeat.functions.numbers import uniform_hash
from isobeat.llm.distributed import cache_per_worker
from isobeat.llm.kernels.memory import small_pages
from isobeat.llm.kernels.subwords import (
    SHINGLE_WORDS,
    Scorer,
    near_duplicate_weights,
    fit,
    weights_from_json,
    weights_to_json,
)
from isobeat.llm.rows import number_duplicates
from isobeat.llm.text import shingle_hashes, text_or_empty
from isobeat.operators.frames import union_all
from isobeat.operators.joins import repartition_if_small
from isobeat.storage.files import Location
from isobeat.storage.scratch import materialize

THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    ``max_rows_per_class`` and ``max_bytes`` cap the sample of full texts loaded into a single
    task. The model is broadcast and has at most one vector per hash bucket.
    """

    max_rows_per_class: int = 5000
    max_bytes: int = 40 * 2**20
    dimensions: int = 8
    steps: int = 150
    penalty: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Trained subword embeddings and their output layer."""

    weights: dict[str, np.ndarray]

    def probability(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null or empty text has no features."""
        get_scorer = cache_per_worker(spark, Scorer, self.weights)

        def predict_toxicity(texts: pa.Array) -> pa.Array:
            with small_pages():
                return get_scorer()(texts)

        return arrow_udf(predict_toxicity, "double")(text_or_empty(text))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        Location(spark, path).create_text(weights_to_json(self.weights))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a saved model."""
        return cls(weights_from_json(Location(spark, path).read_text()))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on a bounded sample of the documents with a ``toxic`` value in ``labels``.

    Labels with a null id or value are ignored, and ids with conflicting labels count as toxic.
    If there are no toxic examples, or no examples at all, the model flags nothing. All sampled rows
    are used, but exact and verified near duplicates share the sample weight of a single row.
    """
    label = (col("toxic").cast("int") != 0).cast("int")
    doc_labels = (
        labels.filter(label.isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).alias("label"))
    )
    doc_labels = materialize(
        doc_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    class_sizes = np.array(
        doc_labels.agg(*(count_if(col("label") == c) for c in (0, 1))).first()
    )
    hyperparams = (config.dimensions, config.steps, config.penalty)
    seed = config.seed

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        texts = pa.chunked_array(
            [batch["text"].cast("string") for batch in batches], "string"
        )
        classes = pa.chunked_array(
            [batch["label"] for batch in batches], "int32"
        ).to_numpy()
        minhash_keys = pa.chunked_array(
            [batch["likeness"] for batch in batches], "int64"
        ).to_numpy()
        sample_weights = near_duplicate_weights(texts, minhash_keys)
        with small_pages():
            weights = fit(texts, classes, sample_weights, *hyperparams, seed)
        # Correct for the different sampling rates of the classes, which only affect the bias.
        weights["bias"] += np.log(
            (class_sizes + 1) / (np.bincount(classes, sample_weights, 2) + 1)
        )
        yield pa.record_batch({"weights": [weights_to_json(weights)]})

    sample = sample_training_docs(docs, doc_labels, class_sizes, config).repartition(1)
    model_rows = (
        sample.sortWithinPartitions("place")
        .mapInArrow(fit_sample, "weights string")
        .collect()
    )
    # Spark may not run any task if the sample is empty.
    (row,) = model_rows or next(fit_sample(iter(()))).to_pylist()
    return ToxicityModel(weights_from_json(row["weights"]))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Texts are never truncated, and null text is treated as empty. Duplicate rows get the same
    score, other columns pass through, and empty input produces empty output.
    """
    score = model.probability(docs.sparkSession)
    result_columns = {"score": score, "predicted": (score >= threshold).cast("int")}
    return repartition_if_small(docs).withColumns(result_columns)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, unchanged. Rows are scored independently."""
    return docs.filter(model.probability(docs.sparkSession) < threshold)


def sample_training_docs(
    docs: DataFrame,
    doc_labels: DataFrame,
    class_sizes: np.ndarray,
    config: TrainingConfig,
) -> DataFrame:
    """Return a seeded sample stratified by ``label``. Only sampled ids' texts pass the scan stage."""
    max_rows = config.max_rows_per_class
    sample_key = uniform_hash(lit(config.seed), "doc_id")
    sampled_labels = union_all(
        doc_labels.filter((col("label") == label) & (sample_key * size < 2 * max_rows))
        .orderBy(sample_key)
        .limit(max_rows)
        for label, size in enumerate(class_sizes.tolist())
    )
    texts = repartition_if_small(docs.select("doc_id", text_or_empty().alias("text")))
    texts = texts.join(broadcast(sampled_labels), "doc_id")
    examples = number_duplicates(texts.filter(octet_length("text") <= config.max_bytes))
    examples = examples.withColumn(
        "place", xxhash64(lit(config.seed), *examples.columns)
    )
    sizes = union_all(
        examples.filter(col("label") == label)
        .select("place", octet_length("text").alias("bytes"))
        .orderBy("place")
        .limit(max_rows)
        for label in (0, 1)
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("place"))
    within_budget = sizes.withColumn("bytes", cumulative_bytes).filter(
        col("bytes") <= config.max_bytes
    )
    sample = examples.join(broadcast(within_budget), "place", "left_semi")
    # Near duplicates usually have the same minimum shingle hash (MinHash).
    minhash_key = xxhash64("label", array_min(shingle_hashes("text", SHINGLE_WORDS)))
    return sample.withColumn("likeness", minhash_key)
