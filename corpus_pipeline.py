"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one, and all but the last preserve the input
columns. Any column may be null, null text is treated as empty, and duplicate rows are allowed.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from isobeat.llm.decontamination import drop_contaminated
from isobeat.llm.mixing import cyclic_weights, mix_sources
from isobeat.llm.queries import SHARDS, SOURCE_WEIGHTS, read_table, toxicity_model
from isobeat.llm.sharding import assign_shards, sort_by_shard_slot
from isobeat.llm.simhash import drop_near_duplicates
from isobeat.llm.toxicity import drop_toxic
from isobeat.storage.scratch import new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text overlaps ``benchmark`` passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times so that word counts follow the source weights."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``shard`` and ``slot`` columns and sort rows by them."""
    return sort_by_shard_slot(assign_shards(docs, SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
