"""Queries that run each operator on a full table in ``data_dir``, with one row per input row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from isobeat.llm.bpe import Lexicon, decode_tokens, encode_texts
from isobeat.llm.decontamination import find_overlap
from isobeat.llm.exact_dedup import DigestIndex, find_duplicates
from isobeat.llm.language_model import score_documents
from isobeat.llm.mixing import cyclic_weights, plan_mix
from isobeat.llm.periodic_runs import find_periodic_runs, most_repeated_run
from isobeat.llm.rows import build_row_index
from isobeat.llm.sharding import assign_shard_slots
from isobeat.llm.simhash import find_near_duplicates
from isobeat.llm.text import text_or_empty
from isobeat.llm.token_files import (
    checksum_documents,
    read_token_files,
    write_token_files,
)
from isobeat.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from isobeat.llm.url_filter import classify_pages
from isobeat.operators.frames import literal_table
from isobeat.storage.scratch import new_scratch_path

HELD_OUT_FOLD = 2
TOXICITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7
END_ID = 0
SHARDS = 40
ROW_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (5, 2, 1)
# Each rule is (action, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the fold excluded from training; false for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(HELD_OUT_FOLD)


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labels outside the held-out fold."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(~is_held_out(TOXICITY_FOLDS)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, data_dir))
    held_out = is_held_out(TOXICITY_FOLDS).alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the largest id among documents with identical text.

    Records kept in the history are never replaced, so the upper half of the id range is used as the
    history. All documents are looked up in its index; unmatched ones are grouped among themselves.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    history = docs.filter(col("doc_id") > ((min_id or 0) + (max_id or 0)) // 2)
    index = DigestIndex.build(history, new_scratch_path(spark, "digests"))
    digest = lower(F.hex("digest")).alias("text_sha256")
    duplicates = find_duplicates(docs, index, history)
    return duplicates.select(
        "doc_id", "keep_id", "group_size", "kept", digest, "in_history"
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), path, END_ID)
    return checksum_documents(read_token_files(spark, path))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count."""
    index = build_row_index(
        read_table(spark, data_dir, "documents"),
        doc_id=col("doc_id"),
        source=col("source"),
        size=octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES,
        text_crc32=crc32(text_or_empty()),
    )
    return assign_shard_slots(index, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its source's target for a corpus-sized mix."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan = plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or alias."""
    rules = literal_table(
        spark, URL_RULES, "action: string, host: string, path: string"
    )
    return classify_pages(read_table(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict", "alias_group", "blocked_alias"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicates(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return groups.select(
        "doc_id", fingerprint_hex, "component_id", "group_size", "kept"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and summarize the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_overlap(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained without the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, ~is_held_out(LANGUAGE_MODEL_FOLDS)).select(
        "doc_id",
        (~col("in_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def compute_run_digests(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run, plus digests of its runs and collapsed text."""

    def format_run(run: Column) -> Column:
        return concat(
            concat_ws(",", run["start"], run["length"], run["period"]), lit("\n")
        )

    runs = find_periodic_runs(docs.select("doc_id", "text")).withColumn(
        "top", most_repeated_run()
    )
    return runs.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "top.*",
        expr("1000 * top.length div top.period").alias("exponent_milli"),
        sha2(array_join(transform("runs", format_run), ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with a lexicon built from the corpus, and hash both outputs."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = Lexicon.compile(docs, new_scratch_path(spark, "lexicon"))
    return decode_tokens(encode_texts(docs, lexicon), lexicon).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
