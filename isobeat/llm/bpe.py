"""Encodes texts as byte-level BPE token ids using a compiled lexicon, and decodes them."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, length, lit, make_valid_utf8

from isobeat.llm.kernels.byte_words import count_words
from isobeat.llm.kernels.lexicon import Codec, compile_lexicon, parse_tokenizer
from isobeat.llm.kernels.memory import lean_memory
from isobeat.llm.text import text_or_empty
from isobeat.llm.tokenizer import read_tokenizer_json
from isobeat.operators.joins import repartition_if_small
from isobeat.storage.files import Location
from isobeat.storage.scratch import materialize

MAX_WORDS = 400_000
MAX_WORD_BYTES = 32
LEXICON_SUFFIX = ".lexicon"


@dataclass(frozen=True)
class Lexicon:
    """A tokenizer and precomputed token ids of frequent words, in a file executors memory-map.

    The words are only a cache. Any other word is encoded by BPE merges over its bytes, so the ids
    do not depend on the lexicon's size or on the corpus it was compiled from.
    """

    file_name: str

    @classmethod
    def compile(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_file: str | None = None,
        max_words: int = MAX_WORDS,
    ) -> "Lexicon":
        """Compile a lexicon from the corpus's most frequent words and write it to a new directory.

        Keeps up to ``max_words`` words of at most ``MAX_WORD_BYTES``, which bounds the file size
        and the memory of the single task that compiles it. Words tied on frequency are included or
        excluded together, and words seen once are excluded. Empty input gives a usable lexicon.
        """
        spark = docs.sparkSession
        if Location(spark, path).exists():
            raise FileExistsError(f"{path} exists already")
        tokens, merges = parse_tokenizer(read_tokenizer_json(tokenizer_file))

        def count_partition_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with lean_memory():
                yield from count_words(batches, tokens.added.to_pylist())

        def compile_words(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            words = pa.chunked_array(
                [batch["word"].cast("binary") for batch in batches], "binary"
            )
            with lean_memory():
                content = compile_lexicon(words.combine_chunks(), tokens, merges)
            yield pa.record_batch({"file": [content]})

        word_counts = (
            repartition_if_small(docs.select(_valid_text().alias("text")))
            .mapInArrow(count_partition_words, "word binary, n long")
            .filter(length("word") <= MAX_WORD_BYTES)
            .groupBy("word")
            .agg(F.sum("n").alias("n"))
        )
        top_words = _select_most_frequent(
            materialize(word_counts.filter("n > 1")), max_words
        )
        compiled = (
            top_words.repartition(1).mapInArrow(compile_words, "file binary").collect()
        )
        # Spark may not run a task for empty input, so fall back to compiling on the driver.
        (row,) = compiled or next(compile_words(iter(()))).to_pylist()
        # SparkFiles resolves files by name only, so each lexicon needs a unique file name.
        Location(spark, f"{path}/{uuid.uuid4().hex}{LEXICON_SUFFIX}").create_bytes(
            row["file"]
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Lexicon":
        """Distribute a stored lexicon to all executors, including those that start later."""
        folder = Location(spark, path)
        file_names = [name for name in folder.names() if name.endswith(LEXICON_SUFFIX)]
        if len(file_names) != 1:
            raise FileNotFoundError(f"{path} does not hold one lexicon")
        spark.sparkContext.addFile(f"{folder.qualified()}/{file_names[0]}")
        return cls(file_names[0])


def encode_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``token_ids`` column that matches the tokenizers library's encoding of each text.

    No special tokens are added, but any that appear literally in a text are encoded as their ids.
    Null or empty text gives an empty array, and texts and words are never truncated. Duplicate rows
    get identical ids, empty input gives empty output, and all other columns pass through.
    """
    file_name = lexicon.file_name

    def encode(texts: pa.Array) -> pa.Array:
        with lean_memory():
            return Codec(SparkFiles.get(file_name)).encode(texts)

    # Marked nondeterministic so Spark does not inline the UDF downstream and encode twice.
    token_ids = arrow_udf(encode, "array<int>").asNondeterministic()(_valid_text())
    return repartition_if_small(docs).withColumn("token_ids", token_ids)


def decode_tokens(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add a ``decoded`` column with the text of each row's ``token_ids``, special tokens included.

    A null array gives an empty string, null and unknown ids are skipped, and invalid UTF-8 bytes
    become U+FFFD. Rows are decoded independently, and all other columns pass through.
    """
    file_name = lexicon.file_name

    def decode(token_ids: pa.Array) -> pa.Array:
        with lean_memory():
            return Codec(SparkFiles.get(file_name)).decode(token_ids)

    return df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def _select_most_frequent(word_counts: DataFrame, max_words: int) -> DataFrame:
    """Select up to ``max_words`` of the most frequent words, using a histogram of the counts.

    A top-k would send k words from every partition to one task. The histogram stays small: a corpus
    of N words has fewer than sqrt(2N) distinct counts.
    """
    cumulative_words = F.sum("count").over(Window.orderBy(desc("n")))
    histogram = word_counts.groupBy("n").count().withColumn("words", cumulative_words)
    (min_count,) = histogram.filter(col("words") <= max_words).agg(F.min("n")).first()
    return word_counts.filter(col("n") >= lit(min_count))


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())
