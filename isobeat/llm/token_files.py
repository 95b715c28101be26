"""Store token ids as Parquet arrays that support selective reads by column, document or offset.

The output directory contains ``tokens``, with one row per document sorted by ``doc_id`` across
files, and ``parts``, with one row per file holding the global offset of its first token. Row groups
and pages are small and indexed, so predicate pushdown on id or offset skips nearly all of them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from isobeat.llm.kernels.ragged import to_lists
from isobeat.llm.kernels.tokens import checksums
from isobeat.llm.kernels.words import iter_text_chunks
from isobeat.llm.rows import pack_rows, unpack_rows
from isobeat.llm.text import text_or_empty
from isobeat.llm.tokenizer import make_encoder_factory
from isobeat.operators.joins import broadcast_if_small

# Texts are looked up in the encoder's cache one group at a time, then emitted in smaller chunks.
GROUP_BYTES = 6 * 2**20
CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet layout settings. ``dictionary`` suits most vocabularies, ``delta`` very large ones."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 8 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        """Return options for Spark's Parquet writer, which adds a page index to every column."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.writer.version": "v1" if self.encoding == "dictionary" else "v2",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # A single row can be large, so check the page size far more often than the default.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_file: str | None = None,
    layout: TokenFileLayout = TokenFileLayout(),
    special_as_text: bool = False,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory.

    A null or empty text produces only ``end_id``. Rows are sorted by ``doc_id`` (nulls first), then
    by a hash of the text, and duplicates are kept. Texts are never truncated, and empty input
    produces files with no rows. All columns except ``text`` are kept as metadata, unless they use a
    reserved name: ``part``, ``part_start``, ``part_end``, ``start``, ``n_tokens`` or
    ``token_ids``.

    With ``special_as_text``, special token strings in the input are encoded as ordinary text.
    """
    spark = docs.sparkSession
    get_encoder = make_encoder_factory(spark, tokenizer_file, special_as_text)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for group in iter_text_chunks(batch["text"], GROUP_BYTES):
                rows, texts = batch["row"][group], batch["text"][group]
                chunks = list(iter_text_chunks(texts, CHUNK_BYTES))
                encoded = get_encoder().encode_portions(
                    [texts[chunk] for chunk in chunks]
                )
                yield from zip((rows[chunk] for chunk in chunks), encoded, strict=True)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for rows, (ids, offsets) in encode_chunks(batches):
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            part_offsets = {
                "part_start": tokens_written + offsets[:-1],
                "part_end": tokens_written + offsets[1:],
            }
            yield pa.record_batch(
                {"row": rows, **part_offsets, "token_ids": to_lists(ids, offsets)}
            )
            tokens_written += len(ids)

    sort_keys = col("doc_id"), xxhash64("text")
    texts = pack_rows(
        docs.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys),
        text=text_or_empty(),
    )
    texts = texts.withColumn("row", col("row").dropFields("text"))
    schema = StructType([texts.schema["row"]]).add("part_start", LongType())
    schema = schema.add("part_end", LongType()).add(
        "token_ids", ArrayType(IntegerType())
    )
    encoded = texts.mapInArrow(encode_partition, schema).withColumns(
        {"part": spark_partition_id(), "n_tokens": col("part_end") - col("part_start")}
    )
    tokenized_docs = unpack_rows(
        encoded, "part", "part_start", "part_end", "n_tokens", "token_ids"
    )
    tokenized_docs.write.options(**layout.writer_options()).parquet(f"{path}/tokens")

    part_sizes = spark.read.parquet(f"{path}/tokens").groupBy("part")
    part_sizes = part_sizes.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    start_offset = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    part_sizes.withColumn("start", start_offset).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the tokenized documents, adding each one's global token offset as ``start``.

    Selecting only metadata columns avoids reading the token ids.
    """
    part_offsets = broadcast_if_small(
        spark.read.parquet(f"{path}/parts").select("part", "start")
    )
    docs = spark.read.parquet(f"{path}/tokens").drop("start").join(part_offsets, "part")
    return docs.withColumn("start", col("start") + col("part_start"))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the global token range ``[start, stop)`` as ``doc_id``, ``start``, ``token_ids``."""
    part, offset = col("part"), col("start")
    parts = spark.read.parquet(f"{path}/parts")
    overlapping_parts = parts.filter((offset < stop) & (offset + col("tokens") > start))
    first, last = overlapping_parts.agg(
        F.min(struct(part, offset)), F.max(struct(part, offset))
    ).first()
    in_range = lit(False)
    if first and start < stop:
        ends_after_start = (part > first.part) | (col("part_end") > start - first.start)
        starts_before_stop = (part < last.part) | (
            col("part_start") < stop - last.start
        )
        in_range = (
            part.between(first.part, last.part) & ends_after_start & starts_before_stop
        )
    low = greatest(offset, lit(start))
    high = least(offset + col("n_tokens"), lit(stop))
    ids = F.slice("token_ids", (low - offset + 1).cast("int"), (high - low).cast("int"))
    docs = read_token_files(spark, path).filter(in_range)
    return docs.select("doc_id", low.alias("start"), ids.alias("token_ids"))


def checksum_documents(tokenized_docs: DataFrame) -> DataFrame:
    """Return each document's position and ``ids_crc32``, the CRC-32 of its little-endian ids."""
    tokens = tokenized_docs.select("doc_id", "start", "n_tokens", "token_ids")
    return tokens.mapInArrow(checksums, tokens.schema[:-1].add("ids_crc32", LongType()))
