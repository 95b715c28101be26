"""Load a tokenizer file and distribute it to executors."""

import os
from collections.abc import Callable

from pyspark.sql import SparkSession

from isobeat.llm.distributed import cache_per_worker
from isobeat.llm.kernels.tokens import Encoder

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_tokenizer_json(tokenizer_file: str | None) -> str:
    """Return the contents of a Hugging Face ``tokenizers`` JSON file.

    The file only needs to exist on the driver. Defaults to the byte-level vocabulary in the
    directory set by the ``TOKENIZER_DIR`` environment variable.
    """
    path = tokenizer_file or os.path.join(
        os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_TOKENIZER_FILE
    )
    with open(path, encoding="utf-8") as file:
        return file.read()


def make_encoder_factory(
    spark: SparkSession, tokenizer_file: str | None, special_as_text: bool
) -> Callable[[], Encoder]:
    """Return a factory that tasks call to get their worker's cached encoder."""
    return cache_per_worker(
        spark, Encoder, read_tokenizer_json(tokenizer_file), special_as_text
    )
