"""Tune input splits so that expensive writes read their source files in many small tasks.

By default Spark creates one task per core, of up to 128 MB. That can be millions of narrow rows and
over a gigabyte to sort. Also, when a filter (e.g. for a single delivery) matches only some files,
the cores assigned to the other files sit idle.
"""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from isobeat.operators.joins import input_bytes, is_input_small

MAX_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
MIN_TASKS_SETTING = "spark.sql.files.minPartitionNum"

MIN_SPLIT_BYTES = 8 * 2**20
MAX_SPLIT_BYTES = 64 * 2**20
TASKS_PER_CORE = 3

_settings_lock = threading.Lock()


@contextmanager
def small_splits(rows: DataFrame) -> Iterator[None]:
    """Within the context, read the input files of ``rows`` in several size-limited splits per core.

    Spark only offers session-level settings for this. Settings that are already configured are
    left unchanged, and the others are unset again on exit.
    """
    spark, split_conf = rows.sparkSession, {}
    if not is_input_small(rows):
        num_cores = spark.sparkContext.defaultParallelism
        num_tasks = min(
            max(input_bytes(rows) // MIN_SPLIT_BYTES, num_cores),
            TASKS_PER_CORE * num_cores,
        )
        split_conf = {MAX_BYTES_SETTING: MAX_SPLIT_BYTES, MIN_TASKS_SETTING: num_tasks}
    with _settings_lock:
        unset_keys = [key for key in split_conf if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, split_conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
