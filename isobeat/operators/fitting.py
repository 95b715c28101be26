"""Fit one small model per group."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from isobeat.operators.joins import repartition_for_parallelism


def fit_per_group(
    df: DataFrame,
    keys: Sequence[str],
    input_cols: Sequence[str],
    fit_fn: Callable[..., tuple],
    result_ddl: str,
    *aggregates: Column,
    keep: Column | None = None,
) -> DataFrame:
    """Return each group's ``aggregates`` and the output of ``fit_fn``, typed by ``result_ddl``.

    ``fit_fn`` receives one NumPy array per input column, in a deterministic row order, and is
    called only for groups that satisfy ``keep``. ``input_cols`` must be non-null. Each group is
    held in memory, so its size must be bounded by dimensions such as the calendar and must not
    grow with the number of incidents.
    """
    schema = StructType.fromDDL(result_ddl)
    field_names = schema.names
    result_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def fit_batch(*columns: pa.Array) -> pa.Array:
        groups = (
            [column.values.to_numpy() for column in group] for group in zip(*columns)
        )
        return pa.array(
            [dict(zip(field_names, fit_fn(*group))) for group in groups], result_type
        )

    collected_rows = sort_array(collect_list(struct(*input_cols))).alias("_rows")
    groups_df = (
        repartition_for_parallelism(df, *keys)
        .groupBy(*keys)
        .agg(*aggregates, collected_rows)
    )
    if keep is not None:
        groups_df = groups_df.where(keep)
    fitted_df = groups_df.withColumn(
        "_fit", fit_batch(*(f"_rows.{name}" for name in input_cols))
    )
    return fitted_df.select("*", "_fit.*").drop("_rows", "_fit")
