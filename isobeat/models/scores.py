"""Report evaluation metrics that compare a model with a simple baseline."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, sqrt

from isobeat.functions.numbers import square
from isobeat.warehouse.model import Warehouse

logger = logging.getLogger(__name__)


def rmse(predicted: str, actual: str) -> Column:
    """Return a root mean squared error aggregate over rows where both columns are non-null."""
    return sqrt(avg(square(col(predicted) - col(actual))))


def report_scores(
    warehouse: Warehouse, model_name: str, predictions: DataFrame, **scores: Column
) -> None:
    """Compute ``scores`` on ``predictions``, write to ``model/<model_name>_scores`` and log them."""
    metrics = predictions.agg(*(score.alias(name) for name, score in scores.items()))
    saved_metrics = warehouse.table("model", f"{model_name}_scores").replace(metrics)
    logger.info("%s scores: %s", model_name, saved_metrics.first().asDict())
