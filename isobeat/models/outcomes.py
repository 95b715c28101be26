"""Predict case outcomes from crime type and reporting force."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
    try_divide,
    zeroifnull,
)

from isobeat.functions.numbers import sum_where
from isobeat.models.scores import report_scores
from isobeat.operators.joins import join_null_safe
from isobeat.operators.labels import folded
from isobeat.operators.ranking import most_frequent
from isobeat.storage.scratch import materialize
from isobeat.warehouse.model import Warehouse

# Grouping keys for each level of the model, from most to least specific.
LEVELS = {"force": ["crime_type", "reported_by"], "type": ["crime_type"], "overall": []}

# Prior weight, in cases, of a crime type's national outcome distribution when smoothing a force's.
PRIOR_CASES = 200


def outcome_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_year: int = 2017,
) -> DataFrame:
    """Train on the years before ``test_year`` and predict outcomes from ``test_year`` onwards.

    Overwrites ``model/outcome_model``. Accuracy is reported alongside a baseline that always
    predicts the crime type's most frequent outcome. All text is lowercased.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    case_columns = ["crime_type", "reported_by", "outcome"]
    counts = materialize(
        warehouse.read("clean_incidents")
        .filter(isnotnull("outcome"))
        .groupBy(
            *map(folded, case_columns), (col("year") >= test_year).alias("is_test")
        )
        .agg(F.count("*").alias("incident_count"))
    )
    fitted = fit_outcomes(counts.filter("NOT is_test"))
    model = warehouse.table("model", "outcome_model").replace(fitted)
    predictions = predict_outcomes(counts.filter("is_test"), model)

    outcome = col("outcome")
    total = F.sum("incident_count")
    num_correct = sum_where(col("predicted_outcome") == outcome, "incident_count")
    baseline_num_correct = sum_where(
        col("baseline_outcome") == outcome, "incident_count"
    )
    report_scores(
        warehouse,
        "outcome_model",
        predictions,
        accuracy=try_divide(num_correct, total),
        baseline_accuracy=try_divide(baseline_num_correct, total),
    )
    return predictions.select(
        *case_columns, "incident_count", "predicted_outcome", "confidence"
    )


def fit_outcomes(counts: DataFrame) -> DataFrame:
    """Return the most likely outcome and its probability for each group at each ``level``.

    Each force's outcome distribution is smoothed towards the national one for the crime type using
    a Dirichlet prior, so forces with fewer cases are smoothed more.
    """
    total = F.sum("incident_count").alias("count")
    count = col("count")
    grand_total = counts.agg(total).scalar()
    type_total = F.sum(count).over(Window.partitionBy("crime_type"))
    overall_shares = (
        counts.groupBy("outcome").agg(total).withColumn("share", count / grand_total)
    )
    type_counts = counts.groupBy("crime_type", "outcome").agg(total)
    type_shares = type_counts.withColumn("share", count / type_total).drop("count")

    force_keys = LEVELS["force"]
    force_priors = join_null_safe(
        counts.groupBy(*force_keys).agg(total), type_shares, "crime_type"
    )
    smoothed_count = zeroifnull("incident_count") + PRIOR_CASES * col("share")
    force_shares = join_null_safe(
        force_priors, counts, *force_keys, "outcome", how="left"
    ).withColumn("share", smoothed_count / (count + PRIOR_CASES))

    def select_top_outcome(level: str, shares: DataFrame) -> DataFrame:
        return shares.groupBy(lit(level).alias("level"), *LEVELS[level]).agg(
            most_frequent("outcome", "share").alias("predicted_outcome"),
            F.max("share").alias("confidence"),
        )

    return (
        select_top_outcome("force", force_shares)
        .unionByName(select_top_outcome("type", type_shares), allowMissingColumns=True)
        .unionByName(
            select_top_outcome("overall", overall_shares), allowMissingColumns=True
        )
    )


def predict_outcomes(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Add the prediction from the most specific matching level, plus ``baseline_outcome``."""
    prediction = struct("predicted_outcome", "confidence")
    for level, keys in LEVELS.items():
        level_predictions = model.filter(col("level") == level).select(
            *keys, prediction.alias(level)
        )
        if keys:
            cases = join_null_safe(cases, level_predictions, *keys, how="left")
        else:
            cases = cases.withColumn(level, level_predictions.scalar())
    return (
        cases.withColumn("best", coalesce(*LEVELS))
        .withColumn(
            "baseline_outcome", coalesce("type", "overall")["predicted_outcome"]
        )
        .select("*", "best.*")
        .drop("best", *LEVELS)
    )
