"""Predict the probability that the next day's mean PM2.5 exceeds a limit."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    first,
    hour,
    lit,
    log1p,
    max_by,
    unix_date,
    when,
)

from sensorlake.config import MIN_READINGS_PER_DAY, TOLERANCE
from sensorlake.functions.air_index import PM25_LIMIT
from sensorlake.functions.clock import utc_day
from sensorlake.models import training
from sensorlake.sources.parquet import write_table

_FEATURES = ("day_level", "late_level", "last_level", "week_level")


def build_day_pairs(readings: DataFrame, limit: float) -> DataFrame:
    """Pair each day's ``exceeded`` label with the prior day's features, if both days are valid."""
    late_day_mean = avg(when(hour("ts_utc") >= 18, col("pm2_5")))
    daily_df = (
        readings.groupBy("city_slug", utc_day().alias("day"))
        .agg(
            count("*").alias("n_readings"),
            (avg("pm2_5") > limit + TOLERANCE).alias("exceeded"),
            log1p(avg("pm2_5")).alias("day_level"),
            log1p(coalesce(late_day_mean, avg("pm2_5"))).alias("late_level"),
            log1p(max_by("pm2_5", "ts_utc")).alias("last_level"),
        )
        .filter(col("n_readings") >= MIN_READINGS_PER_DAY)
        .withColumn("day_no", unix_date("day"))
    )
    city_window = Window.partitionBy("city_slug").orderBy("day_no")
    return (
        daily_df.withColumns(
            {
                "week_level": avg("day_level").over(city_window.rangeBetween(-6, 0)),
                "exceeded": first("exceeded").over(city_window.rangeBetween(1, 1)),
                "day": date_add("day", 1),
            }
        )
        .dropna(subset="exceeded")
        .select("city_slug", "day", "exceeded", *_FEATURES)
    )


def next_day(
    readings: DataFrame,
    test_from: date,
    output_dir: str,
    limit: float = PM25_LIMIT["Satisfactory"],
) -> training.ScoringResult:
    """Train a logistic regression on the days before ``test_from`` and evaluate it on the rest.

    If the training set doesn't contain both classes, no model is fitted and every day gets the
    training exceedance rate with Laplace (add-one) smoothing.
    """
    day_pairs = write_table(build_day_pairs(readings, limit), f"{output_dir}/examples")
    label = col("exceeded").cast("double")
    examples = training.with_features(day_pairs, _FEATURES).withColumn("label", label)
    is_test = col("day") >= lit(test_from)
    train_df = examples.filter(~is_test)
    test_df = examples.filter(is_test)

    n_train, n_exceeded = train_df.agg(count("*"), count_if("exceeded")).first()
    if 0 < n_exceeded < n_train:
        base_rate = n_exceeded / n_train
        estimator = LogisticRegression(regParam=1e-3, tol=1e-4)
        scored_df = training.fit_and_reload(estimator, train_df, output_dir).transform(
            test_df
        )
        scored_df = scored_df.withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        base_rate = (n_exceeded + 1) / (n_train + 2)
        scored_df = test_df.withColumn("probability", lit(base_rate))

    predictions = scored_df.select("city_slug", "day", "exceeded", "probability")
    return training.report(
        predictions, _compute_metrics(scored_df, base_rate), output_dir
    )


def _compute_metrics(scored_df: DataFrame, base_rate: float) -> dict[str, float | None]:
    label = col("label")
    metrics = scored_df.agg(
        count("*").alias("n_test"),
        count_if("exceeded").alias("n_exceeded"),
        avg((col("probability") - label) ** 2).alias("model_mse"),
        avg((base_rate - label) ** 2).alias("baseline_mse"),
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    has_both_classes = 0 < metrics.n_exceeded < metrics.n_test
    return {
        **metrics.asDict(),
        "roc_area": evaluator.evaluate(scored_df) if has_both_classes else None,
    }
