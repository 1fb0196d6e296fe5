"""Conversion propensity: the probability that a product's daily clicks lead to a conversion."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    exp,
    expm1,
    lit,
    log,
    unix_date,
    when,
)

from adweave.functions.numbers import clamp, zero_if_null, total
from adweave.operators.keys import window_by_key
from adweave.storage import materialize

EXAMPLE_KEY = ["brand", "store", "product_item_id", "date"]
# Pseudo-count added to observed and expected converting days to shrink a product's lift towards the average.
PRIOR_CONVERSIONS = 2.0
REG_PARAM = 1e-3
PROBABILITY_EPSILON = 1e-6


def predict_conversion_propensity(products: DataFrame, start: date) -> DataFrame:
    """Predict the `probability` of `converted` for each product day with clicks on or after `start`.

    A logistic regression is trained on the days before `start`. Its features are the day's clicks and
    the product's historical lift (observed converting days over those expected from its clicks) at store
    and brand level. Outcomes on or after `start` are excluded from training and features to avoid leakage.
    """
    clicked = products.filter(col("clicks") > 0).dropna(subset="conversions")
    daily_aggs = [
        F.sum("clicks").alias("clicks"),
        bool_or(col("conversions") > 0).alias("converted"),
    ]
    examples = materialize(clicked.groupBy(*EXAMPLE_KEY).agg(*daily_aggs))

    is_train = col("date") < start
    train_stats = examples.filter(is_train).agg(
        count("*"), count_if("converted"), total("clicks")
    )
    num_examples, num_converted, total_clicks = train_stats.first()
    if 0 < num_converted < num_examples:
        examples = materialize(
            examples.withColumn(
                "features", _build_features(is_train, num_converted / total_clicks)
            )
        )
        probability = _fit_logistic_regression(examples.filter(is_train))
    else:
        probability = lit((num_converted + 1) / (num_examples + 2))
    clamped = clamp(probability, PROBABILITY_EPSILON, 1 - PROBABILITY_EPSILON)
    return examples.filter(~is_train).select(
        *EXAMPLE_KEY, "clicks", "converted", clamped.alias("probability")
    )


def _build_features(is_train: Column, conversions_per_click: float) -> Column:
    observed = when(is_train, col("converted").cast("double"))
    expected = when(is_train, -expm1(-conversions_per_click * col("clicks")))

    def compute_log_lift(*key_cols: str) -> Column:
        history_window = (
            window_by_key(key_cols)
            .orderBy(unix_date("date"))
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        observed_sum, expected_sum = (
            zero_if_null(F.sum(column).over(history_window)) + PRIOR_CONVERSIONS
            for column in (observed, expected)
        )
        return log(observed_sum / expected_sum)

    return array(
        log("clicks"),
        compute_log_lift("brand", "product_item_id"),
        compute_log_lift("brand", "product_item_id", "store"),
    )


def _fit_logistic_regression(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over `features`."""
    labelled = train_df.select(
        array_to_vector("features").alias("features"), col("converted").cast("double")
    )
    model = LogisticRegression(labelCol="converted", regParam=REG_PARAM, tol=1e-5).fit(
        labelled
    )
    weights = model.coefficients.toArray().tolist()
    terms = (col("features")[i] * weight for i, weight in enumerate(weights))
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
