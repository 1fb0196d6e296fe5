"""Evaluate the models on holdout dates and check that holdout outcomes do not leak into predictions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from adweave import StackedWarehouse
from adweave.models.forecast import forecast_spend
from adweave.models.nowcast import nowcast_conversions
from adweave.models.propensity import EXAMPLE_KEY, predict_conversion_propensity
from adweave.models.queries import FORECAST_START, NOWCAST_START, PROPENSITY_START
from adweave.models.response import optimize_budgets
from adweave.models.segments import SEGMENT_METRICS, segment_products
from adweave.plans.current import (
    load_campaign_versions,
    current_campaigns,
    load_products_with_id,
)
from adweave.reports import RUNTIME
from tests.comparison import assert_same_rows
from tests.rows import day, flat_table, runtime


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    return StackedWarehouse(spark, sample_dir)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return StackedWarehouse(spark, awkward_dir)


def perturb_column(df, column, condition):
    return df.withColumn(
        column, when(condition, col(column) * 7 + 1).otherwise(col(column))
    )


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


class TestForecast:
    def test_outperforms_last_cost_baseline(self, sample):
        campaigns_df = current_campaigns(sample)
        train_pdf = to_pandas(
            campaigns_df.where(
                (col("cost_micros") > 0) & (col("date") < FORECAST_START)
            )
        )
        last_cost = (
            train_pdf.sort_values("date").groupby("campaign_id").cost_micros.last()
        )
        holdout_pdf = to_pandas(forecast_spend(campaigns_df, FORECAST_START)).dropna()
        error = (
            np.log(holdout_pdf.forecast_cost_micros / holdout_pdf.actual_cost_micros)
            .abs()
            .mean()
        )
        assert len(holdout_pdf) >= 200
        assert (
            error
            < 0.9
            * np.log(
                holdout_pdf.campaign_id.map(last_cost) / holdout_pdf.actual_cost_micros
            )
            .abs()
            .mean()
        )

    def test_forecasts_are_finite_and_do_not_leak_future_costs(self, awkward):
        campaigns_df = current_campaigns(awkward)
        perturbed_df = perturb_column(
            campaigns_df, "cost_micros", col("date") >= FORECAST_START
        )
        before_df = forecast_spend(campaigns_df, FORECAST_START).drop(
            "actual_cost_micros"
        )
        after_df = forecast_spend(perturbed_df, FORECAST_START).drop(
            "actual_cost_micros"
        )
        assert_same_rows(before_df.toArrow(), after_df.toArrow())
        forecasts = to_pandas(before_df).forecast_cost_micros
        assert len(forecasts) and np.isfinite(forecasts).all() and (forecasts > 0).all()

    def test_forecasts_each_day_for_active_campaigns_only(self, spark):
        rows = [
            (1, "x", day(3), 500),
            (2, "x", day(2), 500),
            (2, "x", day(9), 0),
            (1, "x", day(11), 70),
        ]
        campaigns_df = spark.createDataFrame(
            rows, "campaign_id bigint, brand string, date date, cost_micros bigint"
        )
        actual = sorted(forecast_spend(campaigns_df, day(10), days=2).collect())
        assert actual == [
            (1, day(10), pytest.approx(500), None),
            (1, day(11), pytest.approx(500), 70),
        ]


class TestNowcast:
    def test_outperforms_first_fetch_baseline(self, sample):
        holdout_pdf = to_pandas(
            nowcast_conversions(load_campaign_versions(sample), NOWCAST_START)
        ).dropna()
        error = (
            (holdout_pdf.predicted_conversions - holdout_pdf.last_conversions)
            .abs()
            .mean()
        )
        assert len(holdout_pdf) >= 500
        assert (
            error
            < 0.8
            * (holdout_pdf.first_conversions - holdout_pdf.last_conversions)
            .abs()
            .mean()
        )

    @pytest.mark.parametrize(
        ("growth", "examples"), [(500, 30), (3, 9), (3, 10), (0, 5), (1, 0)]
    )
    def test_learns_growth_factor_for_any_training_set_size(
        self, spark, growth, examples
    ):
        fetches = [
            (n, day(0), runtime(age), value)
            for n in range(examples)
            for age, value in ((1, 1), (9, growth))
        ]
        versions_df = flat_table(
            spark,
            "campaign_id date runtime conversions",
            [*fetches, (1, day(50), runtime(51), 2)],
        )
        predicted = (
            nowcast_conversions(versions_df, day(50)).first().predicted_conversions
        )
        assert predicted == pytest.approx(2 * growth, rel=0.005)

    def test_growth_factor_depends_on_first_fetch_age(self, spark):
        growth = {10: 4, 40: 1}
        fetches = [
            (n, day(age), runtime(2 * age), 1) for n in range(40) for age in growth
        ]
        fetches += [
            (n, day(age), runtime(95), growth[age]) for n in range(40) for age in growth
        ]
        fetches += [(age, day(100), runtime(100 + age), 1) for age in growth]
        scored_df = nowcast_conversions(
            flat_table(spark, "campaign_id date runtime conversions", fetches), day(100)
        )
        assert dict(
            scored_df.select("campaign_id", "predicted_conversions").collect()
        ) == pytest.approx(growth, rel=0.02)

    def test_predictions_are_non_negative_and_do_not_leak_later_versions(self, awkward):
        versions_df = load_campaign_versions(awkward)
        is_later = col(RUNTIME) > F.min(RUNTIME).over(
            Window.partitionBy("date", "campaign_id")
        )
        perturbed_df = perturb_column(
            versions_df, "conversions", is_later & (col("date") >= NOWCAST_START)
        )
        before_df = nowcast_conversions(versions_df, NOWCAST_START).drop(
            "last_conversions"
        )
        after_df = nowcast_conversions(perturbed_df, NOWCAST_START).drop(
            "last_conversions"
        )
        assert_same_rows(before_df.toArrow(), after_df.toArrow())
        predictions = to_pandas(before_df).predicted_conversions
        assert (
            len(predictions)
            and np.isfinite(predictions).all()
            and (predictions >= 0).all()
        )


class TestPropensity:
    def test_outperforms_base_rate_without_label_leakage(self, sample):
        products_df = load_products_with_id(sample)
        scored_pdf = to_pandas(
            predict_conversion_propensity(products_df, PROPENSITY_START)
        ).sort_values(EXAMPLE_KEY)
        train_pdf = to_pandas(
            products_df.where((col("clicks") > 0) & (col("date") < PROPENSITY_START))
        )
        base_rate = (
            train_pdf.dropna(subset="conversions")
            .groupby(EXAMPLE_KEY)
            .conversions.max()
            > 0
        ).mean()

        def log_loss(probability):
            return -np.where(
                scored_pdf.converted, np.log(probability), np.log1p(-probability)
            ).mean()

        assert len(scored_pdf) >= 500
        assert log_loss(scored_pdf.probability) < 0.9 * log_loss(base_rate)

        perturbed_df = perturb_column(
            products_df, "conversions", col("date") >= PROPENSITY_START
        )
        rescored_pdf = to_pandas(
            predict_conversion_propensity(perturbed_df, PROPENSITY_START)
        ).sort_values(EXAMPLE_KEY)
        np.testing.assert_allclose(
            rescored_pdf.probability, scored_pdf.probability, rtol=1e-9
        )

    @pytest.mark.parametrize(
        "start", [PROPENSITY_START, day(0)], ids=["with history", "without history"]
    )
    def test_probabilities_are_strictly_between_zero_and_one(self, awkward, start):
        scored_pdf = to_pandas(
            predict_conversion_propensity(load_products_with_id(awkward), start)
        )
        assert (
            len(scored_pdf)
            and scored_pdf.probability.between(0, 1, inclusive="neither").all()
        )


class TestSegments:
    def test_finds_five_compact_clusters(self, sample):
        products_pdf = to_pandas(segment_products(load_products_with_id(sample)))
        features = np.log1p(products_pdf[list(SEGMENT_METRICS)])
        centroids = features.groupby(products_pdf.segment).mean()
        squared_distances = (
            (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert (
            list(centroids.index) == [0, 1, 2, 3, 4]
            and centroids.sum(axis=1).is_monotonic_increasing
        )
        assert (squared_distances.argmin(axis=1) == products_pdf.segment).mean() >= 0.95
        total_sum_of_squares = ((features - features.mean()) ** 2).to_numpy().sum()
        assert (
            squared_distances[products_pdf.index, products_pdf.segment].sum()
            <= 0.25 * total_sum_of_squares
        )

    @pytest.mark.parametrize("count", [0, 1, 3])
    def test_handles_fewer_points_than_segments_and_negative_metrics(
        self, spark, count
    ):
        rows = [
            ("x", "a", -5, None, -1.0),
            ("x", "b", 0, 0, None),
            ("x", "c", 90, 9, 1.0),
        ][:count]
        schema = "brand string, product_item_id string, impressions bigint, clicks bigint, conversions double"
        actual = sorted(segment_products(spark.createDataFrame(rows, schema)).collect())
        assert (
            actual
            == [
                ("x", "a", 0, 0, 0.0, 0),
                ("x", "b", 0, 0, 0.0, 0),
                ("x", "c", 90, 9, 1.0, 1),
            ][:count]
        )


def test_budgets_reach_bounds_and_single_campaign_budget_is_unchanged(spark):
    curves = [
        ("alone", 1, 7.0, 0.5, 0.0),
        ("alone", 2, 7.0, 1.2, 0.0),
        ("lopsided", 3, 10.0, 0.98, 9.0),
        ("lopsided", 4, 20.0, 0.02, -9.0),
        ("even", 5, 8.0, 0.5, 1.0),
        ("even", 6, 12.0, 0.5, 1.0),
    ]
    schema = "store string, campaign_id bigint, mean_cost double, elasticity double, intercept double"
    curves_df = spark.createDataFrame(curves, schema).withColumns(
        {"brand": lit("x"), "currency_code": lit("USD")}
    )
    budgets = dict(
        optimize_budgets(curves_df).select("campaign_id", "budget").collect()
    )
    assert budgets == pytest.approx({1: 7, 3: 20, 4: 10, 5: 10, 6: 10})
