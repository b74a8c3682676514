"""Plans that fit models. The predictive plans log evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from milepost.models import forecast, imputation, outliers, peers
from milepost.models.maintenance import MaintenanceModel
from milepost.sources.landed import Landed

logger = logging.getLogger(__name__)


def impute_speed_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Predict speed limits for objects missing one and for the 20% held-out test set."""
    speed_limits = Landed(spark, folder).speed_limits
    predictions = imputation.impute_speed_limits(speed_limits)
    logger.info(
        "Held-out speed limits: %s",
        imputation.evaluate_imputation(predictions, speed_limits),
    )
    return predictions


def classify_maintenance(
    spark: SparkSession, folder: str, from_year: int = 2026
) -> DataFrame:
    """Predict the probability of road maintenance for each incident from ``from_year`` onward."""
    model = MaintenanceModel(*Landed(spark, folder).stored, from_year)
    logger.info(
        "Area under the curve from %d on: %s", from_year, model.area_under_curve()
    )
    return model.scores()


def forecast_link_incidents(
    spark: SparkSession, folder: str, year: int = 2026
) -> DataFrame:
    """Forecast each link's incident count in ``year`` from prior years, alongside the actuals."""
    forecasts = forecast.forecast_links(*Landed(spark, folder).stored, year)
    logger.info("Forecast for %d: %s", year, forecast.evaluate_forecast(forecasts))
    return forecasts


def cluster_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Group municipalities into four clusters by their speed-limit distribution."""
    return peers.cluster_municipalities(Landed(spark, folder).speed_limits)


def detect_anomalous_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 links that most exceed the expected incident count for their road type."""
    return outliers.find_outlier_links(*Landed(spark, folder).stored)
