"""Detect road links with far more incidents than similar roads."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from milepost.analytics.report import count_per_link, compute_road_lengths
from milepost.models.link_facts import build_feature_hasher, build_link_features
from milepost.operators.ordered import OrderedGroups, sum_before
from milepost.runtime import checkpoint_reliably
from milepost.schemas import LINK_ID_COLUMN

FEATURES = ("category", "limit_band", "county", "log_length", "unmeasured", "unlisted")
# Keeps the score finite if the model fits every link exactly.
MIN_RESIDUAL_SCALE = 0.1


def find_outlier_links(
    incidents: DataFrame, speed_limits: DataFrame, threshold: float = 2
) -> DataFrame:
    """Rank links with far more incidents than their category, limit, length and county predict.

    The model is a ridge regression on the log count. The log transform keeps outliers from
    inflating the predictions for similar roads. ``surprise`` is a link's standardized residual
    and must exceed ``threshold``. Links that have incidents but no speed-limit row are compared
    with each other.
    """
    links = checkpoint_reliably(
        build_link_features(
            compute_road_lengths(speed_limits),
            road_km="sum(metres) / 1000",
            unlisted="false",
        )
        .join(count_per_link(incidents, "incident_count"), LINK_ID_COLUMN, "full")
        .fillna({"incident_count": 0, "unlisted": True})
        .selectExpr(
            "*",
            "NOT coalesce(road_km > 0 AND road_km < double('inf'), false) AS unmeasured",
            "if(unmeasured, 0, ln(road_km)) AS log_length",
            "log1p(incident_count) AS label",
        )
    )
    if links.isEmpty():
        predictions = links.selectExpr("*", "label AS prediction")
        residual_scale = MIN_RESIDUAL_SCALE
    else:
        examples = build_feature_hasher(FEATURES, 2**9).transform(links)
        model = LinearRegression(regParam=0.01, solver="normal").fit(examples)
        predictions = model.transform(examples)
        residual_scale = max(model.summary.rootMeanSquaredError, MIN_RESIDUAL_SCALE)
    scored = predictions.selectExpr(
        LINK_ID_COLUMN,
        "category AS vegkategori",
        "int(county) AS fylke",
        "road_km",
        "incident_count",
        "greatest(expm1(prediction), 0) AS expected_count",
        f"(label - prediction) / {residual_scale}D AS surprise",
    )
    outliers = scored.filter(f"surprise > {float(threshold)}D")
    outliers = checkpoint_reliably(
        outliers.selectExpr("*", "0 AS ranking", "-surprise AS usualness")
    )
    ranked = OrderedGroups(outliers, ["ranking"], ["usualness", LINK_ID_COLUMN]).scan(
        outliers, ahead=sum_before("1")
    )
    return ranked.selectExpr("ahead + 1 AS link_rank", *scored.columns)
