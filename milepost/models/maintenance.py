"""Predict the probability that an incident involves road maintenance from its road's features."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from milepost.functions.labels import maintenance_flag
from milepost.models.link_facts import build_feature_hasher, build_link_features
from milepost.operators.grouping import summarize
from milepost.operators.skew import salted_join
from milepost.runtime import checkpoint_reliably
from milepost.schemas import LINK_ID_COLUMN

FEATURES = ("category", "limit_band", "county", "municipality")


class MaintenanceModel:
    """A logistic regression trained on labelled incidents before ``from_year``.

    All features are road-level, so incidents with the same features and label are aggregated into
    one weighted example. Training scales with distinct feature combinations, not incident count.
    """

    def __init__(self, incidents: DataFrame, speed_limits: DataFrame, from_year: int):
        self._facts = build_link_features(speed_limits)
        self._encoder = build_feature_hasher(FEATURES, 2**13)
        self._incidents = incidents.selectExpr(
            "id",
            "year",
            LINK_ID_COLUMN,
            f"{maintenance_flag()} AS label",
            f"year >= {from_year:d} AS scored",
        )
        counts = summarize(
            self._incidents, [LINK_ID_COLUMN, "scored", "label"], incidents="count(*)"
        )
        self._examples = checkpoint_reliably(
            summarize(
                counts.filter("label IS NOT NULL").join(
                    self._facts, LINK_ID_COLUMN, "left"
                ),
                [*FEATURES, "scored", "label"],
                weight="sum(incidents)",
            )
        )
        totals = summarize(
            self._examples, ["scored", "label"], incidents="sum(weight)"
        ).collect()
        self._totals = {
            (row["scored"], row["label"]): row["incidents"] for row in totals
        }
        self._regression = None
        if self._has_both_labels(scored=False):
            estimator = LogisticRegression(
                weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
            )
            self._regression = estimator.fit(
                self._encoder.transform(self._examples.filter("NOT scored"))
            )

    def scores(self) -> DataFrame:
        """Return ``label`` (if any) and ``probability`` for each incident from ``from_year`` on."""
        incidents = self._incidents.filter("scored")
        with_features = salted_join(incidents, self._facts, [LINK_ID_COLUMN], "left")
        return self._predict(with_features).select("id", "year", "label", "probability")

    def area_under_curve(self) -> float | None:
        """Return the ROC AUC for the scored years, or None if either class is missing."""
        if not self._has_both_labels(scored=True):
            return None
        evaluator = BinaryClassificationEvaluator(
            rawPredictionCol="probability", weightCol="weight"
        )
        return evaluator.evaluate(self._predict(self._examples.filter("scored")))

    def _predict(self, df: DataFrame) -> DataFrame:
        if self._regression is None:
            negatives, positives = (
                self._totals.get((False, label), 0) for label in (0, 1)
            )
            return df.withColumn(
                "probability", lit((positives + 1) / (positives + negatives + 2))
            )
        predictions = self._regression.transform(self._encoder.transform(df))
        return predictions.withColumn("probability", vector_to_array("probability")[1])

    def _has_both_labels(self, scored: bool) -> bool:
        return (scored, 0) in self._totals and (scored, 1) in self._totals
