"""Cluster municipalities by their speed-limit distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from milepost.operators.grouping import summarize
from milepost.runtime import checkpoint_reliably

SPEED_BANDS = {
    "share_to_40": "fartsgrense <= 40",
    "share_to_60": "fartsgrense > 40 AND fartsgrense <= 60",
    "share_to_80": "fartsgrense > 60 AND fartsgrense <= 80",
    "share_above_80": "fartsgrense > 80",
}


def cluster_municipalities(
    speed_limits: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each municipality's share of rows per speed band and the resulting k-means cluster.

    ``cluster_id`` is the lowest municipality number in the cluster.
    """
    valid_limits = speed_limits.filter(
        "kommune IS NOT NULL AND abs(fartsgrense) < double('inf')"
    )
    share_exprs = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in SPEED_BANDS.items()
    }
    distributions = checkpoint_reliably(
        summarize(valid_limits, ["kommune"], **share_exprs)
        .withColumn("features", array_to_vector(array(*SPEED_BANDS)))
        .sortWithinPartitions("kommune")
    )
    # KMeans fails if k exceeds the number of distinct points.
    num_clusters = len(distributions.select(*SPEED_BANDS).distinct().take(num_clusters))
    if num_clusters > 1:
        assignments = (
            KMeans(k=num_clusters, seed=seed)
            .fit(distributions)
            .transform(distributions)
        )
    else:
        assignments = distributions.selectExpr("*", "0 AS prediction")
    cluster_ids = summarize(assignments, ["prediction"], cluster_id="min(kommune)")
    # There is one row per cluster, so the broadcast does not grow with the data.
    return assignments.join(cluster_ids.hint("broadcast"), "prediction").select(
        "kommune", *SPEED_BANDS, "cluster_id"
    )
