"""Model features for each road link, derived from the speed-limit table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame

from milepost.functions.labels import category_label
from milepost.operators.grouping import summarize
from milepost.schemas import LINK_ID_COLUMN

# Limits outside this range, in km/h, are placeholders rather than speeds.
PLAUSIBLE_LIMITS = (5, 130)


def build_link_features(speed_limits: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate ``category``, ``county``, ``municipality`` and ``limit_band`` per link.

    Conflicting values within a link resolve to the minimum, except for the limit, which is
    averaged. ``extra_aggs`` adds further aggregate columns.
    """
    min_limit, max_limit = PLAUSIBLE_LIMITS
    mean_limit_expr = f"avg(fartsgrense) FILTER (WHERE fartsgrense BETWEEN {min_limit} AND {max_limit})"
    return summarize(
        speed_limits.filter(f"{LINK_ID_COLUMN} IS NOT NULL"),
        [LINK_ID_COLUMN],
        category=f"min({category_label()})",
        county="string(min(fylke))",
        municipality="string(min(kommune))",
        limit_band=f"string(round({mean_limit_expr}, -1))",
        **extra_aggs,
    )


def build_feature_hasher(columns: Sequence[str], num_features: int) -> FeatureHasher:
    """Build a hasher from ``columns`` to ``features``. It needs no vocabulary and skips nulls."""
    return FeatureHasher(
        inputCols=list(columns), outputCol="features", numFeatures=num_features
    )
