"""Forecast next year's incident count for each road link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from milepost.analytics.report import count_incidents_by_link_year
from milepost.models.link_facts import build_link_features
from milepost.operators.grouping import summarize
from milepost.operators.skew import salted_join
from milepost.runtime import checkpoint_reliably
from milepost.schemas import LINK_ID_COLUMN

# Exponential decay factor: the weight of each year relative to the following year.
DECAY = 0.85
# The network-wide annual growth factor is clamped to this range.
GROWTH_RANGE = (0.5, 2.0)


def forecast_links(
    incidents: DataFrame, speed_limits: DataFrame, year: int
) -> DataFrame:
    """Predict ``forecast_count`` in ``year`` for each link with prior incidents, using only those.

    A link's recency-weighted count is shrunk towards the mean of its road category, in proportion
    to the within-category variance due to noise (Poisson-gamma empirical Bayes), and scaled by the
    network-wide trend. The forecast is the Poisson median, which minimizes absolute error.
    """
    weighted_expr = (
        f"if(year < {year:d}, incidents * pow({DECAY}, {year:d}L - 1 - year), NULL)"
    )
    counts = checkpoint_reliably(
        count_incidents_by_link_year(incidents).selectExpr(
            "*", f"{weighted_expr} AS weighted"
        )
    )
    history = summarize(
        counts,
        [LINK_ID_COLUMN],
        previous_count=f"sum(if(year = {year - 1:d}, incidents, 0))",
        actual_count=f"sum(if(year = {year:d}, incidents, 0))",
        recent="sum(weighted)",
    ).filter("recent IS NOT NULL")
    categories = build_link_features(speed_limits).select(LINK_ID_COLUMN, "category")
    links = checkpoint_reliably(
        history.join(categories, LINK_ID_COLUMN, "left").fillna({"category": ""})
    )
    priors = summarize(
        links,
        ["category"],
        usual="avg(recent)",
        chance="least(try_divide(avg(recent), var_pop(recent)), 1)",
    )
    expected_expr = (
        f"(chance * usual + (1 - chance) * recent) * {_compute_trend_factor(counts)}D"
    )
    return salted_join(links, priors, ["category"]).selectExpr(
        LINK_ID_COLUMN,
        "previous_count",
        "actual_count",
        f"double(floor({expected_expr} + 1 / 3)) AS forecast_count",
    )


def evaluate_forecast(forecasts: DataFrame) -> Row:
    """Return the mean absolute ``error``, and that of a naive previous-year ``baseline``."""
    return summarize(
        forecasts,
        [],
        links="count(*)",
        error="avg(abs(forecast_count - actual_count))",
        baseline="avg(abs(previous_count - actual_count))",
    ).first()


def _compute_trend_factor(counts: DataFrame) -> float:
    """Return the ratio of next year's expected incidents to the weighted historical total."""
    yearly_totals = summarize(
        counts.filter("weighted IS NOT NULL"),
        ["year"],
        total="sum(incidents)",
        weighted="sum(weighted)",
    )
    min_growth, max_growth = GROWTH_RANGE
    growth_expr = f"least(greatest(exp(coalesce(regr_slope(ln(total), year), 0)), {min_growth}), {max_growth})"
    factor_expr = f"try_divide(max_by(total, year) * {growth_expr}, sum(weighted))"
    return summarize(yearly_totals, [], factor=factor_expr).first()["factor"] or 0.0
