"""Models must beat their baselines on held-out data, and estimates must stay within error bounds."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from milepost.analytics import estimates
from milepost.models import forecast, imputation, outliers, peers
from milepost.models.maintenance import MaintenanceModel
from milepost.schemas import LINK_ID_COLUMN, SPEED_LIMITS
from milepost.sources.landed import Landed
from tests.support import run_duckdb, make_df, collect_sorted


@pytest.fixture(scope="module")
def sample(spark, sample_folder):
    return Landed(spark, sample_folder)


@pytest.fixture(params=["sample_folder", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_imputation_beats_mode_baseline_without_holdout_leakage(sample):
    limits = sample.speed_limits
    predictions = imputation.impute_speed_limits(limits)
    metrics = imputation.evaluate_imputation(predictions, limits)
    actual_limits = set(collect_sorted(limits, "nvdb_id", "fartsgrense"))
    is_correct = [
        row in actual_limits
        for row in collect_sorted(
            predictions.where("held_out"), "nvdb_id", "predicted_limit"
        )
    ]
    assert metrics["accuracy"] == pytest.approx(np.mean(is_correct))
    assert metrics["accuracy"] > metrics["baseline"] + 0.3

    perturbed_df = limits.withColumn(
        "fartsgrense", expr(f"fartsgrense + int({imputation.HOLDOUT_CONDITION})")
    )
    assert collect_sorted(
        imputation.impute_speed_limits(perturbed_df)
    ) == collect_sorted(predictions)


def test_imputation_handles_missing_features_and_empty_training_set(spark):
    roads = [
        {"nvdb_id": 5, "fartsgrense": 99.0},
        {"nvdb_id": 5},
        {"nvdb_id": 2},
        {"fartsgrense": 9.0},
    ]
    for training_rows, expected_limit in (
        ([], None),
        ([{"nvdb_id": 1, "fartsgrense": 40.0}, {"nvdb_id": 1}], 40),
    ):
        predictions = imputation.impute_speed_limits(
            make_df(spark, roads + training_rows, SPEED_LIMITS)
        )
        assert collect_sorted(predictions) == [
            (2, False, expected_limit),
            (5, True, expected_limit),
        ]


def test_maintenance_model_meets_auc_threshold_without_label_leakage(sample):
    model = MaintenanceModel(*sample.stored, 2026)
    scores = model.scores().toPandas().sort_values("id")
    positives, negatives = (
        scores.probability[scores.label == label].to_numpy() for label in (1, 0)
    )
    auc = np.mean(np.sign(np.subtract.outer(positives, negatives)) + 1) / 2
    assert auc > 0.66 and model.area_under_curve() == pytest.approx(auc, abs=0.005)
    assert len(scores) == sample.incidents.where("year >= 2026").count()

    masked_df = sample.incidents.withColumn(
        "vegvedlikehold", expr("if(year < 2026, vegvedlikehold, 'ja')")
    )
    masked_scores = (
        MaintenanceModel(masked_df, sample.speed_limits, 2026)
        .scores()
        .toPandas()
        .sort_values("id")
    )
    assert np.allclose(masked_scores.probability, scores.probability, rtol=0, atol=1e-9)


def test_maintenance_probability_defaults_to_half_without_training_data(sample):
    model = MaintenanceModel(
        sample.incidents.where("year = 2026"), sample.speed_limits, 2026
    )
    assert collect_sorted(model.scores().select("probability").distinct()) == [(0.5,)]


def test_forecasts_beat_prior_year_baseline_without_target_leakage(sample):
    forecasts = forecast.forecast_links(*sample.stored, 2026)
    metrics = forecast.evaluate_forecast(forecasts)
    assert metrics["error"] < 0.95 * metrics["baseline"]
    history_only_forecasts = forecast.forecast_links(
        sample.incidents.where("year < 2026"), sample.speed_limits, 2026
    )
    assert collect_sorted(
        history_only_forecasts, LINK_ID_COLUMN, "forecast_count"
    ) == collect_sorted(forecasts, LINK_ID_COLUMN, "forecast_count")


def test_forecasts_cover_every_link_with_history(spark, folder):
    forecasts = forecast.forecast_links(*Landed(spark, folder).stored, 2026)
    counts_sql = f"""SELECT {LINK_ID_COLUMN}, count(*) FILTER (year = 2025), count(*) FILTER (year = 2026)
        FROM incidents WHERE {LINK_ID_COLUMN} IS NOT NULL GROUP BY 1 HAVING min(year) < 2026"""
    assert collect_sorted(
        forecasts.where("forecast_count >= 0").drop("forecast_count")
    ) == collect_sorted(run_duckdb(folder, counts_sql))


def test_clusters_explain_most_of_the_variance(sample):
    clusters = peers.cluster_municipalities(sample.speed_limits).toPandas()
    shares = clusters[list(peers.SPEED_BANDS)]
    by_cluster = clusters.groupby("cluster_id")
    inertia = (
        ((shares - by_cluster[list(peers.SPEED_BANDS)].transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia < 0.35 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    assert (
        by_cluster.ngroups == 4
        and (by_cluster.kommune.transform("min") == clusters.cluster_id).all()
    )


def test_clustering_groups_identical_distributions_and_excludes_invalid_rows(spark):
    rows = [
        (1, 40.0),
        (2, 30.0),
        (2, float("nan")),
        (3, float("inf")),
        (None, 50.0),
        (4, 90.0),
    ]
    clusters = peers.cluster_municipalities(
        make_df(spark, rows, "kommune int, fartsgrense double")
    )
    assert collect_sorted(clusters) == [
        (1, 1, 0, 0, 0, 1),
        (2, 1, 0, 0, 0, 1),
        (4, 0, 0, 0, 1, 4),
    ]


def test_outliers_are_ranked_relative_to_road_category(spark):
    roads = [
        {LINK_ID_COLUMN: link, "vegkategori": "E" if link < 20 else "S"}
        for link in range(60)
    ]
    counts = {link: 200 + link if link < 20 else link % 3 for link in range(60)} | {
        50: 40
    }
    incidents = make_df(
        spark,
        [(link,) for link, n in counts.items() for _ in range(n)],
        f"{LINK_ID_COLUMN} bigint",
    )
    ranked = outliers.find_outlier_links(
        incidents, make_df(spark, [*roads, {}], SPEED_LIMITS), 0
    )
    first, second = ranked.orderBy("link_rank").take(2)
    assert (first[LINK_ID_COLUMN], first["incident_count"]) == (50, 40)
    assert first["expected_count"] < 3 and first["surprise"] > 3 > second["surprise"]


def test_all_outlier_links_are_ranked_even_without_a_speed_limit(spark, any_group_size):
    roads = spark.range(2700).toDF(LINK_ID_COLUMN).to(SPEED_LIMITS)
    count_expr = "if(id % 20 = 0, 200 + id % 7, 1)"
    incidents = spark.range(3000).selectExpr(
        f"explode(array_repeat(id, int({count_expr}))) AS {LINK_ID_COLUMN}"
    )
    ranked = collect_sorted(
        outliers.find_outlier_links(incidents, roads),
        "link_rank",
        "surprise",
        LINK_ID_COLUMN,
    )
    assert sorted(link for *_, link in ranked) == list(range(0, 3000, 20))
    assert [rank for rank, *_ in ranked] == list(range(1, 151))
    assert ranked == sorted(ranked, key=lambda row: (-row[1], row[2]))


def test_distinct_link_estimates_are_within_tolerance(spark, folder):
    exact_sql = f"""SELECT fylke, coalesce(year::VARCHAR, 'all'), count(DISTINCT {LINK_ID_COLUMN})
        FROM incidents JOIN speed_limits USING ({LINK_ID_COLUMN})
        WHERE fylke IS NOT NULL GROUP BY fylke, ROLLUP (year)"""
    expected = [
        (*key, pytest.approx(n, rel=0.03))
        for *key, n in collect_sorted(run_duckdb(folder, exact_sql))
    ]
    assert (
        collect_sorted(estimates.estimate_distinct_links(*Landed(spark, folder).stored))
        == expected
    )


def test_quantile_estimates_are_within_rank_error_bound(spark, folder):
    counts_sql = f"SELECT year, count(*) FROM incidents WHERE {LINK_ID_COLUMN} IS NOT NULL GROUP BY year, {LINK_ID_COLUMN}"
    link_counts = collect_sorted(run_duckdb(folder, counts_sql))
    quantiles = collect_sorted(
        estimates.estimate_link_quantiles(Landed(spark, folder).incidents)
    )
    assert len(quantiles) == 3 * len({year for year, _ in link_counts})
    for year, percentile, num_links, value in quantiles:
        sorted_counts = [count for row_year, count in link_counts if row_year == year]
        ranks = [rank for rank, count in enumerate(sorted_counts, 1) if count == value]
        assert num_links == len(sorted_counts)
        assert min(abs(rank - num_links * percentile / 100) for rank in ranks) <= 1
