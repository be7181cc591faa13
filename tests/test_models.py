"""Check models and estimates against reference implementations, and backtest forecasts."""

from datetime import date
from functools import cache

import numpy as np
import pandas as pd
import pytest

from stressledger.analysis import distributions, lab_usage, lifetimes
from stressledger.models import (
    degradation,
    early_failure,
    effects,
    failure_modes,
    weibull,
)
from stressledger.models.features import BASELINE_FEATURES
from stressledger.plans import analysis, models
from stressledger.sources.tables import create_local_dataframe
from tests.builders import collect_sorted_rows
from tests.comparison import assert_same_rows, run_reference_query

SIGNATURE_SCHEMA = "device_id string, log_idss double, log_igss double, log_ron double"


@cache
def defined(job: str, data_dir: str) -> pd.DataFrame:
    return run_reference_query(job, data_dir).to_pandas()


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def auc(scores: pd.Series, failed: pd.Series) -> float:
    margins = scores[failed].to_numpy()[:, None] - scores[~failed].to_numpy()
    return float(np.mean(np.sign(margins)) / 2 + 0.5)


def test_weibull_fit_maximizes_likelihood(spark):
    rng = np.random.default_rng(0)
    rows = [("few", float(hours), True) for hours in range(1, 5)] + [
        ("tied", 5.0, True)
    ] * 9
    for model, shape, scale in [
        (None, 0.4, 1e4),
        ("usual", 2.0, 500),
        ("sharp", 300.0, 1e3),
    ]:
        failure_times, censor_times = scale * rng.weibull(shape, (2, 300))
        hours = np.minimum(failure_times, censor_times).round(3) + 0.001
        rows += zip(
            [model] * 300, hours.tolist(), (failure_times < censor_times).tolist()
        )
    df = create_local_dataframe(
        spark, rows, "model string, hours double, failed boolean"
    )
    fits = {fit.model: fit for fit in weibull.weibull_life_fit(df).collect()}

    assert fits.pop("few")[1:] == (4, 4, None, None, None)
    assert fits.pop("tied")[1:] == (9, 9, None, None, None)
    for model, fit in fits.items():
        hours, failed = map(
            np.array, zip(*(row[1:] for row in rows if row[0] == model))
        )
        z = fit.shape * np.log(hours / fit.scale_h)
        gradient = [
            np.sum(np.exp(z) - failed),
            np.sum(failed * (1 + z) - z * np.exp(z)),
        ]
        assert gradient == pytest.approx([0, 0], abs=1e-7)
        assert np.exp(-((fit.b10_h / fit.scale_h) ** fit.shape)) == pytest.approx(0.9)
    assert len(fits) == 3


def factors_to_dict(rows: list) -> dict:
    return {f"{row.kind}_{row.subject}": row.factor for row in rows}


def fit_ridge_factors(measurements: pd.DataFrame) -> dict:
    baseline = measurements.query("run_no == 0 and metric == 'Vth' and value > 0")
    design = pd.get_dummies(baseline[["lot", "recipe"]], dtype=float)
    log_values = np.log(baseline["value"])
    coefficients = np.linalg.solve(
        design.T @ design + np.eye(design.shape[1]),
        design.T @ (log_values - log_values.mean()),
    )
    return dict(zip(design.columns, np.exp(coefficients)))


def test_lot_recipe_effects_match_ridge_regression(spark, data_dir):
    actual = models.lot_recipe_effects(spark, data_dir).collect()
    expected = fit_ridge_factors(defined("device_measurements", data_dir))
    assert factors_to_dict(actual) == pytest.approx(expected, 1e-10)


def test_iterative_solver_matches_ridge_regression(spark):
    rng = np.random.default_rng(0)
    rows = [
        (f"L{rng.integers(9)}", f"R{i**2 % 7}", 0, "Vth", rng.normal(3, 1))
        for i in range(99)
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "lot string, recipe string, run_no int, metric string, value double",
    )
    actual = effects.lot_recipe_effects(df, max_dense_recipes=2).collect()
    expected = fit_ridge_factors(df.toPandas())
    assert factors_to_dict(actual) == pytest.approx(expected, 1e-10)


def test_acceleration_model_matches_least_squares(spark, data_dir):
    runs = defined("shared/runs_with_notes", data_dir)[
        ["device_id", "run_no", "temp_c", "current_a"]
    ]
    points = (
        defined("drift_from_baseline", data_dir)
        .merge(runs)
        .query(
            "metric == 'Ron+' and ratio > 1 and cum_dc_min > 0 and temp_c > -273.15 and current_a > 0"
        )
    )
    terms = [
        np.log(points.cum_dc_min),
        1000 / (points.temp_c + 273.15),
        np.log(points.current_a),
    ]
    design = np.column_stack([np.ones(len(points)), *terms])
    coefficients, (rss,), *_ = np.linalg.lstsq(design, np.log(points.ratio - 1))
    actual = models.stress_acceleration_model(spark, data_dir).collect()
    assert [row.coefficient for row in actual] == pytest.approx(coefficients)
    assert actual[0][2:] == pytest.approx((len(points), np.sqrt(rss / len(points))))


@pytest.mark.parametrize(
    "conditions", [[(150.0, 10.0), (150.0, 20.0)], [(125.0, 10.0), (175.0, 30.0)]]
)
def test_collinear_conditions_return_empty_fit(spark, conditions):
    rows = [
        (1 + step / 50, float(step), *pair)
        for step in range(1, 9)
        for pair in conditions
    ]
    points = create_local_dataframe(
        spark, rows, "ratio double, cum_dc_min double, temp_c double, current_a double"
    )
    assert degradation.Acceleration.fit(points) == degradation.Acceleration(
        16, {}, None
    )


def test_anomaly_scores_match_squared_mahalanobis_distances(spark, sample_dir):
    baseline = defined("device_measurements", sample_dir).query(
        "run_no == 0 and reading > 0"
    )
    points = baseline.pivot(
        index=["model", "device_id"], columns="metric", values="reading"
    )
    points = np.log(points[["IDSS_600V", "IGSS+", "Ron+", "Vth"]].dropna())
    expected = {}
    for _, group in points.groupby("model", dropna=False):
        if len(group) >= 20:
            centered = (group - group.mean()).to_numpy()
            inv_cov = np.linalg.inv(group.cov() + 1e-6 * np.eye(4))
            expected |= zip(
                group.index.get_level_values(1),
                (centered @ inv_cov * centered).sum(axis=1),
            )
    actual = dict(
        collect_sorted_rows(
            models.baseline_anomaly_scores(spark, sample_dir), "device_id", "score"
        )
    )
    assert actual and actual == pytest.approx(expected)


def test_clustering_finds_small_distant_cluster_regardless_of_partitioning(spark):
    rng = np.random.default_rng(0)
    modes = [((3, 0, 0), 300), ((0, 3, 0), 200), ((0, 0, 9), 4)]
    points = [
        (f"{m}_{i}", *rng.normal(mean, 0.3))
        for m, (mean, n) in enumerate(modes)
        for i in range(n)
    ]
    df = create_local_dataframe(spark, points, SIGNATURE_SCHEMA)
    clustered = failure_modes.failure_mode_clusters(df)
    assert collect_sorted_rows(
        failure_modes.summarize_clusters(clustered), "n_devices"
    ) == [(4,), (200,), (300,)]
    assert_same_rows(failure_modes.failure_mode_clusters(df.repartition(5)), clustered)


@pytest.mark.parametrize(
    ("positions", "n_modes"), [([1, 1], 1), ([1, 1, 2], 2), ([0, 0, 1e-3, 50], 3)]
)
def test_clusters_are_empty_only_with_too_few_distinct_points(
    spark, positions, n_modes
):
    df = create_local_dataframe(
        spark, [("d", float(x), 0.0, 0.0) for x in positions], SIGNATURE_SCHEMA
    )
    assignments = set(
        collect_sorted_rows(
            failure_modes.failure_mode_clusters(df), "log_idss", "mode_no"
        )
    )
    assert len(assignments) == len({mode for _, mode in assignments}) == n_modes


def test_failed_devices_are_assigned_to_nearest_centroid(spark, sample_dir):
    actual = models.failure_mode_clusters(spark, sample_dir).toPandas()
    actual = actual.set_index("device_id").sort_index()
    failures = (
        defined("device_lifetimes", sample_dir)
        .query("failed")
        .eval("run_no = end_run_no")
    )
    ratios = defined("drift_from_baseline", sample_dir).merge(
        failures[["device_id", "run_no"]]
    )
    ratios = ratios.query("ratio > 0").pivot(
        index="device_id", columns="metric", values="ratio"
    )
    points = np.log10(ratios[["IDSS_600V", "IGSS+", "Ron+"]].dropna()).to_numpy()
    assert actual.drop(columns="mode_no").to_numpy() == pytest.approx(points)
    centroids = actual.groupby("mode_no").mean().to_numpy()
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert list(nearest) == list(actual.mode_no)


def test_classifier_outperforms_baseline_leakage_on_holdout(spark, data_root, tmp_path):
    predictions = models.early_failure_classifier(
        spark, str(data_root / "sf0.1"), str(tmp_path)
    ).toPandas()
    assert predictions.risk.between(0, 1).all()
    holdout = predictions.query("fold == 'test'").dropna()
    auc_by_ranking = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "held_out_quality")), "ranking", "auc"
        )
    )
    assert auc_by_ranking["model"] == pytest.approx(
        auc(holdout.risk, holdout.early_failure.astype(bool))
    )
    assert auc_by_ranking["model"] > auc_by_ranking["fresh_leakage"] + 0.1


def test_holdout_devices_do_not_leak_into_training(spark):
    def predict_risks(n_holdout: int, early_failures: bool = True) -> list:
        years = [2022] * 40 + [2023] * n_holdout
        lifetime_rows = [
            (i, early_failures and i > 25, 500.0) for i in range(len(years))
        ]
        feature_rows = [
            (i, date(year, 1, 1), *[float(i), None] * 5) for i, year in enumerate(years)
        ]
        feature_schema = ", ".join(f"{name} double" for name in BASELINE_FEATURES)
        predictions = early_failure.early_failure_classifier(
            create_local_dataframe(
                spark, lifetime_rows, "device_id int, failed boolean, hours double"
            ),
            create_local_dataframe(
                spark, feature_rows, f"device_id int, first_date date, {feature_schema}"
            ),
        )
        return [
            risk
            for _, risk in collect_sorted_rows(predictions, "device_id", "risk")[:40]
        ]

    train_only_risks = predict_risks(n_holdout=0)
    assert (
        train_only_risks == predict_risks(n_holdout=30) == sorted(set(train_only_risks))
    )
    assert set(predict_risks(n_holdout=0, early_failures=False)) == {0.5}


def test_remaining_life_forecast_is_calibrated_on_holdout(spark, data_root):
    backtest = models.remaining_life_backtest(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    assert auc(backtest.risk, backtest.failed) > max(
        0.75, auc(backtest.hours, backtest.failed) + 0.1
    )
    terciles = backtest.groupby(pd.qcut(backtest.risk, 3), observed=True)[
        ["risk", "failed"]
    ].mean()
    assert list(terciles.risk) == pytest.approx(
        list(terciles.failed), rel=0.25, abs=0.01
    )


def test_forecast_has_ordered_quantiles_for_every_surviving_device(spark, data_dir):
    forecast = models.remaining_life_forecast(spark, data_dir).toPandas()
    survivors = defined("device_lifetimes", data_dir).query("not failed")
    assert sorted(forecast.device_id) == sorted(survivors.device_id)
    invariant = (
        "0 < remaining_p10_h < remaining_p50_h < remaining_p90_h and 0 <= risk <= 1"
    )
    assert forecast.eval(invariant).all()


def test_approx_quantiles_are_within_rank_error_bound(spark):
    readings = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id < 7, NULL, 'R1') AS recipe",
        "1 AS step_no",
        "'VTH' AS item",
        "if(id % 11 = 0, NULL, double(pmod(xxhash64(id), 50000))) AS value",
    )
    pdf = readings.toPandas().dropna(subset="value")
    for row in distributions.approx_reading_quantiles(readings).collect():
        values = np.sort(pdf.value[pdf.recipe.isna() == (row.recipe is None)])
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in zip((0.01, 0.5, 0.99), (row.p01, row.p50, row.p99)):
            ranks = np.flatnonzero(values == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_approx_distinct_devices_is_exact_for_small_groups(spark, data_dir):
    tickets = defined("shared/cleaned_tickets", data_dir).dropna(
        subset=["device_id", "run_date"]
    )
    usage_keys = {
        (t.model, t.run_date.replace(day=1), t.device_id) for t in tickets.itertuples()
    }
    assert set(
        collect_sorted_rows(analysis.approx_distinct_devices(spark, data_dir))
    ) == {
        (
            model,
            month,
            sum(key[:2] == (model, month) for key in usage_keys),
            len({key[2] for key in usage_keys if key[0] == model and key[1] <= month}),
        )
        for model, month in {key[:2] for key in usage_keys}
    }


def test_approx_distinct_devices_is_accurate_for_large_groups_and_ignores_duplicates(
    spark,
):
    tickets = spark.range(180_000).selectExpr(
        "'20210' || (1 + id DIV 60000) || '01/t.xlsx' AS src_file",
        "'M' AS model",
        "'L' AS lot",
        "string(id % 100000) AS serial",
        "'' AS init_file",
        "'' AS after_file",
    )
    estimates = lab_usage.approx_distinct_devices(tickets)
    assert [row[3] for row in collect_sorted_rows(estimates)] == pytest.approx(
        [60_000, 100_000, 100_000], 0.05
    )
    assert_same_rows(
        lab_usage.approx_distinct_devices(tickets.union(tickets).repartition(3)),
        estimates,
    )


def test_teardown_sample_has_exact_size_and_is_deterministic_and_unbiased_by_id(
    spark, tiny_groups_are_hot
):
    devices = spark.range(4_000).selectExpr(
        "format_string('d%04d', id) AS device_id",
        "if(id < 3000, 'hot', string(int(sqrt(id - 3000)))) AS lot",
        "id % 7 = 0 AS failed",
    )
    sample = lifetimes.sample_teardown_devices(devices)
    assert_same_rows(lifetimes.sample_teardown_devices(devices.repartition(3)), sample)
    pdf = sample.toPandas()
    for _, stratum in pdf.groupby(["lot", "failed"]):
        assert set(stratum.n_stratum) == {len(stratum)}
        assert stratum.drawn.sum() == np.ceil(len(stratum) / 10)
    hot_lot_sample = pdf.query("drawn and lot == 'hot'")
    assert abs((hot_lot_sample.device_id < "d1500").mean() - 0.5) < 2 / np.sqrt(
        len(hot_lot_sample)
    )
