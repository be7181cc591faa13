"""Power-law models of on-resistance rise versus on-time, per device and across stress levels."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from stressledger.conventions import STANDARD_METRICS
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.operators.joins import merge_lookup
from stressledger.sources.tables import create_local_dataframe

# Arrhenius and power-law stress terms for a run. Both are null for physically invalid settings.
INVERSE_TEMPERATURE = "if(temp_c > -273.15D, 1000 / (temp_c + 273.15D), NULL)"
LOG_CURRENT = "ln(current_a)"

_STRESS_TERMS = {
    "log_minutes": "ln(cum_dc_min)",
    "inverse_temp": INVERSE_TEMPERATURE,
    "log_current": LOG_CURRENT,
}
_TERMS = {"intercept": "1", **_STRESS_TERMS}
_LOG_RISE = "ln(ratio - 1)"

# A fit requires at least three points and on-times that differ by more than 5%. Extrapolation
# also requires an upward trend.
_MIN_POINTS = 3
_MIN_TIME_SPAN = 1.05
_MIN_EXPONENT = 0.05

# Terms are considered collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def filter_resistance_drift(drift: DataFrame) -> DataFrame:
    """Filter to forward on-resistance drift with positive cumulative on-time."""
    return drift.where(
        f"metric = {sql_literal(STANDARD_METRICS['ron_pos'])} AND cum_dc_min > 0"
    )


def degradation_power_law(drift: DataFrame, limit_rise: float = 0.2) -> DataFrame:
    """Fit a power law per device and estimate the on-time needed to reach `limit_rise`.

    The model is rise = exp(`intercept`) * minutes ** `exponent`.
    """
    log_minutes = _STRESS_TERMS["log_minutes"]
    fits = (
        filter_resistance_drift(drift)
        .where("ratio > 1")
        .groupBy("device_id")
        .agg(
            *aliased_exprs(
                n_points="count(*)",
                spread_out=f"max(cum_dc_min) > {_MIN_TIME_SPAN}D * min(cum_dc_min)",
                exponent=f"if(min(ratio) = max(ratio), 0, regr_slope({_LOG_RISE}, {log_minutes}))",
                mean_x=f"avg({log_minutes})",
                mean_y=f"avg({_LOG_RISE})",
            )
        )
        .where(f"n_points >= {_MIN_POINTS} AND spread_out")
        .selectExpr(
            "device_id",
            "n_points",
            "mean_y - exponent * mean_x AS intercept",
            "exponent",
        )
    )
    time_to_limit = f"exp((ln({limit_rise}D) - intercept) / exponent)"
    is_rising = f"exponent > {_MIN_EXPONENT}D"
    return fits.select(
        "*", *aliased_exprs(minutes_to_limit=f"if({is_rising}, {time_to_limit}, NULL)")
    )


@dataclass(frozen=True)
class Acceleration:
    """Least-squares fit of the log rise. `coefficients` is empty if there is no unique solution."""

    n_points: int
    coefficients: dict[str, float]
    rmse: float | None

    @classmethod
    def fit(cls, points: DataFrame) -> "Acceleration":
        """Fit the model to `ratio`, `cum_dc_min`, `temp_c` and `current_a` in one aggregation."""
        variables = {**_STRESS_TERMS, "log_rise": _LOG_RISE}
        covariance_exprs = (
            f"covar_pop({a}, {b})" for a in variables for b in variables
        )
        agg_exprs = aliased_exprs(
            n="count(*)",
            varied=" AND ".join(f"min({term}) < max({term})" for term in _STRESS_TERMS),
            means=f"array({', '.join(f'avg({name})' for name in variables)})",
            covariances=f"array({', '.join(covariance_exprs)})",
        )
        moments = (
            points.select(*aliased_exprs(**variables))
            .dropna()
            .select(*agg_exprs)
            .first()
        )
        if not moments.varied:
            return cls(moments.n, {}, None)
        means = np.array(moments.means)
        covariances = np.reshape(moments.covariances, (len(variables), len(variables)))
        cov_xx = covariances[:-1, :-1]
        cov_xy = covariances[:-1, -1]
        stddevs = np.sqrt(np.diag(cov_xx))
        if (
            np.linalg.eigvalsh(cov_xx / np.outer(stddevs, stddevs))[0]
            < _COLLINEARITY_TOLERANCE
        ):
            return cls(moments.n, {}, None)
        slopes = np.linalg.solve(cov_xx, cov_xy)
        coefficients = [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]
        rmse = float(np.sqrt(max(0.0, covariances[-1, -1] - slopes @ cov_xy)))
        return cls(moments.n, dict(zip(_TERMS, coefficients)), rmse)

    def expected_rise_sql(self) -> str:
        """Return a SQL expression for the predicted rise, which is null if there is no fit."""
        weighted_terms = [
            f"{value}D * {_TERMS[term]}" for term, value in self.coefficients.items()
        ]
        return f"exp({' + '.join(weighted_terms) or 'NULL'})"


def build_stress_points(drift: DataFrame, runs: DataFrame) -> DataFrame:
    """Join each on-resistance ratio with the temperature and current of its run."""
    join_keys = ["device_id", "run_no"]
    ratios = filter_resistance_drift(drift).select(*join_keys, "ratio", "cum_dc_min")
    return merge_lookup(
        ratios, runs.select(*join_keys, "temp_c", "current_a"), join_keys
    )


def stress_acceleration_model(drift: DataFrame, runs: DataFrame) -> DataFrame:
    """Regress log rise on on-time, temperature and current, and return one row per term."""
    model = Acceleration.fit(build_stress_points(drift, runs))
    rows = [
        (term, model.coefficients.get(term), model.n_points, model.rmse)
        for term in _TERMS
    ]
    schema = "term string, coefficient double, n_points bigint, rmse double"
    return create_local_dataframe(drift.sparkSession, rows, schema)
