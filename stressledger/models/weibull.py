"""Maximum-likelihood Weibull fits with right-censoring, for any number of models at once.

With u = ln(hours / max hours), the likelihood needs the sums of exp(shape * u) and
u * exp(shape * u) for every candidate shape. To avoid rescanning the devices on each iteration,
they are binned on a logarithmic scale of u, and each bin stores the power sums of its devices'
offsets from the bin centre. A Taylor series then gives both sums for any shape to within
rounding error, from at most about 500 bins per model.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BINS_PER_OCTAVE = 8
_N_SERIES_TERMS = 12
_BISECTION_ITERATIONS = 100


def _fit_bins(bins: pd.DataFrame) -> pd.DataFrame:
    """Return the shape that maximizes one model's profile likelihood, and the matching scale."""
    bins = bins.sort_values("centre")
    model_stats = bins.iloc[0]
    centres = bins["centre"].to_numpy()
    power_sums = np.stack(bins["power_sums"])
    factorials = np.array(
        [math.factorial(power) for power in range(_N_SERIES_TERMS - 1)]
    )

    def compute_likelihood_sums(shape: float) -> tuple[float, float]:
        taylor_coeffs = shape ** np.arange(_N_SERIES_TERMS - 1) / factorials
        exp_sums = power_sums[:, :-1] @ taylor_coeffs
        offset_exp_sums = power_sums[:, 1:] @ taylor_coeffs
        weights = np.exp(shape * centres)
        return weights @ exp_sums, weights @ (centres * exp_sums + offset_exp_sums)

    low, high = 1e-6, 1e20
    for _ in range(_BISECTION_ITERATIONS):
        shape = math.sqrt(low * high)
        total, weighted_total = compute_likelihood_sums(shape)
        is_increasing = (
            1 / shape + model_stats["mean_failure_u"] - weighted_total / total > 0
        )
        low, high = (shape, high) if is_increasing else (low, shape)
    scale = model_stats["longest"] * (total / model_stats["n_failed"]) ** (1 / shape)
    return pd.DataFrame(
        {"model": [model_stats["model"]], "shape": [shape], "scale_h": [scale]}
    )


def weibull_life_fit(lifetimes: DataFrame, min_failures: int = 5) -> DataFrame:
    """Fit `shape` and `scale_h` per model, and compute `b10_h`, the time to 10% failures.

    All three are null for a model with too few failures or only one distinct failure time.
    """
    lifetime_counts = materialize(
        lifetimes.groupBy("model", "hours").agg(
            *aliased_exprs(n="count(*)", failures="count_if(failed)")
        )
    )
    model_stats = lifetime_counts.groupBy("model").agg(
        *aliased_exprs(
            n_devices="sum(n)",
            n_failed="sum(failures)",
            n_failure_times="count_if(failures > 0)",
            longest="max(hours)",
            mean_failure_u="try_divide(sum(failures * ln(hours)), sum(failures)) - ln(max(hours))",
        )
    )
    eligible_models = model_stats.where(
        f"n_failed >= {min_failures} AND n_failure_times > 1"
    )
    bin_centre = f"if(u < 0, -pow(2, rint(log2(-u) * {_BINS_PER_OCTAVE}) / {_BINS_PER_OCTAVE}), 0)"
    power_sums = ", ".join(
        f"sum(n * pow(u - centre, {power}))" for power in range(_N_SERIES_TERMS)
    )
    fits = (
        lookup(lifetime_counts, eligible_models, ["model"])
        .withColumn("u", expr("ln(hours / longest)"))
        .withColumn("centre", expr(bin_centre))
        .groupBy("model", "n_failed", "longest", "mean_failure_u", "centre")
        .agg(*aliased_exprs(power_sums=f"array({power_sums})"))
        .groupBy("model")
        .applyInPandas(_fit_bins, "model string, shape double, scale_h double")
    )
    b10 = "scale_h * pow(-ln(0.9D), 1 / shape) AS b10_h"
    return lookup(model_stats, fits, ["model"], "left").selectExpr(
        "model", "n_devices", "n_failed", "shape", "scale_h", b10
    )
