"""Multivariate anomaly detection on baseline (pre-stress) device measurements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stressledger.conventions import STANDARD_METRICS
from stressledger.functions.sql import sql_literal, sql_literal_list, aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.sources.scratch import materialize

_METRICS = [
    STANDARD_METRICS[name] for name in ("idss_600v", "igss_pos", "ron_pos", "vth")
]
_AXES = range(len(_METRICS))
_LOWER_TRIANGLE = [(i, j) for i in _AXES for j in range(i + 1)]

# Keeps the covariance matrix invertible, e.g. when all leakage readings for a device model are at
# the detection limit.
_COVARIANCE_REGULARIZATION = 1e-6


def _with_cholesky_factor(covariances: DataFrame) -> DataFrame:
    """Add columns l<i><j> with the Cholesky factor L of the covariance c<i><j>, so C = L L^T."""
    for i, j in _LOWER_TRIANGLE:
        residual = " - ".join([f"c{i}{j}", *(f"l{i}{k} * l{j}{k}" for k in range(j))])
        entry_sql = (
            f"sqrt({residual} + {_COVARIANCE_REGULARIZATION}D)"
            if i == j
            else f"({residual}) / l{j}{j}"
        )
        covariances = covariances.withColumn(f"l{i}{j}", expr(entry_sql))
    return covariances


def baseline_anomaly_scores(measurements: DataFrame, min_peers: int = 20) -> DataFrame:
    """Score each device's baseline by squared Mahalanobis distance within its device model.

    The features are the logs of drain leakage, gate leakage, on-resistance and threshold voltage.
    """
    feature_exprs = {
        f"x{i}": f"ln(max(reading) FILTER (WHERE metric = {sql_literal(metric)}))"
        for i, metric in enumerate(_METRICS)
    }
    features = materialize(
        measurements.where(f"run_no = 0 AND metric IN ({sql_literal_list(_METRICS)})")
        .groupBy("device_id", "model")
        .agg(*aliased_exprs(**feature_exprs))
        .dropna(subset=list(feature_exprs))
    )
    moments = features.groupBy("model").agg(
        *aliased_exprs(
            n_peers="count(*)",
            **{f"mean{i}": f"avg(x{i})" for i in _AXES},
            **{f"c{i}{j}": f"covar_samp(x{i}, x{j})" for i, j in _LOWER_TRIANGLE},
        )
    )
    cholesky_factors = _with_cholesky_factor(moments.where(f"n_peers >= {min_peers}"))
    scored = lookup(features, cholesky_factors, ["model"])
    for i in _AXES:
        residual = " - ".join(
            [f"x{i}", f"mean{i}", *(f"l{i}{k} * z{k}" for k in range(i))]
        )
        scored = scored.withColumn(f"z{i}", expr(f"({residual}) / l{i}{i}"))
    score_sql = " + ".join(f"z{i} * z{i}" for i in _AXES)
    return scored.selectExpr("device_id", "model", "n_peers", f"{score_sql} AS score")
