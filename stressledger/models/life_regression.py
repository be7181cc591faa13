"""Weibull regression for interval-censored failure times.

Inspections are hundreds of hours apart. Treating the inspection time or the interval midpoint as
the exact failure time makes the hazard appear to increase with age and overestimates later risk.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs
from stressledger.models.matrices import gram_matrix

# Precisions of the normal priors, centred on a constant failure rate shared by all devices. They
# stabilize the fit when there are few failures and become negligible when there are many.
_RATE_PRIOR = 1.0
_EFFECT_PRIOR = 4.0

_TOLERANCE_PER_DEVICE = 1e-6


@dataclass(frozen=True)
class LifeRegression:
    """Weibull proportional hazards model.

    The cumulative hazard is exp(intercept + dot(effects, x)) * (hours / unit_h) ** shape.
    """

    unit_h: float
    intercept: float
    effects: tuple[float, ...]
    shape: float

    def hazard_sql(self, hours: str) -> str:
        """Return a SQL expression for the cumulative hazard at `hours`, given features in `x`."""
        terms = "".join(
            f" + {effect}D * x[{index}]" for index, effect in enumerate(self.effects)
        )
        return f"(exp({self.intercept}D{terms}) * pow(({hours}) / {self.unit_h}D, {self.shape}D))"

    @classmethod
    def fit(cls, devices: DataFrame, n_features: int) -> "LifeRegression":
        """Fit the model to devices that survived to `good_until` and, if `failed`, failed by `hours`.

        Each iteration runs one aggregation to compute the log-likelihood, its gradient and the BHHH
        Hessian approximation, the sum of outer products of the per-device gradients (Berndt, Hall,
        Hall and Hausman, 1974).
        """
        n_devices, n_failed, unit_h = devices.selectExpr(
            "count(*)", "count_if(failed)", "coalesce(avg(hours), 1)"
        ).first()
        prior_mean = np.array(
            [math.log((n_failed + 0.5) / (n_devices + 1)), *[0] * (n_features + 1)]
        )
        prior_precision = np.array([_RATE_PRIOR, *[_EFFECT_PRIOR] * (n_features + 1)])

        def build_model(params: np.ndarray) -> "LifeRegression":
            intercept, *effects, log_shape = params.tolist()
            return cls(unit_h, intercept, tuple(effects), math.exp(log_shape))

        best_params = prior_mean
        best_objective = -math.inf
        step = np.zeros_like(prior_mean)
        while n_devices:
            candidate = best_params + step
            objective, gradient, information = build_model(candidate)._likelihood(
                devices
            )
            objective -= prior_precision @ (candidate - prior_mean) ** 2 / 2
            if not objective > best_objective:
                if best_objective == -math.inf or not np.isfinite(step).all():
                    raise ArithmeticError(
                        "The likelihood of these lifetimes is not finite."
                    )
                if np.allclose(candidate, best_params):
                    break
                step = step / 2
                continue
            improvement = objective - best_objective
            best_params = candidate
            best_objective = objective
            if improvement < _TOLERANCE_PER_DEVICE * n_devices:
                break
            step = np.linalg.solve(
                information + np.diag(prior_precision),
                gradient - prior_precision * (candidate - prior_mean),
            )
        return build_model(best_params)

    def _likelihood(self, devices: DataFrame) -> tuple[float, np.ndarray, np.ndarray]:
        hazard_exprs = aliased_exprs(
            survived=self.hazard_sql("good_until"), reached=self.hazard_sql("hours")
        )
        intermediate_exprs = aliased_exprs(
            odds="if(failed, 1 / expm1(greatest(reached - survived, 1e-300D)), 0)",
            survived_slope=f"coalesce(survived * ln(good_until / {self.unit_h}D), 0)",
            reached_slope=f"reached * ln(hours / {self.unit_h}D)",
        )
        likelihood_exprs = aliased_exprs(
            by_rate="odds * (reached - survived) - survived",
            by_shape=f"{self.shape}D * (odds * (reached_slope - survived_slope) - survived_slope)",
            log_likelihood="-survived - log1p(odds)",
        )
        contributions = (
            devices.select("*", *hazard_exprs)
            .select("*", *intermediate_exprs)
            .select("x", *likelihood_exprs)
        )
        effect_gradients = [
            f"by_rate * x[{index}]" for index in range(len(self.effects))
        ]
        entries = ["1D", "log_likelihood", "by_rate", *effect_gradients, "by_shape"]
        gram = gram_matrix(contributions, f"array({', '.join(entries)})", len(entries))
        return gram[0, 1], gram[0, 2:], gram[2:, 2:]
