"""Two-way additive model that separates lot effects from test recipe effects.

Each log value is modelled as a lot effect plus a recipe effect, with a ridge penalty equivalent
to one extra observation at zero per effect. The count and sum of each (lot, recipe) cell are
sufficient statistics. Given the recipe effects, each lot effect has a closed form, so the lots,
whose number grows with the data, are eliminated and the system is solved for recipes only.
"""

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stressledger.functions.sql import sql_literal, sql_literal_list, aliased_exprs
from stressledger.models.matrices import gram_matrix
from stressledger.operators.joins import lookup
from stressledger.sources.scratch import materialize
from stressledger.sources.tables import create_local_dataframe

MAX_DENSE_RECIPES = 1_000

_CG_RELATIVE_TOLERANCE = 1e-11
_FACTOR_SCHEMA = "kind string, subject string, n_values bigint, factor double"


def _fit_lot_effects(cells: DataFrame, recipe_effect: str) -> DataFrame:
    """Fit each lot's effect to the residuals after subtracting the recipe effects."""
    effect_sql = f"sum(total - n * {recipe_effect}) / (sum(n) + 1)"
    return cells.groupBy("lot").agg(
        *aliased_exprs(n_values="sum(n)", effect=effect_sql)
    )


def _solve_dense(cells: DataFrame, recipes: list[Row]) -> DataFrame:
    """Solve directly for a small number of recipes, aggregating the per-lot terms in Spark."""
    names, counts, totals = zip(*sorted(recipes))
    lots = cells.groupBy("lot").agg(
        *aliased_exprs(
            counts="map_from_entries(collect_list((recipe, n)))",
            total="sum(total)",
            n="sum(n)",
        )
    )
    counts_sql = f"transform(array({sql_literal_list(names)}), name -> double(coalesce(counts[name], 0)))"
    scaled_sql = (
        f"transform(array_append({counts_sql}, total), entry -> entry / sqrt(n + 1))"
    )
    gram = gram_matrix(lots, scaled_sql, len(names) + 1)
    schur_complement = np.diag(np.add(counts, 1)) - gram[:-1, :-1]
    effects = np.linalg.solve(schur_complement, np.subtract(totals, gram[:-1, -1]))
    return create_local_dataframe(
        cells.sparkSession, zip(names, effects), "recipe string, effect double"
    )


def _solve_conjugate_gradient(cells: DataFrame) -> DataFrame:
    """Solve for any number of recipes using preconditioned conjugate gradient on DataFrames."""

    def compute_sum(df: DataFrame, expr: str) -> float:
        return df.selectExpr(f"sum({expr})").first()[0]

    state = materialize(
        lookup(cells, _fit_lot_effects(cells, recipe_effect="0"), ["lot"])
        .groupBy("recipe")
        .agg(*aliased_exprs(diagonal="sum(n) + 1", residual="sum(total - n * effect)"))
        .selectExpr("*", "0D AS effect", "residual / diagonal AS direction")
    )
    error = initial_error = compute_sum(state, "residual * residual / diagonal")
    while error > initial_error * _CG_RELATIVE_TOLERANCE**2:
        with_direction = lookup(cells, state.select("recipe", "direction"), ["recipe"])
        lot_terms = with_direction.groupBy("lot").agg(
            *aliased_exprs(absorbed="sum(n * direction) / (sum(n) + 1)")
        )
        corrections = (
            lookup(cells, lot_terms, ["lot"])
            .groupBy("recipe")
            .agg(*aliased_exprs(back="sum(n * absorbed)"))
        )
        matvec_sql = "diagonal * direction - back AS image"
        state = materialize(
            lookup(state, corrections, ["recipe"]).selectExpr(
                *state.columns, matvec_sql
            )
        )
        step_size = error / compute_sum(state, "direction * image")
        state = state.withColumns(
            {
                "effect": F.expr(f"effect + {step_size}D * direction"),
                "residual": F.expr(f"residual - {step_size}D * image"),
            }
        ).drop("image")
        previous_error = error
        error = compute_sum(state, "residual * residual / diagonal")
        direction_sql = f"residual / diagonal + {error / previous_error}D * direction"
        state = state.withColumn("direction", F.expr(direction_sql))
    return state.select("recipe", "effect")


def _effects_to_factors(effects: DataFrame, kind: str) -> DataFrame:
    return effects.select(
        *aliased_exprs(
            kind=sql_literal(kind),
            subject=kind,
            n_values="n_values",
            factor="exp(effect)",
        )
    )


def lot_recipe_effects(
    measurements: DataFrame,
    metric: str = "Vth",
    max_dense_recipes: int = MAX_DENSE_RECIPES,
) -> DataFrame:
    """Estimate the multiplicative effect (`factor`) of each lot and recipe on a baseline metric."""
    log_stats = materialize(
        measurements.where(
            f"run_no = 0 AND metric = {sql_literal(metric)} AND value > 0"
        )
        .groupBy("lot", "recipe")
        .agg(*aliased_exprs(n="count(*)", total="sum(ln(value))"))
    )
    grand_mean = log_stats.selectExpr("sum(total) / sum(n)").first()[0]
    if grand_mean is None:
        return create_local_dataframe(log_stats.sparkSession, [], _FACTOR_SCHEMA)
    cells = log_stats.withColumn("total", F.expr(f"total - n * {grand_mean}D"))

    recipes = cells.groupBy("recipe").agg(
        *aliased_exprs(n_values="sum(n)", total="sum(total)")
    )
    recipe_rows = recipes.take(max_dense_recipes + 1)
    use_dense_solver = len(recipe_rows) <= max_dense_recipes
    recipe_effects = (
        _solve_dense(cells, recipe_rows)
        if use_dense_solver
        else _solve_conjugate_gradient(cells)
    )
    lot_factors = _effects_to_factors(
        _fit_lot_effects(lookup(cells, recipe_effects, ["recipe"]), "effect"), "lot"
    )
    return lot_factors.union(
        _effects_to_factors(lookup(recipes, recipe_effects, ["recipe"]), "recipe")
    )
