"""Checks for missing and conflicting item map entries, and suggestions for new mappings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array

from stressledger.functions.sql import aliased_exprs
from stressledger.functions.text import ascii_lower, squeezed
from stressledger.operators.joins import lookup, anti_join
from stressledger.operators.mapping import filter_active_mappings, join_item_map
from stressledger.operators.readings import Readings, count_step_usage
from stressledger.schemas import STEP_KEYS
from stressledger.sources.scratch import materialize


def unmapped_steps(readings: Readings, item_map: DataFrame) -> DataFrame:
    """List measured steps that map to no metric, with the reason and file and reading counts."""
    recipe_mappings = item_map.where("recipe IS NOT NULL")
    active_mappings = filter_active_mappings(recipe_mappings)
    recipe_counts = recipe_mappings.groupBy("recipe").agg(
        *aliased_exprs(n_active="count(step_no, metric)")
    )
    item_counts = active_mappings.groupBy("recipe", "step_no").agg(
        *aliased_exprs(n_items="count(*)")
    )
    unmapped_steps = lookup(
        anti_join(count_step_usage(readings), active_mappings, STEP_KEYS),
        recipe_counts,
        ["recipe"],
        "left",
    )
    reason = """CASE WHEN n_active IS NULL THEN 'new_recipe'
                     WHEN n_active = 0 THEN 'silenced'
                     WHEN n_items IS NOT NULL THEN 'item_differs'
                     ELSE 'not_selected' END AS reason"""
    return lookup(
        unmapped_steps, item_counts, ["recipe", "step_no"], "left"
    ).selectExpr(*STEP_KEYS, reason, "n_files", "n_readings")


def item_map_check(item_map: DataFrame, readings: Readings) -> DataFrame:
    """Count each mapping's duplicates, conflicting steps and readings, and flag case collisions.

    A mapping is `valid` if it appears once, its recipe maps no other step to the same metric, and
    no other metric name differs from its own only by case.
    """
    mappings = (
        filter_active_mappings(item_map)
        .groupBy(*STEP_KEYS, "metric")
        .agg(*aliased_exprs(n_copies="count(*)"))
        .withColumn("folded", ascii_lower("metric"))
    )
    step_counts = mappings.groupBy("recipe", "metric").agg(
        *aliased_exprs(n_steps="count(*)")
    )
    case_flags = mappings.groupBy("folded").agg(
        *aliased_exprs(case_clash="min(metric) <> max(metric)")
    )
    step_usage = count_step_usage(readings).dropna()
    checked_mappings = lookup(
        lookup(mappings, step_counts, ["recipe", "metric"]), case_flags, ["folded"]
    )
    return lookup(checked_mappings, step_usage, STEP_KEYS, "left").selectExpr(
        *STEP_KEYS,
        "metric",
        "n_copies",
        "n_steps",
        "case_clash",
        "coalesce(n_readings, 0) AS n_readings",
        "n_copies = 1 AND n_steps = 1 AND NOT case_clash AS valid",
    )


def suggest_item_map(readings: Readings, item_map: DataFrame) -> DataFrame:
    """Suggest a metric for each step of the recipes that are missing from the item map.

    Steps with the same item and first two biases are treated as equivalent. The metric with the
    most votes is suggested. Each mapped recipe counts as one vote for every metric it assigns to
    an equivalent step, regardless of how often the recipe was run.
    """
    step_cols = [*STEP_KEYS, "bias1", "bias2"]
    signature = array(*(squeezed(name) for name in ("item", "bias1", "bias2")))
    steps = materialize(readings.distinct(*step_cols)).withColumn(
        "signature", signature
    )
    votes = (
        join_item_map(steps, item_map)
        .groupBy("signature", "metric")
        .agg(*aliased_exprs(votes="count(DISTINCT recipe)"))
    )
    top_metrics = votes.groupBy("signature").agg(
        *aliased_exprs(
            suggested_metric="min_by(metric, struct(-votes, metric))",
            n_votes="max(votes)",
            confidence="max(votes) / sum(votes)",
        )
    )
    new_steps = anti_join(steps.where("recipe IS NOT NULL"), item_map, ["recipe"])
    return lookup(new_steps, top_metrics, ["signature"], "left").selectExpr(
        *step_cols, "suggested_metric", "coalesce(n_votes, 0) AS n_votes", "confidence"
    )
