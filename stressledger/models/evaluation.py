"""Evaluation metrics for predicted failure risk."""

from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs
from stressledger.operators.series import running_sums
from stressledger.sources.scratch import materialize


def compute_roc_auc(scored: DataFrame, group_col: str) -> DataFrame:
    """Compute device counts and the exact ROC AUC per group from `score` and `failed`.

    Null scores rank lowest, and tied pairs count as 0.5.
    """
    count_exprs = aliased_exprs(bad="count_if(failed)", good="count_if(NOT failed)")
    score_counts = materialize(scored.groupBy(group_col, "score").agg(*count_exprs))
    cumulative_counts = running_sums(
        score_counts, [group_col], ["score"], {"good_so_far": "good"}
    )
    return cumulative_counts.groupBy(group_col).agg(
        *aliased_exprs(
            n_devices="sum(bad + good)",
            n_failed="sum(bad)",
            auc="try_divide(sum(bad * (good_so_far - good / 2)), double(sum(bad)) * sum(good))",
        )
    )
