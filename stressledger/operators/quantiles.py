"""Exact quantiles per group, for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.operators.series import has_skewed_key, running_sums


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    hot: bool | None = None,
) -> DataFrame:
    """Return each group's non-null count `n`, its `mean`, and the named quantiles.

    Quantile p is linearly interpolated at position p * (n - 1) of the sorted values. Spark's
    `percentile` buffers a group's values in a single task, so it is used only when there are no
    hot keys. Otherwise, values are ranked across tasks and the two adjacent to each position are
    selected. The input is scanned more than once, so pass a materialized DataFrame.
    """
    values = df.where(f"{value_col} IS NOT NULL").select(*keys, value_col)
    summary_exprs = {"n": "count(*)", "mean": f"avg({value_col})"}
    if not (has_skewed_key(values, keys) if hot is None else hot):
        percentiles = f"percentile({value_col}, array({', '.join(f'{p}D' for p in quantiles.values())}))"
        quantile_exprs = {
            name: f"{percentiles}[{index}]" for index, name in enumerate(quantiles)
        }
        return values.groupBy(*keys).agg(
            *aliased_exprs(**summary_exprs, **quantile_exprs)
        )

    value_counts = values.groupBy(*keys, value_col).agg(
        *aliased_exprs(_ties="count(*)")
    )
    ranked = running_sums(
        value_counts, keys, [value_col], {"_through": "_ties"}, hot=True
    )
    with_group_stats = lookup(
        ranked, values.groupBy(*keys).agg(*aliased_exprs(**summary_exprs)), keys
    )

    def build_quantile_sql(p: float) -> str:
        position = f"({p}D * (n - 1))"
        low = f"min({value_col}) FILTER (WHERE _through > floor({position}))"
        high = f"min({value_col}) FILTER (WHERE _through > ceil({position}))"
        interpolated = f"(ceil({position}) - {position}) * {low} + ({position} - floor({position})) * {high}"
        return f"if({low} = {high}, {low}, {interpolated})"

    quantile_exprs = {name: build_quantile_sql(p) for name, p in quantiles.items()}
    return with_group_stats.groupBy(*keys, "n").agg(
        *aliased_exprs(mean="max(mean)", **quantile_exprs)
    )
