"""Build range filters from a batch's keys for Parquet predicate pushdown and data skipping."""

from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit

from stressledger.functions.sql import aliased_exprs
from stressledger.operators.series import top_k_per_group

MAX_RANGES = 64

_PREFIX_LENGTHS = (0, 2, 4, 6, 7, 8, 10, 12, 16, 24, 64)


def _any_of(conditions: list[Column]) -> Column:
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    mid = len(conditions) // 2
    return _any_of(conditions[:mid]) | _any_of(conditions[mid:])


def build_key_range_filter(keys: DataFrame, key_col: str) -> Column:
    """Return a filter of at most `MAX_RANGES` ranges covering all `key_col` values, including null.

    A batch's keys tend to cluster, such as the devices of a few lots. Keys with a common prefix
    share a range, using the longest prefix length that stays within the range limit.
    """
    prefix_lengths_expr = f"explode(array{_PREFIX_LENGTHS}) AS length"
    ranges = (
        keys.selectExpr(f"{key_col} AS key")
        .distinct()
        .selectExpr("key", prefix_lengths_expr)
        .groupBy("length", *aliased_exprs(prefix="left(string(key), length)"))
        .agg(*aliased_exprs(low="min(key)", high="max(key)"))
    )
    range_rows = top_k_per_group(
        ranges, ["length"], ["prefix"], MAX_RANGES + 1
    ).collect()
    range_rows.sort(key=lambda row: (-row.length, row.rank))
    candidates = (list(rows) for _, rows in groupby(range_rows, lambda row: row.length))
    selected_ranges = next((rows for rows in candidates if len(rows) <= MAX_RANGES), [])
    return _any_of(
        [
            (
                isnull(key_col)
                if row.low is None
                else col(key_col).between(row.low, row.high)
            )
            for row in selected_ranges
        ]
    )
