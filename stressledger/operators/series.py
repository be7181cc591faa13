"""Skew-tolerant ordered computations per key.

A plain window sorts all rows of a key in one task. That is the best plan while keys are small,
so it is used unless `has_skewed_key` detects skew. In that case the rows are range-partitioned
into roughly equal sizes, each range is scanned independently, and the result is combined with
the aggregate of the same key's preceding ranges. Both strategies return the same rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType

from stressledger.functions.sql import aliased_exprs, sql_struct
from stressledger.operators.joins import lookup
from stressledger.session import get_shuffle_partitions
from stressledger.sources.scratch import materialize

# Groups below the first threshold are never worth splitting; groups above the second always are.
SMALL_GROUP_ROWS = 10_000
LARGE_GROUP_ROWS = 2_000_000

# Minimum target number of rows per range partition.
MIN_RANGE_ROWS = 1_500

_PROBE_BUCKETS_PER_TASK = 16
_SAMPLES_PER_RANGE = 50

_FRAME_TO_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_TO_PREVIOUS_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _over_clause(keys: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)} {frame})"


def has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key has too many rows for a single task.

    Scans the key columns once and counts rows in a fixed number of hash buckets. A skewed key
    shows up as a bucket far larger than the mean.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    num_buckets = num_partitions * _PROBE_BUCKETS_PER_TASK
    bucket_counts = rows.groupBy(
        expr(f"pmod(xxhash64({', '.join(keys)}), {num_buckets})")
    ).count()
    sizes = [size for _, size in bucket_counts.collect()]
    excess_rows = max(sizes, default=0) - sum(sizes) / num_buckets
    return excess_rows > max(
        SMALL_GROUP_ROWS, min(sum(sizes) / num_partitions, LARGE_GROUP_ROWS)
    )


@dataclass(frozen=True)
class _Ranges:
    """Range partition boundaries for a sort order, each a JSON-encoded sort key.

    The boundaries are literals in the query plan, so a recomputed row stays in the same range.
    """

    sort_key: str
    key_type: DataType
    cuts: list[str]

    @classmethod
    def of(cls, rows: DataFrame, order: Sequence[str]) -> "_Ranges":
        """Compute up to one range per shuffle partition from a sample of bounded size."""
        keys_df = rows.selectExpr(f"{sql_struct(order)} AS key")
        n_rows = max(1, keys_df.count())
        n_ranges = max(
            2,
            min(
                ceil(n_rows / MIN_RANGE_ROWS), get_shuffle_partitions(rows.sparkSession)
            ),
        )
        boundary_sql = f"coalesce(to_json(get(sample, int(i * size(sample) DIV {n_ranges}))), 'null')"
        (boundaries,) = (
            keys_df.sample(min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_rows), seed=0)
            .agg(*aliased_exprs(sample="sort_array(collect_list(key))"))
            .selectExpr(f"transform(sequence(1L, {n_ranges - 1}), i -> {boundary_sql})")
            .first()
        )
        return cls(sql_struct(order), keys_df.schema["key"].dataType, boundaries)

    @property
    def count(self) -> int:
        return len(self.cuts) + 1

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add `_range`, the number of boundaries at or before each row, using binary search.

        Each step computes one bit of that number and embeds only the boundaries at its level of
        the search tree.
        """
        rows = rows.withColumn("_range", lit(0))
        for bit in reversed(range(len(self.cuts).bit_length())):
            level_json = ",".join(self.cuts[2**bit - 1 :: 2 ** (bit + 1)])
            boundary = get(
                from_json(lit(f"[{level_json}]"), ArrayType(self.key_type)), "_range"
            )
            bit_value = when(boundary <= expr(self.sort_key), 1).otherwise(0)
            rows = rows.withColumn("_range", expr("2 * _range") + bit_value)
        return rows

    def distribute(self, rows: DataFrame) -> DataFrame:
        """Add `_range` and repartition to one partition per range, in range order."""
        return self.assign(rows).repartitionById(self.count, "_range")


@dataclass(frozen=True)
class _ScanTemplate:
    """SQL templates for a prefix scan: the window function, per-range aggregate and combiner."""

    scan: str
    frame: str
    range_total: str
    combine: str


_RUNNING_SUM = _ScanTemplate(
    scan="sum({term})",
    frame=_FRAME_TO_CURRENT_ROW,
    range_total="sum({term})",
    combine="coalesce({earlier} + {local}, {earlier}, {local})",
)
_LAST_NON_NULL = _ScanTemplate(
    scan="last({term}, true)",
    frame=_FRAME_TO_PREVIOUS_ROW,
    range_total="max_by({term}, {position}) FILTER (WHERE {term} IS NOT NULL)",
    combine="coalesce({local}, {earlier})",
)


def _scan(
    fold: _ScanTemplate,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    terms: Mapping[str, str],
    hot: bool | None,
) -> DataFrame:
    def apply_window(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
        window = _over_clause(partition_cols, order, fold.frame)
        columns = {
            name: f"{fold.scan.format(term=term)} {window}"
            for name, term in terms.items()
        }
        return df.select("*", *aliased_exprs(**columns))

    if not (has_skewed_key(rows, keys) if hot is None else hot):
        return apply_window(rows, keys)

    rows = materialize(rows)
    ranges = _Ranges.of(rows, [*keys, *order])
    range_keys = [*keys, "_range"]
    range_totals = {
        name: fold.range_total.format(term=term, position=sql_struct(order))
        for name, term in terms.items()
    }
    prefix_window = _over_clause(keys, ["_range"], _FRAME_TO_PREVIOUS_ROW)
    prefix_exprs = {
        f"_{name}": f"{fold.scan.format(term=name)} {prefix_window}" for name in terms
    }
    # Each boundary splits at most one key, so fewer rows than shuffle partitions pass the filter.
    prefix_df = (
        ranges.assign(rows)
        .groupBy(*range_keys)
        .agg(*aliased_exprs(**range_totals))
        .select(
            *range_keys,
            *aliased_exprs(_n_earlier=f"count(*) {prefix_window}", **prefix_exprs),
        )
        .where("_n_earlier > 0")
    )
    combined = {
        name: expr(fold.combine.format(earlier=f"_{name}", local=name))
        for name in terms
    }
    return (
        lookup(
            apply_window(ranges.distribute(rows), range_keys),
            broadcast(prefix_df),
            range_keys,
            "left",
        )
        .withColumns(combined)
        .drop("_range", "_n_earlier", *prefix_exprs)
    )


def running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    terms: Mapping[str, str],
    hot: bool | None = None,
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each `name: expression`.

    The `order` columns sort ascending and must uniquely identify rows within a key. `hot` is a
    precomputed result of `has_skewed_key`; omitting it costs an extra pass to detect skew.
    """
    return _scan(_RUNNING_SUM, rows, keys, order, terms, hot)


def carry_forward(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, str],
    hot: bool | None = None,
) -> DataFrame:
    """Add the last non-null value from the key's preceding rows for each `name: expression`.

    See `running_sums` for `order` and `hot`.
    """
    return _scan(_LAST_NON_NULL, rows, keys, order, values, hot)


def with_row_index(
    rows: DataFrame,
    order: Sequence[str],
    key_counts: DataFrame | None = None,
    dense: bool = False,
) -> DataFrame:
    """Sort rows by the `order` columns and prepend a zero-based `row_index` column.

    The rows are shuffled once. Range boundaries and sizes come from earlier passes over only the
    sort columns. Where cheaper, pass `key_counts` to use for those passes instead: a DataFrame of
    leading sort columns with their row counts in `n_rows`. With `dense`, rows that tie on `order`
    share an index and count as one.
    """
    if key_counts is None:
        key_counts = rows.selectExpr(*order, "1 AS n_rows")
        key_counts = key_counts.distinct() if dense else key_counts
    ranges = _Ranges.of(
        key_counts, [name for name in order if name in key_counts.columns]
    )
    range_sizes = dict(
        ranges.assign(key_counts).groupBy("_range").sum("n_rows").collect()
    )
    offsets = accumulate(
        (range_sizes.get(index, 0) for index in range(ranges.count - 1)), initial=0
    )
    offset_sql = f"from_json('{list(offsets)}', 'array<bigint>')[_range]"
    local_index_sql = (
        f"count(*) {_over_clause(['_range'], order, _FRAME_TO_PREVIOUS_ROW)}"
    )
    if dense:
        local_index_sql = f"dense_rank() {_over_clause(['_range'], order)} - 1"
    indexed_df = ranges.distribute(rows).selectExpr(
        f"{offset_sql} + {local_index_sql} AS row_index", "*"
    )
    return indexed_df.drop("_range")


def top_k_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], k: int
) -> DataFrame:
    """Return the first `k` rows per key in SQL sort order, with a one-based `rank` column.

    For a small `k` Spark applies the limit in every task before the shuffle, so even a skewed key
    shuffles only `k` rows per task.
    """
    ranked_df = rows.selectExpr(
        "*", f"row_number() {_over_clause(keys, order)} AS rank"
    )
    return ranked_df.where(f"rank <= {k}")
