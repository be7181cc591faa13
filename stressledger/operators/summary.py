"""Build the long summary: each timeline row joined to the metrics measured at that point.

Internally, a row's metrics are stored in a single map column, `metrics`, so the schema does not
depend on the item map. They are expanded into separate columns only when a table is written.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stressledger.conventions import STANDARD_METRICS
from stressledger.functions.metrics import is_leakage_metric, pack_test_conditions
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.operators.mapping import (
    DuplicateReadingsError,
    find_files_with_duplicates,
    map_readings,
    collect_matched_metrics,
    screen_mapped_files,
)
from stressledger.operators.readings import Readings
from stressledger.operators.series import has_skewed_key
from stressledger.operators.timeline import (
    HAS_COMPLETE_POINTER,
    join_on_pointers,
    union_incomplete_pointers,
)
from stressledger.schemas import FILE_KEYS
from stressledger.sources.scratch import materialize

SUMMARY_COLUMNS = [
    "device_id",
    "run_no",
    "model",
    "lot",
    "serial",
    "group_id",
    "wafer_id",
    "src_file",
    "run_date",
    "cum_pulse_h",
    "cum_dc_min",
    "ticket_recipe",
    "result_file",
    "seq",
    "n_metrics",
]

_LABEL_SUFFIXES = {"cond": "_cond", "value": "", "meas": "_MEAS"}

# Partition key that co-locates up to 64 consecutive devices of a result file. It is never null;
# otherwise a join on it would infer a not-null filter that re-parses every sequence label.
_SEQ_BLOCK = "xxhash64(result_file, shiftright(coalesce(seq, 0), 6))"


class MetricColumn(NamedTuple):
    """One output column of a metric: its test condition, its value or its floored value."""

    metric: str
    part: str

    @property
    def label(self) -> str:
        """The display name of the column, such as "IGSS+_MEAS"."""
        return self.metric + _LABEL_SUFFIXES[self.part]

    @property
    def name(self) -> str:
        """A hex-encoded column name, since case-insensitive Spark conflates "Ron+" and "ron+"."""
        return f"{self.part}_{self.metric.encode().hex()}"

    @property
    def sql(self) -> str:
        """The SQL expression that extracts the column from the `metrics` map."""
        return f"metrics[{sql_literal(self.metric)}].{self.part}"

    @property
    def flat_sql(self) -> str:
        """Like `sql`, but serializes a condition as a JSON array for text output."""
        return f"to_json({self.sql})" if self.part == "cond" else self.sql

    def within(self, df: DataFrame) -> str:
        """Return this column's name in `df`, or SQL `NULL` if no reading produced the column."""
        return self.name if self.name in df.columns else "NULL"


def build_metric_columns(metrics: Sequence[str]) -> list[MetricColumn]:
    """Return condition and value columns per metric, plus a floored value for leakage metrics."""
    return [
        MetricColumn(metric, part)
        for metric in metrics
        for part in _LABEL_SUFFIXES
        if part != "meas" or is_leakage_metric(metric)
    ]


def get_standard_columns() -> dict[str, MetricColumn]:
    """Return the numeric columns of the fixed-schema reports, such as "igss_pos_meas"."""
    return {
        name + _LABEL_SUFFIXES[column.part].lower(): column
        for name, metric in STANDARD_METRICS.items()
        for column in build_metric_columns([metric])
        if column.part != "cond"
    }


def _null_safe_equal_sql(left: str, right: str) -> str:
    """Build a null-safe equality check. Uses inequalities so the columns aren't shuffle keys."""
    return f"array({left}) >= array({right}) AND array({left}) <= array({right})"


def _repartition_by_seq_block(mapped: Readings) -> DataFrame:
    """Repartition the readings by `seq_block`, then filter to selected files after the shuffle."""
    rows = mapped.rows.repartition(expr(_SEQ_BLOCK)).withColumn(
        "seq_block", expr(_SEQ_BLOCK)
    )
    if mapped.files is None:
        return rows
    block_starts = mapped.files.selectExpr(
        *FILE_KEYS, "explode(transform(seq_blocks, it -> it * 64)) AS seq"
    )
    blocks = block_starts.select(
        *aliased_exprs(_file="result_file", _path="src_file", _block=_SEQ_BLOCK)
    )
    join_condition = f"seq_block = _block AND {_null_safe_equal_sql('result_file, src_file', '_file, _path')}"
    return rows.join(blocks.hint("shuffle_hash"), expr(join_condition)).drop(
        *blocks.columns
    )


def aggregate_device_metrics(
    mapped: Readings, entry_sql: str = "struct(cond, value, meas)"
) -> Readings:
    """Return one row per measured device, with its `metrics` map and metric count.

    Files with duplicates are dropped first, so each collected list is bounded by the size of the
    item map. The readings are shuffled once, regardless of the number of files. Adjacent devices
    have nearly identical rows, which compress well in this shuffle and the next as long as they
    stay co-located.
    """
    metrics_sql = f"map_from_entries(collect_list(struct(metric, {entry_sql})))"
    return Readings(
        _repartition_by_seq_block(mapped)
        .withColumn("cond", pack_test_conditions())
        .groupBy("result_file", "seq_block", "seq")
        .agg(*aliased_exprs(n_metrics="count(*)", metrics=metrics_sql))
    )


def _attach_metrics(timeline: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Left-join the timeline to the metrics, reusing their partitioning to avoid a reshuffle.

    This join cannot split skewed partitions, so skewed pointers fall back to `join_on_pointers`.
    """
    pointers = timeline.where(HAS_COMPLETE_POINTER)
    if has_skewed_key(pointers, [_SEQ_BLOCK]):
        return join_on_pointers(
            timeline, Readings(metrics_df.drop("seq_block")), "left"
        )
    renamed_df = metrics_df.withColumnsRenamed({"result_file": "_file", "seq": "_seq"})
    # A plain equality would make the sequence number a join key and shuffle both sides by it.
    pointer_condition = (
        f"(seq ^ _seq) <=> 0 AND {_null_safe_equal_sql('result_file', '_file')}"
    )
    join_condition = f"{_SEQ_BLOCK} = seq_block AND {pointer_condition}"
    joined_df = pointers.join(renamed_df.hint("merge"), expr(join_condition), "left")
    return union_incomplete_pointers(
        joined_df.drop("_file", "seq_block", "_seq"), timeline
    )


def summary_long(
    timeline: DataFrame, mapped: Readings, conditions: bool = True
) -> DataFrame:
    """Join metrics to every baseline and run. Unmeasured rows are kept, with `n_metrics` 0.

    Spark cannot prune fields inside `metrics`, so pass `conditions=False` if they aren't needed.
    """
    entry_sql = "struct(cond, value, meas)" if conditions else "struct(value, meas)"
    joined_df = _attach_metrics(
        timeline, aggregate_device_metrics(mapped, entry_sql).table()
    )
    return joined_df.withColumn("n_metrics", expr("coalesce(n_metrics, 0)"))


def build_standard_summary(long_df: DataFrame) -> DataFrame:
    """Project the long summary onto the fixed schema of the standard metrics."""
    metric_exprs = {name: column.sql for name, column in get_standard_columns().items()}
    return long_df.select(*SUMMARY_COLUMNS, *aliased_exprs(**metric_exprs))


@dataclass(frozen=True)
class CheckedReadings:
    """Mapped readings, with the metric names and file metadata needed to write a summary."""

    mapped: Readings
    metrics: list[str]
    mapped_files: DataFrame

    @classmethod
    def of(
        cls,
        readings: Readings,
        item_map: DataFrame,
        stop_on_duplicates: bool = False,
        files: DataFrame | None = None,
    ) -> "CheckedReadings":
        """Eagerly check for duplicate readings, and either exclude their files or raise.

        Pass the mapped `files` if they are already materialized.
        """
        if files is None:
            files = materialize(screen_mapped_files(readings, item_map))
        if stop_on_duplicates and not find_files_with_duplicates(files).isEmpty():
            raise DuplicateReadingsError(find_files_with_duplicates(files))
        return cls(
            map_readings(readings, item_map, files),
            collect_matched_metrics(files),
            files,
        )

    def summarize(self, timeline: DataFrame) -> DataFrame:
        """Return the long summary with every matched metric."""
        return summary_long(timeline, self.mapped)
