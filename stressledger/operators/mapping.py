"""Filter readings and map them to metric names using the analysts' item map."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode

from stressledger.functions.metrics import (
    abs_leakage,
    detection_floor,
    scale_resistance,
)
from stressledger.functions.numbers import checked_int
from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.operators.readings import (
    IS_EDITED,
    IS_MEASUREMENT,
    Readings,
    build_result_files,
)
from stressledger.schemas import CONDITION_COLUMNS, FILE_KEYS, POINTER_KEYS, STEP_KEYS


class DuplicateReadingsError(ValueError):
    """Raised when result files repeat a metric for a device. `files` lists all affected files."""

    def __init__(self, files: DataFrame):
        self.files = files
        self.n_files = files.count()
        examples = ", ".join(
            row.result_file for row in files.orderBy("result_file").take(20)
        )
        super().__init__(
            f"{self.n_files} result files hold duplicate readings, first: {examples}"
        )


def filter_active_mappings(item_map: DataFrame) -> DataFrame:
    """Keep the map rows that have a step and a metric; the others only mark a recipe as known."""
    return item_map.where("step_no IS NOT NULL AND metric IS NOT NULL").select(
        *STEP_KEYS, "metric"
    )


def join_item_map(readings: DataFrame, item_map: DataFrame) -> DataFrame:
    """Join each reading to every active mapping for its step. Null keys never match."""
    return lookup(readings, filter_active_mappings(item_map).dropna(), STEP_KEYS)


def _aggregate_reading_counts(
    df: DataFrame, item_map: DataFrame, edited_expr: str
) -> DataFrame:
    """Count each file's readings by metric and recipe, and flag whether any match `edited_expr`.

    Sequence numbers are tracked in a bitmap of 64-bit words. A word with fewer set bits than
    readings indicates a duplicate, so the check shuffles one row per word instead of per reading.
    """
    mappings = filter_active_mappings(item_map).dropna().where(IS_MEASUREMENT)
    group_cols = aliased_exprs(
        word="shiftright(seq, 6)", recipe=f"if({IS_MEASUREMENT}, recipe, NULL)"
    )
    seq_bitmap = "bit_or(shiftleft(1L, coalesce(seq, 0) & 63))"
    return (
        lookup(df, mappings, STEP_KEYS, "left")
        .groupBy(*FILE_KEYS, "metric", *group_cols)
        .agg(
            *aliased_exprs(
                n="count(*)", ticks=seq_bitmap, edited=f"bool_or({edited_expr})"
            )
        )
    )


def _summarize_files(file_stats: DataFrame) -> DataFrame:
    """Aggregate to one row per file, with `recipes`, `metrics` and `duplicated`/`edited` flags."""
    return (
        file_stats.repartition(*FILE_KEYS)
        .groupBy(*FILE_KEYS, "metric", "word")
        .agg(
            *aliased_exprs(
                duplicated="metric IS NOT NULL AND sum(n) > bit_count(bit_or(ticks))",
                recipes="collect_set(recipe)",
                edited="bool_or(edited)",
            )
        )
        .groupBy(*FILE_KEYS)
        .agg(
            *aliased_exprs(
                duplicated="bool_or(duplicated)",
                metrics="collect_set(metric)",
                seq_blocks="collect_set(coalesce(word, 0))",
                recipes="array_distinct(flatten(collect_set(recipes)))",
                edited="bool_or(edited)",
            )
        )
    )


def screen_mapped_files(readings: Readings, item_map: DataFrame) -> DataFrame:
    """Build the *mapped files* table: each file's `recipes`, `metrics` and `duplicated` flag.

    `seq_blocks` lists the blocks of 64 sequence numbers that the file uses; null is treated as 0.
    """
    file_summaries = _summarize_files(
        _aggregate_reading_counts(readings.rows, item_map, "false")
    )
    return readings.with_rows(file_summaries.drop("edited")).table()


def compute_file_stats(reading_rows: DataFrame, item_map: DataFrame) -> DataFrame:
    """Pre-aggregate raw rows for `inspect_file_stats`. A file may be split across any batches."""
    return _aggregate_reading_counts(
        reading_rows.withColumn("seq", checked_int("seq_label")), item_map, IS_EDITED
    )


def inspect_file_stats(file_stats: DataFrame) -> DataFrame:
    """Like `inspect_result_files`, but from partial aggregates that cover each file in full."""
    return build_result_files(_summarize_files(file_stats))


def inspect_result_files(reading_rows: DataFrame, item_map: DataFrame) -> DataFrame:
    """Combine `screen_result_files` and `screen_mapped_files` in one pass over the raw rows."""
    return inspect_file_stats(compute_file_stats(reading_rows, item_map))


def find_files_with_duplicates(mapped_files: DataFrame) -> DataFrame:
    """List the result files with more than one reading for the same device and metric."""
    return mapped_files.where("duplicated").select("result_file")


def collect_matched_metrics(mapped_files: DataFrame) -> list[str]:
    """Return the metrics that have readings, in code-point order, for use as pivot columns."""
    metric_names = (
        mapped_files.where("NOT duplicated").select(explode("metrics")).distinct()
    )
    return sorted(name for (name,) in metric_names.collect())


def map_readings(
    readings: Readings, item_map: DataFrame, mapped_files: DataFrame | None = None
) -> Readings:
    """Return one row per result file, sequence number and metric.

    `value` uses the analysts' sign and unit conventions, and `meas` is leakage clamped to the
    detection floor. Files with duplicate readings are excluded entirely, because there is no way
    to tell which reading is correct.
    """
    if mapped_files is None:
        mapped_files = screen_mapped_files(readings, item_map)
    mapped_rows = (
        join_item_map(readings.rows, item_map)
        .withColumn("value", abs_leakage("item", "value"))
        .withColumn("value", scale_resistance("metric", "value"))
        .withColumn("meas", detection_floor("metric", "value"))
        .select(
            "src_file",
            *POINTER_KEYS,
            "metric",
            *STEP_KEYS,
            "value",
            "meas",
            *CONDITION_COLUMNS,
        )
    )
    return Readings(mapped_rows, mapped_files.where("NOT duplicated"))
