"""Checks for shadowed result files, duplicate readings and changing test conditions."""

from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs, sql_struct
from stressledger.operators.joins import (
    lookup,
    selective_semi_join,
    with_group_aggregates,
)
from stressledger.operators.mapping import join_item_map, screen_mapped_files
from stressledger.operators.readings import Readings
from stressledger.operators.series import carry_forward
from stressledger.schemas import CONDITION_COLUMNS, FILE_KEYS, POINTER_KEYS, STEP_KEYS
from stressledger.sources.scratch import materialize

_CONTENT_COLUMNS = [
    "src_row",
    "src_col",
    "recipe",
    "seq_label",
    "step_no",
    "item",
    "value_text",
]


def shadowed_result_files(reading_rows: DataFrame) -> DataFrame:
    """List files shadowed by an earlier path with the same name, and whether the content matches.

    Per-file row counts and checksums resolve most cases. A file is compared cell by cell only if
    both values match those of the retained file.
    """
    checksum = f"bit_xor(xxhash64({', '.join(_CONTENT_COLUMNS)}))"
    file_stats = reading_rows.groupBy(*FILE_KEYS).agg(
        *aliased_exprs(
            n_readings="count(*)", checksum=checksum, saved_at="max(saved_at)"
        )
    )
    first_file_expr = "min(struct(src_file, n_readings, checksum, saved_at))"
    with_first_file = with_group_aggregates(
        file_stats, ["result_file"], kept=first_file_expr
    )
    shadowed_files = with_first_file.where("src_file <> kept.src_file")
    stats_match = "n_readings = kept.n_readings AND checksum = kept.checksum"
    candidates = shadowed_files.where(stats_match)

    cells = reading_rows.select(*FILE_KEYS, *_CONTENT_COLUMNS)
    shadowed_cells = selective_semi_join(cells, candidates, FILE_KEYS)
    retained_cells = selective_semi_join(
        cells, candidates.select("result_file", "kept.src_file"), FILE_KEYS
    )
    unmatched_cells = lookup(
        shadowed_cells,
        retained_cells.drop("src_file"),
        ["result_file", *_CONTENT_COLUMNS],
        "left_anti",
    )
    mismatch_counts = unmatched_cells.groupBy(*FILE_KEYS).agg(
        *aliased_exprs(n_strays="count(*)")
    )
    return lookup(shadowed_files, mismatch_counts, FILE_KEYS, "left").selectExpr(
        *FILE_KEYS,
        "kept.src_file AS kept_file",
        "n_readings",
        f"{stats_match} AND n_strays IS NULL AS same_content",
        "saved_at > kept.saved_at AS newer",
    )


def find_duplicate_readings(readings: Readings, item_map: DataFrame) -> DataFrame:
    """List metrics that occur more than once for a device within a file, with the cause."""
    flagged_files = materialize(
        screen_mapped_files(readings, item_map).where("duplicated")
    )
    mapped_readings = join_item_map(
        selective_semi_join(readings.rows, flagged_files, FILE_KEYS), item_map
    )
    cause = """CASE WHEN min(src_row) < max(src_row) THEN 'repeated_seq'
                    WHEN min(src_col) < max(src_col) THEN 'several_steps'
                    ELSE 'repeated_map_row' END"""
    return (
        mapped_readings.groupBy(*POINTER_KEYS, "metric")
        .agg(
            *aliased_exprs(
                n_pairs="count(*)", n_values="count(DISTINCT value)", cause=cause
            )
        )
        .where("n_pairs > 1")
    )


def recipe_step_catalog(reading_rows: DataFrame) -> DataFrame:
    """List every version of each recipe step, flagging the one in the most files as `usual`."""
    version_keys = [*STEP_KEYS, *CONDITION_COLUMNS]
    file_stats = reading_rows.groupBy(*version_keys, "src_file").agg(
        *aliased_exprs(n="count(*)", earliest="min(saved_at)", latest="max(saved_at)")
    )
    usage_aggs = {
        "n_files": "count(*)",
        "n_readings": "sum(n)",
        "first_day": "date(min(earliest))",
        "last_day": "date(max(latest))",
    }
    versions = file_stats.groupBy(*version_keys).agg(*aliased_exprs(**usage_aggs))
    with_max_files = with_group_aggregates(
        versions, ["recipe", "step_no"], most_files="max(n_files)"
    )
    return with_max_files.selectExpr(
        *version_keys, *usage_aggs, "n_files = most_files AS usual"
    )


def condition_changes(
    measurements: DataFrame, is_skewed: bool | None = None
) -> DataFrame:
    """List each limit or bias that differs from the device's previous measurement of a metric.

    `measurements` must include the condition columns.
    """
    series_keys = ["device_id", "metric"]
    conditions = measurements.selectExpr(
        *series_keys, "run_no", f"{sql_struct(CONDITION_COLUMNS)} AS setup"
    )
    with_previous = carry_forward(
        conditions,
        series_keys,
        ["run_no"],
        {"previous": "struct(run_no, setup)"},
        is_skewed,
    )
    stack_args = ", ".join(
        f"'{name}', previous.setup.{name}, setup.{name}" for name in CONDITION_COLUMNS
    )
    return (
        with_previous.where("setup <> previous.setup")
        .selectExpr(
            "*",
            f"stack({len(CONDITION_COLUMNS)}, {stack_args}) AS (field_name, old_text, new_text)",
        )
        .where("old_text IS DISTINCT FROM new_text")
        .selectExpr(
            *series_keys,
            "run_no",
            "field_name",
            "previous.run_no AS previous_run_no",
            "old_text",
            "new_text",
        )
    )
