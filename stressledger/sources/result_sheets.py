"""Tester result sheets: a matrix with one column per test step and one row per device.

The few step metadata rows are aggregated into one *layout* per file. Device rows stay
distributed and are joined to the layout, so a long sheet is never collected into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stressledger.conventions import (
    DEVICE_CAPTION,
    FIRST_STEP_COLUMN,
    DELAY_ITEM,
    RECIPE_COLUMN,
    RECIPE_ROW,
    STEP_LABELS,
    STEP_ROW,
    STEP_ROW_LABEL,
)
from stressledger.functions.numbers import checked_int, checked_int_sql
from stressledger.functions.paths import base_name
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.operators.readings import (
    BAD_SEQUENCE,
    EMPTY,
    LOADED,
    NO_HEADER,
    UNREADABLE,
    dedup_result_files,
    cast_readings,
    filter_by_status,
)
from stressledger.sources.workbooks import to_sheet_rows


def _with_row_roles(sheet_rows: DataFrame) -> DataFrame:
    """Add each row's column A `label` and its `role`: a step attribute, "device" or null."""
    when_clauses = " ".join(
        f"WHEN {sql_literal(label)} THEN '{name}'"
        for name, label in STEP_LABELS.items()
    )
    role_expr = f"""
        CASE WHEN row_no > {STEP_ROW} THEN
            CASE cells[1] {when_clauses} WHEN {sql_literal(DEVICE_CAPTION)} THEN NULL ELSE 'device' END
        END"""
    return sheet_rows.select("*", *aliased_exprs(label="cells[1]", role=role_expr))


def summarize_sheet_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Aggregate each sheet into one row with its recipe, `steps` and row counts by role."""
    attribute_rows = {
        name: f"min_by(cells, row_no) FILTER (WHERE role = '{name}')"
        for name in STEP_LABELS
    }
    attribute_counts = ", ".join(f"count_if(role = '{name}')" for name in STEP_LABELS)
    is_invalid_label = f"label IS NOT NULL AND {checked_int_sql('label')} IS NULL"
    aggregated_df = (
        _with_row_roles(sheet_rows)
        .groupBy("src_file")
        .agg(
            *aliased_exprs(
                recipe=f"max(cells[{RECIPE_COLUMN}]) FILTER (WHERE row_no = {RECIPE_ROW})",
                header=f"any_value(cells, true) FILTER (WHERE row_no = {STEP_ROW})",
                attribute_counts=f"array({attribute_counts})",
                n_devices="count_if(role = 'device')",
                n_unlabelled="count_if(role = 'device' AND label IS NULL)",
                n_bad_labels=f"count_if(role = 'device' AND {is_invalid_label})",
                **attribute_rows,
            )
        )
    )
    attribute_fields = ", ".join(f"{name}[cell.key] AS {name}" for name in STEP_LABELS)
    steps_expr = f"""
        transform(filter(map_entries(header), cell -> cell.key >= {FIRST_STEP_COLUMN}),
                  cell -> struct(cell.key AS src_col, {checked_int_sql("cell.value")} AS step_no,
                                 {attribute_fields}))"""
    header_ok = f"header[1] <=> {sql_literal(STEP_ROW_LABEL)}"
    layouts = aggregated_df.select(
        "*", *aliased_exprs(header_ok=header_ok, steps=steps_expr)
    )
    n_delay_steps = (
        f"size(filter(steps, step -> step.item = {sql_literal(DELAY_ITEM)}))"
    )
    return layouts.withColumn("n_delay_steps", F.expr(n_delay_steps)).drop(
        "header", *STEP_LABELS
    )


def _screen_layouts(layouts: DataFrame, unreadable: str) -> DataFrame:
    status_expr = f"""
        CASE WHEN {unreadable} THEN '{UNREADABLE}'
             WHEN header_ok IS NOT TRUE THEN '{NO_HEADER}'
             WHEN n_devices = 0 OR n_delay_steps = size(steps) THEN '{EMPTY}'
             WHEN n_bad_labels > 0 THEN '{BAD_SEQUENCE}'
             ELSE '{LOADED}' END"""
    files = layouts.withColumns(
        {"result_file": base_name("src_file"), "status": F.expr(status_expr)}
    )
    return dedup_result_files(
        files.select("result_file", "src_file", "status", "recipe", "steps")
    )


def screen_result_sheets(sheet_rows: DataFrame) -> DataFrame:
    """Build the result files table from sheets, with each file's `recipe` and `steps`."""
    return _screen_layouts(summarize_sheet_layouts(sheet_rows), unreadable="false")


def screen_decoded_results(decoded_df: DataFrame) -> DataFrame:
    """Like `screen_result_sheets`, but include unreadable and blank workbooks in the name dedup."""
    files = decoded_df.where("row_no IS NULL").select("src_file", "problem")
    layouts = lookup(
        files, summarize_sheet_layouts(to_sheet_rows(decoded_df)), ["src_file"], "left"
    )
    return _screen_layouts(layouts, unreadable="problem IS NOT NULL")


def unpivot_readings(sheet_rows: DataFrame, result_files: DataFrame) -> DataFrame:
    """Return one typed reading per device row and step of the loaded sheets, blanks included."""
    device_rows = _with_row_roles(sheet_rows).where("role = 'device'")
    exploded_df = lookup(
        device_rows, filter_by_status(result_files, LOADED), ["src_file"]
    ).selectExpr(
        "result_file",
        "src_file",
        "recipe",
        "row_no AS src_row",
        "label AS seq_label",
        "cells",
        "inline(steps)",
    )
    return cast_readings(exploded_df.withColumn("value_text", F.expr("cells[src_col]")))


def result_layout_check(sheet_rows: DataFrame) -> DataFrame:
    """Count deviations from the expected layout for each sheet with a valid tester header."""
    duplicate_seq_counts = (
        _with_row_roles(sheet_rows)
        .where("role = 'device'")
        .withColumn("seq", checked_int("label"))
        .groupBy("src_file", "seq")
        .count()
        .where("seq IS NOT NULL AND count > 1")
        .groupBy("src_file")
        .agg(*aliased_exprs(n_repeated_seq="count(*)"))
    )
    count_exprs = {
        "n_steps": "size(steps)",
        "n_delay_steps": "n_delay_steps",
        "n_bad_steps": "size(filter(steps, step -> step.step_no IS NULL))",
        "n_missing_attributes": "size(filter(attribute_counts, n -> n = 0))",
        "n_repeated_attributes": "size(filter(attribute_counts, n -> n > 1))",
        "n_devices": "n_devices",
        "n_unlabelled": "n_unlabelled",
        "n_bad_labels": "n_bad_labels",
        "n_repeated_seq": "coalesce(n_repeated_seq, 0)",
    }
    guarded_exprs = {
        name: f"if(header_ok, bigint({expr}), NULL)"
        for name, expr in count_exprs.items()
    }
    layouts = lookup(
        summarize_sheet_layouts(sheet_rows), duplicate_seq_counts, ["src_file"], "left"
    )
    return layouts.select(
        "src_file", "recipe", "header_ok", *aliased_exprs(**guarded_exprs)
    )
