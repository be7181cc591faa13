"""Parsers for sheets whose columns are located by header label: work tickets and the item map."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, IntegerType, StructType

from stressledger.conventions import (
    ITEM_MAP_LABELS,
    TICKET_LABELS,
    TICKET_LAYOUT_LABELS,
    TICKET_MARKER,
)
from stressledger.functions.numbers import checked_int, to_reading
from stressledger.functions.sql import sql_literal, sql_literal_list, aliased_exprs
from stressledger.operators.joins import lookup
from stressledger.operators.series import with_row_index, top_k_per_group
from stressledger.schemas import SOURCE_ORDER, TICKETS_SCHEMA
from stressledger.sources.scratch import materialize
from stressledger.sources.workbooks import group_cells_into_rows, drop_blank_rows

_IS_MARKER_ROW = f"cells[1] <=> {sql_literal(TICKET_MARKER)}"


class TemplateColumn(NamedTuple):
    """A ticket column with no dedicated schema field, stored as text in the `further` map.

    If `inherited`, its value is copied to the device's baseline. If it also `identifies` the
    device, it appears once at the start of the wide summary instead of in each run's block.
    """

    label: str
    inherited: bool = False
    identifies: bool = False


def _find_label_positions(header_rows: DataFrame) -> DataFrame:
    """Return each file's `label_row` and `positions`, a map of label to leftmost column number."""
    is_leftmost = "(cell, i) -> array_position(map_values(cells), cell.value) = i + 1"
    entries = f"transform(filter(map_entries(cells), {is_leftmost}), cell -> (cell.value, cell.key))"
    return header_rows.select(
        "src_file",
        *aliased_exprs(label_row="row_no", positions=f"map_from_entries({entries})"),
    )


def _extract_data_rows(
    sheet_rows: DataFrame, header_rows: DataFrame, field_labels: Mapping[str, str]
) -> DataFrame:
    """Extract non-blank rows below the header: one text column per field, extras in `further`."""
    fields_sql = sql_literal_list(field_labels.values())
    layout_sql = sql_literal_list(TICKET_LAYOUT_LABELS)
    position_exprs = aliased_exprs(
        field_columns=f"transform(array({fields_sql}), label -> positions[label])",
        further_columns=f"map_filter(positions, (label, col_no) -> label NOT IN ({fields_sql}, {layout_sql}))",
    )
    layouts = _find_label_positions(header_rows).select(
        "src_file", "label_row", *position_exprs
    )
    field_exprs = {
        name: f"cells[field_columns[{index}]]"
        for index, name in enumerate(field_labels)
    }
    extras_expr = "transform_values(further_columns, (label, col_no) -> cells[col_no])"
    return (
        lookup(drop_blank_rows(sheet_rows), layouts, ["src_file"])
        .where("row_no > label_row")
        .select(
            "src_file",
            *aliased_exprs(src_row="row_no", **field_exprs, further=extras_expr),
        )
    )


def _build_numeric_casts(
    field_labels: Mapping[str, str] = TICKET_LABELS,
) -> dict[str, Column]:
    """Return an expression for each numeric ticket field that parses it from text."""
    parsers = {IntegerType(): checked_int, DoubleType(): to_reading}
    return {
        field.name: parsers[field.dataType](field.name)
        for field in StructType.fromDDL(TICKETS_SCHEMA)
        if field.name in field_labels and field.dataType in parsers
    }


def _find_marker_rows(sheet_rows: DataFrame) -> DataFrame:
    return top_k_per_group(
        sheet_rows.where(_IS_MARKER_ROW), ["src_file"], ["row_no"], 1
    )


def _extract_ticket_text(
    sheet_rows: DataFrame, field_labels: Mapping[str, str] = TICKET_LABELS
) -> DataFrame:
    return _extract_data_rows(sheet_rows, _find_marker_rows(sheet_rows), field_labels)


def scan_ticket_sheets(
    sheet_rows: DataFrame, field_labels: Mapping[str, str] = TICKET_LABELS
) -> DataFrame:
    """Parse the table below each sheet's first marker row into typed ticket rows.

    Column order may vary between templates. Fields with a missing label and numbers that
    cannot be parsed are null.
    """
    return _extract_ticket_text(sheet_rows, field_labels).withColumns(
        _build_numeric_casts(field_labels)
    )


def infer_template_columns(
    sheet_rows: DataFrame, field_labels: Mapping[str, str] = TICKET_LABELS
) -> list[TemplateColumn]:
    """Infer each template column's role from its position in the first ticket that contains it.

    Columns left of the initial sequence number are filled in before the run, so the baseline
    inherits them. Of those columns, the ones right of the model identify the device.
    """
    label_positions = _find_label_positions(_find_marker_rows(sheet_rows)).selectExpr(
        "src_file",
        f"positions[{sql_literal(TICKET_LABELS['model'])}] AS model_at",
        f"positions[{sql_literal(TICKET_LABELS['init_seq'])}] AS pointer_at",
        "explode(positions) AS (label, col_no)",
    )
    extra_labels = label_positions.where(
        ~label_positions["label"].isin(*field_labels.values(), *TICKET_LAYOUT_LABELS)
    )
    first_occurrence = aliased_exprs(
        first="min(struct(src_file, col_no, model_at, pointer_at))"
    )
    roles = (
        extra_labels.groupBy("label")
        .agg(*first_occurrence)
        .orderBy("first")
        .selectExpr(
            "label",
            "(first.col_no < first.pointer_at) IS TRUE AS inherited",
            "inherited AND (first.col_no > first.model_at) IS TRUE",
        )
    )
    return [TemplateColumn(*row) for row in roles.collect()]


def unreadable_ticket_numbers(sheet_rows: DataFrame) -> DataFrame:
    """List the non-blank cells of numeric fields that `scan_ticket_sheets` parses as null."""
    casts = _build_numeric_casts()
    stack_args = ", ".join(
        f"'{name}', if({name}_number IS NULL, {name}, NULL)" for name in casts
    )
    return (
        _extract_ticket_text(sheet_rows)
        .withColumns({f"{name}_number": cast_expr for name, cast_expr in casts.items()})
        .selectExpr(
            *SOURCE_ORDER,
            f"stack({len(casts)}, {stack_args}) AS (field_name, cell_text)",
        )
        .where("cell_text IS NOT NULL")
    )


def ticket_files(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per `src_file` with a `has_marker` flag."""
    return sheet_rows.groupBy("src_file").agg(
        *aliased_exprs(has_marker=f"bool_or({_IS_MARKER_ROW})")
    )


def ticket_column_union(cells: DataFrame) -> DataFrame:
    """List the column labels of all ticket templates in first-seen order, with usage counts."""
    marker_cells = cells.where(
        f"col_no = 1 AND cell_text = {sql_literal(TICKET_MARKER)}"
    )
    marker_rows = marker_cells.groupBy("src_file").agg(
        *aliased_exprs(row_no="min(row_no)")
    )
    header_rows = group_cells_into_rows(
        lookup(cells, marker_rows, ["src_file", "row_no"], "left_semi")
    )
    label_positions = (
        _find_label_positions(header_rows)
        .selectExpr(
            "src_file", "label_row", "explode(positions) AS (column_label, col_no)"
        )
        .where(f"column_label NOT IN ({sql_literal_list(TICKET_LAYOUT_LABELS)})")
    )
    count_exprs = aliased_exprs(
        n_filled="count(cell_text) FILTER (WHERE row_no > label_row)",
        n_numeric="count(cell_number) FILTER (WHERE row_no > label_row)",
    )
    join_keys = ["src_file", "col_no"]
    file_counts = (
        lookup(cells, label_positions, join_keys)
        .groupBy("column_label", *join_keys)
        .agg(*count_exprs)
    )
    usage = file_counts.groupBy("column_label").agg(
        *aliased_exprs(
            first_file="min(src_file)",
            first_column="min_by(col_no, src_file)",
            n_files="count(*)",
            n_filled="sum(n_filled)",
            n_numeric="sum(n_numeric)",
        )
    )
    return with_row_index(
        materialize(usage), ["first_file", "first_column"]
    ).selectExpr(
        "column_label",
        "int(row_index) AS column_index",
        "first_file",
        "n_files",
        "n_filled",
        "n_numeric",
    )


def scan_item_map(sheet_rows: DataFrame) -> DataFrame:
    """Parse the item map sheet, using its first row as the header.

    `step_text` keeps the raw step number so that unparseable values can be reported.
    """
    raw_df = _extract_data_rows(
        sheet_rows, sheet_rows.where("row_no = 1"), ITEM_MAP_LABELS
    )
    typed_df = raw_df.withColumns(
        {"step_text": col("step_no"), "step_no": checked_int("step_no")}
    )
    active_expr = "step_no IS NOT NULL AND metric IS NOT NULL AS active"
    return typed_df.selectExpr("src_row", *ITEM_MAP_LABELS, active_expr, "step_text")
