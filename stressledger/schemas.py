"""Schemas of the source and stored tables, plus shared key and column lists."""

SOURCE_ORDER = ["src_file", "src_row"]
FILE_KEYS = ["result_file", "src_file"]
POINTER_KEYS = ["result_file", "seq"]
STEP_KEYS = ["recipe", "step_no", "item"]
CONDITION_COLUMNS = ["min_limit", "max_limit", "bias1", "bias2", "bias3", "bias4"]
IDENTITY_COLUMNS = [
    "model",
    "lot",
    "serial",
    "device_id",
    "group_id",
    "wafer_id",
    "wafer_no",
    "level_no",
    "chip_no",
]

_CONDITION_DDL = ", ".join(f"{name} string" for name in CONDITION_COLUMNS)

_TICKET_FIELDS_DDL = """
    src_file string, src_row int, model string, lot string, serial string,
    init_recipe string, init_file string, init_seq int,
    loaded_at string, pulse_us double, freq_khz double, timer_h double,
    after_recipe string, after_file string, after_seq int,
    work_order string, rack string, temp_c double, current_a double, remarks string
"""

TICKET_ROWS_SCHEMA = f"{_TICKET_FIELDS_DDL}, saved_at timestamp_ntz"

READING_ROWS_SCHEMA = f"""
    src_file string, src_row int, src_col int, result_file string, recipe string,
    seq_label string, step_no int, item string, value_text string, {_CONDITION_DDL},
    saved_at timestamp_ntz
"""

CELLS_SCHEMA = """
    src_file string, sheet string, row_no int, col_no int, cell_text string, cell_number double
"""

FILE_LISTING_SCHEMA = "src_file string, size_bytes bigint, saved_at timestamp_ntz"

WORKBOOKS_SCHEMA = "src_file string, saved_at timestamp_ntz, file_bytes binary"

ITEM_MAP_SCHEMA = "recipe string, step_no int, item string, metric string"

ITEM_MAP_EDITS_SCHEMA = f"edit_id bigint, edited_at timestamp_ntz, {ITEM_MAP_SCHEMA}"

REPEAT_READINGS_SCHEMA = """
    reading_id bigint, measured_at timestamp_ntz, tester string, socket_no int,
    lot string, serial string, recipe string, step_no int, item string, value_text string
"""

SOURCE_SCHEMAS = {
    "ticket_rows": TICKET_ROWS_SCHEMA,
    "reading_rows": READING_ROWS_SCHEMA,
    "ticket_cells": CELLS_SCHEMA,
    "result_cells": CELLS_SCHEMA,
    "share_files": FILE_LISTING_SCHEMA,
    "item_map": ITEM_MAP_SCHEMA,
    "item_map_edits": ITEM_MAP_EDITS_SCHEMA,
    "workbooks": WORKBOOKS_SCHEMA,
    "map_workbooks": WORKBOOKS_SCHEMA,
    "repeat_readings": REPEAT_READINGS_SCHEMA,
}

# `further` holds template columns with no dedicated schema field, as a label -> cell text map.
TICKETS_SCHEMA = f"{_TICKET_FIELDS_DDL}, further map<string, string>"

RUNS_SCHEMA = f"""
    {TICKETS_SCHEMA}, device_id string, run_no int, run_date date, group_id string, wafer_id string,
    wafer_no int, level_no int, chip_no int,
    duty double, dc_min double, cum_pulse_h double, cum_dc_min double
"""

RESULT_FILES_SCHEMA = "result_file string, src_file string, status string"

READINGS_SCHEMA = f"""
    result_file string, src_row int, src_col int, src_file string, recipe string,
    seq int, step_no int, item string, value double, {_CONDITION_DDL}
"""

FILE_STATS_SCHEMA = """
    result_file string, src_file string, metric string, word int, recipe string,
    n bigint, ticks bigint, edited boolean
"""

METRIC_VALUES_SCHEMA = """
    result_file string, src_file string, seq int, metric string, recipe string,
    value double, meas double
"""

SUMMARY_SCHEMA = """
    device_id string, run_no int, src_file string, src_row int, run_date date,
    model string, lot string, serial string, group_id string, wafer_id string,
    wafer_no int, level_no int, chip_no int, cum_pulse_h double, cum_dc_min double,
    ticket_recipe string, result_file string, seq int,
    loaded_at string, pulse_us double, freq_khz double, duty double, timer_h double, dc_min double,
    work_order string, rack string, temp_c double, current_a double, remarks string,
    further map<string, string>, n_metrics bigint,
    metrics map<string, struct<cond: array<string>, value: double, meas: double>>
"""

MEASUREMENTS_SCHEMA = """
    device_id string, run_no int, metric string, model string, lot string, wafer_id string,
    run_date date, cum_pulse_h double, cum_dc_min double, result_file string, seq int,
    recipe string, value double, reading double
"""
