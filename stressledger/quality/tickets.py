"""Checks for rejected ticket rows and inconsistencies between consecutive runs."""

from pyspark.sql import DataFrame

from stressledger.functions.sql import aliased_exprs, sql_struct
from stressledger.operators.joins import lookup
from stressledger.operators.runs import RUN_DEDUP_KEYS, clean_tickets, with_clock_span
from stressledger.operators.series import carry_forward
from stressledger.schemas import SOURCE_ORDER

# A dropped duplicate matters only if it differs from the retained row in one of these columns.
_RUN_ATTRIBUTES_STRUCT = sql_struct(
    ["pulse_us", "freq_khz", "timer_h", "after_file", "after_seq"]
)


def rejected_ticket_rows(tickets: DataFrame) -> DataFrame:
    """List ticket rows excluded from the ledger, with reason "missing_key", "undated" or "copy".

    Each duplicate ("copy") references the retained row. `differs` is true if their run attributes
    do not match, which indicates that one of the two was corrected.
    """
    ticket_rows = clean_tickets(tickets).selectExpr(
        *SOURCE_ORDER, *RUN_DEDUP_KEYS, f"{_RUN_ATTRIBUTES_STRUCT} AS facts"
    )
    is_valid = "device_id IS NOT NULL AND run_date IS NOT NULL"
    invalid_rows = ticket_rows.where(f"NOT ({is_valid})").selectExpr(
        *SOURCE_ORDER,
        "if(device_id IS NULL, 'missing_key', 'undated') AS reason",
        "device_id",
    )
    row_struct = sql_struct([*SOURCE_ORDER, "facts"])
    duplicated_runs = (
        ticket_rows.where(is_valid)
        .groupBy(*RUN_DEDUP_KEYS)
        .agg(*aliased_exprs(kept=f"min({row_struct})", n_rows="count(*)"))
        .where("n_rows > 1")
    )
    duplicate_rows = lookup(
        ticket_rows, duplicated_runs, RUN_DEDUP_KEYS, where=f"{row_struct} <> kept"
    ).selectExpr(
        *SOURCE_ORDER,
        "'copy' AS reason",
        "device_id",
        "kept.src_file AS kept_file",
        "kept.src_row AS kept_row",
        "facts <> kept.facts AS differs",
    )
    return duplicate_rows.unionByName(invalid_rows, allowMissingColumns=True).distinct()


def run_continuity_check(runs: DataFrame, is_skewed: bool | None = None) -> DataFrame:
    """Return one row per inconsistency between a run and the device's previous run."""
    lag_cols = [
        "src_file",
        "run_date",
        "model",
        "after_file",
        "after_seq",
        "start",
        "seconds",
    ]
    lag_exprs = {"previous": sql_struct(lag_cols)}
    with_previous = carry_forward(
        with_clock_span(runs), ["device_id"], ["run_no"], lag_exprs, is_skewed
    )
    pointer_cols = [
        "init_file",
        "init_seq",
        "previous.after_file",
        "previous.after_seq",
    ]
    checks = {
        "date_backwards": "run_date < previous.run_date",
        "model_change": "model IS DISTINCT FROM previous.model",
        "pointer_break": " AND ".join(f"{field} IS NOT NULL" for field in pointer_cols)
        + " AND (init_file <> previous.after_file OR init_seq <> previous.after_seq)",
        "overlap": "start >= previous.start AND start - previous.start < previous.seconds",
    }
    violation_exprs = ", ".join(
        f"if({condition}, '{kind}', NULL)" for kind, condition in checks.items()
    )
    return with_previous.where("previous IS NOT NULL").selectExpr(
        "device_id",
        "run_no",
        f"explode(array_compact(array({violation_exprs}))) AS kind",
        "src_file",
        "previous.src_file AS previous_file",
    )
