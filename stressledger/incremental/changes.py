"""Row-level change data capture for stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stressledger.functions.sql import sql_struct
from stressledger.incremental.keyed_table import KeyedTable

# Absolute tolerance for running totals, whose floating-point error depends on summation order.
_TOTAL_TOLERANCE = 1e-6


def get_changed_rows(
    table: KeyedTable,
    version: int,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return the rows a batch "inserted", "updated" or "deleted", with `old` and `new` structs.

    A row is updated if any of `compare_cols` differs, or any of `totals` differs by more than the
    tolerance. Only the keys affected by the batch are compared.
    """
    values_struct = sql_struct([*compare_cols, *totals])
    old_df = table.rows_replaced(version).selectExpr(
        *key_cols, f"{values_struct} AS old"
    )
    new_df = table.rows_written(version).selectExpr(
        *key_cols, f"{values_struct} AS new"
    )
    equality_checks = [f"old.{name} <=> new.{name}" for name in compare_cols] + [
        f"(old.{name} <=> new.{name} OR abs(old.{name} - new.{name}) <= {_TOTAL_TOLERANCE}D)"
        for name in totals
    ]
    change_kind = f"""CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                    WHEN ({' AND '.join(equality_checks)}) IS NOT TRUE THEN 'updated' END AS change_kind"""
    joined_df = old_df.join(new_df, list(key_cols), "full")
    return joined_df.selectExpr(*key_cols, change_kind, "old", "new").where(
        "change_kind IS NOT NULL"
    )
