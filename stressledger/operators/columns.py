"""Column reordering helpers. The analysts' spreadsheets depend on column order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def _quote_identifiers(names: Sequence[str]) -> list[str]:
    return ["`" + name.replace("`", "``") + "`" for name in names]


def move_columns(df: DataFrame, columns: Sequence[str], position: int = 0) -> DataFrame:
    """Move columns to a zero-based position, or to the end if the position is out of range."""
    other_cols = [name for name in df.columns if name not in columns]
    return df.selectExpr(
        *_quote_identifiers([*other_cols[:position], *columns, *other_cols[position:]])
    )
