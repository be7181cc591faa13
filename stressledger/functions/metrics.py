"""Sign normalization, unit conversion, detection floors and limit checks for readings."""

from pyspark.sql import Column
from pyspark.sql.functions import array, expr

from stressledger.conventions import (
    DETECTION_FLOORS,
    LEAKAGE_ITEMS,
    LIMIT_PREFIXES,
    LIMIT_UNITS,
    MILLIOHMS_PER_OHM,
    RESISTANCE_METRICS,
)
from stressledger.functions.numbers import DECIMAL_PATTERN
from stressledger.functions.sql import sql_literal, sql_literal_list
from stressledger.schemas import CONDITION_COLUMNS

# Relative tolerance, so 5e-7 passes a "500nA" limit even though 500 * 1e-9 is not exactly 5e-7.
_LIMIT_TOLERANCE = 1e-9


def is_leakage_metric(metric: str) -> bool:
    """Return whether the named metric has a detection floor."""
    return any(token in metric for token in DETECTION_FLOORS)


def abs_leakage(item: str, value: str) -> Column:
    """Take the absolute value of leakage currents, leaving other items unchanged."""
    return expr(
        f"if({item} IN ({sql_literal_list(LEAKAGE_ITEMS)}), abs({value}), {value})"
    )


def scale_resistance(metric: str, value: str) -> Column:
    """Convert on-resistance from ohms to milliohms."""
    is_resistance = f"{metric} IN ({sql_literal_list(RESISTANCE_METRICS)})"
    return expr(f"{value} * if({is_resistance}, {MILLIOHMS_PER_OHM}, 1)")


def detection_floor(metric: str, value: str) -> Column:
    """Clamp leakage to the tester's detection floor; null for other metrics and null values."""
    when_clauses = " ".join(
        f"WHEN contains({metric}, {sql_literal(token)}) THEN greatest({value}, {floor}D)"
        for token, floor in DETECTION_FLOORS.items()
    )
    return expr(f"CASE WHEN {value} IS NULL THEN NULL {when_clauses} END")


def pack_test_conditions() -> Column:
    """Pack a reading's two limits and four biases into one array, preserving nulls."""
    return array(*CONDITION_COLUMNS)


def limit_value(text: str) -> Column:
    """Parse a limit such as "500nA" or "1.2 kV" into base units; null (no limit) if invalid."""
    pattern = rf"^{DECIMAL_PATTERN}(?=[{''.join(LIMIT_PREFIXES)}]?[{LIMIT_UNITS}]?\z)"
    number = f"double(regexp_substr(replace({text}, ' ', ''), r'{pattern}'))"
    when_clauses = " ".join(
        f"WHEN contains({text}, '{prefix}') THEN {factor}D"
        for prefix, factor in LIMIT_PREFIXES.items()
    )
    limit = f"{number} * CASE {when_clauses} ELSE 1 END"
    return expr(f"nullif(nullif({limit}, double('inf')), double('-inf'))")


def breaks_limits(value: str, low: str, high: str) -> Column:
    """Return whether a value is outside its limits; null if the value or both limits are null."""
    return expr(f"""
        greatest({low} - {value} > {_LIMIT_TOLERANCE}D * abs({low}),
                 {value} - {high} > {_LIMIT_TOLERANCE}D * abs({high}))""")
