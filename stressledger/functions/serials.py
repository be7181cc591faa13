"""Build device keys and parse serials into wafer, level and chip."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_MAX_SERIAL_SEGMENTS = 3


def composite_key(first: str, second: str) -> Column:
    """Concatenate two key parts with an underscore; null if either is null."""
    return expr(f"concat({first}, '_', {second})")


def strip_last_segment(key: str) -> Column:
    """Remove a key's last hyphen and everything after it, if it has one."""
    return expr(rf"regexp_replace({key}, r'-[^-]*\z', '')")


def is_invalid_serial(serial: str) -> Column:
    """Return whether a serial has more than three segments (wafer, level and chip)."""
    return expr(f"size(split({serial}, '-')) > {_MAX_SERIAL_SEGMENTS}")


def serial_digits(serial: str) -> Column:
    """Extract the first digit sequence of each hyphen-separated segment, or null if it has none."""
    segments = f"split(translate({serial}, '０１２３４５６７８９', '0123456789'), '-')"
    return expr(f"transform({segments}, segment -> regexp_substr(segment, '[0-9]+'))")


def align_serial_parts(digits: str) -> Column:
    """Convert the output of `serial_digits` to a struct of wafer, level and chip.

    The last number is always the chip. Short serials omit the level first, then the wafer.
    Returns null for a serial with too many segments.
    """
    first, second, third = (
        f"get({digits}, {index})" for index in range(_MAX_SERIAL_SEGMENTS)
    )
    return expr(f"""
        CASE WHEN size({digits}) <= {_MAX_SERIAL_SEGMENTS} THEN struct(
            if(coalesce({third}, {second}) IS NULL, NULL, {first}) AS wafer,
            if({third} IS NULL, NULL, {second}) AS level,
            coalesce({third}, {second}, {first}) AS chip) END""")
