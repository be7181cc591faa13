"""Column functions for stress durations and run timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_MANUAL_TIMESTAMP_PATTERN = r"\d{4}/\d\d?/\d\d? \d\d?:\d\d"


def duty_ratio(pulse_us: str, freq_khz: str) -> Column:
    """Return the fraction of time that a device conducts: 10 µs at 25 kHz is 0.25."""
    return expr(f"{pulse_us} * {freq_khz} * 0.001D")


def dc_minutes(timer_h: str, duty: str) -> Column:
    """Return a device's conduction time during a pulsed run, in minutes."""
    return expr(f"{timer_h} * {duty} * 60")


def stress_hours(cum_pulse_h: str) -> Column:
    """Round a running total to three decimals, so that equal stress times compare equal."""
    return expr(f"round({cum_pulse_h}, 3)")


def load_time(text: str) -> Column:
    """Parse "2022-04-08 08:00:00" or "2022/4/8 8:00" as TIMESTAMP_NTZ; null otherwise."""
    return expr(rf"""
        CASE WHEN {text} RLIKE r'^(?!0000)(?:{_ISO_TIMESTAMP_PATTERN}|{_MANUAL_TIMESTAMP_PATTERN})\z'
             THEN try_cast(replace({text}, '/', '-') AS TIMESTAMP_NTZ) END""")


def run_seconds(timer_h: str) -> Column:
    """Return a run's duration in whole seconds, as a double so mistyped values cannot overflow."""
    return expr(f"round({timer_h} * 3600)")


def to_clock_seconds(time: str) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch seconds, independent of the session time zone."""
    return expr(f"bigint({time} - {_EPOCH})")


def from_clock_seconds(seconds: str) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ; the inverse of `to_clock_seconds`."""
    return expr(f"{_EPOCH} + cast({seconds} AS INTERVAL SECOND)")
