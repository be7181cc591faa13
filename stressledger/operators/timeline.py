"""Each device's history: a baseline and its runs, each pointing at the readings taken then."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from stressledger.functions.sql import sql_constant
from stressledger.operators.joins import lookup, merge_lookup
from stressledger.operators.readings import Readings
from stressledger.schemas import (
    SOURCE_ORDER,
    CONDITION_COLUMNS,
    IDENTITY_COLUMNS,
    POINTER_KEYS,
)

# Tickets in path order, with each baseline directly before its device's first run.
TIMELINE_ORDER = [*SOURCE_ORDER, "run_no"]

HAS_COMPLETE_POINTER = "result_file IS NOT NULL AND seq IS NOT NULL"

MEASUREMENT_COLUMNS = [
    "device_id",
    "run_no",
    "metric",
    "model",
    "lot",
    "wafer_id",
    "run_date",
    "cum_pulse_h",
    "cum_dc_min",
    "result_file",
    "seq",
    "recipe",
    "value",
    "reading",
]

# Each pointer field of the timeline, with its source before and after the run.
_POINTER_FIELDS = {
    "ticket_recipe": ("init_recipe", "after_recipe"),
    "result_file": ("init_file", "after_file"),
    "seq": ("init_seq", "after_seq"),
}
_KEPT_AT_BASELINE = {*IDENTITY_COLUMNS, *SOURCE_ORDER, "run_date", "further"}
_ZERO_AT_BASELINE = {"run_no", "cum_pulse_h", "cum_dc_min"}


def build_device_timeline(
    runs: DataFrame, inherited: Sequence[str] | None = None
) -> DataFrame:
    """Give each run its after pointer, and each device a run 0 with its first initial pointer.

    The baseline says which device it is and which ticket it comes from, but has none of a run's
    settings. It shows the template columns with these `inherited` labels, by default all. Both
    kinds of row come from one pass over the ledger, without a shuffle.
    """
    sources = [source for pair in _POINTER_FIELDS.values() for source in pair]
    values = {
        name: ("0" if name in _ZERO_AT_BASELINE else "NULL", f"`{name}`")
        for name in runs.columns
        if name not in _KEPT_AT_BASELINE and name not in sources
    }
    if inherited is not None:
        labels = sql_constant(list(inherited), "array<string>")
        kept = f"map_filter(further, (label, cell) -> array_contains({labels}, label))"
        values["further"] = (kept, "further")
    columns = {
        name: expr(f"if(_baseline, {before}, {after})")
        for name, (before, after) in {**values, **_POINTER_FIELDS}.items()
    }
    sides = expr("explode(if(run_no = 1, array(true, false), array(false)))")
    return (
        runs.withColumn("_baseline", sides)
        .withColumns(columns)
        .drop("_baseline", *sources)
    )


def join_on_pointers(
    timeline: DataFrame, readings: Readings, how: str = "inner"
) -> DataFrame:
    """Join timeline rows to the rows of their result file and sequence number, "inner" or "left".

    Each pointer first learns which path counts for its file name, so the readings are shuffled
    only once. Incomplete pointers match nothing and would share a key, so they bypass the joins.
    """
    pointers = timeline.where(HAS_COMPLETE_POINTER)
    keys = POINTER_KEYS
    if readings.files is not None:
        paths = readings.files.selectExpr("result_file", "src_file AS _path")
        # Only an inner join would be free to broadcast the timeline.
        join = merge_lookup if how == "inner" else lookup
        pointers = join(pointers, paths, ["result_file"], how)
        keys = [*POINTER_KEYS, "_path"]
    rows = readings.rows.withColumnRenamed("src_file", "_path")
    followed = merge_lookup(pointers, rows, keys, how).drop("_path")
    return followed if how == "inner" else union_incomplete_pointers(followed, timeline)


def union_incomplete_pointers(followed: DataFrame, timeline: DataFrame) -> DataFrame:
    """Put back the timeline rows that had no pointer to follow."""
    incomplete = timeline.where(f"NOT ({HAS_COMPLETE_POINTER})")
    return followed.unionByName(incomplete, allowMissingColumns=True)


def device_measurements(
    timeline: DataFrame, mapped: Readings, conditions: bool = False
) -> DataFrame:
    """Return one row per device, run and metric; `reading` is the value with leakage floored.

    With `conditions`, the limits and biases of each reading come along.
    """
    measured = join_on_pointers(timeline, mapped).withColumn(
        "reading", coalesce("meas", "value")
    )
    return measured.select(
        *MEASUREMENT_COLUMNS, *(CONDITION_COLUMNS if conditions else [])
    )
