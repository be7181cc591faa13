"""Convert raw tester rows to typed readings, deduplicating result files by name.

Tickets reference result files by name only, so each name must resolve to one file. The *result
files* table records this: `result_file`, the `src_file` selected for it, and its `status`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from stressledger.conventions import DELAY_ITEM
from stressledger.functions.numbers import checked_int, checked_int_sql, to_reading
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.operators.joins import with_hash_join_hint, lookup, skewed_semi_join
from stressledger.operators.series import top_k_per_group
from stressledger.schemas import CONDITION_COLUMNS, FILE_KEYS, STEP_KEYS

# Result file statuses. Only loaded files have readings.
LOADED = "loaded"
EMPTY = "empty"
BAD_SEQUENCE = "bad_sequence"
NO_HEADER = "no_header_marker"
UNREADABLE = "unreadable_file"

READING_COLUMNS = [
    "result_file",
    "src_row",
    "src_col",
    "src_file",
    "recipe",
    "seq",
    "step_no",
    "item",
    "value",
    *CONDITION_COLUMNS,
]

IS_MEASUREMENT = f"item IS DISTINCT FROM {sql_literal(DELAY_ITEM)}"

# A single non-integer sequence label means that the file was edited manually, so none of its rows
# can be reliably matched to the device on a ticket. Delay steps are ignored in this check.
IS_EDITED = f"if({IS_MEASUREMENT}, seq_label IS NOT NULL AND {checked_int_sql('seq_label')} IS NULL, NULL)"


@dataclass(frozen=True)
class Readings:
    """Rows from result files, and the valid `files` to filter them by; None means all files.

    Both grow with the archive, so joining them shuffles the largest table in the pipeline. They
    are kept separate so that the join can be deferred until after aggregation, or applied to the
    tickets instead.
    """

    rows: DataFrame
    files: DataFrame | None = None

    def table(self, avoid_shuffle: bool = False) -> DataFrame:
        """Return the rows that belong to valid files.

        With `avoid_shuffle`, extra scans replace shuffling the rows; see `skewed_semi_join`.
        """
        if self.files is None:
            return self.rows
        if avoid_shuffle:
            return skewed_semi_join(self.rows, self.files, FILE_KEYS)
        return lookup(
            self.rows,
            with_hash_join_hint(self.files.select(*FILE_KEYS)),
            FILE_KEYS,
            "left_semi",
        )

    def with_rows(self, rows: DataFrame) -> "Readings":
        """Return a copy with the given derived rows, which must still include the file keys."""
        return Readings(rows, self.files)

    def per_file(self, *keys: str | Column, **aggregates: str) -> "Readings":
        """Aggregate within each file. A file's rows are co-located, so little data is shuffled."""
        return self.with_rows(
            self.rows.groupBy(*FILE_KEYS, *keys).agg(*aliased_exprs(**aggregates))
        )

    def distinct(self, *columns: str) -> DataFrame:
        """Return the distinct combinations of the given columns across valid files."""
        return (
            self.per_file(*columns, _n="count(*)").table().select(*columns).distinct()
        )


def drop_delay_steps(df: DataFrame) -> DataFrame:
    """Remove the steps in which the tester only waits."""
    return df.where(IS_MEASUREMENT)


def dedup_result_files(files: DataFrame) -> DataFrame:
    """Deduplicate files by result name, keeping the first path regardless of content."""
    return top_k_per_group(files, ["result_file"], ["src_file"], 1).drop("rank")


def filter_by_status(files: DataFrame, *statuses: str) -> DataFrame:
    """Keep the files that have one of the given statuses."""
    return files.where(files["status"].isin(*statuses))


def filter_quarantined_files(result_files: DataFrame) -> DataFrame:
    """Keep the result files that produce no readings because they are malformed or unreadable."""
    return filter_by_status(result_files, BAD_SEQUENCE, NO_HEADER, UNREADABLE)


def build_result_files(files: DataFrame) -> DataFrame:
    """Build the result files table by deduplicating files and deriving `status` from `edited`."""
    status = (
        f"CASE WHEN edited THEN '{BAD_SEQUENCE}' WHEN NOT edited THEN '{LOADED}' END"
    )
    deduped_files = dedup_result_files(files).selectExpr(
        "*", f"coalesce({status}, '{EMPTY}') AS status"
    )
    return deduped_files.drop("edited")


def screen_result_files(reading_rows: DataFrame) -> DataFrame:
    """Build the result files table from raw rows."""
    edited_agg = aliased_exprs(edited=f"bool_or({IS_EDITED})")
    return build_result_files(reading_rows.groupBy(*FILE_KEYS).agg(*edited_agg))


def cast_readings(reading_rows: DataFrame) -> DataFrame:
    """Drop delay steps, and cast `seq_label` and `value_text` to `seq` and `value`."""
    typed_cols = {"seq": checked_int("seq_label"), "value": to_reading("value_text")}
    return (
        drop_delay_steps(reading_rows).withColumns(typed_cols).select(*READING_COLUMNS)
    )


def clean_readings(
    reading_rows: DataFrame, result_files: DataFrame | None = None
) -> Readings:
    """Return the typed readings of the loaded files. Unparseable values are kept as nulls."""
    if result_files is None:
        result_files = screen_result_files(reading_rows)
    return Readings(cast_readings(reading_rows), filter_by_status(result_files, LOADED))


def count_step_usage(readings: Readings) -> DataFrame:
    """Count the files and readings of each recipe step."""
    counts_per_file = readings.per_file(*STEP_KEYS, n="count(*)").table()
    return counts_per_file.groupBy(*STEP_KEYS).agg(
        *aliased_exprs(n_files="count(*)", n_readings="sum(n)")
    )
