"""Streaming aggregations that monitor tester output."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from stressledger.analysis.lifetimes import apply_limits
from stressledger.conventions import UNTESTED_VALUE
from stressledger.functions.numbers import to_reading
from stressledger.functions.paths import ensure_result_suffix
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.operators.readings import drop_delay_steps
from stressledger.operators.runs import filter_required_keys
from stressledger.streaming.live_table import LiveAggregate, LiveMergeAggregate

_GRACE_PERIOD = "INTERVAL 24 HOURS"


def _parse_measured_values(reading_rows: DataFrame) -> DataFrame:
    return drop_delay_steps(reading_rows).withColumn("value", to_reading("value_text"))


class LiveLimitAlerts(LiveMergeAggregate):
    """One alert per sheet row that violates a limit, with its leftmost failing reading."""

    name = "limit_alerts"
    schema = """src_file string, src_row int, n_failed bigint, leftmost struct<
                src_col: int, seq_label: string, step_no: int, item: string, value: double>"""
    key = ("src_file", "src_row")
    combine = {"n_failed": "sum(n_failed)", "leftmost": "min(leftmost)"}

    def prepare(self, reading_rows: DataFrame) -> DataFrame:
        # Use explode: Spark would inline the value and limit parsing into a filter several times.
        failure_expr = "explode(if(fails, array((src_col, seq_label, step_no, item, value)), NULL))"
        checked_df = apply_limits(_parse_measured_values(reading_rows))
        return checked_df.select(
            *self.key, *aliased_exprs(n_failed="1L", leftmost=failure_expr)
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .select(*self.key, "n_failed", "leftmost.*")
            .drop("src_col")
        )


class LiveTesterHealth(LiveAggregate):
    """Blank, untested and unparseable reading counts per recipe, in 7-day windows sliding daily."""

    name = "tester_health"
    schema = """window_start date, recipe string, n_readings bigint, n_blank bigint,
                n_untested bigint, n_garbled bigint, lost_share double"""
    key = ("window_start", "recipe")

    def prepare(self, reading_rows: DataFrame) -> DataFrame:
        count_exprs = aliased_exprs(
            n_readings="count(*)",
            n_lost="count_if(value IS NULL)",
            n_blank="count_if(value_text IS NULL)",
            n_untested=f"count_if(value_text = {sql_literal(UNTESTED_VALUE)})",
        )
        sliding_window = window("saved_at", "7 days", "1 day")
        return (
            _parse_measured_values(reading_rows)
            .groupBy(sliding_window, "recipe")
            .agg(*count_exprs)
            .selectExpr(
                "date(window.start) AS window_start",
                "recipe",
                "n_readings",
                "n_blank",
                "n_untested",
                "n_lost - n_blank - n_untested AS n_garbled",
                "n_lost / n_readings AS lost_share",
            )
        )


class LiveMissingResults(LiveMergeAggregate):
    """Arrival status of each result file referenced by a ticket: "missing", "late" or "on_time"."""

    name = "missing_results"
    schema = "result_file string, named_at timestamp_ntz, result_at timestamp_ntz, status string"
    key = ("result_file",)
    combine = {
        "named_at": "min(named_at)",
        "result_at": "min(result_at)",
        "status": f"""CASE WHEN min(named_at) IS NULL THEN NULL
                           WHEN min(result_at) IS NULL THEN 'missing'
                           WHEN min(result_at) - min(named_at) > {_GRACE_PERIOD} THEN 'late'
                           ELSE 'on_time' END""",
    }

    def prepare(self, tickets: DataFrame, reading_rows: DataFrame) -> DataFrame:
        referenced_files = (
            filter_required_keys(tickets)
            .where("after_file IS NOT NULL")
            .withColumn("result_file", ensure_result_suffix("after_file"))
            .selectExpr("result_file", "saved_at AS named_at")
        )
        received_files = reading_rows.selectExpr("result_file", "saved_at AS result_at")
        return referenced_files.unionByName(received_files, allowMissingColumns=True)

    def read(self) -> DataFrame:
        """Return the table, excluding received files that no ticket references yet."""
        return self.table.read().where("named_at IS NOT NULL")
