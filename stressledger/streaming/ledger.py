"""Live tables maintained from a stream of ticket rows."""

from pyspark.sql import DataFrame, SparkSession

from stressledger import schemas
from stressledger.functions.sql import aliased_exprs
from stressledger.incremental.keyed_table import KeyedTable
from stressledger.operators.runs import (
    RUN_DEDUP_KEYS,
    filter_accepted_tickets,
    build_runs,
    dedup_runs,
    undated_tickets,
    with_stress_time,
)
from stressledger.session import run_concurrently
from stressledger.sources.scratch import materialize
from stressledger.streaming.live_table import LiveTable

# The date comes first so that runs from the same day are stored together.
_RUN_ORDER_COLUMNS = ("run_date", "device_id", "loaded_at")


def update_ledger(runs: KeyedTable, tickets: DataFrame, version: int) -> None:
    """Rebuild the runs of the devices that appear in the new ticket rows.

    The input is append-only, so a dropped duplicate never needs to be restored, and the stored
    runs are the only state required.
    """
    if runs.has(version):
        return
    new_tickets = materialize(filter_accepted_tickets(tickets))
    existing_runs = runs.read(version - 1, only=new_tickets.select("device_id"))
    device_histories = materialize(
        existing_runs.unionByName(new_tickets, allowMissingColumns=True)
    )
    runs.replace(version, build_runs(device_histories))


class LiveLedger(LiveTable):
    """The run ledger. A late ticket renumbers the device's later runs; `undated` lists rejects."""

    name = "runs"
    schema = schemas.RUNS_SCHEMA
    key = ("device_id",)

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.undated = self._table("undated_tickets", "src_file string", "src_file")

    def prepare(self, tickets: DataFrame) -> DataFrame:
        return tickets

    def apply(self, batch_df: DataFrame, version: int) -> None:
        run_concurrently(
            self.spark,
            lambda: update_ledger(self.table, batch_df, version),
            lambda: self.undated.replace(version, undated_tickets(batch_df)),
        )


class LiveDailyStress(LiveTable):
    """Run counts, device counts and stress time per day and rack.

    A late row can supersede a duplicate with a different rack, so the deduplicated runs are
    stored, and the days affected by a batch are re-aggregated from them.
    """

    name = "daily_stress"
    schema = """run_date date, rack string, n_runs bigint, n_devices bigint,
                pulse_hours double, dc_minutes double"""
    key = ("run_date",)

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        runs_schema = """device_id string, run_date date, loaded_at string, src_file string,
                     src_row int, rack string, timer_h double, dc_min double"""
        self.counted_runs = self._table(
            "counted_runs", runs_schema, *_RUN_ORDER_COLUMNS
        )

    def prepare(self, tickets: DataFrame) -> DataFrame:
        runs = with_stress_time(filter_accepted_tickets(tickets))
        return runs.select(
            *RUN_DEDUP_KEYS, *schemas.SOURCE_ORDER, "rack", "timer_h", "dc_min"
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        new_runs = materialize(batch_df)
        existing_runs = self.counted_runs.read(
            version - 1, only=new_runs.select(*RUN_DEDUP_KEYS)
        )
        self.counted_runs.replace(
            version, dedup_runs(existing_runs.unionByName(new_runs))
        )
        affected_day_runs = self.counted_runs.read(
            version, only=new_runs.select("run_date")
        )
        agg_exprs = aliased_exprs(
            n_runs="count(*)",
            n_devices="count(DISTINCT device_id)",
            pulse_hours="sum(timer_h)",
            dc_minutes="sum(dc_min)",
        )
        self.table.replace(
            version, affected_day_runs.groupBy("run_date", "rack").agg(*agg_exprs)
        )
