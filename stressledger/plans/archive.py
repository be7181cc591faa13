"""Source tables of a data directory and the derived datasets shared across jobs."""

from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from stressledger.analysis.drift import drift_from_baseline
from stressledger.analysis.lifetimes import (
    device_lifetimes,
    timeline_verdicts,
    limit_verdicts,
)
from stressledger.analysis.testers import specimen_values
from stressledger.operators.mapping import map_readings, inspect_result_files
from stressledger.operators.readings import (
    LOADED,
    Readings,
    clean_readings,
    screen_result_files,
    filter_by_status,
)
from stressledger.operators.runs import (
    build_runs,
    has_skewed_device,
    renumber_by_load_time,
)
from stressledger.operators.summary import CheckedReadings
from stressledger.operators.timeline import device_measurements, build_device_timeline
from stressledger.session import run_concurrently
from stressledger.sources.scratch import materialize
from stressledger.sources.tables import read_source


class Archive:
    """Per-job access to a data directory. Each dataset is planned lazily on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def storing(self, *datasets: str) -> "Archive":
        """Eagerly materialize the named datasets so a job can reuse them without recomputation."""

        def materialize_dataset(name: str) -> None:
            setattr(self, name, materialize(getattr(self, name)))

        run_concurrently(
            self.spark, *(partial(materialize_dataset, name) for name in datasets)
        )
        return self

    @cached_property
    def tickets(self) -> DataFrame:
        return self.table("ticket_rows")

    @cached_property
    def reading_rows(self) -> DataFrame:
        return self.table("reading_rows")

    @cached_property
    def item_map(self) -> DataFrame:
        return self.table("item_map")

    @cached_property
    def hot_device(self) -> bool:
        """Whether any device is skewed. Checks ticket rows, which bound each history's length."""
        return has_skewed_device(self.tickets)

    @cached_property
    def runs(self) -> DataFrame:
        return build_runs(self.tickets, hot=self.hot_device)

    @cached_property
    def timeline(self) -> DataFrame:
        return build_device_timeline(self.runs)

    @cached_property
    def result_files(self) -> DataFrame:
        """The selected path and its status for each result file name."""
        return screen_result_files(self.reading_rows)

    @cached_property
    def readings(self) -> Readings:
        return clean_readings(self.reading_rows, self.result_files)

    @cached_property
    def inspected_files(self) -> DataFrame:
        """Like `result_files`, plus the result of matching each file against the item map."""
        return inspect_result_files(self.reading_rows, self.item_map)

    @property
    def mapped_files(self) -> DataFrame:
        return filter_by_status(self.inspected_files, LOADED)

    @cached_property
    def mapped(self) -> Readings:
        """The readings that match the item map, converted to metrics."""
        return map_readings(self.readings, self.item_map, self.mapped_files)

    @cached_property
    def checked(self) -> CheckedReadings:
        """The mapped readings and their metric names. Eagerly materializes `inspected_files`."""
        files = self.storing("inspected_files").mapped_files
        return CheckedReadings.of(self.readings, self.item_map, files=files)

    @cached_property
    def measurements(self) -> DataFrame:
        return device_measurements(self.timeline, self.mapped)

    @cached_property
    def drift(self) -> DataFrame:
        return drift_from_baseline(self.measurements, self.hot_device)

    @cached_property
    def specimen_values(self) -> DataFrame:
        """The repeat measurements, each assigned to an interval between its device's runs."""
        chronological_runs = renumber_by_load_time(self.runs, self.hot_device)
        return specimen_values(
            self.table("repeat_readings"), chronological_runs, self.item_map
        )

    @cached_property
    def checks(self) -> DataFrame:
        """The timeline with the tester's pass/fail verdict for each baseline and run."""
        return timeline_verdicts(self.timeline, limit_verdicts(self.readings))

    @cached_property
    def lifetimes(self) -> DataFrame:
        return device_lifetimes(self.checks)
