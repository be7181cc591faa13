"""Reverse index from result files to the devices that reference them."""

from pyspark.sql import DataFrame, SparkSession

from stressledger.incremental.keyed_table import KeyedTable
from stressledger.operators.timeline import build_device_timeline
from stressledger.sources.scratch import materialize

_INDEX_SCHEMA = "result_file string, device_id string"


class ResultFileIndex:
    """Finds the devices affected by a batch without a full scan of the device-keyed ledger.

    The index is append-only: it maps each result file to every device that has ever referenced
    it. A stale entry only causes a device to be recomputed unnecessarily.
    """

    def __init__(self, spark: SparkSession, path: str, runs: KeyedTable):
        self._runs = runs
        self._entries = KeyedTable(spark, path, _INDEX_SCHEMA, ["result_file"])

    def add(self, version: int, timeline: DataFrame) -> None:
        """Append the timeline's result file references to the index."""
        self._entries.append(
            version, timeline.select("result_file", "device_id").dropna()
        )

    def touched(
        self, since: int, version: int, changed_files: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the devices whose runs or referenced files changed, and their timeline.

        Call `add` with that timeline before writing anything derived from it.
        """
        referencing_devices = self._entries.read(
            version - 1, only=changed_files
        ).select("device_id")
        devices = materialize(
            self._runs.changed_keys(since, version)
            .union(referencing_devices)
            .distinct()
        )
        return devices, materialize(
            build_device_timeline(self._runs.read(version, only=devices))
        )
