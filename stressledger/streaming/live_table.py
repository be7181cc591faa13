"""Base classes for the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stressledger.functions.sql import aliased_exprs
from stressledger.incremental.keyed_table import KeyedTable
from stressledger.session import set_defaults
from stressledger.sources.scratch import materialize, scratch_scope

# Without a watermark, state never expires, so keep it on disk in RocksDB instead of on the heap.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A `KeyedTable` under `store`, updated by a streaming query checkpointed alongside it.

    The micro-batch ID is used as the table version. When Spark retries a batch after a restart,
    tables that already committed that version skip it, which gives exactly-once semantics.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    output_mode = "append"
    ranged = True

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self.table = self._table(self.name, self.schema, *self.key, ranged=self.ranged)

    def _table(
        self, name: str, schema: str, *key_columns: str, ranged: bool = True
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.store}/{name}", schema, key_columns, ranged=ranged
        )

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Transform the source streams into a single stream whose micro-batches go to `apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def read(self) -> DataFrame:
        """Return the latest version of the table."""
        return self.table.read()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query at interval `every` (e.g. "5 minutes"), or until caught up."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )


class LiveAggregate(LiveTable):
    """A streaming aggregation backed by Spark's state store, emitting only updated groups."""

    output_mode = "update"

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        set_defaults(self.spark, _STATE_STORE_CONFIG)
        return super().start(*streams, every=every)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        # Even a retried batch must be evaluated exactly once, or its state is never committed.
        self.table.replace(version, materialize(batch_df))


class LiveMergeAggregate(LiveTable):
    """An aggregation merged into the stored table, for keys too numerous for a state store.

    `prepare` returns rows in the table's schema, and `combine` maps each value column to the
    aggregate expression that merges rows with the same key.
    """

    combine: dict[str, str]

    def apply(self, batch_df: DataFrame, version: int) -> None:
        if not self.table.has(version):
            updates_df = materialize(self._combined(batch_df))
            existing_df = self.table.read(
                version - 1, only=updates_df.select(*self.key)
            )
            self.table.replace(
                version, self._combined(existing_df.unionByName(updates_df))
            )

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(*aliased_exprs(**self.combine))
