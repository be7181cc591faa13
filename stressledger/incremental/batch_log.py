"""Assign batch numbers so that replayed batches are skipped and new batches never are."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stressledger.incremental.keyed_table import KeyedTable
from stressledger.session import run_concurrently
from stressledger.sources.tables import create_local_dataframe

_BATCH_LOG_SCHEMA = "batch_no bigint, source string, fingerprint string"


def fingerprint(rows: DataFrame) -> str:
    """Return a content checksum of a DataFrame that is independent of row order."""
    hash_sum = "sum(CAST(xxhash64(to_json(struct(*))) AS DECIMAL(20)))"
    return "{}:{}".format(*rows.selectExpr("count(*)", hash_sum).first())


class BatchLog:
    """Log of each source's content fingerprint in each batch of a store."""

    def __init__(self, spark: SparkSession, path: str):
        self._entries = KeyedTable(
            spark, path, _BATCH_LOG_SCHEMA, ["batch_no", "source"]
        )

    def enter(
        self,
        sources: Mapping[str, DataFrame],
        batch_no: int | None,
        published_batch_no: int,
        unfinished_batch_no: int | None,
    ) -> int:
        """Record the fingerprints of `sources` under `batch_no` and return the batch number.

        If `batch_no` is None, content matching the latest batch reuses that batch's number; other
        content gets the next number after both the latest batch and `published_batch_no`.

        Raises ValueError if the number was used for different content, if another batch is still
        unfinished, or if new content is added at or below `published_batch_no`.
        """
        spark = self._entries.spark
        *fingerprints, entries = run_concurrently(
            spark,
            *(partial(fingerprint, df) for df in sources.values()),
            self._entries.read().collect,
        )
        logged = {(number, source): checksum for number, source, checksum in entries}
        incoming = dict(zip(sources, fingerprints))
        if batch_no is None:
            latest = max([0, published_batch_no, *(number for number, _ in logged)])
            is_replay = all(
                logged.get((latest, source)) == incoming[source] for source in incoming
            )
            batch_no = latest if is_replay else latest + 1
        new_entries = [
            (batch_no, *item)
            for item in incoming.items()
            if logged.get((batch_no, item[0])) != item[1]
        ]
        if any((batch_no, source) in logged for _, source, _ in new_entries):
            raise ValueError(
                f"Batch {batch_no} had other content; use a higher number."
            )
        if unfinished_batch_no not in (None, batch_no):
            raise ValueError(
                f"Batch {unfinished_batch_no} was stopped halfway; run it again first."
            )
        if new_entries and batch_no <= published_batch_no:
            raise ValueError(
                f"Batch {batch_no} has been published; use a higher number."
            )
        if new_entries:
            version = self._entries.latest_version() + 1
            self._entries.append(
                version, create_local_dataframe(spark, new_entries, _BATCH_LOG_SCHEMA)
            )
        return batch_no
