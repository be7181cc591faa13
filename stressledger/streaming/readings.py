"""Streaming tables: readings from incoming workbooks, and measurements from tickets and readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from stressledger import schemas
from stressledger.functions.paths import base_name
from stressledger.incremental.key_bounds import build_key_range_filter
from stressledger.incremental.keyed_table import KeyedTable
from stressledger.incremental.pointer_index import ResultFileIndex
from stressledger.incremental.warehouse import resolve_file_name_conflicts
from stressledger.operators.joins import prefilter_by_keys
from stressledger.operators.mapping import (
    inspect_file_stats,
    map_readings,
    compute_file_stats,
)
from stressledger.operators.readings import (
    LOADED,
    Readings,
    clean_readings,
    filter_quarantined_files,
    filter_by_status,
)
from stressledger.operators.series import top_k_per_group
from stressledger.operators.timeline import device_measurements
from stressledger.session import run_concurrently
from stressledger.sources.catalog import filter_lab_files
from stressledger.sources.result_sheets import screen_decoded_results, unpivot_readings
from stressledger.sources.scratch import materialize
from stressledger.sources.workbooks import WorkbookTree, to_sheet_rows
from stressledger.streaming.ledger import update_ledger
from stressledger.streaming.live_table import LiveTable


def _filter_result_files(files: DataFrame) -> DataFrame:
    return filter_lab_files(files).where("kind = 'result'").drop("kind")


class LiveReadings(LiveTable):
    """Readings ingested from `read_folder_stream`, or from a stream of `src_file` and `file_bytes`.

    Files are deduplicated by file name. The path that sorts first takes precedence, even if that
    file turns out to be corrupt. Files with later paths are not decoded.
    """

    name = "readings"
    schema = schemas.READINGS_SCHEMA
    key = ("result_file",)

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.result_files = self._table(
            "result_files", schemas.RESULT_FILES_SCHEMA, "result_file"
        )
        self._seen = self._table("seen_files", schemas.FILE_LISTING_SCHEMA, "src_file")

    def quarantined(self) -> DataFrame:
        """Return files that survive deduplication but yield no readings, with the reason in `status`."""
        return filter_quarantined_files(self.result_files.read())

    def prepare(self, workbooks: DataFrame) -> DataFrame:
        return (
            workbooks
            if workbooks.columns == ["root"]
            else _filter_result_files(workbooks)
        )

    def _winners(self, files: DataFrame, version: int, *tie_breakers: str) -> DataFrame:
        named_files = files.withColumn("result_file", base_name("src_file"))
        deduplicated = materialize(
            top_k_per_group(
                named_files, ["result_file"], ["src_file", *tie_breakers], 1
            )
        )
        return resolve_file_name_conflicts(deduplicated, self.result_files, version)

    def _decode_saved(self, root: str, version: int) -> DataFrame:
        """Decode files with a new path, size or timestamp, recording them first to support retries."""
        tree = WorkbookTree.from_folder(self.spark, root)
        self._seen.replace(
            version, _filter_result_files(tree.listing).subtract(self._seen.read())
        )
        return tree.decode(self._winners(self._seen.rows_written(version), version))

    def _decode_delivered(self, batch: DataFrame, version: int) -> DataFrame:
        """Decode a batch of file contents. Paths may repeat, so each is tagged with a content hash."""
        tagged = batch.selectExpr("*", "xxhash64(file_bytes) || '/' || src_file AS tag")
        tags = self._winners(tagged.select("src_file", "tag"), version, "tag").select(
            "tag"
        )
        tags = materialize(tags.toDF("src_file"))
        tree = WorkbookTree(
            tags, contents=tagged.selectExpr("tag AS src_file", "file_bytes")
        )
        decoded = tree.decode(tags).dropDuplicates(["src_file", "row_no"])
        return decoded.withColumn("src_file", expr("split(src_file, '/', 2)[1]"))

    def apply(self, batch: DataFrame, version: int) -> None:
        if batch.columns == ["root"]:
            decoded = materialize(self._decode_saved(batch.first().root, version))
        else:
            decoded = materialize(self._decode_delivered(batch, version))
        screened = materialize(screen_decoded_results(decoded))
        readings = unpivot_readings(to_sheet_rows(decoded), screened)
        run_concurrently(
            self.spark,
            lambda: self.result_files.replace(version, screened),
            lambda: self.table.replace(version, readings, screened),
        )


class LiveMeasurements(LiveTable):
    """Device measurements from a stream of ticket rows and a stream of reading rows.

    Either side may arrive first and any row may invalidate earlier output, which a stream-stream
    join cannot express. Instead, both streams are unioned into one query, both sides are
    persisted, and each micro-batch recomputes the affected devices.

    Readings are cast and mapped once, on ingestion, so a store must always use the same item map.
    File validity is re-evaluated in each micro-batch from the statistics of all parts of the file.
    """

    name = "measurements"
    schema = schemas.MEASUREMENTS_SCHEMA
    key = ("device_id",)
    ranged = False

    def __init__(self, spark: SparkSession, store: str, item_map: DataFrame):
        super().__init__(spark, store)
        self.item_map = item_map
        self.runs = self._table("runs", schemas.RUNS_SCHEMA, "device_id")
        self._tallies = self._table("tallies", schemas.FILE_STATS_SCHEMA, "result_file")
        self._values = self._table(
            "values", schemas.METRIC_VALUES_SCHEMA, "result_file", ranged=False
        )
        self._raw_rows = self._table(
            "reading_rows", schemas.READING_ROWS_SCHEMA, "result_file"
        )
        self._pointers = ResultFileIndex(spark, f"{store}/pointers", self.runs)

    def prepare(self, tickets: DataFrame, reading_rows: DataFrame) -> DataFrame:
        # Drop unused columns here: Spark cannot push column pruning from `apply` into a stream's scan.
        readings = reading_rows.drop(
            "src_row", "src_col", "saved_at", *schemas.CONDITION_COLUMNS
        )
        return tickets.withColumn("is_ticket", lit(True)).unionByName(
            readings.withColumn("is_ticket", lit(False)), allowMissingColumns=True
        )

    def _new_to(self, table: KeyedTable, batch: DataFrame, version: int) -> DataFrame:
        """Return the batch's reading rows, backfilling a legacy store's raw rows on the first write."""
        rows = batch.where("NOT is_ticket").to(
            StructType.fromDDL(schemas.READING_ROWS_SCHEMA)
        )
        needs_backfill = version > 0 and table.latest_version() < 0
        return rows.union(self._raw_rows.read(version - 1)) if needs_backfill else rows

    def _add_tallies(self, batch: DataFrame, version: int) -> None:
        rows = self._new_to(self._tallies, batch, version)
        self._tallies.append(version, compute_file_stats(rows, self.item_map))

    def _add_values(self, batch: DataFrame, version: int) -> None:
        readings = clean_readings(self._new_to(self._values, batch, version))
        self._values.append(version, map_readings(readings, self.item_map).rows)

    def _mapped_for(self, timeline: DataFrame, version: int) -> Readings:
        """Return the stored readings for the files referenced by the timeline."""
        file_names = materialize(timeline.select("result_file").dropna().distinct())
        loaded = filter_by_status(
            inspect_file_stats(self._tallies.read(version, only=file_names)), LOADED
        )
        files, range_filter = run_concurrently(
            self.spark,
            lambda: materialize(
                loaded.where("NOT duplicated").select(*schemas.FILE_KEYS)
            ),
            lambda: build_key_range_filter(file_names, "result_file"),
        )
        return Readings(
            prefilter_by_keys(
                self._values.read(version).where(range_filter), files, schemas.FILE_KEYS
            ),
            files,
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        tickets = batch.where("is_ticket").to(
            StructType.fromDDL(schemas.TICKETS_SCHEMA)
        )
        run_concurrently(
            self.spark,
            lambda: update_ledger(self.runs, tickets, version),
            lambda: self._add_tallies(batch, version),
            lambda: self._add_values(batch, version),
        )
        changed_files = self._tallies.changed_keys(version - 1, version)
        affected_devices, timeline = self._pointers.touched(
            version - 1, version, changed_files
        )
        mapped_readings, _ = run_concurrently(
            self.spark,
            lambda: self._mapped_for(timeline, version),
            lambda: self._pointers.add(version, timeline),
        )
        self.table.replace(
            version, device_measurements(timeline, mapped_readings), affected_devices
        )
