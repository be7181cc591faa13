"""Incrementally sync a store with a folder tree as files are added, modified, moved or deleted."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stressledger import schemas
from stressledger.conventions import ITEM_MAP_FILE
from stressledger.folder import collect_item_map, find_skipped_tickets
from stressledger.functions.paths import base_name, file_kind
from stressledger.incremental.keyed_table import KeyedTable
from stressledger.incremental.warehouse import Warehouse
from stressledger.operators.joins import anti_join
from stressledger.operators.summary import summary_long
from stressledger.session import run_concurrently
from stressledger.sources.catalog import scan_file_catalog
from stressledger.sources.labelled_sheets import scan_ticket_sheets
from stressledger.sources.result_sheets import screen_decoded_results, unpivot_readings
from stressledger.sources.scratch import materialize, scratch_scope
from stressledger.sources.tables import create_local_dataframe
from stressledger.sources.workbooks import WorkbookTree, to_sheet_rows

_SYNC_RESULT_SCHEMA = "root string, map_problem string"


@dataclass(frozen=True)
class SyncedStore:
    """The stored tables after a sync. If `map_problem` is set, `long` and `findings` are stale."""

    runs: DataFrame
    readings: DataFrame
    long: DataFrame
    findings: DataFrame
    map_problem: str | None


class _FolderSync:
    """Sync in three steps: log the file changes, apply them, then record completion."""

    def __init__(self, tree: WorkbookTree, store: str, map_file: str):
        self.spark = tree.listing.sparkSession
        self.tree = tree
        self.map_file = map_file
        self.warehouse = Warehouse(self.spark, store)
        self.files = KeyedTable(
            self.spark, f"{store}/files", schemas.FILE_LISTING_SCHEMA, ["src_file"]
        )
        self.long = KeyedTable(
            self.spark, f"{store}/summary_long", schemas.SUMMARY_SCHEMA, ["device_id"]
        )
        self.outcomes = KeyedTable(
            self.spark, f"{store}/outcomes", _SYNC_RESULT_SCHEMA, ["root"]
        )

    def record_changes(self) -> None:
        """Detect and log changes to the tracked files by path, size and modification time."""
        listing = self.tree.listing
        stored = self.files.read()
        tracked = scan_file_catalog(listing).where("decision IN ('read', 'undated')")
        item_map = listing.where(col("src_file") == self.map_file)
        current = materialize(tracked.select(*listing.columns).union(item_map))
        upserted = current.subtract(stored)
        deleted = anti_join(stored, current, ["src_file"])
        version = self.files.latest_version() + 1
        if version == 0 or not upserted.union(deleted).isEmpty():
            self.files.replace(version, upserted, deleted)

    def finish(self) -> None:
        """Apply the logged changes to the tables; a no-op if they have already been applied."""
        version = self.files.latest_version()
        if version == self.outcomes.latest_version():
            return
        _, _, map_error = run_concurrently(
            self.spark,
            lambda: self._sync_tickets(version),
            lambda: self._sync_results(version),
            lambda: self._sync_item_map(version),
        )
        if not map_error:
            self.warehouse.refresh(self.long, version, summary_long)
        self.outcomes.load(
            version,
            create_local_dataframe(
                self.spark, [(self.tree.root, map_error)], _SYNC_RESULT_SCHEMA
            ),
        )

    def _changes(self, version: int, kind: str) -> tuple[DataFrame, DataFrame]:
        """Return the new or modified files of a kind, and its changed paths including deletions."""
        matches_kind = file_kind("src_file") == kind
        changed_paths = self.files.changed_keys(version - 1, version)
        return self.files.rows_written(version).where(
            matches_kind
        ), changed_paths.where(matches_kind)

    def _sync_tickets(self, version: int) -> None:
        upserted, changed_paths = self._changes(version, "ticket")
        catalog = scan_file_catalog(upserted)
        decoded = materialize(self.tree.decode(catalog.where("decision = 'read'")))
        tickets = scan_ticket_sheets(to_sheet_rows(decoded))
        self.warehouse.replace_tickets(
            version, changed_paths, tickets, find_skipped_tickets(catalog, decoded)
        )

    def _sync_results(self, version: int) -> None:
        upserted, changed_paths = self._changes(version, "result")
        decoded = materialize(self.tree.decode(upserted))
        result_files = materialize(screen_decoded_results(decoded))
        changed_names = changed_paths.select(base_name("src_file").alias("result_file"))
        readings = unpivot_readings(to_sheet_rows(decoded), result_files)
        self.warehouse.replace_results(version, changed_names, result_files, readings)

    def _sync_item_map(self, version: int) -> str | None:
        item_map = collect_item_map(self.tree, self.map_file)
        if not item_map.problem:
            self.warehouse.replace_item_map(version, item_map.rows)
        return item_map.problem


def sync_folder(
    spark: SparkSession, root: str, store: str, map_file: str = ITEM_MAP_FILE
) -> SyncedStore:
    """Sync the ledger, readings, long summary and findings under `store` with a folder tree.

    The result matches a full rebuild with `make_summary`, but only new or modified tickets and
    result files are read. While the item map is missing or unreadable, the ledger and readings
    are still updated and the rest is deferred. An interrupted sync is completed by the next one.
    Syncing an unchanged tree writes nothing.
    """
    with scratch_scope(spark):
        sync = _FolderSync(WorkbookTree.from_folder(spark, root), store, map_file)
        sync.finish()
        sync.record_changes()
        sync.finish()
    warehouse = sync.warehouse
    version = sync.files.latest_version()
    return SyncedStore(
        warehouse.runs.read(),
        warehouse.readings.read().drop("origin"),
        sync.long.read(),
        warehouse.findings(version),
        sync.outcomes.read().first().map_problem,
    )
