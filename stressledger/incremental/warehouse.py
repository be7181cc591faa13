"""Warehouse tables (run ledger, readings, item map, measurements) and their incremental updates.

Every step takes a batch version, reads the other tables as of that version, and is skipped if its
target table already has it. After an interruption, rerunning the same calls completes the batch.
Tables are only read by their own keys, so cost scales with the affected rows, not the table size.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stressledger import schemas
from stressledger.functions.serials import composite_key
from stressledger.incremental.batch_log import BatchLog
from stressledger.incremental.changes import get_changed_rows
from stressledger.incremental.keyed_table import KeyedTable
from stressledger.incremental.pointer_index import ResultFileIndex
from stressledger.operators import audit
from stressledger.operators.joins import lookup, selective_semi_join
from stressledger.operators.mapping import map_readings, screen_mapped_files
from stressledger.operators.readings import (
    NO_HEADER,
    Readings,
    clean_readings,
    screen_result_files,
)
from stressledger.operators.runs import (
    filter_accepted_tickets,
    build_runs,
    undated_tickets,
)
from stressledger.operators.series import top_k_per_group
from stressledger.operators.timeline import device_measurements, build_device_timeline
from stressledger.schemas import STEP_KEYS
from stressledger.session import run_concurrently
from stressledger.sources.labelled_sheets import scan_ticket_sheets, ticket_files
from stressledger.sources.result_sheets import screen_result_sheets, unpivot_readings
from stressledger.sources.scratch import materialize

INITIAL_LOAD_VERSION = 0


def _with_device_id(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("device_id", composite_key("lot", "serial"))


def resolve_file_name_conflicts(
    files: DataFrame, owner_table: KeyedTable, version: int
) -> DataFrame:
    """Keep result files whose name is new, or owned by the same path or one that sorts later."""
    owners = owner_table.read(version - 1, only=files.select("result_file"))
    owners = owners.selectExpr("result_file", "src_file AS _owner")
    return lookup(
        files, owners, ["result_file"], "left_anti", where="_owner < src_file"
    )


class Warehouse:
    """The versioned warehouse tables stored under one root directory."""

    def __init__(self, spark: SparkSession, path: str):
        def open_table(name: str, schema: str, *key_cols: str) -> KeyedTable:
            return KeyedTable(spark, f"{path}/{name}", schema, key_cols)

        def open_findings_table(key: str) -> KeyedTable:
            return open_table(
                f"findings_by_{key}", f"kind string, subject string, {key} string", key
            )

        self.spark = spark
        self.tickets = open_table(
            "tickets", f"{schemas.TICKETS_SCHEMA}, device_id string", "src_file"
        )
        self.runs = open_table("runs", schemas.RUNS_SCHEMA, "device_id")
        self.result_files = open_table(
            "result_files", schemas.RESULT_FILES_SCHEMA, "result_file"
        )
        self.readings = open_table(
            "readings", f"{schemas.READINGS_SCHEMA}, origin string", "result_file"
        )
        self.item_map = open_table(
            "item_map", f"{schemas.ITEM_MAP_SCHEMA}, edit_id bigint", *STEP_KEYS
        )
        self.measurements = open_table(
            "measurements", schemas.MEASUREMENTS_SCHEMA, "device_id"
        )
        self._batches = BatchLog(spark, f"{path}/batches")
        self._pointers = ResultFileIndex(spark, f"{path}/pointers", self.runs)
        # Append-only index from each device to every ticket that has ever referenced it.
        self._mentions = open_table(
            "mentions", "device_id string, src_file string", "device_id"
        )
        self._ticket_findings = open_findings_table("src_file")
        self._device_findings = open_findings_table("device_id")
        self._file_findings = open_findings_table("result_file")

    def open_batch(
        self, sources: Mapping[str, DataFrame], batch_no: int | None = None
    ) -> int:
        """Return the batch version to use for merging these source tables; see `BatchLog.enter`."""
        pending_version = None
        for table_pair in (
            (self.tickets, self.runs),
            (self.result_files, self.readings),
        ):
            first, second = (table.latest_version() for table in table_pair)
            pending_version = max(first, second) if first != second else pending_version
        published_version = self.measurements.latest_version()
        return self._batches.enter(
            sources, batch_no, published_version, pending_version
        )

    def _require_open(self, table: KeyedTable, version: int) -> None:
        """Reject new writes to a published batch, which no later refresh would pick up."""
        if version <= self.measurements.latest_version() and not table.has(version):
            raise ValueError(
                f"Batch {version} has been published; use a higher number."
            )

    def load_tickets(self, ticket_rows: DataFrame) -> None:
        """Load the run ledger and all ticket rows, as a cancelled duplicate may be needed later."""
        misfiled = audit.report_misfiled_tickets(undated_tickets(ticket_rows))
        run_concurrently(
            self.spark,
            lambda: self.tickets.load(
                INITIAL_LOAD_VERSION, _with_device_id(ticket_rows)
            ),
            lambda: self._load_runs(ticket_rows),
            lambda: self._note_mentions(INITIAL_LOAD_VERSION, ticket_rows),
            lambda: self._note_ticket_findings(INITIAL_LOAD_VERSION, misfiled),
        )

    def _load_runs(self, ticket_rows: DataFrame) -> None:
        if not self.runs.has(INITIAL_LOAD_VERSION):
            self.runs.load(INITIAL_LOAD_VERSION, build_runs(ticket_rows))

    def _note_mentions(self, version: int, ticket_rows: DataFrame) -> None:
        mentions = filter_accepted_tickets(ticket_rows).select("device_id", "src_file")
        self._mentions.append(version, mentions.distinct())

    def _note_ticket_findings(
        self, version: int, findings: DataFrame, paths: DataFrame | None = None
    ) -> None:
        self._ticket_findings.replace(
            version, findings.selectExpr("*", "subject src_file"), paths
        )

    def load_readings(self, reading_rows: DataFrame) -> None:
        """Load the cleaned readings and the source path that owns each result file name."""
        self.result_files.load(INITIAL_LOAD_VERSION, screen_result_files(reading_rows))
        readings = clean_readings(
            reading_rows, self.result_files.read(INITIAL_LOAD_VERSION)
        ).table()
        self.readings.load(
            INITIAL_LOAD_VERSION, readings.withColumn("origin", lit("archive"))
        )

    def load_item_map(self, item_map: DataFrame) -> None:
        """Load the item map unchanged."""
        self.item_map.load(INITIAL_LOAD_VERSION, item_map)

    def load(
        self, ticket_rows: DataFrame, reading_rows: DataFrame, item_map: DataFrame
    ) -> None:
        """Run the initial load of all tables, including the derived measurements."""
        run_concurrently(
            self.spark,
            lambda: self.load_tickets(ticket_rows),
            lambda: self.load_readings(reading_rows),
            lambda: self.load_item_map(item_map),
        )
        if not self.measurements.has(INITIAL_LOAD_VERSION):
            timeline = build_device_timeline(self.runs.read(INITIAL_LOAD_VERSION))
            files = self.result_files.read(INITIAL_LOAD_VERSION)
            readings = self.readings.read(INITIAL_LOAD_VERSION)
            mapped_readings = self._map_and_audit(
                INITIAL_LOAD_VERSION, timeline, files, Readings(readings)
            )
            self.measurements.load(
                INITIAL_LOAD_VERSION, device_measurements(timeline, mapped_readings)
            )

    def replace_tickets(
        self,
        version: int,
        paths: DataFrame,
        ticket_rows: DataFrame,
        findings: DataFrame,
    ) -> None:
        """Overwrite the rows and findings for `paths`, and rebuild the affected devices' runs."""
        self._require_open(self.tickets, version)
        if self.runs.has(version):
            return
        run_concurrently(
            self.spark,
            lambda: self.tickets.replace(version, _with_device_id(ticket_rows), paths),
            lambda: self._note_ticket_findings(version, findings, paths),
        )
        written_rows = self.tickets.rows_written(version)
        affected_rows = filter_accepted_tickets(
            self.tickets.rows_replaced(version).union(written_rows)
        )
        devices, _ = run_concurrently(
            self.spark,
            lambda: materialize(affected_rows.select("device_id").distinct()),
            lambda: self._note_mentions(version, written_rows),
        )
        ticket_paths = materialize(
            self._mentions.read(version, only=devices).select("src_file")
        )
        device_tickets = selective_semi_join(
            self.tickets.read(version, only=ticket_paths), devices, ["device_id"]
        )
        self.runs.replace(version, build_runs(materialize(device_tickets)), devices)

    def merge_tickets(self, version: int, sheet_rows: DataFrame) -> DataFrame:
        """Upsert ticket sheets, replacing all stored rows with the same source path.

        Returns findings for sheets with no marker (which are skipped) or no date.
        """
        sheet_rows = materialize(sheet_rows)
        files = ticket_files(sheet_rows)
        marked_files = files.where("has_marker")
        misfiled = audit.report_misfiled_tickets(undated_tickets(marked_files))
        self.replace_tickets(
            version, marked_files, scan_ticket_sheets(sheet_rows), misfiled
        )
        return audit.union_findings(
            audit.findings(NO_HEADER, files.where("NOT has_marker"), "src_file"),
            audit.report_misfiled_tickets(undated_tickets(files)),
        )

    def replace_results(
        self,
        version: int,
        file_names: DataFrame,
        owners: DataFrame,
        readings: DataFrame,
    ) -> None:
        """Overwrite the owners and readings for `file_names`, deleting those with no new rows."""
        self._require_open(self.readings, version)
        readings = readings.withColumn("origin", lit("batch"))
        run_concurrently(
            self.spark,
            lambda: self.result_files.replace(version, owners, file_names),
            lambda: self.readings.replace(version, readings, file_names),
        )

    def merge_results(self, version: int, sheet_rows: DataFrame) -> DataFrame:
        """Upsert result sheets by file name, unless a path that sorts earlier owns the name.

        Returns findings for sheets that took ownership of a name but are quarantined.
        """
        if not (self.result_files.has(version) and self.readings.has(version)):
            sheet_rows = materialize(sheet_rows)
            screened_files = materialize(screen_result_sheets(sheet_rows))
            resolved_files = materialize(
                resolve_file_name_conflicts(screened_files, self.result_files, version)
            )
            self.replace_results(
                version,
                resolved_files,
                resolved_files,
                unpivot_readings(sheet_rows, resolved_files),
            )
        return audit.report_quarantined_files(self.result_files.rows_written(version))

    def replace_item_map(self, version: int, item_map: DataFrame) -> None:
        """Diff a full item map snapshot against the stored map and write only the changed steps."""
        self._require_open(self.item_map, version)
        old_map = self.item_map.read(version).drop("edit_id")
        new_map = item_map.select(*STEP_KEYS, "metric")
        changed_steps = materialize(
            old_map.exceptAll(new_map).union(new_map.exceptAll(old_map))
        )
        if not changed_steps.isEmpty():
            self.item_map.replace(
                version,
                selective_semi_join(new_map, changed_steps, STEP_KEYS),
                changed_steps,
            )

    def edit_item_map(self, version: int, edits: DataFrame) -> DataFrame:
        """Apply the latest edit for each step; an edit with a null metric deletes the step.

        Returns the edits that were ignored because part of their step key is null.
        """
        self._require_open(self.item_map, version)
        keys_not_null = " AND ".join(f"{name} IS NOT NULL" for name in STEP_KEYS)
        latest_edits = top_k_per_group(
            edits.where(keys_not_null), STEP_KEYS, ["edited_at DESC", "edit_id DESC"], 1
        )
        self.item_map.replace(
            version, latest_edits.where("metric IS NOT NULL"), latest_edits
        )
        return edits.where(f"NOT ({keys_not_null})").distinct()

    def _map_and_audit(
        self,
        version: int,
        timeline: DataFrame,
        result_files: DataFrame,
        readings: Readings,
        devices: DataFrame | None = None,
        file_names: DataFrame | None = None,
    ) -> Readings:
        """Map the readings to metrics and store audit findings for `devices` and `file_names`."""
        item_map = self.item_map.read(version)
        mapped_files = materialize(screen_mapped_files(readings, item_map))
        device_findings = audit.collect_device_findings(
            timeline, result_files, "device_id"
        )
        file_findings = audit.collect_file_findings(
            result_files, mapped_files, item_map, "result_file"
        )
        run_concurrently(
            self.spark,
            lambda: self._pointers.add(version, timeline),
            lambda: self._device_findings.replace(version, device_findings, devices),
            lambda: self._file_findings.replace(version, file_findings, file_names),
        )
        return map_readings(readings, item_map, mapped_files)

    def refresh(
        self,
        table: KeyedTable,
        version: int,
        build_rows: Callable[[DataFrame, Readings], DataFrame],
    ) -> None:
        """Recompute a table's rows and the findings for devices affected since its last batch.

        `build_rows` receives their timeline and mapped readings. Only an item map change triggers
        a backfill over the full history, covering all files of the affected recipes.
        """
        if table.has(version):
            return
        last_version = table.latest_version()
        changed_files = self.readings.changed_keys(last_version, version)
        if 0 <= last_version < self.item_map.latest_version():
            recipes = self.item_map.changed_keys(last_version, version).select("recipe")
            remapped_files = self.readings.read(version, only=recipes).select(
                "result_file"
            )
            changed_files = materialize(changed_files.union(remapped_files).distinct())
        devices, timeline = self._pointers.touched(last_version, version, changed_files)
        file_names = materialize(
            timeline.select("result_file").dropna().union(changed_files).distinct()
        )
        files, readings = run_concurrently(
            self.spark,
            lambda: materialize(self.result_files.read(version, only=file_names)),
            lambda: materialize(self.readings.read(version, only=file_names)),
        )
        mapped_readings = self._map_and_audit(
            version, timeline, files, Readings(readings), devices, file_names
        )
        table.replace(version, build_rows(timeline, mapped_readings), devices)

    def refresh_measurements(self, version: int) -> DataFrame:
        """Refresh the measurements from the runs, readings and item map as of this batch.

        Returns the changes in the format of `get_changed_rows`.
        """
        self.refresh(self.measurements, version, device_measurements)
        key_cols = ["device_id", "run_no", "metric"]
        compare_cols = ["result_file", "seq", "value"]
        return get_changed_rows(
            self.measurements, version, key_cols, compare_cols, totals=["cum_pulse_h"]
        )

    def findings(self, version: int) -> DataFrame:
        """Return all audit findings maintained by the refreshes up to this batch."""
        tables = (self._ticket_findings, self._device_findings, self._file_findings)
        reports = (table.read(version).select("kind", "subject") for table in tables)
        return audit.union_findings(*reports).distinct()
