"""End-to-end jobs over a lab's folder tree of ticket and tester workbooks."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressledger.conventions import ITEM_MAP_FILE
from stressledger.functions.paths import file_kind
from stressledger.operators import audit
from stressledger.operators.joins import anti_join
from stressledger.operators.mapping import screen_mapped_files
from stressledger.operators.readings import NO_HEADER, UNREADABLE, Readings
from stressledger.operators.runs import build_runs
from stressledger.operators.summary import CheckedReadings
from stressledger.operators.timeline import build_device_timeline
from stressledger.operators.wide import WideLayout
from stressledger.schemas import IDENTITY_COLUMNS
from stressledger.session import run_concurrently
from stressledger.sources import outputs
from stressledger.sources.catalog import scan_file_catalog
from stressledger.sources.labelled_sheets import (
    TemplateColumn,
    infer_template_columns,
    scan_item_map,
    scan_ticket_sheets,
    ticket_files,
)
from stressledger.sources.result_sheets import screen_decoded_results, unpivot_readings
from stressledger.sources.scratch import materialize
from stressledger.sources.tables import write_table
from stressledger.sources.workbooks import (
    WorkbookTree,
    to_sheet_rows,
    get_unreadable_files,
)

# Default output directory, relative to the root.
OUTPUT_FOLDER = "summary"


@dataclass(frozen=True)
class CollectedRuns:
    """Raw sheet rows, parsed tickets, the run ledger, and findings for skipped tickets."""

    sheet_rows: DataFrame
    tickets: DataFrame
    runs: DataFrame
    findings: DataFrame


@dataclass(frozen=True)
class CollectedReadings:
    """Readings parsed from the result files, and the validation status of each file."""

    result_files: DataFrame
    readings: Readings


@dataclass(frozen=True)
class CollectedItemMap:
    """Parsed item map. If the read failed, `rows` is empty and `problem` holds the error."""

    rows: DataFrame
    problem: str | None


@dataclass(frozen=True)
class FolderSummary:
    """All outputs for a folder tree. `long` holds each row's metrics as a map.

    If `map_problem` is set, the item map could not be read and no row has metrics.
    """

    runs: DataFrame
    readings: DataFrame
    long: DataFrame
    findings: DataFrame
    map_problem: str | None


def _decode_files_by_kind(tree: WorkbookTree, kind: str) -> tuple[DataFrame, DataFrame]:
    """Return the catalog for one file kind and the decoded rows of the files marked "read"."""
    filtered_tree = tree.where(file_kind("src_file") == kind)
    catalog = scan_file_catalog(filtered_tree.listing)
    return catalog, materialize(
        filtered_tree.decode(catalog.where("decision = 'read'"))
    )


def find_skipped_tickets(catalog: DataFrame, decoded: DataFrame) -> DataFrame:
    """Return findings for tickets that are undated, unreadable or missing the header marker."""
    readable_files = decoded.where("row_no IS NULL AND problem IS NULL")
    files_with_marker = ticket_files(to_sheet_rows(decoded)).where("has_marker")
    return audit.union_findings(
        audit.report_misfiled_tickets(catalog.where("decision = 'undated'")),
        audit.findings(UNREADABLE, get_unreadable_files(decoded), "src_file"),
        audit.findings(
            NO_HEADER,
            anti_join(readable_files, files_with_marker, ["src_file"]),
            "src_file",
        ),
    )


def collect_runs(tree: WorkbookTree) -> CollectedRuns:
    """Decode the tree's tickets once and build the run ledger."""
    catalog, decoded = _decode_files_by_kind(tree, "ticket")
    tickets = materialize(scan_ticket_sheets(to_sheet_rows(decoded)))
    runs = materialize(build_runs(tickets))
    return CollectedRuns(
        to_sheet_rows(decoded), tickets, runs, find_skipped_tickets(catalog, decoded)
    )


def collect_readings(tree: WorkbookTree) -> CollectedReadings:
    """Decode the result files, deduplicated by file name, and unpivot them into readings."""
    _, decoded = _decode_files_by_kind(tree, "result")
    result_files = materialize(screen_decoded_results(decoded))
    readings = unpivot_readings(to_sheet_rows(decoded), result_files)
    return CollectedReadings(result_files, Readings(materialize(readings)))


def collect_item_map(
    tree: WorkbookTree, map_file: str = ITEM_MAP_FILE
) -> CollectedItemMap:
    """Read the item map from the tree."""
    filtered_tree = tree.where(F.col("src_file") == map_file)
    decoded = materialize(filtered_tree.decode(filtered_tree.listing))
    (error,) = decoded.where("row_no IS NULL").select("problem").first() or [
        "no such file"
    ]
    message = error and f"The item map {map_file} could not be read: {error}"
    return CollectedItemMap(materialize(scan_item_map(to_sheet_rows(decoded))), message)


def _collect_all(
    tree: WorkbookTree, map_file: str
) -> tuple[CollectedRuns, CollectedReadings, CollectedItemMap]:
    ledger, results, item_map = run_concurrently(
        tree.listing.sparkSession,
        lambda: collect_runs(tree),
        lambda: collect_readings(tree),
        lambda: collect_item_map(tree, map_file),
    )
    return ledger, results, item_map


def _collect_findings(
    ledger: CollectedRuns,
    results: CollectedReadings,
    mapped_files: DataFrame,
    item_map: DataFrame,
) -> DataFrame:
    summary_findings = audit.collect_summary_findings(
        build_device_timeline(ledger.runs), results.result_files, mapped_files, item_map
    )
    return audit.union_findings(ledger.findings, summary_findings)


def audit_tree(tree: WorkbookTree, map_file: str = ITEM_MAP_FILE) -> DataFrame:
    """Return all audit findings for a tree without building its summaries."""
    ledger, results, item_map = _collect_all(tree, map_file)
    mapped_files = materialize(screen_mapped_files(results.readings, item_map.rows))
    return _collect_findings(ledger, results, mapped_files, item_map.rows)


def _resolve_template_columns(
    ledger: CollectedRuns, identity: Sequence[str], by_place: bool
) -> list[TemplateColumn]:
    if by_place:
        columns = infer_template_columns(ledger.sheet_rows)
    else:
        columns = list(map(TemplateColumn, outputs.further_labels(ledger.runs)))
    if (
        unknown := set(identity)
        - set(IDENTITY_COLUMNS)
        - {column.label for column in columns}
    ):
        raise ValueError(
            f"Neither a device column nor a template's label: {sorted(unknown)}"
        )
    return [
        TemplateColumn(col.label, True, True) if col.label in identity else col
        for col in columns
    ]


def make_runs(
    spark: SparkSession, root: str, save: bool = True, out_dir: str | None = None
) -> CollectedRuns:
    """Build the run ledger of a folder tree; with `save`, write `runs` and `ticket_findings`."""
    ledger = collect_runs(WorkbookTree.from_folder(spark, root))
    if save:
        output_path = out_dir or f"{root}/{OUTPUT_FOLDER}"
        run_concurrently(
            spark,
            lambda: outputs.write_runs_csv(
                ledger.runs, ledger.tickets, f"{output_path}/runs"
            ),
            lambda: write_table(ledger.findings, f"{output_path}/ticket_findings"),
        )
    return ledger


def make_readings(
    spark: SparkSession, root: str, save: bool = True, out_dir: str | None = None
) -> CollectedReadings:
    """Collect a folder tree's readings; with `save`, write `readings` and `result_findings`."""
    results = collect_readings(WorkbookTree.from_folder(spark, root))
    if save:
        output_path = out_dir or f"{root}/{OUTPUT_FOLDER}"
        quarantine_findings = audit.report_quarantined_files(results.result_files)
        run_concurrently(
            spark,
            lambda: outputs.write_readings_csv(
                results.readings, f"{output_path}/readings"
            ),
            lambda: write_table(quarantine_findings, f"{output_path}/result_findings"),
        )
    return results


def make_summary(
    spark: SparkSession,
    root: str,
    save: bool = True,
    out_dir: str | None = None,
    map_file: str = ITEM_MAP_FILE,
    stop_on_duplicates: bool = False,
    identity: Sequence[str] = tuple(IDENTITY_COLUMNS),
    by_place: bool = False,
) -> FolderSummary:
    """Build the ledger, readings, long and wide summaries and audit findings for a folder tree.

    With `save`, overwrite the CSV directories `runs`, `readings`, `summary_long` and
    `summary_wide` and the `audit` table. Files with duplicate readings are quarantined and
    reported; `stop_on_duplicates` raises instead, after the ledger and readings have been saved
    and before any summary is written.

    `identity` lists the device columns and template labels that form the wide summary's row key.
    With `by_place`, the roles of the other template columns are inferred from their position on
    the tickets; see `infer_template_columns`.
    """
    output_path = out_dir or f"{root}/{OUTPUT_FOLDER}"
    ledger, results, item_map = _collect_all(
        WorkbookTree.from_folder(spark, root), map_file
    )
    template_cols, mapped_files = run_concurrently(
        spark,
        lambda: _resolve_template_columns(ledger, identity, by_place),
        lambda: materialize(screen_mapped_files(results.readings, item_map.rows)),
    )
    inherited_labels = (
        [column.label for column in template_cols if column.inherited]
        if by_place
        else None
    )
    timeline = build_device_timeline(ledger.runs, inherited_labels)

    def summarize() -> FolderSummary:
        readings = results.readings
        validated = CheckedReadings.of(
            readings, item_map.rows, stop_on_duplicates, mapped_files
        )
        long_df = validated.summarize(timeline)
        findings = _collect_findings(ledger, results, mapped_files, item_map.rows)
        if save:
            long_df, findings = run_concurrently(
                spark,
                lambda: materialize(long_df),
                lambda: write_table(findings, f"{output_path}/audit"),
            )
            device_cols = [name for name in identity if name in IDENTITY_COLUMNS]
            outputs.write_summaries(
                long_df,
                timeline,
                WideLayout(validated.metrics, device_cols, template_cols),
                output_path,
            )
        return FolderSummary(
            ledger.runs, readings.table(), long_df, findings, item_map.problem
        )

    if not save:
        return summarize()
    labels = [column.label for column in template_cols]
    summary, _, _ = run_concurrently(
        spark,
        summarize,
        lambda: outputs.write_runs_csv(
            ledger.runs, ledger.tickets, f"{output_path}/runs", labels
        ),
        lambda: outputs.write_readings_csv(results.readings, f"{output_path}/readings"),
    )
    return summary
