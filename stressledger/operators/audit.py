"""Data quality findings that require operator action, as rows of `kind` and `subject`."""

from functools import reduce

from pyspark.sql import DataFrame

from stressledger.conventions import TEMPLATE_PATH_TOKEN
from stressledger.functions.serials import is_invalid_serial
from stressledger.functions.sql import sql_literal, aliased_exprs
from stressledger.operators.joins import anti_join
from stressledger.operators.readings import (
    BAD_SEQUENCE,
    LOADED,
    NO_HEADER,
    UNREADABLE,
    filter_quarantined_files,
    filter_by_status,
)

# Remediation instructions for each kind of finding.
REMEDIES = {
    "undated_ticket": "Move the ticket into a folder whose name starts with its run date.",
    "missing_result_file": "Save the result file on the share, or correct its name on the ticket.",
    "unmapped_recipe": "Map the recipe's steps, or mute it with a map row that has no step.",
    "duplicate_reading": "Look for a repeated sequence number in the file, or row in the item map.",
    "bad_serial": "Write the serial as wafer-level-chip, wafer-chip or chip.",
    BAD_SEQUENCE: "Make every device label in column A a whole number.",
    NO_HEADER: "Restore the header row of the sheet.",
    UNREADABLE: "Repair the workbook or its sheet name; binary workbooks need xlrd installed.",
}


def findings(kind: str, df: DataFrame, subject_col: str, *extra_cols: str) -> DataFrame:
    """Return one finding of the given `kind` per row, with `subject_col` as its subject.

    Throughout this module, `extra_cols` follow `kind` and `subject` to identify a finding's source.
    """
    return df.selectExpr(
        f"{sql_literal(kind)} AS kind", f"{subject_col} AS subject", *extra_cols
    )


def union_findings(*reports: DataFrame) -> DataFrame:
    """Union findings into a single report."""
    return reduce(DataFrame.union, reports)


def report_misfiled_tickets(undated_tickets: DataFrame) -> DataFrame:
    """Report tickets outside a dated folder, except blank templates, which are expected there."""
    non_templates = undated_tickets.where(
        f"NOT contains(src_file, {sql_literal(TEMPLATE_PATH_TOKEN)})"
    )
    return findings("undated_ticket", non_templates, "src_file")


def report_invalid_serials(runs: DataFrame, *extra_cols: str) -> DataFrame:
    """Report devices whose serial cannot be parsed into wafer, level and chip."""
    invalid_runs = runs.where(is_invalid_serial("serial"))
    return findings("bad_serial", invalid_runs, "device_id", *extra_cols).distinct()


def report_missing_result_files(
    timeline: DataFrame, result_files: DataFrame, *extra_cols: str
) -> DataFrame:
    """Report files that the timeline references but that produced no readings, for any reason."""
    referenced_files = timeline.select("result_file", *extra_cols).dropna().distinct()
    missing_files = anti_join(
        referenced_files, filter_by_status(result_files, LOADED), ["result_file"]
    )
    return findings("missing_result_file", missing_files, "result_file", *extra_cols)


def report_quarantined_files(result_files: DataFrame, *extra_cols: str) -> DataFrame:
    """Report quarantined result files: manually edited files by name, unparseable files by path."""
    subject = f"if(status = '{BAD_SEQUENCE}', result_file, src_file)"
    return filter_quarantined_files(result_files).select(
        *aliased_exprs(kind="status", subject=subject), *extra_cols
    )


def report_unmapped_recipes(
    mapped_files: DataFrame, item_map: DataFrame, *extra_cols: str
) -> DataFrame:
    """Report recipes missing from the item map. A map row without a step suppresses the finding."""
    recipes = mapped_files.selectExpr(
        "explode(recipes) AS recipe", *extra_cols
    ).distinct()
    return findings(
        "unmapped_recipe",
        anti_join(recipes, item_map, ["recipe"]),
        "recipe",
        *extra_cols,
    )


def collect_device_findings(
    timeline: DataFrame, result_files: DataFrame, *extra_cols: str
) -> DataFrame:
    """Report missing result files and invalid serials for the devices in a timeline."""
    missing_file_findings = report_missing_result_files(
        timeline, result_files, *extra_cols
    )
    return union_findings(
        missing_file_findings, report_invalid_serials(timeline, *extra_cols)
    )


def collect_file_findings(
    result_files: DataFrame,
    mapped_files: DataFrame,
    item_map: DataFrame,
    *extra_cols: str,
) -> DataFrame:
    """Report quarantined files, unmapped recipes and files with duplicate readings."""
    return union_findings(
        report_quarantined_files(result_files, *extra_cols),
        report_unmapped_recipes(mapped_files, item_map, *extra_cols),
        findings(
            "duplicate_reading",
            mapped_files.where("duplicated"),
            "result_file",
            *extra_cols,
        ),
    )


def collect_summary_findings(
    timeline: DataFrame,
    result_files: DataFrame,
    mapped_files: DataFrame,
    item_map: DataFrame,
) -> DataFrame:
    """Report all issues that exclude readings from the summary, plus invalid serials."""
    file_findings = collect_file_findings(result_files, mapped_files, item_map)
    return union_findings(
        collect_device_findings(timeline, result_files), file_findings
    )
