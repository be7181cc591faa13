"""Select the files to read from a file listing, without opening any of them."""

from pyspark.sql import DataFrame

from stressledger.conventions import EMPTY_TICKET_BYTES
from stressledger.functions.paths import base_name, file_kind, folder_date
from stressledger.functions.sql import aliased_exprs
from stressledger.operators.joins import lookup


def filter_lab_files(listing: DataFrame) -> DataFrame:
    """Filter a listing to tickets and result files, and add a `kind` column."""
    return listing.withColumn("kind", file_kind("src_file")).where("kind IS NOT NULL")


def scan_file_catalog(
    listing: DataFrame, empty_ticket_bytes: int = EMPTY_TICKET_BYTES
) -> DataFrame:
    """Assign each ticket and result file a `decision`: "read" or the reason for skipping it.

    A ticket is skipped if it is "too_small" to hold data (e.g. a lock file) or is in an "undated"
    folder. A result file is skipped if it is "shadowed" by an earlier path with the same name.
    """
    files = filter_lab_files(listing).withColumns(
        {"base_name": base_name("src_file"), "run_date": folder_date("src_file")}
    )
    ticket_files = files.where("kind = 'ticket'")
    result_files = files.where("kind = 'result'")
    ticket_decision = f"""CASE WHEN size_bytes <= {empty_ticket_bytes} THEN 'too_small'
                         WHEN run_date IS NULL THEN 'undated' ELSE 'read' END AS decision"""
    result_decision = "if(src_file = first_path, 'read', 'shadowed')"
    first_paths = result_files.groupBy("base_name").agg(
        *aliased_exprs(first_path="min(src_file)")
    )
    columns = ["src_file", "kind", "base_name", "size_bytes", "saved_at", "run_date"]
    return ticket_files.selectExpr(*columns, ticket_decision).union(
        lookup(result_files, first_paths, ["base_name"]).selectExpr(
            *columns, result_decision
        )
    )
